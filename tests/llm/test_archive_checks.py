"""Archives without records and with damaged ones."""

import pytest

from linkrank.llm import warc


def test_no_pages_make_an_empty_archive(spark, tmp_path):
    warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{tmp_path}/none")
    assert warc.archived_pages(spark, f"file://{tmp_path}/none").collect() == []


def test_a_damaged_payload_is_told(spark, tmp_path):
    path = tmp_path / "x.warc.gz"
    path.write_bytes(warc.encode_record("response", "<urn:page:1>", None, None, b"whole body"))
    (row,) = warc.archived_pages(spark, f"file://{path}").collect()
    assert row.payload_bytes == 10 and len(row.payload_digest) == 32
    digest = warc.payload_digest(b"other body").encode()
    plain = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Payload-Digest: " + digest + b"\r\nContent-Length: 10\r\n\r\nwhole body\r\n\r\n"
    damaged = tmp_path / "y.warc"
    damaged.write_bytes(plain)
    with pytest.raises(Exception, match="damaged payload"):
        warc.archived_pages(spark, f"file://{damaged}").collect()
