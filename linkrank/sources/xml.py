"""Wiki XML dumps, whose pages span many lines, as corpus lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.fs import exists
from linkrank.sources.text import input_files, path_below

PAGE_OPEN, PAGE_CLOSE = "<page>", "</page>"


def read_pages(spark: SparkSession, paths: str | list[str], below: str = "") -> DataFrame:
    """``(file, value)``: every page of XML dumps as one line.

    A value is the text between ``<page>`` and the next ``</page>`` without the newlines at
    its ends; each newline within becomes a space and nothing else changes. Text outside
    pages, and a page cut off at the end of a file, are left out. Large plain files are split
    between tasks at the page tags; ``.gz`` files are decompressed. ``file`` is the path of
    the file, without ``below`` and the slash after it where it begins so.
    """
    records = spark.read.option("lineSep", PAGE_OPEN).text(input_files(spark, paths))
    # Broken UTF-8 is mended first: half a character at the end would hide the newline after it.
    page = F.btrim(F.make_valid_utf8(F.substring_index("value", PAGE_CLOSE, 1)), F.lit("\n"))
    return records.where(F.col("value").contains(PAGE_CLOSE)).select(
        path_below(below).alias("file"), F.replace(page, F.lit("\n"), F.lit(" ")).alias("value")
    )


def flatten_dumps(spark: SparkSession, paths: str | list[str], output_path: str, below: str) -> None:
    """Write the pages of XML dumps as text lines that the ranking jobs read, in a folder for each dump.

    The folders are named ``file=...`` after the dump's path below the folder ``below``. Fails if
    ``output_path`` exists.
    """
    if exists(spark, output_path):
        raise FileExistsError(f"output path already exists: {output_path}")
    pages = read_pages(spark, paths, below)
    pages.write.partitionBy("file").option("lineSep", "\n").text(output_path)
