"""Page histories, redirects, settled rankings, misspelled links and input files on small cases."""

import gzip
import os
import random
import re

import pytest

from linkrank.operators.revisions import dated_links, latest_revisions, link_history
from linkrank.operators.spelling import LONG, near_titles
from linkrank.plans.jobs import latest_revisions_job
from linkrank.plans.redirects import rank_with_redirects_job
from linkrank.plans.reports import inspect_files, top_backlinks
from linkrank.plans.settled import update_ranking_job
from linkrank.sources.text import read_corpus, read_ranking
from linkrank.sources.xml import flatten_dumps, read_pages
from tests.conftest import corpus


def revision(title, time, text):
    return f"<title>{title}</title><timestamp>{time}</timestamp><text>{text}</text>"


def test_newest_line_wins_and_the_job_repeats_itself(spark, tmp_dir):
    lines = [revision("A", "2", "[[x]]"), revision("A", "10", "[[y]]"), revision("A", "2", "[[w]]"), "<title>A</title>", "", "<title>B</title>"]
    expected = [("A", lines[0]), ("B", lines[5])]
    assert sorted(map(tuple, latest_revisions(corpus(spark, lines * 2)).collect())) == expected
    out = os.path.join(tmp_dir, "latest")
    latest_revisions_job(spark, corpus(spark, lines), out)
    assert sorted(map(tuple, latest_revisions(read_corpus(spark, out)).collect())) == expected
    with pytest.raises(FileExistsError):
        latest_revisions_job(spark, corpus(spark, lines), out)


def test_links_come_and_go(spark):
    texts = ["[[a]][[b]]", "[[b]]", "[[a]][[b]]", "[[a]]", ""]
    lines = [revision("T", i, t) for i, t in enumerate(texts)] + [revision("T", 2, "[[c]]"), revision("U", 3, "[[a]][[a]]")]
    random.Random(1).shuffle(lines)
    expected = {("T", "a", "0", "1"), ("T", "a", "2", "4"), ("T", "b", "0", "3"), ("T", "c", "2", "3"), ("U", "a", "3", None)}
    assert set(map(tuple, link_history(corpus(spark, lines + lines[:3])).collect())) == expected


def test_the_time_of_a_line_is_read_once_and_not_for_each_link(spark, capsys):
    dated = dated_links(corpus(spark, [revision("T", 1, "[[a]][[b]]"), revision("U", 2, "")]))
    assert sorted(map(str, map(tuple, dated.collect()))) == ["('T', '1', 'a')", "('T', '1', 'b')", "('U', '2', None)"]
    dated.explain()
    above, below = capsys.readouterr().out.split("Generate explode", 1)
    assert "<timestamp>" in below and "<timestamp>" not in above


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_every_title_one_edit_away_is_found(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("aá𝒳|") for _ in range(rng.randrange(5))) for _ in range(90)}
    long = ["".join(rng.choice("ab") for _ in range(n)) for n in (LONG - 1, LONG, LONG + 1, 3 * LONG)]
    words |= {*long, *(w[:7] + "c" + w[7:] for w in long), *(w[:-9] + "c" + w[-8:] for w in long), *(w[1:] for w in long)}
    targets, titles = sorted(words)[::2], [f" [{w}" for w in sorted(words)[1::2]]
    found = near_titles(spark.createDataFrame([(t,) for t in targets], "target string"), spark.createDataFrame([(t,) for t in titles], "title string"))
    expected = sorted((a, b) for a in targets for b in titles if one_edit(a, b[2:]))
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 50


def test_no_text_travels_with_the_keys_of_titles(spark, capsys):
    texts = [("Abcd",), ("Abxd",)]
    near_titles(spark.createDataFrame(texts, "target string"), spark.createDataFrame(texts, "title string")).explain("formatted")
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(key#", capsys.readouterr().out)
    names = [re.sub(r"#\d+L?", "", columns) for columns in moved]
    assert sorted(names) == ["name_hash, key, name_place", "target_hash, key, place"]


def test_redirects_lead_on_and_loops_lead_nowhere(spark, tmp_dir):
    lines = [
        revision("Main_Page", 1, "[[Old]]"),
        revision("Main  Page", 2, "[[AB|label]] [[A_B#part]] [[Loop]] [[Gone]] [[|x]]"),
        revision("A B", 1, "[[Main Page]]"),
        *(revision(f"R{i}", 1, f"#REDIRECT [[R{i + 1}]]") for i in range(9)),
        revision("R9", 1, "#REDIRECT [[A_B#x]]"),
        revision("AB", 1, "#REDIRECT [[R0]]"),
        revision("Loop", 1, "#REDIRECT [[Pool]]"),
        revision("Pool", 1, "#REDIRECT [[Loop]]"),
    ]
    out = os.path.join(tmp_dir, "ranking")
    rank_with_redirects_job(spark, corpus(spark, lines), out)
    main = other = 1 / 15
    for _ in range(10):
        main, other = 0.15 + 0.85 * other, 0.15 + 0.85 * main * 2 / 4
    rows = read_ranking(spark, out).collect()
    assert [r.title for r in rows] == ["Main Page", "A B"]
    assert [r["rank"] for r in rows] == pytest.approx([main, other])


def test_an_updated_ranking_is_that_of_all_lines(spark, tmp_dir):
    rng = random.Random(5)
    lines = [f"<title>P{i}</title>" + "".join(f"[[P{rng.randrange(20)}]]" for _ in range(rng.randrange(1, 4))) for i in range(16)]
    lines += ["<title>Q1</title>[[Q2]]", "<title>Q2</title>[[Q1]]", "<title>Q3</title>[[Q3]]"]
    paths = [os.path.join(tmp_dir, name) for name in ("before", "after", "whole")]
    update_ranking_job(spark, corpus(spark, lines[:12] + lines[17:]), paths[0])
    update_ranking_job(spark, corpus(spark, lines), paths[1], saved_path=paths[0])
    links = {x[7 : x.index("</")]: [t[:-2] for t in x.split("[[")[1:]] for x in lines}
    ranks = dict.fromkeys(links, 1.0)
    for _ in range(200):
        sent = dict.fromkeys(links, 0.0)
        for p, to in links.items():
            for q in to:
                if q in sent:
                    sent[q] += ranks[p] / len(to)
        ranks = {p: 0.15 + 0.85 * s for p, s in sent.items()}
    assert {r.title: r["rank"] for r in spark.read.parquet(paths[1]).collect()} == pytest.approx(ranks, rel=1e-6)
    with pytest.raises(ValueError):
        update_ranking_job(spark, corpus(spark, [""]), paths[2])


def test_backlinks_of_a_hub_are_cut_down_before_they_meet(spark):
    lines = [f"<title>P{i:03d}</title>[[Hub]]" + "[[x]]" * (i % 7) for i in range(200)] + ["<title>Hub</title>[[Hub]][[P001]]"]
    rows = top_backlinks(corpus(spark, lines)).collect()
    hub = sorted(((-r.share, r.linked_from) for r in rows if r.title == "Hub"))
    assert [name for _, name in hub] == ["Hub", "P001", "P000"]
    assert hub[2][0] == pytest.approx(-0.15)
    assert [r.linked_from for r in rows if r.title == "P001"] == ["Hub"]


def test_files_are_inspected_one_by_one(spark, tmp_dir):
    with gzip.open(os.path.join(tmp_dir, "a b.txt.gz"), "wt") as f:
        f.write("<title>A</title>\n\nbad\n")
    for name, text in (("c.txt", "<title>C</title>\n"), ("empty.txt", "")):
        with open(os.path.join(tmp_dir, name), "w") as f:
            f.write(text)
    rows = inspect_files(spark, f"{tmp_dir}/{{a b.txt.gz,c.txt}},{tmp_dir}/c.txt,{tmp_dir}/e*", below=tmp_dir).collect()
    assert sorted(map(tuple, rows)) == [("a b.txt.gz", 3, 2, 1), ("c.txt", 2, 2, 0), ("empty.txt", 0, 0, 0)]


def test_pages_of_xml_dumps_become_lines(spark, tmp_dir):
    os.makedirs(os.path.join(tmp_dir, "in"))
    text = "<dump>\n<page>\n<title>A</title>\n a\tb\n\nc  \x85</page>\nbetween<page><title>B</title></page>\n<page>cut off"
    with gzip.open(os.path.join(tmp_dir, "in", "x.xml.gz"), "wt") as f:
        f.write(text)
    expected = ["<title>A</title>  a\tb  c  \x85", "<title>B</title>"]
    pages = read_pages(spark, f"{tmp_dir}/in", below=tmp_dir)
    assert sorted(map(tuple, pages.collect())) == [("in/x.xml.gz", v) for v in expected]
    out = os.path.join(tmp_dir, "out")
    flatten_dumps(spark, f"{tmp_dir}/in", out, below=tmp_dir)
    assert sorted(r.value for r in read_corpus(spark, out).collect()) == expected
    with pytest.raises(FileExistsError):
        flatten_dumps(spark, f"{tmp_dir}/in", out, below=tmp_dir)


def test_pages_with_broken_characters_lose_the_newlines_at_their_ends(spark, tmp_dir):
    os.makedirs(os.path.join(tmp_dir, "broken"))
    with open(os.path.join(tmp_dir, "broken", "a.xml"), "wb") as f:
        f.write(b"<dump>\n<page>\n\nA\xff\n\nB\xc3\n\n</page>\n</dump>\n")  # broken on purpose, made up for this test
    assert [r.value for r in read_pages(spark, f"{tmp_dir}/broken").collect()] == ["A�  B�"]
