"""Which repeated passages are cut, and input whose columns have the names of added ones."""

from linkrank.llm import passages


def test_short_repeats_stay_and_long_ones_and_whole_copies_go(spark):
    sentence = "Everybody writes this common sentence now and then."
    long = " ".join(f"Part {i} of the long passage has its own words w{i}." for i in range(5))
    rows = [(1, f"One begins so. {sentence} It ends. {long}"), (2, f"Two is different here. {sentence} Yes."), (3, f"Three has it too: {long}"), (4, sentence), (5, sentence)]
    table = spark.createDataFrame([(*r, "mine", 7) for r in rows], "doc_id long, text string, removed_spans string, chars_before int")
    kept = passages.remove_repeats(table)
    assert kept.columns == table.columns
    left = {r.doc_id: r.text for r in kept.collect()}
    assert left[1] == rows[0][1] and left[2] == rows[1][1] and left[3] == "Three has it too: "
    assert not {4, 5} & set(left)
    assert {(r.removed_spans, r.chars_before) for r in kept.collect()} == {("mine", 7)}
