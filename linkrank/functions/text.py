"""Column expressions for the corpus, link-graph and rank-state text forms.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag and marker strings of the text forms.
TITLE_OPEN = "<title>"
TITLE_CLOSE = "</title>"
LINKS_MARKER = "###LINKS###"

# First <title> and the first </title> after it; (?s) lets the title span any
# character, as a plain substring search would.
TITLE_PATTERN = r"(?s)<title>(.*?)</title>"

# A wiki link: "[[", the fewest characters other than the Unicode line
# separators U+0085, U+2028 and U+2029, then "]]". Nesting is not understood.
LINK_PATTERN = r"\[\[[^\u0085\u2028\u2029]*?\]\]"

# Characters a Java-style trim removes from both ends: U+0000 to U+0020.
_TRIM_BOTH = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
_TRIM_LEFT = r"\A[\x00-\x20]+"
_TRIM_RIGHT = r"[\x00-\x20]+\z"
_TRAILING_COMMAS = r",+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: str | Column) -> Column:
    """Remove characters U+0000..U+0020 from both ends (Java ``String.trim``).

    ``F.trim`` only removes spaces, which is not the same rule.
    """
    return F.regexp_replace(_col(c), _TRIM_BOTH, "")


def strip_controls_left(c: str | Column) -> Column:
    return F.regexp_replace(_col(c), _TRIM_LEFT, "")


def strip_controls_right(c: str | Column) -> Column:
    return F.regexp_replace(_col(c), _TRIM_RIGHT, "")


def drop_trailing_commas(c: str | Column) -> Column:
    return F.regexp_replace(_col(c), _TRAILING_COMMAS, "")


def split_keep_empty(c: str | Column, sep: str = ",") -> Column:
    """Split on a literal separator keeping every piece, trailing empties too."""
    return F.split(_col(c), sep, -1)


def split_drop_trailing(c: str | Column, sep: str = ",") -> Column:
    """Split on ``sep`` and drop trailing empty pieces; nothing left gives ``[]``.

    This is the rule of Java's ``String.split``: ``"a,,b,"`` gives
    ``["a", "", "b"]`` and ``",,"`` gives ``[]``.
    """
    trimmed = F.regexp_replace(_col(c), "(" + sep + ")+\\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, sep, -1)
    )


def has_title_tags(value: str | Column) -> Column:
    """True when the line holds ``<title>`` and a later ``</title>``."""
    return _col(value).rlike(r"(?s)<title>.*?</title>")


def title_of(value: str | Column) -> Column:
    """Trimmed page title of a non-empty corpus line.

    The expression raises an error for a line without title tags, so any
    query that reads the title of such a line fails rather than guessing.
    """
    v = _col(value)
    return F.when(
        has_title_tags(v), strip_controls(F.regexp_extract(v, TITLE_PATTERN, 1))
    ).otherwise(
        F.raise_error(
            F.concat(
                F.lit("corpus line without <title>...</title> tags: "),
                F.substring(v, 1, 120),
            )
        )
    )


def links_of(value: str | Column) -> Column:
    """All non-blank wiki links of a line, left to right, repeats kept.

    Each match loses every ``[[`` and then every ``]]`` and is trimmed; blank
    results are dropped. Pipes, anchors, namespaces and case are kept.
    """
    matches = F.regexp_extract_all(_col(value), F.lit(LINK_PATTERN), 0)
    cleaned = F.transform(
        matches,
        lambda m: strip_controls(F.replace(F.replace(m, F.lit("[["), F.lit("")), F.lit("]]"), F.lit(""))),
    )
    return F.filter(cleaned, lambda x: x != "")


def cut_title(title: str | Column) -> Column:
    """A title as a rank vertex: the text before its first tab."""
    return F.substring_index(_col(title), "\t", 1)


def target_text(link: str | Column) -> Column:
    """A link with every ``[``, ``]`` and space deleted (the rank target text)."""
    return F.translate(_col(link), "[] ", "")


def clean_link_list(links: str | Column) -> Column:
    """Rank targets of one page from its sorted raw links.

    Join with ``", "``, delete brackets, trim, delete spaces, drop trailing
    commas and split on commas. Inner empty pieces stay; nothing left gives an
    empty list.
    """
    joined = F.array_join(_col(links), ", ")
    s = F.translate(strip_controls(F.translate(joined, "[]", "")), " ", "")
    s = drop_trailing_commas(s)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(split_keep_empty(s))


def rank_text(rank: str | Column) -> Column:
    """Double as text that parses back to the same double."""
    return _col(rank).cast("string")


def state_line(title: str | Column, rank: str | Column, targets: str | Column) -> Column:
    """``title<TAB>rank###LINKS###t1,t2`` for one vertex.

    Raises an error when a target cannot be written in this form: it holds a
    tab or the marker (the line could not be read back), or it holds a comma.
    """
    t = _col(targets)
    bad = F.exists(
        t,
        lambda x: x.contains("\t") | x.contains(LINKS_MARKER) | x.contains(","),
    ) | _col(title).contains("\t")
    line = F.concat(
        _col(title), F.lit("\t"), rank_text(rank), F.lit(LINKS_MARKER), F.array_join(t, ",")
    )
    return F.when(~bad, line).otherwise(
        F.raise_error(F.concat(F.lit("rank state cannot hold this title or target: "), F.substring(_col(title), 1, 120)))
    )


def ranking_line(title: str | Column, rank: str | Column) -> Column:
    """``title<TAB>rank``, unquoted and unescaped."""
    return F.concat(_col(title), F.lit("\t"), rank_text(rank))


def link_graph_line(title: str | Column, links: str | Column) -> Column:
    """``title<TAB>[link, link]``; nothing is escaped."""
    return F.concat(_col(title), F.lit("\t["), F.array_join(_col(links), ", "), F.lit("]"))
