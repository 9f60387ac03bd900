"""Column expressions shared by the operators, sources and streaming jobs."""

from linkrank.functions.text import (
    LINK_PATTERN,
    LINKS_MARKER,
    TITLE_PATTERN,
    clean_link_list,
    cut_title,
    drop_trailing_commas,
    has_title_tags,
    link_graph_line,
    links_of,
    rank_text,
    ranking_line,
    split_drop_trailing,
    split_keep_empty,
    state_line,
    strip_controls,
    strip_controls_left,
    strip_controls_right,
    target_text,
    title_of,
)

__all__ = [
    "LINK_PATTERN",
    "LINKS_MARKER",
    "TITLE_PATTERN",
    "clean_link_list",
    "cut_title",
    "drop_trailing_commas",
    "has_title_tags",
    "link_graph_line",
    "links_of",
    "rank_text",
    "ranking_line",
    "split_drop_trailing",
    "split_keep_empty",
    "state_line",
    "strip_controls",
    "strip_controls_left",
    "strip_controls_right",
    "target_text",
    "title_of",
]
