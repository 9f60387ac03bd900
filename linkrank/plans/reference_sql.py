"""Reference SQL (DuckDB dialect) stating what the table queries return.

Each constant computes the result of one query of :mod:`linkrank.plans.tables`
over the line tables registered as views under their own names
(``wiki_lines``, ``upload_lines``, ``graph_lines``, ``state_lines``). They are
written independently of the Spark code, straight from the rules, and the
tests compare the two. The rank rounds are unrolled into one CTE per round.
"""

from __future__ import annotations

# Characters U+0000..U+0020 at either end (Java-style trim), for RE2.
_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
_LINK = r"'\[\[[^\x{85}\x{2028}\x{2029}]*?\]\]'"


def _corpus_ctes(source: str = "wiki_lines") -> str:
    """CTEs lines, titled, links, graph, norm, v, er over a corpus table."""
    return f"""
lines AS (SELECT value FROM {source} WHERE length(value) > 0),
titled AS (
  SELECT regexp_replace(regexp_extract(value, '(?s)<title>(.*?)</title>', 1), {_TRIM}, '', 'g') AS title, value
  FROM lines),
links AS (
  SELECT title, unnest(list_filter(list_transform(regexp_extract_all(value, {_LINK}),
           lambda m: regexp_replace(replace(replace(m, '[[', ''), ']]', ''), {_TRIM}, '', 'g')),
           lambda x: x <> '')) AS link
  FROM titled WHERE title <> ''),
graph AS (SELECT title, list_sort(list(link)) AS links FROM links GROUP BY title),
cleaned AS (
  SELECT title, links,
         regexp_replace(replace(regexp_replace(translate(array_to_string(links, ', '), '[]', ''), {_TRIM}, '', 'g'),
                                ' ', ''), ',+$', '') AS s
  FROM graph),
norm AS (
  SELECT split_part(title, chr(9), 1) AS title,
         arg_max(CASE WHEN strpos(title, chr(9)) > 0
                        OR list_bool_or(list_transform(links, lambda x: strpos(x, chr(9)) > 0))
                        OR s = '' THEN []::VARCHAR[]
                      ELSE string_split(s, ',') END,
                 CASE WHEN strpos(title, chr(9)) > 0 THEN 0 ELSE 1 END) AS targets
  FROM cleaned GROUP BY split_part(title, chr(9), 1)),
v AS (SELECT title, targets, len(targets) AS deg FROM norm),
e AS (SELECT title AS src, unnest(targets) AS dst, deg FROM v WHERE deg > 0),
er AS (SELECT src, dst, deg FROM e WHERE dst IN (SELECT title FROM v))"""


def _rounds(first: str, rounds: int, damping: str, vertices: str = "v", edges: str = "er") -> tuple[str, str]:
    """CTEs r1..rN from the seed CTE ``first``; returns (sql, last CTE name).

    ``vertices`` has a ``title`` column; ``edges`` has ``src, dst, deg`` and
    only targets that are vertices.
    """
    parts = []
    prev = first
    for k in range(1, rounds + 1):
        name = f"r{k}"
        parts.append(
            f"""{name} AS (
  SELECT v.title, (1 - {damping}::DOUBLE) + {damping}::DOUBLE * coalesce(i.inflow, 0) AS rank
  FROM {vertices} v LEFT JOIN (SELECT er.dst, sum(p.rank / er.deg) AS inflow
                    FROM {edges} er JOIN {prev} p ON er.src = p.title GROUP BY er.dst) i ON i.dst = v.title)"""
        )
        prev = name
    return ",\n".join(parts), prev


def _ranked(rounds: int, damping: str, source: str = "wiki_lines") -> str:
    body, last = _rounds("r0", rounds, damping)
    return f"""WITH {_corpus_ctes(source)},
r0 AS (SELECT title, 1.0::DOUBLE / (SELECT count(*) FROM lines) AS rank FROM v),
{body}
SELECT title, rank FROM {last} ORDER BY rank DESC, title"""


def _state_ctes() -> str:
    """CTEs v (title, rank, targets, deg) and er over state_lines."""
    return """
parsed AS (
  SELECT split_part(value, chr(9), 1) AS title,
         substr(value, strpos(value, chr(9)) + 1) AS after_tab
  FROM state_lines),
st AS (
  SELECT title,
         CAST(substr(after_tab, 1, strpos(after_tab, '###LINKS###') - 1) AS DOUBLE) AS rank,
         regexp_replace(substr(after_tab, strpos(after_tab, '###LINKS###') + 11), ',+$', '') AS t
  FROM parsed),
v AS (SELECT title, rank, CASE WHEN t = '' THEN []::VARCHAR[] ELSE string_split(t, ',') END AS targets FROM st),
e AS (SELECT title AS src, unnest(targets) AS dst, len(targets) AS deg, rank FROM v),
er AS (SELECT src, dst, deg, rank FROM e WHERE dst IN (SELECT title FROM v))"""


def _setup_ctes() -> str:
    """CTEs v (title, targets, deg) over graph_lines with rank 1/n."""
    return f"""
trimmed AS (SELECT rtrim(value, chr(9)) AS value FROM graph_lines),
g AS (
  SELECT split_part(value, chr(9), 1) AS title,
         len(string_split(value, chr(9))) - 1 AS tabs,
         regexp_replace(replace(regexp_replace(translate(substr(value, strpos(value, chr(9)) + 1), '[]', ''),
                                               {_TRIM}, '', 'g'), ' ', ''), ',+$', '') AS s
  FROM trimmed),
v AS (
  SELECT title, CASE WHEN tabs <> 1 OR s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END AS targets
  FROM g),
v2 AS (SELECT title, targets, len(targets) AS deg FROM v),
er AS (SELECT v2.title AS src, unnest(v2.targets) AS dst, v2.deg FROM v2)"""


EXTRACT_TITLES = f"WITH {_corpus_ctes()} SELECT title, value FROM titled WHERE title <> ''"

EXTRACT_LINKS = f"WITH {_corpus_ctes()} SELECT title, link FROM links"

BUILD_LINK_GRAPH = f"WITH {_corpus_ctes()} SELECT title, links FROM graph"

COUNT_PAGES = "SELECT count(*)::BIGINT AS n FROM wiki_lines WHERE length(value) > 0"

DROP_EMPTY_LINES = "SELECT dump, line_offset, value FROM wiki_lines WHERE length(value) > 0"

CHECK_CORPUS = """SELECT file, line_offset, value FROM upload_lines
WHERE length(value) > 0 AND NOT regexp_matches(value, '(?s)<title>.*?</title>')"""

NORMALIZE_TARGETS = f"WITH {_corpus_ctes()} SELECT title, targets FROM norm"

INIT_RANKS = f"""WITH {_corpus_ctes()}
SELECT title, 1.0::DOUBLE / (SELECT count(*) FROM lines) AS rank FROM v"""

ITERATE_RANKS_4 = _ranked(4, "0.85")

RANK_CORPUS = _ranked(10, "0.85")

RANK_CORPUS_20_ROUNDS_DAMPING_090 = _ranked(20, "0.9")

WRITE_LINK_GRAPH = (
    f"WITH {_corpus_ctes()} SELECT title || chr(9) || '[' || array_to_string(links, ', ') || ']' AS value FROM graph"
)

RANK_MERGED_CORPUS = _ranked(
    10,
    "0.85",
    source="""(SELECT value FROM (SELECT value FROM wiki_lines UNION ALL SELECT value FROM upload_lines) u
           WHERE regexp_matches(value, '(?s)<title>.*?</title>')) merged""",
)

READ_RANK_STATE = f"WITH {_state_ctes()} SELECT title, rank, targets FROM v"

EDGES_WITH_DEGREE = f"WITH {_state_ctes()} SELECT src, dst, deg::INTEGER AS out_degree FROM e"

CONTRIBUTIONS = f"WITH {_state_ctes()} SELECT src, dst, rank / deg AS share FROM e"

RESOLVE_TARGETS = f"WITH {_state_ctes()} SELECT src, dst, deg::INTEGER AS out_degree FROM er"

UNRESOLVED_EDGES = (
    f"WITH {_state_ctes()} SELECT src, dst, rank / deg AS share FROM e WHERE dst NOT IN (SELECT title FROM v)"
)

SUM_INFLOW = f"WITH {_state_ctes()} SELECT dst AS title, sum(rank / deg) AS inflow FROM er GROUP BY dst"

RANK_ROUND = f"""WITH {_state_ctes()},
i AS (SELECT dst, sum(rank / deg) AS inflow FROM er GROUP BY dst)
SELECT v.title, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * coalesce(i.inflow, 0) AS rank, v.targets
FROM v LEFT JOIN i ON i.dst = v.title"""

SORT_RANK_STATE = f"WITH {_state_ctes()} SELECT title, rank FROM v ORDER BY rank DESC, title"


def _resume(rounds: int) -> str:
    body, last = _rounds("r0", rounds, "0.85")
    return f"""WITH {_state_ctes()},
r0 AS (SELECT title, rank FROM v),
{body}
SELECT title, rank FROM {last} ORDER BY rank DESC, title"""


RESUME_RANKING = _resume(4)

READ_LINK_GRAPH = """SELECT split_part(value, chr(9), 1) AS title,
  CASE WHEN rest = '' THEN []::VARCHAR[] ELSE string_split(rest, ', ') END AS links
FROM (SELECT value, regexp_replace(regexp_replace(substr(value, strpos(value, chr(9)) + 1), '^\\[', ''), '\\]$', '')
      AS rest FROM graph_lines)"""

SETUP_RANK_STATE = f"""WITH {_setup_ctes()}
SELECT title, 1.0::DOUBLE / (SELECT count(*) FROM graph_lines) AS rank, targets FROM v"""


def _rank_link_graph() -> str:
    body, last = _rounds("r0", 10, "0.85", vertices="v2", edges="er2")
    return f"""WITH {_setup_ctes()},
er2 AS (SELECT src, dst, deg FROM er WHERE dst IN (SELECT title FROM v2)),
r0 AS (SELECT title, 1.0::DOUBLE / (SELECT count(*) FROM graph_lines) AS rank FROM v2),
{body}
SELECT title, rank FROM {last} ORDER BY rank DESC, title"""


RANK_LINK_GRAPH = _rank_link_graph()

# Pages by name, and which page leads to which.
_NETWORK = f"""{_corpus_ctes()},
pages AS (SELECT DISTINCT split_part(title, chr(9), 1) AS title FROM titled WHERE title <> ''),
names AS (SELECT title, translate(title, ' []', '') AS name FROM pages),
leads AS (SELECT DISTINCT e.src, n.title AS dst FROM e JOIN names n ON n.name = e.dst)"""

CLICK_DISTANCE = f"""WITH RECURSIVE {_NETWORK},
walk AS (
  SELECT title, 0 AS clicks FROM pages WHERE title = 'Main_Page'
  UNION
  SELECT l.dst, w.clicks + 1 FROM walk w JOIN leads l ON l.src = w.title WHERE w.clicks < 60)
SELECT title, min(clicks)::INTEGER AS clicks FROM pages LEFT JOIN walk USING (title) GROUP BY title"""

PAGE_LINK_AUDIT = f"""WITH {_NETWORK}
SELECT p.title, v.title IS NOT NULL AS ranked, coalesce(v.deg, 0)::BIGINT AS links_out,
       (SELECT count(*) FROM leads l WHERE l.dst = p.title AND l.src <> p.title) AS linked_from
FROM pages p LEFT JOIN v ON v.title = p.title"""

LINK_GROUPS = f"""WITH RECURSIVE {_NETWORK},
reach AS (
  SELECT title AS src, title AS dst FROM pages
  UNION
  SELECT r.src, l.dst FROM reach r JOIN leads l ON l.src = r.dst),
both_ways AS (SELECT a.src AS title, a.dst AS mate FROM reach a JOIN reach b ON b.src = a.dst AND b.dst = a.src),
placed AS (SELECT title, min(mate) AS group_title, count(*) AS pages FROM both_ways GROUP BY title),
leaving AS (
  SELECT DISTINCT a.group_title FROM leads l JOIN placed a ON a.title = l.src JOIN placed b ON b.title = l.dst
  WHERE a.group_title <> b.group_title)
SELECT title, group_title, pages, group_title NOT IN (SELECT group_title FROM leaving) AS closed FROM placed"""

_TIMED = r"""timed AS (
  SELECT title, value, regexp_matches(value, '(?s)<timestamp>.*?</timestamp>') AS dated,
         regexp_extract(value, '(?s)<timestamp>(.*?)</timestamp>', 1) AS time
  FROM titled WHERE title <> '')"""

LATEST_REVISIONS = f"""WITH {_corpus_ctes()},
{_TIMED}
SELECT DISTINCT title, value FROM timed
QUALIFY row_number() OVER (PARTITION BY title ORDER BY dated DESC, time DESC, value DESC) = 1"""

LINK_HISTORY = f"""WITH {_corpus_ctes()},
{_TIMED},
revisions AS (
  SELECT title, time, row_number() OVER w AS nth, lead(time) OVER w AS next_time
  FROM (SELECT DISTINCT title, time FROM timed) WINDOW w AS (PARTITION BY title ORDER BY time)),
held AS (
  SELECT DISTINCT title, time, unnest(list_filter(list_transform(regexp_extract_all(value, {_LINK}),
           lambda m: regexp_replace(replace(replace(m, '[[', ''), ']]', ''), {_TRIM}, '', 'g')),
           lambda x: x <> '')) AS link
  FROM timed),
runs AS (
  SELECT title, link, time, next_time, nth - row_number() OVER (PARTITION BY title, link ORDER BY nth) AS run
  FROM held JOIN revisions USING (title, time))
SELECT title, link, min(time) AS added, CASE WHEN count(next_time) = count(*) THEN max(next_time) END AS removed
FROM runs GROUP BY title, link, run"""

TOP_BACKLINKS = f"""WITH ranked AS ({RANK_CORPUS}), {_corpus_ctes()},
shares AS (
  SELECT er.dst AS title, er.src AS linked_from, count(*) * any_value(r.rank) / any_value(er.deg) AS share
  FROM er JOIN ranked r ON r.title = er.src GROUP BY er.dst, er.src)
SELECT title, linked_from, share FROM shares
QUALIFY row_number() OVER (PARTITION BY title ORDER BY round(share, 9) DESC, linked_from) <= 3"""

SUGGEST_LINK_FIXES = f"""WITH {_NETWORK},
missing AS (SELECT dst AS target, count(*) AS links FROM e WHERE dst NOT IN (SELECT name FROM names) GROUP BY dst),
pairs AS (
  SELECT target, title, links, target AS a, name AS b, length(target) AS la, length(name) AS lb
  FROM missing JOIN names ON abs(length(target) - length(name)) <= 1)
SELECT target, title AS suggestion, links FROM pairs
WHERE len(list_filter(range(0, greatest(la, lb)::BIGINT), lambda i:
        substr(a, 1, i::BIGINT) = substr(b, 1, i::BIGINT)
        AND substr(a, i + 1 + (la >= lb)::INTEGER) = substr(b, i + 1 + (lb >= la)::INTEGER))) > 0"""

# Query name -> the statement that states its result.
BY_QUERY: dict[str, str] = {
    "extract_titles": EXTRACT_TITLES,
    "extract_links": EXTRACT_LINKS,
    "build_link_graph": BUILD_LINK_GRAPH,
    "count_pages": COUNT_PAGES,
    "drop_empty_lines": DROP_EMPTY_LINES,
    "check_corpus": CHECK_CORPUS,
    "normalize_targets": NORMALIZE_TARGETS,
    "init_ranks": INIT_RANKS,
    "iterate_ranks": ITERATE_RANKS_4,
    "rank_corpus": RANK_CORPUS,
    "rank_corpus_restartable": RANK_CORPUS,
    "rank_corpus_from_files": RANK_CORPUS,
    "stream_rerank": RANK_CORPUS,
    "stream_extract_links": EXTRACT_LINKS,
    "stream_count_pages": COUNT_PAGES,
    "stream_link_graph": BUILD_LINK_GRAPH,
    "read_corpus": "SELECT value FROM wiki_lines",
    "rank_corpus_custom": RANK_CORPUS_20_ROUNDS_DAMPING_090,
    "write_link_graph": WRITE_LINK_GRAPH,
    "rank_merged_corpus": RANK_MERGED_CORPUS,
    "read_rank_state": READ_RANK_STATE,
    "edges_with_degree": EDGES_WITH_DEGREE,
    "contributions": CONTRIBUTIONS,
    "resolve_targets": RESOLVE_TARGETS,
    "unresolved_edges": UNRESOLVED_EDGES,
    "sum_inflow": SUM_INFLOW,
    "rank_round": RANK_ROUND,
    "resume_ranking": RESUME_RANKING,
    "sort_rank_state": SORT_RANK_STATE,
    "read_link_graph": READ_LINK_GRAPH,
    "setup_rank_state": SETUP_RANK_STATE,
    "rank_link_graph": RANK_LINK_GRAPH,
    "click_distance": CLICK_DISTANCE,
    "page_link_audit": PAGE_LINK_AUDIT,
    "link_groups": LINK_GROUPS,
    "latest_revisions": LATEST_REVISIONS,
    "link_history": LINK_HISTORY,
    "top_backlinks": TOP_BACKLINKS,
    "suggest_link_fixes": SUGGEST_LINK_FIXES,
}
