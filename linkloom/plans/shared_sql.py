"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules."""

from __future__ import annotations

LINKS = "links AS (SELECT src, dst FROM page_links WHERE src IS NOT NULL AND dst IS NOT NULL)"

PAGES = "pages AS (SELECT src AS page_id FROM links UNION SELECT dst FROM links)"

EDGES = "edges AS (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS weight FROM links)"

PARSED_LINES = r"""
pieces AS (
  SELECT line_no, line,
         regexp_replace(split_part(line, ':', 1), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS head,
         regexp_replace(split_part(line, ':', 2), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS tail
  FROM link_lines),
numbers AS (
  SELECT *, list_transform(list_prepend(head, string_split(tail, ' ')), lambda word:
           if(regexp_full_match(word, '[+-]?[0-9]+'), try_cast(word AS BIGINT), NULL)) AS ids
  FROM pieces),
parsed AS (
  SELECT line_no, line, ids[1] AS src, ids[2:] AS dsts,
         CASE WHEN regexp_full_match(line, '[\x00- ]*') THEN 'blank'
              WHEN NOT contains(line, ':') THEN 'no_colon'
              WHEN ids[1] IS NULL THEN 'bad_source'
              WHEN tail = '' THEN 'empty_list'
              WHEN list_count(ids) < len(ids) THEN 'bad_destination' END AS reason
  FROM numbers),
lists AS (SELECT line_no, src, dsts FROM parsed WHERE reason IS NULL),
entries AS (SELECT src, unnest(dsts) AS dst, 1 / len(dsts) AS weight FROM lists)"""

DUMP_TITLES = """
dump_titles AS (
  SELECT row_number() OVER (ORDER BY file_name, byte_offset) AS page_id, title FROM title_lines)"""

OLD_REPORT = r"""
report_rows AS (
  SELECT row_number() OVER (ORDER BY file_name, byte_offset) AS place,
         regexp_extract(line, '^\((.*),([0-9]+(?:\.[0-9]+)?)\)$', ['title', 'score']) AS parts
  FROM report_lines),
old_report AS (
  SELECT place, CASE WHEN parts.score <> '' THEN nullif(parts.title, 'null') END AS title,
         try_cast(parts.score AS DOUBLE) AS score
  FROM report_rows)"""

SCORES = """
scores AS (SELECT page_id, score AS rank FROM page_scores WHERE isfinite(score) AND score >= 0)"""

VALID_EVENTS = """
valid_events AS (
  SELECT DISTINCT * FROM link_events WHERE dst IS NOT NULL AND edit_kind IN ('add', 'remove'))"""

REFETCHED_LINKS = """
last_fetches AS (
  SELECT * FROM link_lists WHERE dsts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY src ORDER BY fetched_at DESC, fetch_id DESC) = 1),
refetched AS (
  SELECT * FROM (SELECT src, unnest(dsts) AS dst, fetched_at FROM last_fetches)
  WHERE dst IS NOT NULL
  UNION ALL
  SELECT src, dst, NULL FROM links ANTI JOIN last_fetches USING (src))"""

KEYWORD_PAGES = """
keyword_hits AS (
  SELECT keyword, page_id, title
  FROM (SELECT DISTINCT keyword FROM campaigns) JOIN page_titles ON contains(title, keyword))"""


def query(*parts: str) -> str:
    """Build a ``WITH RECURSIVE`` query from CTEs followed by the final statement."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])}\n{parts[-1]}"


def build_bomb_ctes(titles: str) -> str:
    """Build the CTEs ``target(target_id)`` and ``bomb(src, dst, weight)`` for the default bomb."""
    return f"""
target AS (
  SELECT page_id AS target_id FROM {titles} WHERE title = 'Rocky_Mountain_National_Park'
  ORDER BY page_id LIMIT 1),
recruits AS (SELECT page_id, target_id FROM {titles}, target WHERE contains(title, 'surfing')),
bomb AS (
  SELECT page_id AS src, unnest([page_id, target_id]) AS dst, 0.5::DOUBLE AS weight
  FROM recruits)"""


def build_power_iteration_cte(name: str, edges_sql: str, nodes_sql: str) -> str:
    """Build the CTE ``name(graph, page_id, rank, place)`` from 25 power iterations per graph.

    ``edges_sql`` selects ``(graph, src, dst, weight)``, and ``nodes_sql`` selects
    ``(graph, page_id, share, damping, restart)`` for every page.
    """
    return f"""
{name}_homes(graph, page_id, share, damping, restart) AS MATERIALIZED ({nodes_sql}),
{name}_edges(graph, src, dst, weight) AS MATERIALIZED (
  ({edges_sql}) UNION ALL SELECT graph, page_id, page_id, 0 FROM {name}_homes),
{name}_steps(step, graph, page_id, rank) AS (
  SELECT 0, graph, page_id, share::DOUBLE FROM {name}_homes
  UNION ALL
  SELECT step + 1, h.graph, h.page_id, damping * sum(rank * weight) + restart * share
  FROM {name}_steps s
  JOIN {name}_edges e ON e.graph = s.graph AND e.src = s.page_id
  JOIN {name}_homes h ON h.graph = e.graph AND h.page_id = e.dst
  WHERE step < 25
  GROUP BY step, h.graph, h.page_id, damping, restart, share),
{name} AS (
  SELECT graph, page_id, rank, row_number() OVER (
           PARTITION BY graph ORDER BY printf('%.8e', rank)::DOUBLE DESC, page_id) AS place
  FROM {name}_steps WHERE step = 25)"""


def build_pagerank_cte(
    name: str,
    edges_table: str,
    damping: str = "0.85",
    graph: str = "0",
    teleport: bool = True,
) -> str:
    """Build a PageRank CTE over ``edges_table`` with :func:`build_power_iteration_cte`.

    The initial and teleport distributions are uniform over each graph's edge endpoints.
    """
    restart = f"1 - ({damping})::DOUBLE" if teleport else "0"
    nodes_sql = f"""
  SELECT graph, page_id, 1 / count(*) OVER (PARTITION BY graph), ({damping})::DOUBLE, {restart}
  FROM (SELECT DISTINCT {graph} AS graph, unnest([src, dst]) AS page_id FROM {edges_table})"""
    return build_power_iteration_cte(
        name, f"SELECT {graph}, src, dst, weight FROM {edges_table}", nodes_sql
    )


TAXED = ", ".join([LINKS, EDGES, build_pagerank_cte("taxed", "edges")])
