"""DuckDB SQL equivalents of the plans in :mod:`linkloom.plans.steps`."""

from linkloom.plans.ranking_sql import SOURCE_UNIVERSE
from linkloom.plans.shared_sql import (
    DUMP_TITLES,
    PARSED_LINES,
    SCORES,
    build_bomb_ctes,
    query,
    build_pagerank_cte,
)

_BOMB_CTES = f"{DUMP_TITLES}, {build_bomb_ctes('dump_titles')}"
_INITIAL_RANK_CTES = f"""{PARSED_LINES},
start_ranks AS (
  SELECT page_id, 1 / count(*) OVER () AS rank
  FROM (SELECT DISTINCT unnest([src, dst]) AS page_id FROM entries)),
carried AS (
  SELECT src, dst, rank * weight AS contribution FROM entries JOIN start_ranks ON page_id = src)"""

READ_ADJACENCY = query(PARSED_LINES, "SELECT src, dsts FROM lists")

READ_TITLES = query(DUMP_TITLES, "SELECT * FROM dump_titles")

OUT_DEGREES = query(
    PARSED_LINES, "SELECT line_no, src, len(dsts) AS out_degree FROM lists"
)

TRANSITIONS = query(PARSED_LINES, "SELECT * FROM entries")

COUNT_PAGES = query(
    _INITIAL_RANK_CTES,
    """
SELECT 'endpoints' AS universe, count(*) AS n_pages FROM start_ranks
UNION ALL SELECT 'sources', count(DISTINCT src) FROM lists""",
)

UNIFORM_RANKS = query(_INITIAL_RANK_CTES, "SELECT * FROM start_ranks")

CONTRIBUTIONS = query(_INITIAL_RANK_CTES, "SELECT * FROM carried")

SUM_CONTRIBUTIONS = query(
    _INITIAL_RANK_CTES,
    "SELECT dst AS page_id, sum(contribution) AS rank FROM carried GROUP BY dst",
)

APPLY_TAXATION = query(
    SCORES, "SELECT page_id, 0.85 * rank + 0.15 / count(*) OVER () AS rank FROM scores"
)

PAGERANK_IDEALIZED = query(
    PARSED_LINES,
    build_pagerank_cte("idealized", "entries", "1"),
    "SELECT page_id, rank FROM idealized",
)

PAGERANK_SOURCES = query(
    SOURCE_UNIVERSE, "SELECT page_id, rank FROM by_sources WHERE graph = 'idealized'"
)

PAGERANK_TAXED = query(
    PARSED_LINES,
    build_pagerank_cte("taxed", "entries"),
    "SELECT page_id, rank FROM taxed",
)

SEARCH_TITLES = query(
    DUMP_TITLES, "SELECT * FROM dump_titles WHERE contains(title, 'surfing')"
)

RESOLVE_TITLE = query(
    _BOMB_CTES, "SELECT * FROM dump_titles WHERE page_id IN (FROM target)"
)

BOMB_LINKS = query(
    _BOMB_CTES, "SELECT page_id AS src, [page_id, target_id] AS dsts FROM recruits"
)

BOMB_LINKS_OFFSET = query(
    _BOMB_CTES,
    "SELECT page_id - 1 AS src, [page_id - 1, target_id] AS dsts FROM recruits",
)

ADD_LINKS = query(
    PARSED_LINES,
    _BOMB_CTES,
    "SELECT src, dsts FROM lists UNION ALL SELECT page_id, [page_id, target_id] FROM recruits",
)

ADD_LINKS_MERGED = query(
    PARSED_LINES,
    _BOMB_CTES,
    """
placed AS (
  SELECT src, dst, (row_number() OVER (PARTITION BY src ORDER BY dst) + 9999) // 10000 AS chunk_no,
         count(*) OVER (PARTITION BY src) AS list_size
  FROM (FROM entries UNION ALL FROM bomb))""",
    "SELECT src, list(dst ORDER BY dst) AS dsts, chunk_no, list_size FROM placed GROUP BY ALL",
)

LINK_BOMB = query(
    PARSED_LINES,
    _BOMB_CTES,
    "appended AS (FROM entries UNION ALL FROM bomb)",
    build_pagerank_cte("bombed", "appended", "1"),
    "SELECT page_id, rank FROM bombed",
)

ATTACH_TITLES = query(
    SCORES, "SELECT * FROM scores LEFT JOIN page_titles USING (page_id)"
)

SORT_RANKING = query(
    SCORES,
    "SELECT *, row_number() OVER (ORDER BY rank DESC, page_id) AS place FROM scores",
)
