"""DuckDB SQL equivalents of the plans in :mod:`linkloom.plans.spam`.

Patterns are evaluated by DuckDB's regex engine, so they must be valid in both DuckDB and Java.
"""

from linkloom.plans.shared_sql import (
    DUMP_TITLES,
    EDGES,
    KEYWORD_PAGES,
    LINKS,
    PAGES,
    PARSED_LINES,
    TAXED,
    build_bomb_ctes,
    build_power_iteration_cte,
    query,
    build_pagerank_cte,
)

_RESOLVED_CAMPAIGNS = """
resolved AS (
  SELECT campaign_id, keyword, min(page_id) AS target_id, arg_min(title, page_id) AS target_title,
         count(page_id) AS target_matches,
         (SELECT count(*) FROM page_titles t WHERE contains(t.title, keyword)) AS keyword_pages
  FROM campaigns LEFT JOIN page_titles ON regexp_full_match(title, target_pattern)
  GROUP BY campaign_id, keyword),
armed AS (SELECT * FROM resolved WHERE target_id IS NOT NULL)"""

LINK_BOMB_MERGED = query(
    PARSED_LINES,
    DUMP_TITLES,
    build_bomb_ctes("dump_titles"),
    "links AS (SELECT src, dst FROM entries UNION ALL SELECT src, dst FROM bomb)",
    EDGES,
    build_pagerank_cte("bombed", "edges", "1"),
    "SELECT page_id, title, rank FROM bombed LEFT JOIN dump_titles USING (page_id)",
)

BOMB_IMPACT = query(
    LINKS,
    EDGES,
    build_bomb_ctes("page_titles"),
    "appended AS (FROM edges UNION ALL FROM bomb)",
    build_pagerank_cte("original", "edges", "1"),
    build_pagerank_cte("bombed", "appended", "1"),
    """
SELECT page_id,
       CASE WHEN page_id = target_id THEN 'target'
            WHEN page_id IN (SELECT src FROM bomb) THEN 'keyword' ELSE 'other' END AS page_role,
       o.rank AS rank_before, b.rank AS rank_after, o.place AS place_before, b.place AS place_after
FROM bombed b LEFT JOIN original o USING (page_id), target""",
)

BOMB_UNDER_TAXATION = query(
    LINKS,
    EDGES,
    build_bomb_ctes("page_titles"),
    """
appended AS (FROM edges UNION ALL FROM bomb),
trials AS (
  SELECT 'none' AS bomb_mode, * FROM edges
  UNION ALL SELECT 'append', * FROM appended
  UNION ALL SELECT 'merge', src, dst, 1 / count(*) OVER (PARTITION BY src) FROM appended)""",
    build_pagerank_cte("bombed", "trials", graph="bomb_mode"),
    """
SELECT graph AS bomb_mode, count(*) AS pages, sum(rank) AS total_mass,
       max(rank) FILTER (page_id = target_id) AS target_rank,
       max(place) FILTER (page_id = target_id) AS target_place
FROM bombed, target GROUP BY graph""",
)

RESOLVE_CAMPAIGN_TARGETS = query(
    _RESOLVED_CAMPAIGNS, "SELECT * EXCLUDE (keyword) FROM resolved"
)

CAMPAIGN_BOMB_LINKS = query(
    _RESOLVED_CAMPAIGNS,
    KEYWORD_PAGES,
    """
SELECT campaign_id, source_offset, page_id + source_offset AS src,
       [page_id + source_offset, target_id] AS dsts
FROM armed JOIN keyword_hits USING (keyword), (VALUES (0), (-1)) offsets(source_offset)""",
)

CAMPAIGN_SWEEP = query(
    LINKS,
    EDGES,
    _RESOLVED_CAMPAIGNS,
    KEYWORD_PAGES,
    """
trials AS (
  SELECT campaign_id, src, dst, weight FROM armed, edges
  UNION ALL
  SELECT campaign_id, page_id, unnest([page_id, target_id]), 0.5
  FROM armed JOIN keyword_hits USING (keyword))""",
    build_pagerank_cte("original", "edges", "1"),
    build_pagerank_cte("bombed", "trials", "1", graph="campaign_id"),
    """
SELECT campaign_id, target_id, keyword_pages, o.rank AS rank_before, b.rank AS rank_after,
       o.place AS place_before, b.place AS place_after
FROM armed
LEFT JOIN original o ON o.page_id = target_id
LEFT JOIN bombed b ON b.page_id = target_id AND b.graph = campaign_id""",
)

TRUST_AND_SPAM_MASS = query(
    TAXED,
    PAGES,
    """
judged AS (
  SELECT page_id, (is_spam IS FALSE)::INT AS good
  FROM pages LEFT JOIN page_reviews USING (page_id))""",
    build_power_iteration_cte(
        "trusting",
        "SELECT 0, * FROM edges",
        "SELECT 0, page_id, good / greatest(sum(good) OVER (), 1), 0.85, 0.15 FROM judged",
    ),
    """
SELECT page_id, r.rank, t.rank AS trust,
       if(abs(r.rank - t.rank) / r.rank < 1e-9, 0, (r.rank - t.rank) / r.rank) AS spam_mass
FROM taxed r JOIN trusting t USING (page_id)""",
)

DISTRUST_FROM_SPAM = query(
    LINKS,
    PAGES,
    """
judged AS (
  SELECT page_id, is_spam IS TRUE AS flagged FROM pages LEFT JOIN page_reviews USING (page_id))""",
    build_power_iteration_cte(
        "suspected",
        "SELECT 0, dst, src, 1 / count(*) OVER (PARTITION BY dst) FROM links",
        """
  SELECT 0, page_id, flagged::INT / greatest(sum(flagged::INT) OVER (), 1), 0.85, 0.15
  FROM judged""",
    ),
    "SELECT page_id, flagged, rank AS distrust FROM judged JOIN suspected USING (page_id)",
)

TARGET_RANK_ORIGINS = query(
    LINKS,
    PAGES,
    EDGES,
    build_bomb_ctes("page_titles"),
    build_power_iteration_cte(
        "traced",
        "SELECT 0, dst, src, weight FROM edges",
        """
  SELECT 0, page_id, (page_id = target_id)::INT / count(*) OVER (), 0.85, 0.15
  FROM pages, target""",
    ),
    "SELECT page_id, rank AS contribution FROM traced",
)

RANK_WITHOUT_SPAM = query(
    TAXED,
    "spam AS (SELECT page_id FROM page_reviews WHERE is_spam)",
    build_power_iteration_cte(
        "cleaned",
        "SELECT 0, * FROM edges WHERE src NOT IN (FROM spam)",
        "FROM taxed_homes",
    ),
    """
SELECT page_id, page_id IN (FROM spam) AS flagged, t.rank AS rank_before, c.rank AS rank_after,
       (SELECT count(*) FROM links WHERE dst = t.page_id AND src IN (FROM spam)) AS links_lost
FROM taxed t JOIN cleaned c USING (page_id)""",
)

EDITOR_RINGS = query(
    """
pushes AS (
  SELECT dst, editor_id, count(DISTINCT src) AS links FROM link_events
  WHERE edit_kind = 'add' AND src <> dst AND editor_id IS NOT NULL GROUP BY dst, editor_id
  QUALIFY links >= 2 AND 20 * links >= sum(links) OVER (PARTITION BY dst)),
baskets AS (SELECT dst, list(editor_id ORDER BY editor_id) AS basket FROM pushes GROUP BY dst),
common(editors) AS (
  SELECT basket FROM baskets
  UNION
  SELECT list_sort(list_intersect(editors, basket))
  FROM common JOIN baskets ON len(list_intersect(editors, basket)) > 1),
rings AS (
  SELECT editors, count(DISTINCT dst) AS targets, min(dst) AS first_target,
         sum(links)::BIGINT AS links
  FROM common JOIN baskets ON list_has_all(basket, editors) JOIN pushes USING (dst)
  WHERE len(editors) > 1 AND list_contains(editors, editor_id)
  GROUP BY editors HAVING targets >= 2)""",
    """
SELECT *, NOT EXISTS (
  FROM rings larger WHERE larger.editors <> r.editors AND list_has_all(larger.editors, r.editors)
) AS is_maximal
FROM rings r""",
)
