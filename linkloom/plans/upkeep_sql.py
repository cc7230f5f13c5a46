"""DuckDB SQL equivalents of the plans in :mod:`linkloom.plans.upkeep`."""

from linkloom.plans.shared_sql import (
    DUMP_TITLES,
    LINKS,
    PARSED_LINES,
    REFETCHED_LINKS,
    VALID_EVENTS,
    query,
    build_pagerank_cte,
)

MERGE_LINK_LISTS = query(
    LINKS,
    """
members AS (
  SELECT 'stored' AS list_id, src, dst FROM links
  UNION ALL
  SELECT fetch_id::VARCHAR, src, unnest(dsts) FROM (SELECT DISTINCT * FROM link_lists))""",
    """
SELECT src, list(dst ORDER BY dst) AS dsts, count(*) AS out_degree,
       count(DISTINCT list_id) AS lists_merged
FROM members WHERE dst IS NOT NULL GROUP BY src""",
)

UPSERT_FETCHED_LISTS = query(
    LINKS,
    REFETCHED_LINKS,
    "SELECT src, dst, count(*) AS link_count, fetched_at FROM refetched GROUP BY ALL",
)

APPLY_LINK_EVENTS = query(
    LINKS,
    VALID_EVENTS,
    """
last_events AS (
  SELECT * FROM valid_events
  QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) = 1)""",
    """
SELECT src, dst, event_time AS changed_at, was_stored IS NULL AS is_new
FROM (SELECT DISTINCT *, true AS was_stored FROM links) FULL JOIN last_events USING (src, dst)
WHERE edit_kind IS DISTINCT FROM 'remove'""",
)

MATCH_DUMP_PAGES = query(
    DUMP_TITLES,
    """
SELECT title, dump_id, page_id,
       CASE WHEN page_id IS NULL THEN 'new' WHEN dump_id IS NULL THEN 'gone'
            WHEN dump_id = page_id THEN 'same' ELSE 'renumbered' END AS status,
       greatest(in_dump, in_store) > 1 AS ambiguous
FROM (SELECT title, min(page_id) AS dump_id, count(*) AS in_dump FROM dump_titles GROUP BY title)
FULL JOIN (SELECT title, min(page_id) AS page_id, count(*) AS in_store FROM page_titles
           GROUP BY title) USING (title)
WHERE title <> ''""",
)

DIFF_DUMP_LINKS = query(
    LINKS,
    PARSED_LINES,
    DUMP_TITLES,
    """
newer AS (
  SELECT s.title AS src_title, d.title AS dst_title
  FROM entries JOIN dump_titles s ON s.page_id = src JOIN dump_titles d ON d.page_id = dst),
older AS (
  SELECT s.title AS src_title, d.title AS dst_title
  FROM links JOIN page_titles s ON s.page_id = src JOIN page_titles d ON d.page_id = dst),
changes AS (
  SELECT *, 'added' AS status FROM (FROM newer EXCEPT FROM older)
  UNION ALL
  SELECT *, 'removed' FROM (FROM older EXCEPT FROM newer))""",
    "SELECT * FROM changes WHERE src_title <> '' AND dst_title <> ''",
)

BACKLINK_INDEX = query(
    LINKS,
    """
chunked AS (
  SELECT *, (row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 1000 + 1 AS chunk_no,
         count(*) OVER (PARTITION BY dst) AS total_srcs
  FROM (SELECT DISTINCT * FROM links))""",
    "SELECT dst, chunk_no, list(src ORDER BY src) AS srcs, total_srcs FROM chunked GROUP BY ALL",
)

RANK_MONTHLY_HISTORY = query(
    LINKS,
    VALID_EVENTS,
    """
dated AS (
  SELECT *, date_trunc('month', event_time AT TIME ZONE 'UTC')::DATE AS event_month
  FROM valid_events),
months AS (SELECT DISTINCT event_month AS month_start FROM dated),
decided AS (
  SELECT month_start, src, dst, edit_kind FROM months JOIN dated ON event_month <= month_start
  QUALIFY row_number() OVER (
    PARTITION BY month_start, src, dst ORDER BY event_time DESC, event_id DESC) = 1),
monthly AS (
  SELECT month_start, src, dst, 1 / count(*) OVER (PARTITION BY month_start, src) AS weight
  FROM (SELECT DISTINCT * FROM months, links) FULL JOIN decided USING (month_start, src, dst)
  WHERE edit_kind IS DISTINCT FROM 'remove')""",
    build_pagerank_cte("history", "monthly", graph="month_start"),
    "SELECT graph AS month_start, page_id, rank FROM history",
)

AUDIT_FETCHES_AGAINST_LOG = query(
    LINKS,
    VALID_EVENTS,
    """
fetches AS (SELECT DISTINCT * FROM link_lists WHERE dsts IS NOT NULL),
history AS (
  SELECT src, dst, epoch_us(event_time) AS moment, event_id, edit_kind = 'add' AS adds
  FROM valid_events
  UNION SELECT src, dst, -9223372036854775807, 0, true FROM links),
known AS (
  SELECT fetch_id, dst, last(adds ORDER BY moment, event_id) AS expected, bool_or(adds) AS existed
  FROM fetches JOIN history USING (src) WHERE moment <= epoch_us(fetched_at) GROUP BY ALL),
sighted AS (
  FROM (SELECT DISTINCT fetch_id, unnest(dsts) AS dst, true AS seen FROM fetches)
  WHERE dst IS NOT NULL)""",
    """
SELECT fetch_id, src, fetched_at,
       count(*) FILTER (seen AND expected) AS confirmed,
       count(*) FILTER (seen IS NULL AND expected) AS missing,
       count(*) FILTER (seen AND expected IS NOT TRUE) AS unexpected,
       count(*) FILTER (seen AND existed AND NOT expected) AS seen_after_removal
FROM fetches LEFT JOIN (FROM known FULL JOIN sighted USING (fetch_id, dst)) USING (fetch_id)
GROUP BY ALL""",
)
