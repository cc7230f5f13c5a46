"""DuckDB SQL queries that reproduce the final outputs of :mod:`linkloom.plans.streams`."""

from linkloom.plans.shared_sql import (
    KEYWORD_PAGES,
    LINKS,
    PARSED_LINES,
    REFETCHED_LINKS,
    VALID_EVENTS,
    query,
    build_pagerank_cte,
)

STREAM_LINK_FILE_INGEST = query(
    PARSED_LINES,
    """
SELECT page_id, (SELECT count(*) FROM lists WHERE src = page_id) AS source_lines,
       (SELECT count(*) FROM entries WHERE src = page_id) AS out_links,
       (SELECT count(*) FROM entries WHERE dst = page_id) AS in_links,
       (SELECT coalesce(sum(weight), 0) FROM entries WHERE dst = page_id) AS in_weight
FROM (SELECT DISTINCT unnest([src, dst]) AS page_id FROM entries)""",
)

STREAM_LINK_STATE = query(
    VALID_EVENTS,
    """
SELECT src, dst, edit_kind = 'add' AS is_present, event_id AS last_event_id,
       event_time AS last_event_time, count(*) OVER (PARTITION BY src, dst) AS edits
FROM valid_events
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) = 1""",
)

STREAM_DAILY_LINK_ACTIVITY = query(
    VALID_EVENTS,
    """
timed AS (
  SELECT *, epoch_us(logged_at) - epoch_us(event_time) > 86400000000 AS late FROM valid_events)""",
    """
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_day,
       count(*) FILTER (NOT late AND edit_kind = 'add') AS adds,
       count(*) FILTER (NOT late AND edit_kind = 'remove') AS removes,
       adds - removes AS net_links,
       count(DISTINCT src) FILTER (NOT late) AS pages_edited,
       count(*) FILTER (late) AS late_events
FROM timed GROUP BY event_day""",
)

STREAM_BOMB_ALERTS = query(
    VALID_EVENTS,
    """
hourly AS (
  SELECT dst, date_trunc('hour', event_time AT TIME ZONE 'UTC') AS utc_hour,
         count(DISTINCT src) AS sources
  FROM valid_events WHERE edit_kind = 'add' AND src <> dst GROUP BY ALL)""",
    """
SELECT h.dst, h.utc_hour AT TIME ZONE 'UTC' AS hour_start, title, h.sources,
       coalesce(b.sources, 0) AS sources_before
FROM hourly h
LEFT JOIN hourly b ON b.dst = h.dst AND b.utc_hour = h.utc_hour - INTERVAL 1 HOUR
LEFT JOIN page_titles ON page_id = h.dst
WHERE h.sources >= 10 AND h.sources >= 5 * coalesce(b.sources, 0)""",
)

STREAM_KEYWORD_LINK_WATCH = query(
    VALID_EVENTS,
    KEYWORD_PAGES,
    """
SELECT keyword, dst, count(*) AS adds, count(DISTINCT src) AS sources,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM valid_events JOIN keyword_hits ON page_id = src WHERE edit_kind = 'add' GROUP BY ALL""",
)

STREAM_REVERTED_LINKS = query(
    VALID_EVENTS,
    """
SELECT a.event_id AS add_event_id, r.event_id AS remove_event_id, src, dst,
       (epoch_us(r.event_time) - epoch_us(a.event_time)) // 1000000 AS seconds_alive
FROM valid_events a JOIN valid_events r USING (src, dst)
WHERE a.edit_kind = 'add' AND r.edit_kind = 'remove'
  AND (r.event_time, r.event_id) > (a.event_time, a.event_id)
  AND epoch_us(r.event_time) - epoch_us(a.event_time) <= 86400000000
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY r.event_time, r.event_id) = 1""",
)

STREAM_EDITOR_SPREES = query(
    VALID_EVENTS,
    """
pauses AS (
  SELECT *, epoch_us(event_time)
              - lag(epoch_us(event_time)) OVER (PARTITION BY editor_id ORDER BY event_time) AS pause
  FROM valid_events WHERE edit_kind = 'add' AND editor_id IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (pause > 1800000000)
              OVER (PARTITION BY editor_id ORDER BY event_time) AS spree_no
  FROM pauses)""",
    """
SELECT editor_id, min(event_time) AS spree_start, max(event_time) AS spree_end, count(*) AS adds,
       count(DISTINCT src) AS sources, count(DISTINCT dst) AS targets
FROM numbered GROUP BY editor_id, spree_no""",
)

STREAM_RANK_REFRESH = query(
    LINKS,
    REFETCHED_LINKS,
    "edges AS (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS weight FROM refetched)",
    build_pagerank_cte("taxed", "edges"),
    """
SELECT place, page_id, title, rank FROM taxed LEFT JOIN page_titles USING (page_id)
WHERE place <= 100""",
)
