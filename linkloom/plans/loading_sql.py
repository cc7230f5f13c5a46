"""DuckDB reference SQL for :mod:`linkloom.plans.loading`."""

from linkloom.plans.shared_sql import (
    DUMP_TITLES,
    LINKS,
    OLD_REPORT,
    PARSED_LINES,
    query,
)

LOAD_ADJACENCY = query(PARSED_LINES, "SELECT *, len(dsts) AS out_degree FROM lists")

QUARANTINE_LINK_LINES = query(
    PARSED_LINES, "SELECT line_no, line, reason FROM parsed WHERE reason IS NOT NULL"
)

LOAD_TITLES = query(DUMP_TITLES, "SELECT * FROM dump_titles")

TRANSITION_WEIGHTS = query(
    PARSED_LINES,
    "SELECT src, dst, count(*) AS link_count, sum(weight) AS weight FROM entries GROUP BY ALL",
)

GRAPH_CENSUS = query(
    PARSED_LINES,
    """
SELECT (SELECT count(*) FROM parsed) AS total_lines,
       (SELECT count(reason) FROM parsed) AS malformed_lines,
       count(*) AS links,
       count(DISTINCT (src, dst)) AS distinct_links,
       count(*) FILTER (src = dst) AS self_links,
       (SELECT count(*) FROM (SELECT src FROM entries UNION SELECT dst FROM entries)) AS pages,
       count(DISTINCT src) AS source_pages,
       (SELECT count(*) FROM (SELECT dst FROM entries EXCEPT SELECT src FROM entries)) AS dead_ends,
       (SELECT count(*) FROM (SELECT src FROM entries EXCEPT SELECT dst FROM entries))
         AS unlinked_pages,
       (SELECT count(*) FROM (SELECT src FROM lists GROUP BY src HAVING count(*) > 1))
         AS repeated_sources,
       (SELECT coalesce(max(len(dsts)), 0) FROM lists) AS max_list_size
FROM entries""",
)

LOAD_REPORT = query(
    OLD_REPORT,
    """
SELECT *, CASE WHEN score IS NULL THEN 'malformed'
               WHEN score > lag(score IGNORE NULLS) OVER (ORDER BY place) THEN 'out_of_order'
               ELSE 'ok' END AS status
FROM old_report""",
)

EXPORT_LINK_DUMP = query(
    LINKS,
    """
exported AS (
  SELECT page_id, row_number() OVER (ORDER BY title, page_id) AS dump_id, title
  FROM page_titles WHERE title IS NOT NULL),
written AS (
  SELECT s.dump_id, s.dump_id || ': ' || string_agg(d.dump_id, ' ' ORDER BY d.dump_id) AS line
  FROM links JOIN exported s ON s.page_id = src JOIN exported d ON d.page_id = dst
  GROUP BY s.dump_id)""",
    "SELECT page_id, dump_id, title, line FROM exported LEFT JOIN written USING (dump_id)",
)

RELABEL_TITLES = """
SELECT page_id, CASE WHEN contains(title, '_(draft)') THEN 'Withheld_page' ELSE title END AS title,
       score, coalesce(contains(page_titles.title, '_(draft)'), false) AS relabelled
FROM page_scores LEFT JOIN page_titles USING (page_id)"""
