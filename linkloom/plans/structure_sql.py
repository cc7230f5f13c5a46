"""DuckDB SQL equivalents of the plans in :mod:`linkloom.plans.structure`."""

from linkloom.plans.shared_sql import LINKS, PAGES, query

_DISTINCT_PAIRS = "pairs AS (SELECT DISTINCT src, dst FROM links WHERE src <> dst)"

PAGE_LINK_PROFILE = query(
    LINKS,
    PAGES,
    _DISTINCT_PAIRS,
    """
mutual AS (FROM pairs INTERSECT SELECT dst, src FROM pairs),
counts AS (
  SELECT *, (SELECT count(*) FROM links WHERE dst = page_id) AS in_links,
         (SELECT count(*) FROM links WHERE src = page_id) AS out_links,
         (SELECT count(*) FROM pairs WHERE dst = page_id) AS in_pages,
         (SELECT count(*) FROM pairs WHERE src = page_id) AS out_pages,
         (SELECT count(*) FROM mutual WHERE src = page_id) AS mutual_pages
  FROM (FROM pages FULL JOIN page_titles USING (page_id)))""",
    """
SELECT *, CASE WHEN in_links + out_links = 0 THEN 'isolated' WHEN in_links = 0 THEN 'orphan'
               WHEN out_links = 0 THEN 'dead_end' ELSE 'linked' END AS page_role
FROM counts""",
)

DEGREE_DISTRIBUTION = query(
    LINKS,
    PAGES,
    """
page_degrees AS (
  SELECT 'in' AS direction, (SELECT count(*) FROM links WHERE dst = page_id) AS degree FROM pages
  UNION ALL
  SELECT 'out', (SELECT count(*) FROM links WHERE src = page_id) FROM pages)""",
    """
SELECT direction, degree, count(*) AS pages,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
         / (SELECT count(*) FROM pages) AS share_at_least
FROM page_degrees GROUP BY direction, degree""",
)

BROKEN_LINK_TARGETS = query(
    LINKS,
    """
SELECT dst, if(page_id IS NULL, 'no_page', 'no_title') AS problem, count(*) AS links,
       count(DISTINCT src) AS linking_pages, min(src) AS first_src
FROM links LEFT JOIN page_titles ON page_id = dst WHERE coalesce(title, '') = '' GROUP BY ALL""",
)

TITLE_COLLISIONS = query(
    """
keyed AS (
  SELECT page_id, title,
         trim(regexp_replace(lower(nfc_normalize(title)), '[ _]+', '_', 'g'), '_') AS title_key,
         (SELECT count(*) FROM page_links WHERE dst = page_id) AS in_links
  FROM page_titles)""",
    """
SELECT page_id, title, title_key, count(*) OVER (PARTITION BY title_key) AS group_size, in_links,
       first_value(page_id) OVER (PARTITION BY title_key ORDER BY in_links DESC, page_id) AS keep_id
FROM keyed WHERE title_key <> '' QUALIFY group_size > 1""",
)

RELATED_BY_COCITATION = query(
    LINKS,
    _DISTINCT_PAIRS,
    """
SELECT a.dst AS page_id,
       row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst) AS place,
       b.dst AS related_id, count(*) AS shared_sources
FROM pairs a JOIN pairs b ON a.src = b.src AND a.dst <> b.dst
GROUP BY a.dst, b.dst HAVING count(*) >= 2 QUALIFY place <= 5""",
)

COPIED_LIST_GROUPS = query(
    LINKS,
    "sets AS (SELECT src, list_sort(list(DISTINCT dst)) AS members FROM links GROUP BY src)",
    """
SELECT src AS page_id, min(src) OVER (PARTITION BY members) AS group_id,
       count(*) OVER (PARTITION BY members) AS group_size, len(members) AS targets
FROM sets WHERE len(members) >= 5 QUALIFY group_size > 1""",
)

LINK_TRIANGLES = query(
    LINKS,
    PAGES,
    _DISTINCT_PAIRS,
    """
sides AS (SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high FROM pairs),
ends AS (SELECT unnest([low, high]) AS id FROM sides),
corners AS (
  SELECT unnest([a.low, b.low, b.high]) AS id
  FROM sides a JOIN sides b ON b.low = a.high JOIN sides c ON c.low = a.low AND c.high = b.high),
counts AS (
  SELECT page_id, (SELECT count(*) FROM ends WHERE id = page_id) AS neighbours,
         (SELECT count(*) FROM corners WHERE id = page_id) AS triangles
  FROM pages)""",
    """
SELECT *, if(neighbours < 2, 0, 2 * triangles / (neighbours * (neighbours - 1))) AS clustering
FROM counts""",
)
