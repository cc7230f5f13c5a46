"""DuckDB reference SQL that computes the exact result for :mod:`linkloom.plans.estimates`."""

from linkloom.plans.shared_sql import LINKS, query

# Prefix filtering: qualifying sets share at least four targets, so candidate generation can skip
# each set's three most frequent targets.
APPROX_COPIED_LINK_LISTS = query(
    LINKS,
    """
members AS (
  SELECT *, count(*) OVER (PARTITION BY dst) AS spread FROM (SELECT DISTINCT * FROM links)),
sets AS (
  SELECT src, list(dst ORDER BY spread DESC, dst) AS targets
  FROM members GROUP BY src HAVING count(*) >= 5),
rarer AS (SELECT src, unnest(targets[4:]) AS dst FROM sets),
candidates AS (
  SELECT DISTINCT a.src AS page_a, b.src AS page_b
  FROM rarer a JOIN rarer b ON a.dst = b.dst AND a.src < b.src),
compared AS (
  SELECT page_a, page_b, len(list_intersect(a.targets, b.targets)) AS shared,
         len(a.targets) + len(b.targets) - shared AS combined
  FROM candidates JOIN sets a ON a.src = page_a JOIN sets b ON b.src = page_b)""",
    """
SELECT page_a, page_b, shared, shared / combined AS similarity
FROM compared WHERE 5 * shared >= 4 * combined""",
)
