"""DuckDB reference SQL for :mod:`linkloom.plans.jobs`."""

from linkloom.plans.shared_sql import TAXED, query, build_pagerank_cte
from linkloom.plans.structure_sql import TITLE_COLLISIONS

JOB_MERGE_DUPLICATE_PAGES = query(
    TAXED,
    f"collisions AS ({TITLE_COLLISIONS})",
    """
ids AS (
  SELECT page_id, coalesce(keep_id, page_id) AS keep_id
  FROM (SELECT page_id FROM page_titles UNION SELECT unnest([src, dst]) FROM links)
  LEFT JOIN collisions USING (page_id)),
merged AS (
  SELECT a.keep_id AS src, b.keep_id AS dst, 1 / count(*) OVER (PARTITION BY a.keep_id) AS weight
  FROM links l JOIN ids a ON a.page_id = l.src JOIN ids b ON b.page_id = l.dst
  WHERE a.keep_id <> b.keep_id OR l.src = l.dst)""",
    build_pagerank_cte("reranked", "merged"),
    """
SELECT page_id, title, pages_merged, (SELECT count(*) FROM merged WHERE dst = page_id) AS in_links,
       taxed.rank AS rank_before, reranked.rank AS rank_after
FROM (SELECT keep_id AS page_id, count(*) AS pages_merged FROM ids GROUP BY keep_id)
LEFT JOIN page_titles USING (page_id)
LEFT JOIN taxed USING (page_id)
LEFT JOIN reranked USING (page_id)""",
)
