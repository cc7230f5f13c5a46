"""DuckDB SQL equivalents of the plans in :mod:`linkloom.plans.ranking`."""

from linkloom.plans.shared_sql import (
    EDGES,
    KEYWORD_PAGES,
    LINKS,
    OLD_REPORT,
    PAGES,
    PARSED_LINES,
    SCORES,
    TAXED,
    build_power_iteration_cte,
    query,
    build_pagerank_cte,
)

_TAGS = (
    "tags AS (SELECT DISTINCT page_id, topic FROM page_topics WHERE topic IS NOT NULL)"
)

TOP_PAGES = query(
    TAXED,
    """
SELECT place, page_id, title, rank FROM taxed LEFT JOIN page_titles USING (page_id)
WHERE place <= 10""",
)

SOURCE_UNIVERSE = ", ".join(
    [
        PARSED_LINES,
        "models(model, beta) AS (VALUES ('idealized', 1::DOUBLE), ('taxed', 0.85::DOUBLE))",
        build_power_iteration_cte(
            "by_sources",
            "SELECT model, src, dst, weight FROM entries, models",
            """
  SELECT model, id, (id IN (SELECT src FROM lists))::INT / (SELECT count(DISTINCT src) FROM lists),
         beta, 1 - beta
  FROM (SELECT DISTINCT unnest([src, dst]) AS id FROM entries), models""",
        ),
    ]
)

RANK_SOURCE_UNIVERSE = query(
    SOURCE_UNIVERSE,
    """
SELECT page_id, max(rank) FILTER (graph = 'idealized') AS idealized_rank,
       max(rank) FILTER (graph = 'taxed') AS taxed_rank
FROM by_sources WHERE page_id IN (SELECT dst FROM entries) GROUP BY page_id""",
)

RANK_DECAY_ONLY = query(
    PARSED_LINES,
    build_pagerank_cte("decayed", "entries", teleport=False),
    "SELECT page_id, rank FROM decayed",
)

RANK_STEP_FROM_SCORES = query(
    LINKS,
    PAGES,
    EDGES,
    SCORES,
    """
received AS (
  SELECT dst AS page_id, sum(rank * weight) AS total
  FROM edges JOIN scores ON page_id = src GROUP BY dst)""",
    """
SELECT page_id, coalesce(scores.rank, 0) AS score, coalesce(total, 0) AS inflow,
       0.15 / count(*) OVER () + 0.85 * coalesce(total, 0) AS rank
FROM pages LEFT JOIN scores USING (page_id) LEFT JOIN received USING (page_id)""",
)

RANK_BY_TOPIC = query(
    LINKS,
    PAGES,
    EDGES,
    _TAGS,
    """
topics AS (SELECT topic, count(*) AS size FROM tags JOIN pages USING (page_id) GROUP BY topic),
viewpoints AS (
  SELECT topic, page_id, size, (page_id, topic) IN (SELECT (page_id, topic) FROM tags) AS in_topic
  FROM topics, pages)""",
    build_power_iteration_cte(
        "topical",
        "SELECT topic, src, dst, weight FROM edges, topics",
        "SELECT topic, page_id, in_topic::INT / size, 0.85, 0.15 FROM viewpoints",
    ),
    """
SELECT topic, v.page_id, rank, in_topic
FROM viewpoints v JOIN topical t ON graph = topic AND t.page_id = v.page_id""",
)

KEYWORD_SEARCH_RANKED = query(
    TAXED,
    KEYWORD_PAGES,
    """
answers AS (
  SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY taxed.place) AS place,
         page_id, title, rank, count(*) OVER (PARTITION BY keyword) AS hits
  FROM keyword_hits JOIN taxed USING (page_id))""",
    "SELECT * FROM answers WHERE place <= 10",
)

KEYWORD_SUBGRAPH_RANK = query(
    LINKS,
    KEYWORD_PAGES,
    """
inside AS (
  SELECT s.keyword, src, dst FROM links
  JOIN keyword_hits s ON s.page_id = src
  JOIN keyword_hits d ON d.page_id = dst AND d.keyword = s.keyword)""",
    build_power_iteration_cte(
        "subgraphs",
        "SELECT *, 1 / count(*) OVER (PARTITION BY keyword, src) FROM inside",
        """
  SELECT keyword, page_id, 1 / count(*) OVER (PARTITION BY keyword), 0.85, 0.15
  FROM keyword_hits""",
    ),
    """
SELECT graph AS keyword, page_id, rank, count(dst) AS inner_links
FROM subgraphs LEFT JOIN inside ON inside.keyword = graph AND dst = page_id
GROUP BY graph, page_id, rank""",
)

COMPARE_IDEALIZED_TAXED = query(
    TAXED,
    build_pagerank_cte("idealized", "edges", "1"),
    """
SELECT page_id, title, i.rank AS idealized_rank, t.rank AS taxed_rank,
       i.place AS idealized_place, t.place AS taxed_place, i.place - t.place AS places_gained
FROM idealized i JOIN taxed t USING (page_id) LEFT JOIN page_titles USING (page_id)""",
)

DAMPING_SWEEP = query(
    LINKS,
    EDGES,
    "trials AS (SELECT * FROM edges, (VALUES (50), (70), (85), (95)) betas(pct))",
    build_pagerank_cte("swept", "trials", damping="graph / 100", graph="pct"),
    """
SELECT s.graph AS beta_pct, s.place, page_id, s.rank, usual.place AS place_at_85
FROM swept s JOIN swept usual USING (page_id) WHERE usual.graph = 85 AND s.place <= 100""",
)

RANK_MASS_TRACE = query(
    LINKS,
    EDGES,
    "trials AS (SELECT * FROM edges, (VALUES ('idealized'), ('taxed')) models(model))",
    build_pagerank_cte(
        "traced", "trials", damping="if(graph = 'taxed', 0.85, 1)", graph="model"
    ),
    """
moves AS (
  SELECT *, page_id NOT IN (SELECT src FROM links) AS dead_end,
         abs(rank - lag(rank) OVER (PARTITION BY graph, page_id ORDER BY step)) AS moved
  FROM traced_steps)""",
    """
SELECT graph AS model, step, sum(rank) AS total_mass, sum(if(dead_end, rank, 0)) AS dead_end_mass,
       max(rank) AS max_rank, if(sum(moved) < 1e-9, 0, sum(moved)) AS l1_change
FROM moves WHERE step > 0 GROUP BY graph, step""",
)

TOP_RANK_CONTRIBUTORS = query(
    TAXED,
    """
flows AS (
  SELECT dst, src, sum(rank * weight) AS contribution
  FROM edges JOIN taxed ON page_id = src GROUP BY ALL)""",
    """
SELECT dst AS page_id, row_number() OVER (
         PARTITION BY dst ORDER BY printf('%.8e', contribution)::DOUBLE DESC, src) AS place,
       src, contribution, contribution / sum(contribution) OVER (PARTITION BY dst) AS share
FROM flows QUALIFY place <= 3""",
)

TOPIC_RANK_FLOW = query(
    TAXED,
    _TAGS,
    """
flows AS (
  SELECT s.topic AS src_topic, d.topic AS dst_topic, count(*) AS links, sum(rank * weight) AS flow
  FROM edges JOIN taxed ON taxed.page_id = src
  JOIN tags s ON s.page_id = src JOIN tags d ON d.page_id = dst
  GROUP BY ALL)""",
    "SELECT *, flow / sum(flow) OVER (PARTITION BY src_topic) AS flow_share FROM flows",
)

RANK_CONCENTRATION = query(
    TAXED,
    """
bands AS (
  SELECT (100 * (place - 1) // (SELECT count(*) FROM taxed) + 1)::INT AS band, count(*) AS pages,
         min(rank) AS min_rank, sum(rank) / (SELECT sum(rank) FROM taxed) AS rank_share,
         coalesce(sum(received), 0) / (SELECT count(*) FROM links) AS link_share
  FROM taxed LEFT JOIN (SELECT dst, count(*) AS received FROM links GROUP BY dst) ON dst = page_id
  GROUP BY 1)""",
    """
SELECT band, pages, min_rank, rank_share,
       sum(rank_share) OVER (ORDER BY band) AS cumulative_share, link_share
FROM bands""",
)

RANK_MOVERS_SINCE_REPORT = query(
    TAXED,
    OLD_REPORT,
    """
SELECT title, old_place, new_place, old_place - new_place AS places_gained
FROM (SELECT title, min(place) AS old_place FROM old_report GROUP BY title)
FULL JOIN (SELECT title, min(place) AS new_place FROM taxed JOIN page_titles USING (page_id)
           GROUP BY title) USING (title)
WHERE title NOT IN ('', 'null')""",
)
