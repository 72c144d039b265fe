"""DuckDB reference queries for the jobs in :mod:`tastetrail.plans.recommendations` that need no trained model."""

from tastetrail.plans.neighbors_sql import TRAIN_GRAPH

NEIGHBOR_WEIGHTED_PREDICTIONS = f"""
WITH {TRAIN_GRAPH},
votes AS (
    SELECT target_id AS user_id, item_id, neighbor_id, similarity, avg(rating) AS vote
    FROM edges JOIN train ON train.user_id = neighbor_id WHERE target_id <> neighbor_id GROUP BY ALL
)
SELECT user_id, item_id, rating, count(vote) AS n_voters, sum(similarity * vote) / sum(similarity) AS prediction
FROM (SELECT user_id, item_id, avg(rating) AS rating FROM test GROUP BY ALL)
LEFT JOIN votes USING (user_id, item_id)
GROUP BY ALL
"""

RECOMMENDATION_HIT_RATES = f"""
WITH {TRAIN_GRAPH},
wanted AS (SELECT DISTINCT user_id, item_id FROM test SEMI JOIN train USING (user_id)),
targets AS (SELECT user_id, count(*) AS n_wanted FROM wanted GROUP BY user_id),
popular AS (
    SELECT item_id, count(*) AS score, row_number() OVER (ORDER BY score DESC, item_id) AS place
    FROM rated GROUP BY item_id
),
offers AS (
    SELECT 'popular' AS recommender, user_id, item_id, score FROM sequences JOIN popular ON place <= len(items) + 10
    UNION ALL
    SELECT 'neighbors', target_id, item_id, count(*) FROM edges JOIN rated ON user_id = neighbor_id GROUP BY ALL
),
lists AS (
    SELECT recommender, user_id, item_id, n_wanted
    FROM offers JOIN targets USING (user_id) ANTI JOIN rated USING (user_id, item_id)
    QUALIFY row_number() OVER (PARTITION BY recommender, user_id ORDER BY score DESC, item_id) <= 10
),
totals AS (
    SELECT recommender, (SELECT count(*) FROM targets) AS n_targets, count(wanted.item_id) AS n_hits,
           coalesce(sum(1 / n_wanted) FILTER (wanted.item_id IS NOT NULL), 0) AS recalled,
           count(DISTINCT lists.item_id) AS n_items
    FROM (SELECT unnest(['popular', 'neighbors']) AS recommender)
    LEFT JOIN lists USING (recommender) LEFT JOIN wanted USING (user_id, item_id)
    GROUP BY recommender
)
SELECT recommender, n_targets, n_hits, n_hits / nullif(10 * n_targets, 0) AS precision_at_10,
       recalled / nullif(n_targets, 0) AS recall_at_10, n_items
FROM totals
"""
