"""DuckDB reference queries for the jobs in :mod:`tastetrail.plans.updates` that need no trained model."""

from tastetrail.plans.inputs_sql import RATING_EVENTS, VALID_RATINGS, neighbor_graph_sql

MERGE_RATING_FEED = f"""
WITH {VALID_RATINGS},
candidates AS (
    SELECT *, 'store' AS source, false AS deleted FROM usable
    UNION ALL BY NAME
    SELECT *, 'feed' AS source FROM rating_feed
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND (deleted OR rating BETWEEN 0.5 AND 5)
)
SELECT user_id, item_id, rating, ts, source FROM candidates
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, source, event_id DESC, rating DESC) = 1
        AND NOT deleted
"""

REFRESH_NEIGHBOR_GRAPH = f"""
WITH {VALID_RATINGS}, {RATING_EVENTS},
combined AS (SELECT * FROM usable UNION ALL BY NAME SELECT * FROM rating_events),
{neighbor_graph_sql("usable", "old_")},
{neighbor_graph_sql("combined", "new_")}
SELECT target_id AS user_a, neighbor_id AS user_b,
       coalesce(o.similarity, 0) AS old_similarity, coalesce(n.similarity, 0) AS new_similarity,
       CASE WHEN o.length IS NULL THEN 'added' WHEN n.length IS NULL THEN 'removed' ELSE 'changed' END AS change_type
FROM old_edges o FULL JOIN new_edges n USING (target_id, neighbor_id)
WHERE target_id < neighbor_id AND coalesce(o.distance * n.length <> n.distance * o.length, true)
"""
