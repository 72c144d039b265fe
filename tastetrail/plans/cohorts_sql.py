"""DuckDB SQL reference queries for the jobs in :mod:`tastetrail.plans.cohorts`."""

from tastetrail.plans.neighbors_sql import TRAIN_GRAPH

COHORTS = f"{TRAIN_GRAPH}, cohorts AS (SELECT target_id, train.* FROM edges JOIN train ON user_id = neighbor_id)"

COHORT_RATINGS = f"""
WITH {COHORTS}
SELECT target_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM cohorts GROUP BY target_id
"""

COHORT_MATRIX_SHAPES = f"""
WITH {COHORTS},
cells AS (
    SELECT target_id, user_id, item_id, true AS trained FROM cohorts
    UNION SELECT user_id, user_id, item_id, false FROM test
)
SELECT target_id, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(*) FILTER (trained) AS n_train_cells, count(*) FILTER (NOT trained) AS n_test_cells,
       n_items - count(DISTINCT item_id) FILTER (trained) AS n_unseen_items,
       n_train_cells / (n_users * n_items) AS density,
       count(DISTINCT user_id) FILTER (user_id < target_id) AS target_column
FROM cells GROUP BY target_id HAVING n_train_cells > 0 AND n_test_cells > 0
"""

SIMILARITY_THRESHOLD_SWEEP = f"""
WITH {TRAIN_GRAPH},
thresholds AS (SELECT unnest([0, 5, 10, 20, 30, 50]) AS threshold_pct),
kept AS (
    SELECT threshold_pct, target_id, neighbor_id
    FROM edges JOIN thresholds ON 100 * (length - distance) > threshold_pct * length
),
sizes AS (
    SELECT threshold_pct, target_id, count(DISTINCT neighbor_id) AS n_users, count(*) AS n_rows
    FROM kept JOIN train ON user_id = neighbor_id GROUP BY ALL
),
known AS (SELECT DISTINCT threshold_pct, target_id AS user_id, item_id FROM kept JOIN train ON user_id = neighbor_id)
SELECT threshold_pct, coalesce(sum(n_users), 0)::BIGINT AS n_edges, count(*) FILTER (n_users = 1) AS n_alone,
       coalesce(sum(n_rows), 0)::BIGINT AS cohort_rows, coalesce(max(n_rows), 0) AS max_cohort_rows,
       coalesce(any_value(covered), 0) AS n_covered
FROM thresholds
LEFT JOIN sizes USING (threshold_pct)
LEFT JOIN (
    SELECT threshold_pct, count(*) AS covered FROM test JOIN known USING (user_id, item_id) GROUP BY ALL
) USING (threshold_pct)
GROUP BY threshold_pct
"""
