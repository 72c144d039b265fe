"""DuckDB SQL reference query for the baseline errors in :mod:`tastetrail.plans.errors`."""

from tastetrail.plans.inputs_sql import HOLDOUT

BASELINE_RMSE = f"""
WITH {HOLDOUT},
means AS (
    SELECT user_id, rating, (SELECT avg(rating) FROM train) AS g,
           (SELECT avg(rating) FROM train WHERE train.user_id = test.user_id) AS u,
           (SELECT avg(rating) FROM train WHERE train.item_id = test.item_id) AS i
    FROM test
),
errors AS (
    SELECT 'global_mean' AS predictor, user_id, rating - g AS error FROM means
    UNION ALL SELECT 'user_mean', user_id, rating - coalesce(u, g) FROM means
    UNION ALL SELECT 'item_mean', user_id, rating - coalesce(i, g) FROM means
    UNION ALL SELECT 'user_item', user_id, rating - (coalesce(u, g) + coalesce(i, g) - g) FROM means
),
users AS (
    SELECT predictor, user_id, count(*) AS n, sum(error * error) AS squared, sum(abs(error)) AS absolute
    FROM errors GROUP BY ALL
)
SELECT predictor, coalesce(sum(n), 0)::BIGINT AS n_test, sqrt(sum(squared) / sum(n)) AS pooled_rmse,
       avg(sqrt(squared / n)) AS macro_rmse, sum(absolute) / sum(n) AS mae
FROM (SELECT unnest(['global_mean', 'user_mean', 'item_mean', 'user_item']) AS predictor)
LEFT JOIN users USING (predictor)
GROUP BY predictor
"""
