"""DuckDB reference queries for the jobs in :mod:`tastetrail.plans.preparation`."""

from tastetrail.plans.inputs_sql import EXACT_SPLIT_LABELS, HOLDOUT, VALID_RATINGS

WEIGHTED_SPLIT = f"WITH {HOLDOUT} SELECT * FROM labelled"

EXACT_SPLIT = f"WITH {EXACT_SPLIT_LABELS} SELECT * FROM labelled"

SPLIT_COVERAGE = f"""
WITH {HOLDOUT}
SELECT if(item_id IN (SELECT item_id FROM train),
          if(last_ts IS NULL, 'new_user', 'known'), if(last_ts IS NULL, 'both_new', 'new_item')) AS coverage,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(*) FILTER (ts < last_ts) AS n_before_train
FROM test LEFT JOIN (SELECT user_id, max(ts) AS last_ts FROM train GROUP BY user_id) USING (user_id)
GROUP BY coverage
"""

ELIGIBLE_TARGETS = f"""
WITH {HOLDOUT}
SELECT user_id, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
       CASE WHEN n_train = 0 THEN 'no_train' WHEN n_test = 0 THEN 'no_test' ELSE 'eligible' END AS status,
       if(status = 'eligible', list(item_id ORDER BY item_id) FILTER (split = 'test'), []) AS requests
FROM labelled GROUP BY user_id
"""

RATING_POSITIONS = f"""
WITH {VALID_RATINGS}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id, rating) AS pos, item_id, rating, ts,
       count(*) OVER (PARTITION BY user_id, ts) > 1 AS tied
FROM usable
"""

USER_SEQUENCES = f"""
WITH {HOLDOUT}
SELECT user_id, list(item_id ORDER BY ts, item_id) AS items, count(*) AS n_items FROM train GROUP BY user_id
"""

RATING_MATRIX = f"""
WITH {VALID_RATINGS}
SELECT item_id, user_id, dense_rank() OVER (ORDER BY item_id) - 1 AS row_index,
       dense_rank() OVER (ORDER BY user_id) - 1 AS col_index, avg(rating) AS rating, count(*) AS n_ratings
FROM usable GROUP BY item_id, user_id
"""

ALIGNED_TRAIN_TEST_CELLS = f"""
WITH {EXACT_SPLIT_LABELS}
SELECT item_id, user_id,
       coalesce(avg(rating) FILTER (split = 'train'), 0) AS train_rating,
       coalesce(avg(rating) FILTER (split = 'test'), 0) AS test_rating,
       (train_rating > 0)::INTEGER AS train_mask, (test_rating > 0)::INTEGER AS test_mask
FROM labelled GROUP BY item_id, user_id
"""

SUPPORT_COUNTS_AND_MEANS = f"""
WITH {HOLDOUT},
cells AS (SELECT user_id, item_id, avg(rating) FILTER (split = 'train') AS cell FROM labelled GROUP BY ALL)
SELECT side, id, count(cell) AS n_cells, greatest(n_cells, 1) AS support, coalesce(avg(cell), 0) AS mean_rating
FROM (SELECT 'user' AS side, user_id AS id, cell FROM cells UNION ALL SELECT 'item', item_id, cell FROM cells)
GROUP BY side, id
"""
