"""DuckDB SQL reference query for the initial user factors in :mod:`tastetrail.plans.factors`."""

from tastetrail.plans.inputs_sql import HOLDOUT

INITIAL_USER_FACTORS = f"""
WITH {HOLDOUT},
cells AS (SELECT user_id, item_id, avg(rating) AS cell FROM train GROUP BY ALL)
SELECT user_id, component::INTEGER AS component,
       if(component = 0, mean, 3 * ('0x' || md5('5:' || user_id || ':' || component)[:8])::BIGINT / 4294967296)
       AS weight
FROM (SELECT user_id, avg(cell) AS mean, unnest(range(12)) AS component FROM cells GROUP BY user_id)
"""
