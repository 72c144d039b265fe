"""DuckDB reference queries for the exact (non-approximate) jobs in :mod:`tastetrail.plans.profiling`."""

from tastetrail.plans.inputs_sql import VALID_RATINGS, normalize_text_sql

RATINGS_QUALITY_REPORT = """
SELECT 'null_field' AS check_name, count(*) AS n_found FROM ratings
WHERE user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL
UNION ALL SELECT 'out_of_scale', count(*) FILTER (isnan(rating) OR rating < 0.5 OR rating > 5) FROM ratings
UNION ALL SELECT 'off_step', count(*) FILTER (rating BETWEEN 0.5 AND 5 AND 2 * rating <> floor(2 * rating)) FROM ratings
UNION ALL SELECT 'bad_time', count(*) FROM ratings WHERE ts < 1 OR ts > 253402300799
UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings
UNION ALL SELECT 'repeated_pair', count(*) FROM (
    SELECT 1 FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY user_id, item_id HAVING count(*) > 1
)
UNION ALL SELECT 'unknown_movie', count(item_id) FROM ratings ANTI JOIN movies USING (item_id)
UNION ALL SELECT 'thin_user', count(user_id) FROM (
    SELECT user_id FROM ratings GROUP BY user_id HAVING count(DISTINCT item_id) < 20
)
UNION ALL SELECT 'unused_movie', count(*)
FROM movies ANTI JOIN ratings USING (item_id) ANTI JOIN movie_tags USING (item_id)
"""

DUPLICATE_MOVIE_ENTRIES = f"""
WITH {VALID_RATINGS}
SELECT item_id, min(item_id) OVER same AS canonical_id, count(*) OVER same AS n_entries,
       (SELECT count(*) FROM usable WHERE usable.item_id = movies.item_id) AS n_ratings
FROM movies WHERE trim(title, ' ') <> ''
WINDOW same AS (PARTITION BY {normalize_text_sql("title")})
QUALIFY n_entries > 1
"""

DATASET_SUMMARY = f"""
WITH {VALID_RATINGS}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(DISTINCT (user_id, item_id)) AS n_pairs, n_pairs / nullif(n_users * n_items, 0) AS density,
       avg(rating) AS mean_rating,
       min(ts) FILTER (ts BETWEEN 1 AND 253402300799) AS first_ts,
       max(ts) FILTER (ts BETWEEN 1 AND 253402300799) AS last_ts,
       (SELECT count(*) FROM movie_tags WHERE trim(tag, ' ') <> '') AS n_tags
FROM usable
"""

FORMAT_RATING_TIMES = f"""
WITH {VALID_RATINGS}
SELECT *, strftime(make_timestamp(if(ts BETWEEN 0 AND 253402300799, ts, NULL) * 1000000), '%Y-%m-%d %H:%M:%S')
          AS rated_at
FROM usable
"""
