"""DuckDB SQL reference queries for the exactly reproducible jobs in :mod:`tastetrail.plans.discovery`."""

from tastetrail.plans.inputs_sql import ITEM_GENRES, VALID_RATINGS, normalize_text_sql

_STEPS = f"""{VALID_RATINGS},
entries AS (SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id) AS n FROM usable),
steps AS (
    SELECT user_id, item_id, previous, row_number() OVER (PARTITION BY user_id ORDER BY n) AS pos
    FROM (SELECT *, lag(item_id) OVER (PARTITION BY user_id ORDER BY n) AS previous FROM entries)
    WHERE item_id IS DISTINCT FROM previous
)"""

_CELLS = f"{VALID_RATINGS}, {ITEM_GENRES}, cells AS (SELECT user_id, item_id, avg(rating) AS cell FROM usable GROUP BY ALL)"

NEXT_ITEM_TRANSITIONS = f"""
WITH {_STEPS},
counts AS (
    SELECT previous AS item_id, steps.item_id AS next_item_id, count(*) AS n_transitions
    FROM steps WHERE previous IS NOT NULL GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY n_transitions DESC, next_item_id)::INTEGER AS place,
       next_item_id, n_transitions, n_transitions / sum(n_transitions) OVER (PARTITION BY item_id) AS share
FROM counts QUALIFY place <= 5
"""

FREQUENT_RATING_PATHS = f"""
WITH RECURSIVE {_STEPS},
runs AS (
    SELECT user_id, pos, item_id::VARCHAR AS path, 1 AS path_length FROM steps
    UNION ALL
    SELECT steps.user_id, steps.pos, runs.path || '>' || steps.item_id, path_length + 1
    FROM runs JOIN steps ON steps.user_id = runs.user_id AND steps.pos = runs.pos + 1
    QUALIFY count(DISTINCT steps.user_id) OVER (PARTITION BY runs.path, steps.item_id) >= 5
)
SELECT path, path_length, count(DISTINCT user_id) AS n_users FROM runs WHERE path_length > 1 GROUP BY ALL
"""

TOP_MOVIES_BY_GENRE = f"""
WITH {_CELLS}
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY round(mean_rating, 6) DESC, n_users DESC, item_id)::INTEGER
       AS place,
       item_id, title, n_users, mean_rating
FROM (SELECT item_id, count(*) AS n_users, avg(cell) AS mean_rating FROM cells GROUP BY item_id HAVING n_users >= 5)
JOIN item_genres USING (item_id) LEFT JOIN movies USING (item_id)
QUALIFY place <= 10
"""

GENRE_TASTE_BY_DEMOGRAPHICS = f"""
WITH {_CELLS}
SELECT genre, if(upper(trim(gender, ' ')) IN ('M', 'F'), upper(trim(gender, ' ')), 'unknown') AS gender,
       coalesce(label, 'unknown') AS age_band,
       count(DISTINCT user_id) AS n_users, count(*) AS n_cells, avg(cell) AS mean_rating
FROM cells JOIN item_genres USING (item_id) LEFT JOIN user_profiles USING (user_id)
LEFT JOIN profile_codes ON code_type = 'age' AND code = age_code
GROUP BY ALL
"""

TOP_TAGS_PER_MOVIE = f"""
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY n_users DESC, tag)::INTEGER AS place, tag, n_users
FROM (SELECT item_id, {normalize_text_sql("tag")} AS tag, count(DISTINCT user_id) AS n_users FROM movie_tags GROUP BY ALL)
WHERE tag <> '' QUALIFY place <= 5
"""
