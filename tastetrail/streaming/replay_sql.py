"""DuckDB reference queries for the outputs of the :mod:`tastetrail.streaming.replay` jobs that need no model."""

from tastetrail.plans.ingestion_sql import CLASSIFIED_RATING_LINES
from tastetrail.plans.inputs_sql import RATING_EVENTS

STREAM_INGEST_RATINGS = f"""
WITH {RATING_EVENTS}
SELECT event_id, user_id, item_id, rating, ts, floor(epoch(logged_at))::BIGINT - ts AS delay_seconds FROM rating_events
"""

STREAM_USER_SEQUENCES = f"""
WITH {RATING_EVENTS}
SELECT user_id, list(item_id ORDER BY ts, item_id) AS items, count(*) AS n_items, max(ts) AS last_ts
FROM rating_events GROUP BY user_id
"""

STREAM_DAILY_ITEM_RATINGS = f"""
WITH {RATING_EVENTS}
SELECT ts - (ts % 86400 + 86400) % 86400 AS day_start, item_id,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM rating_events GROUP BY ALL
"""

STREAM_RATING_SESSIONS = f"""
WITH {RATING_EVENTS},
gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM rating_events)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_events, avg(rating) AS mean_rating
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS sitting FROM gaps)
GROUP BY user_id, sitting
"""

STREAM_RATING_FILES = f"""
WITH {CLASSIFIED_RATING_LINES}
SELECT user_id, item_id, count(*) AS n_ratings, avg(rating) AS rating, max(ts) AS last_ts
FROM classified WHERE status = 'accepted' GROUP BY user_id, item_id
"""
