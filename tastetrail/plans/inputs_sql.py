"""Common table expressions shared by the DuckDB reference queries."""

VALID_RATINGS = """usable AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 0.5 AND 5
      AND NOT isnan(rating)
)"""

HOLDOUT = f"""{VALID_RATINGS},
labelled AS (
    SELECT *, if(md5('0:' || user_id || ':' || item_id) < 'b3333333', 'train', 'test') AS split FROM usable
),
train AS (SELECT * EXCLUDE (split) FROM labelled WHERE split = 'train'),
test AS (SELECT * EXCLUDE (split) FROM labelled WHERE split = 'test')"""

EXACT_SPLIT_LABELS = f"""{VALID_RATINGS},
labelled AS (
    SELECT *,
           if(row_number() OVER (ORDER BY md5('200:' || user_id || ':' || item_id || ':' || ts), rating)
              <= (7 * count(*) OVER () + 5) // 10, 'train', 'test') AS split
    FROM usable
)"""

RATING_EVENTS = """rating_events AS (
    SELECT DISTINCT * FROM rating_feed
    WHERE NOT deleted AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
      AND rating BETWEEN 0.5 AND 5 AND NOT isnan(rating)
)"""

ITEM_GENRES = """item_genres AS (
    SELECT item_id, coalesce(genre, '(no genres listed)') AS genre
    FROM (SELECT DISTINCT item_id FROM usable)
    LEFT JOIN (
        SELECT DISTINCT item_id, trim(piece, ' ') AS genre
        FROM (SELECT item_id, unnest(string_split(genres, '|')) AS piece FROM movies)
        WHERE trim(piece, ' ') <> ''
    ) USING (item_id)
)"""


def normalize_text_sql(column: str) -> str:
    """Return a SQL expression that lowercases and trims ``column`` and collapses repeated spaces."""
    return f"lower(regexp_replace(trim({column}, ' '), ' +', ' ', 'g'))"


def neighbor_graph_sql(table: str, prefix: str = "") -> str:
    """Build the ``sequences``, ``sharing`` (ordered user pairs with a common item) and ``edges`` CTEs for ``table``.

    DuckDB's ``levenshtein`` operates on bytes, so each of a pair's shared items is encoded as a distinct ASCII
    character, and all other items as one placeholder per side. The few pairs with too many shared items for this
    encoding fall back to a recursive CTE that computes the edit distance matrix row by row.
    """
    return f"""{prefix}sequences AS (
    SELECT user_id, list(item_id ORDER BY ts, item_id) AS items FROM {table} GROUP BY user_id
),
{prefix}rated AS (SELECT DISTINCT user_id, item_id FROM {table}),
{prefix}sharing AS (
    WITH RECURSIVE paired AS (
        SELECT target_id, neighbor_id, shared, x.items AS a, y.items AS b
        FROM (
            SELECT x.user_id AS target_id, y.user_id AS neighbor_id, list(item_id) AS shared
            FROM {prefix}rated x JOIN {prefix}rated y USING (item_id) GROUP BY ALL
        )
        JOIN {prefix}sequences x ON x.user_id = target_id
        JOIN {prefix}sequences y ON y.user_id = neighbor_id
    ),
    wide AS MATERIALIZED (SELECT * FROM paired WHERE len(shared) > 125 AND a <> b),
    filled AS (
        SELECT target_id, neighbor_id, 0 AS i, unnest(range(len(b) + 1)) AS j, j AS cost FROM wide
        UNION ALL
        SELECT target_id, neighbor_id, i, j, j + min(cost - j) OVER (PARTITION BY target_id, neighbor_id ORDER BY j)
        FROM (
            SELECT target_id, neighbor_id, i + 1 AS i, j,
                   least(cost + 1, lag(cost) OVER along + (a[filled.i + 1] <> b[j])::INTEGER) AS cost
            FROM filled JOIN wide USING (target_id, neighbor_id) WHERE filled.i < len(a)
            WINDOW along AS (PARTITION BY target_id, neighbor_id ORDER BY j)
        )
    )
    SELECT target_id, neighbor_id, len(shared) AS n_shared, list_unique(a) + list_unique(b) - len(shared) AS n_either,
           greatest(len(a), len(b)) AS length,
           CASE WHEN a = b THEN 0
                WHEN len(shared) > 125 THEN cost
                ELSE levenshtein(
                    array_to_string([chr(coalesce(list_position(shared, x) + 2, 1)) FOR x IN a], ''),
                    array_to_string([chr(coalesce(list_position(shared, x) + 2, 2)) FOR x IN b], '')
                )
           END::INTEGER AS distance
    FROM paired
    LEFT JOIN (
        SELECT target_id, neighbor_id, arg_max(cost, (i, j)) AS cost FROM filled GROUP BY ALL
    ) USING (target_id, neighbor_id)
),
{prefix}edges AS (SELECT *, 1 - distance::DOUBLE / length AS similarity FROM {prefix}sharing WHERE distance < length)"""
