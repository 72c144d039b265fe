"""DuckDB reference queries for the jobs in :mod:`tastetrail.plans.ingestion`."""

from tastetrail.plans.inputs_sql import VALID_RATINGS

_CSV_FIELD = '("(?:[^"]|"")*"|[^,"]*)'


def _number(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[0-9]{{1,18}}'), try_cast({expr} AS BIGINT), NULL)"


def _csv_fields_sql(table: str, n_fields: int) -> str:
    pattern = f"^{','.join([_CSV_FIELD] * n_fields)}$"
    raw_fields = ", ".join(
        f"regexp_extract(line, '{pattern}', {group})"
        for group in range(1, n_fields + 1)
    )
    return f"""(
    SELECT line_id, [if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x) FOR x IN [{raw_fields}]] AS f
    FROM catalog_lines WHERE kind = '{table}' AND regexp_full_match(line, '{pattern}')
)"""


def _dat_fields_sql(table: str, each: str = "trim(x, ' ')") -> str:
    return f"(SELECT line_id, [{each} FOR x IN string_split(line, '::')] AS f FROM dat_lines WHERE kind = '{table}')"


def _movies_sql(fields_subquery: str) -> str:
    return rf"""
SELECT line_id, item_id, nullif(title, '') AS title,
       try_cast(regexp_extract(title, '\(([0-9]{{4}})\)$', 1) AS INTEGER) AS release_year,
       list_filter(pieces, lambda x, i: list_position(pieces, x) = i AND x NOT IN ('', '(no genres listed)')) AS genres
FROM (
    SELECT line_id, {_number("f[1]")} AS item_id, trim(f[2], ' ') AS title,
           [trim(x, ' ') FOR x IN string_split(f[3], '|')] AS pieces
    FROM {fields_subquery} WHERE len(f) = 3
)
WHERE item_id IS NOT NULL
"""


CLASSIFIED_RATING_LINES = rf"""classified AS (
    SELECT line_id, file_name, line_no,
           {_number("f[1]")} AS user_id,
           {_number("f[2]")} AS item_id,
           if(regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?'), try_cast(f[3] AS DOUBLE), NULL) AS rating,
           {_number("f[4]")} AS ts,
           CASE WHEN line = 'userId,movieId,rating,timestamp' THEN 'header'
                WHEN len(f) < 4 THEN 'short'
                WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL THEN 'malformed'
                WHEN rating NOT BETWEEN 0.5 AND 5 THEN 'out_of_scale'
                ELSE 'accepted' END AS status
    FROM (SELECT *, [trim(x, ' ') FOR x IN string_split(line, ',')] AS f FROM rating_lines)
)"""

INGEST_RATINGS_CSV = f"""
WITH {CLASSIFIED_RATING_LINES}
SELECT line_id, user_id, item_id, rating, ts FROM classified WHERE status = 'accepted'
"""

INGEST_RATINGS_DAT = f"""
SELECT * FROM (
    SELECT line_id, {_number("f[1]")} AS user_id, {_number("f[2]")} AS item_id,
           {_number("f[3]")}::DOUBLE AS rating, {_number("f[4]")} AS ts
    FROM {_dat_fields_sql("ratings")}
)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 1 AND 5
"""

INGEST_MOVIES_CSV = _movies_sql(_csv_fields_sql("movies", 3))

INGEST_MOVIES_DAT = _movies_sql(_dat_fields_sql("movies", each="x"))

INGEST_TAGS_CSV = f"""
SELECT * FROM (
    SELECT line_id, {_number("f[1]")} AS user_id, {_number("f[2]")} AS item_id, f[3] AS tag, {_number("f[4]")} AS ts
    FROM {_csv_fields_sql("tags", 4)}
)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND trim(tag, ' ') <> ''
"""

INGEST_LINKS_CSV = f"""
SELECT line_id, {_number("f[1]")} AS item_id, f[2] AS imdb_id, {_number("f[3]")} AS tmdb_id
FROM {_csv_fields_sql("links", 3)}
WHERE item_id IS NOT NULL AND {_number("f[2]")} IS NOT NULL AND (tmdb_id IS NOT NULL OR f[3] = '')
"""

INGEST_USERS_DAT = f"""
SELECT line_id, {_number("f[1]")} AS user_id, if(upper(f[2]) IN ('M', 'F'), upper(f[2]), NULL) AS gender,
       (SELECT label FROM profile_codes WHERE code_type = 'age' AND code = {_number("f[3]")}) AS age_band,
       (SELECT label FROM profile_codes WHERE code_type = 'occupation' AND code = {_number("f[4]")}) AS occupation,
       nullif(f[5], '') AS zip
FROM {_dat_fields_sql("users")}
WHERE len(f) = 5 AND user_id IS NOT NULL
"""

RATING_FILE_AUDIT = f"""
WITH {CLASSIFIED_RATING_LINES}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'header') AS n_header,
       count(*) FILTER (status = 'short') AS n_short,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       count(*) FILTER (status = 'out_of_scale') AS n_out_of_scale,
       count(*) FILTER (status = 'accepted') AS n_accepted,
       min(line_no) FILTER (status NOT IN ('header', 'accepted')) AS first_bad_line
FROM classified GROUP BY file_name
"""

EXPORT_RATINGS_CSV = f"""
WITH {VALID_RATINGS},
latest AS (
    SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1
)
SELECT row_number() OVER (ORDER BY user_id, item_id) AS line_no, concat_ws(',', user_id, item_id, rating, ts) AS line
FROM (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY user_id) >= 20)
"""
