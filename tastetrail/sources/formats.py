"""Line formats and parsers for the two rating releases: CSV files and ``::``-delimited files.

Spark's CSV reader accepts input that must be rejected here, such as signs, exponents and unclosed quotes, and does
not report why a line failed. Each format therefore declares its fields and validates them with built-in expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.functions import text
from tastetrail.operators.cleaning import is_valid_rating

ACCEPTED, HEADER = "accepted", "header"
# Rejection reasons.
BAD_FIELDS = "bad_fields"
MALFORMED = "malformed"
OUT_OF_SCALE = "out_of_scale"
UNENCODABLE = "unencodable"

# A CSV field either contains no commas or quotes, or is fully quoted with inner quotes doubled.
# Possessive quantifiers prevent a stack overflow on very long fields.
_CSV_FIELD = '"(?:[^"]++|"")*+"|[^,"]*+'

Splitter = Callable[[Column], Column]


class Field(NamedTuple):
    """A typed column parsed from the raw field at ``position``. A null in a required field makes the line malformed."""

    name: str
    type: str
    position: int
    parse: Callable[[Column], Column]
    required: bool = True


@dataclass(frozen=True)
class LineFormat:
    """Parsing rules for the lines of ``table``. ``split`` returns a line's raw fields, or null if splitting fails."""

    table: str
    split: Splitter
    fields: tuple[Field, ...]
    header: str | None = None
    # Additional SQL predicate on the raw ``fields`` and the typed columns. Lines that fail it are malformed.
    check: str = "true"
    # Treat each file's first line as its header, regardless of content. Input lines then need a ``header`` column.
    own_headers: bool = False

    @property
    def columns(self) -> list[str]:
        """The names of the typed columns."""
        return [field.name for field in self.fields]


def parse_lines(lines_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Add the format's typed columns and a ``status`` column: accepted, header, or the rejection reason."""
    line = F.col("line")
    typed_df = lines_df.withColumn("fields", line_format.split(line)).withColumns(
        {
            field.name: field.parse(F.get("fields", field.position)).cast(field.type)
            for field in line_format.fields
        }
    )
    required_not_null = " AND ".join(
        f"{field.name} IS NOT NULL" for field in line_format.fields if field.required
    )
    status = (
        F.when(
            line
            == (
                F.col("header")
                if line_format.own_headers
                else F.lit(line_format.header)
            ),
            HEADER,
        )
        .when(
            ~F.col("encodable") if "encodable" in lines_df.columns else F.lit(False),
            UNENCODABLE,
        )
        .when(F.isnull("fields"), BAD_FIELDS)
        .when(
            F.expr(
                f"NOT (is_valid_utf8(line) AND {required_not_null} AND ({line_format.check}))"
            ),
            MALFORMED,
        )
    )
    if "rating" in line_format.columns:
        status = status.when(~is_valid_rating(F.col("rating")), OUT_OF_SCALE)
    return typed_df.withColumn("status", status.otherwise(ACCEPTED)).drop("fields")


def is_rejected() -> Column:
    """Return a predicate matching parsed lines that are neither accepted nor headers."""
    return ~F.col("status").isin(ACCEPTED, HEADER)


def _make_delimited_splitter(
    separator: str, n_fields: int, allow_more: bool = False
) -> Splitter:
    def split(line: Column) -> Column:
        fields = F.split(line, separator, n_fields + 1)
        return F.when(
            F.size(fields) >= n_fields if allow_more else F.size(fields) == n_fields,
            fields,
        )

    return split


def _make_quoted_csv_splitter(n_fields: int) -> Splitter:
    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    def split(line: Column) -> Column:
        terminated_line = F.concat(line, F.lit(","))
        fields = F.transform(
            F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD}),")), unquote
        )
        return F.when(
            text.is_full_match(terminated_line, f"(?:(?:{_CSV_FIELD}),){{{n_fields}}}"),
            fields,
        )

    return split


def _parse_padded_integer(field: Column) -> Column:
    return text.whole_number(F.trim(field))


def _parse_padded_decimal(field: Column) -> Column:
    return F.when(
        text.is_full_match(F.trim(field), text.DECIMAL_PATTERN),
        field.try_cast("double"),
    )


def _trim_to_null(field: Column) -> Column:
    return text.null_if_empty(F.trim(field))


def _rating_fields(parse_rating: Callable[[Column], Column]) -> tuple[Field, ...]:
    return (
        Field("user_id", "bigint", 0, _parse_padded_integer),
        Field("item_id", "bigint", 1, _parse_padded_integer),
        Field("rating", "double", 2, parse_rating),
        Field("ts", "bigint", 3, _parse_padded_integer),
    )


RATINGS_CSV = LineFormat(
    "ratings",
    _make_delimited_splitter(",", 4, allow_more=True),
    _rating_fields(_parse_padded_decimal),
    "userId,movieId,rating,timestamp",
)
RATINGS_UNTIMED = LineFormat(
    "ratings",
    _make_delimited_splitter(",", 3, allow_more=True),
    RATINGS_CSV.fields[:3],
    own_headers=True,
)
RATINGS_DAT = LineFormat(
    "ratings",
    _make_delimited_splitter("::", 4, allow_more=True),
    _rating_fields(_parse_padded_integer),
)
MOVIES_CSV = LineFormat(
    "movies",
    _make_quoted_csv_splitter(3),
    (
        Field("item_id", "bigint", 0, text.whole_number),
        Field("title", "string", 1, _trim_to_null, required=False),
        Field(
            "release_year",
            "int",
            1,
            lambda title: text.release_year(F.trim(title)),
            required=False,
        ),
        Field(
            "genres",
            "array<string>",
            2,
            lambda genres: text.split_genres(genres, (text.NO_GENRES,)),
            required=False,
        ),
    ),
    "movieId,title,genres",
)
MOVIES_DAT = replace(MOVIES_CSV, split=_make_delimited_splitter("::", 3), header=None)
TAGS_CSV = LineFormat(
    "tags",
    _make_quoted_csv_splitter(4),
    (
        Field("user_id", "bigint", 0, text.whole_number),
        Field("item_id", "bigint", 1, text.whole_number),
        Field("tag", "string", 2, lambda tag: F.when(F.trim(tag) != "", tag)),
        Field("ts", "bigint", 3, text.whole_number),
    ),
    "userId,movieId,tag,timestamp",
)
LINKS_CSV = LineFormat(
    "links",
    _make_quoted_csv_splitter(3),
    (
        Field("item_id", "bigint", 0, text.whole_number),
        Field(
            "imdb_id",
            "string",
            1,
            lambda digits: F.when(
                text.is_full_match(digits, text.INTEGER_PATTERN), digits
            ),
        ),
        Field("tmdb_id", "bigint", 2, text.whole_number, required=False),
    ),
    "movieId,imdbId,tmdbId",
    check="tmdb_id IS NOT NULL OR get(fields, 2) = ''",
)
USERS_DAT = LineFormat(
    "users",
    _make_delimited_splitter("::", 5),
    (
        Field("user_id", "bigint", 0, _parse_padded_integer),
        Field("gender", "string", 1, text.gender_code, required=False),
        Field("age_code", "bigint", 2, _parse_padded_integer, required=False),
        Field("occupation_code", "bigint", 3, _parse_padded_integer, required=False),
        Field("zip", "string", 4, _trim_to_null, required=False),
    ),
)

FORMATS = {
    "csv": {fmt.table: fmt for fmt in (RATINGS_CSV, MOVIES_CSV, TAGS_CSV, LINKS_CSV)},
    "dat": {fmt.table: fmt for fmt in (RATINGS_DAT, MOVIES_DAT, USERS_DAT)},
    "untimed": {RATINGS_UNTIMED.table: RATINGS_UNTIMED},
}
