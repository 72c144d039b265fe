"""Column expressions for parsing titles, tags, genres and profile fields. Only U+0020 counts as a space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_GENRES = "(no genres listed)"
GENDERS = ("M", "F")
# Eighteen digits always fit in a bigint.
INTEGER_PATTERN = "[0-9]{1,18}"
DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def whole_number(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint. Return null for anything else, including signs or padding."""
    return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_text(text: Column) -> Column:
    """Lowercase, trim and collapse repeated spaces. Return null if the result is empty."""
    return null_if_empty(F.lower(F.regexp_replace(F.trim(text), " {2,}", " ")))


def release_year(title: Column) -> Column:
    """Extract the four-digit year in parentheses at the end of a title, or null if absent."""
    return F.regexp_extract(title, r"\(([0-9]{4})\)\z", 1).try_cast("int")


def split_genres(genres: Column, ignored: tuple[str, ...] = ()) -> Column:
    """Split a ``|``-delimited string into distinct, trimmed, non-empty genres, preserving order."""
    trimmed_genres = F.transform(F.split(genres, r"\|"), lambda genre: F.trim(genre))
    return F.array_except(trimmed_genres, F.lit(["", *ignored]))


def gender_code(text: Column) -> Column:
    """Normalise to ``M`` or ``F``, ignoring case and padding. Return null for any other value."""
    code = F.upper(F.trim(text))
    return F.when(code.isin(*GENDERS), code)
