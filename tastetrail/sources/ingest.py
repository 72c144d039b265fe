"""Load source files into a typed table and quarantine invalid lines."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.operators.skew import skew_safe_lookup_join
from tastetrail.sources.formats import (
    ACCEPTED,
    HEADER,
    LineFormat,
    is_rejected,
    parse_lines,
)
from tastetrail.sources.lines import TextFiles, add_line_numbers
from tastetrail.sources.versions import PendingVersion

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, line string"
QUARANTINE_COLUMNS = ["file_name", "line_no", "reason", "line"]

_log = logging.getLogger(__name__)


class RejectedLineError(ValueError):
    """Raised when a strict load encounters a line that fails validation."""


class LoadResult(NamedTuple):
    """The output tables of a load and its line counts: ``n_accepted``, ``n_header`` and ``n_rejected``."""

    table: DataFrame
    quarantine: DataFrame
    counts: dict[str, int]


def classify_lines(raw_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return each line's file name, line number, typed columns and ``status``, plus ``reason`` and text if rejected."""
    lines_df = raw_df if "line_no" in raw_df.columns else add_line_numbers(raw_df)
    if line_format.own_headers:
        sort_key = F.struct(
            *(name for name in ("line_no", "line_id") if name in lines_df.columns)
        )
        lines_df = skew_safe_lookup_join(
            lines_df,
            lines_df.groupBy("file_name").agg(
                F.min_by("line", sort_key).alias("header")
            ),
            "file_name",
        )
    parsed_df = parse_lines(lines_df, line_format).drop("header", "encodable")
    return parsed_df.withColumns(
        {
            "reason": F.when(is_rejected(), F.col("status")),
            "line": F.when(is_rejected(), F.make_valid_utf8("line")),
        }
    )


def load_into(
    draft: PendingVersion,
    files: TextFiles,
    line_format: LineFormat,
    table: str,
    quarantine: str = QUARANTINE,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> LoadResult:
    """Parse the files once and write the pending version's ``table`` and ``quarantine`` in a single pass.

    ``finish`` is an optional transform for the columns of the parsed rows. If the expected line count is known, the
    accepted, header and rejected counts must add up to it.
    """
    lines_df = classify_lines(files.scan(draft.spark.read), line_format)
    lines_df = finish(lines_df) if finish else lines_df
    data_cols = [
        name for name in lines_df.columns if name not in ("status", *QUARANTINE_COLUMNS)
    ]
    headers_table = f"{table}_headers"
    lineage_cols = ["file_name", "line_no"]
    columns_by_table = {
        table: [*data_cols, *lineage_cols],
        headers_table: lineage_cols,
        quarantine: QUARANTINE_COLUMNS,
    }
    status = F.col("status")
    row_counts = draft.write_apart(
        lines_df,
        F.when(status == ACCEPTED, table)
        .when(status == HEADER, headers_table)
        .otherwise(quarantine),
        columns_by_table,
    )
    if files.n_lines not in (None, sum(row_counts.values())):
        raise OSError(
            f"{files.path} should hold {files.n_lines} lines, but {sum(row_counts.values())} were read"
        )
    if row_counts[quarantine]:
        _log.warning(
            "%d lines do not fit the format; see %s/%s",
            row_counts[quarantine],
            draft.path,
            quarantine,
        )
    counts = {
        "n_accepted": row_counts[table],
        "n_header": row_counts[headers_table],
        "n_rejected": row_counts[quarantine],
    }
    return LoadResult(draft.table(table), draft.table(quarantine), counts)


def ingest(
    spark: SparkSession,
    files: TextFiles,
    line_format: LineFormat,
    output_dir: str,
    strict: bool = False,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Publish the typed table and its quarantine to ``output_dir``, replacing any earlier load, and return the table.

    With ``strict``, a rejected line raises :class:`RejectedLineError` and nothing is published. The line counts from
    :class:`LoadResult` are recorded in the version's ``notes``.
    """
    draft = PendingVersion(spark, output_dir)
    result = load_into(draft, files, line_format, line_format.table, finish=finish)
    if strict and (
        first_rejected := result.quarantine.orderBy("file_name", "line_no").first()
    ):
        raise RejectedLineError(
            f"{first_rejected.file_name}, line {first_rejected.line_no}: {first_rejected.reason}"
        )
    draft.commit(source=files.path, encoding=files.encoding, **result.counts)
    return result.table
