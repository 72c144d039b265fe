"""Tests for the block-wise EOS token scan against a sequential read of each file."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from tastetrail.llm.token_counts import document_lengths, list_token_files
from tests.compare import assert_rows_equal

EOS_TOKEN_ID = 7
# Synthetic token files. 1792 is the EOS token ID with its two bytes swapped.
FILES = {
    "random": np.random.default_rng(0).integers(0, 12, 500).tolist(),
    "empty": [],
    "only ends": [EOS_TOKEN_ID] * 9,
    "no end": [1792] * 20,
    "long": [1] * 300 + [EOS_TOKEN_ID, 2, EOS_TOKEN_ID],
    "ends on borders": [1, 1, 1, EOS_TOKEN_ID, EOS_TOKEN_ID, 1, 1, EOS_TOKEN_ID, 1],
}


def reference_document_spans(ids):
    start = 0
    for position, token in enumerate(ids):
        if token == EOS_TOKEN_ID:
            yield start, position - start, True
            start = position + 1
    if start < len(ids):
        yield start, len(ids) - start, False


@pytest.mark.parametrize(
    "dtype, header, block_tokens", [("<u2", 0, 4), (">u4", 3, 1), ("<u2", 0, 10**6)]
)
def test_merges_documents_across_block_boundaries(
    spark, tmp_path, dtype, header, block_tokens
):
    for name, ids in FILES.items():
        (tmp_path / f"{name}.bin").write_bytes(
            b"\x07" * header + np.array(ids, dtype).tobytes()
        )
    listing_df = list_token_files(spark, str(tmp_path))
    edge_case_df = spark.sql(
        "SELECT * FROM VALUES (NULL, 8L), ('gone.bin', NULL), ('empty.bin', 0L)"
    )
    files_df = (
        listing_df.union(listing_df)
        .union(edge_case_df)
        .selectExpr("*", "'x' AS first", "'x' AS ends")
    )
    lengths_df = document_lengths(files_df, EOS_TOKEN_ID, dtype, header, block_tokens)
    expected = [
        (f"file:{tmp_path}/{name}.bin", ordinal, *span)
        for name, ids in FILES.items()
        for ordinal, span in enumerate(reference_document_spans(ids))
    ]
    assert_rows_equal(lengths_df, expected)


def test_handles_empty_directory_and_rejects_truncated_token_id(spark, tmp_path):
    assert (
        document_lengths(list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID).collect()
        == []
    )
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(SparkRuntimeException, match="cut.bin does not hold whole"):
        document_lengths(list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID)
