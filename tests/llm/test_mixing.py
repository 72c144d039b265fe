"""Tests for data mixing: hand-computed targets, even interleaving, edge cases and a query plan free of Python UDFs."""

from collections import Counter

import pytest

from tastetrail.llm.mixing import MixParams, plan_mixture
from tests.brute_force import group_by_key
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import make_dataframe

PARAMS = MixParams(block_words=8)
# Sources sort by code point, nulls last ("" < "B" < "a" < "é" < null), so their weights are 5, 2, 1, 5, 2.
# Of the 6,000 words, "" and "é" are capped at 30 and 0. Redistributing their excess pushes "B" over its cap
# of 1,800 too, and the other two sources split the remaining 4,170 in a 1:2 ratio.
SIZES = {"": 10, "B": 600, "a": 4390, "é": 0, None: 1000}
TARGETS = {"": 30, "B": 1800, "a": 1390, "é": 0, None: 2780}
ROWS = [
    (0, "no break\tone\r\ntwo\x0bthree\x0cfour " * 2, None, ""),
    *((1, "w " * 20, None, "B") for _ in range(30)),
    *((n, "w " * 10, None, "a") for n in range(100, 539)),
    *((n, text, None, "é") for n, text in ((2, None), (3, ""), (3, ""), (4, " \n"))),
    (None, "w " * 1000, None, None),
]


@pytest.fixture(scope="module")
def mixture(spark):
    return plan_mixture(make_dataframe(spark, "documents", ROWS), PARAMS)


def test_sources_meet_targets_within_document_repeat_limits(mixture):
    usage = mixture.usage().collect()
    assert Counter(row.doc_id for row in usage) == Counter(row[0] for row in ROWS)
    assert {row.source: row.source_size for row in usage} == SIZES
    assert {row.source: row.target for row in usage} == pytest.approx(TARGETS)
    by_source = group_by_key((row.source, row.taken) for row in usage)
    assert {
        source: sum(word_counts) for source, word_counts in by_source.items()
    } == TARGETS
    assert all(row.taken <= row.size * (1 if row.source == "a" else 3) for row in usage)
    assert (
        250
        < sum(row.doc_id for row in usage if row.source == "a" and row.taken) / 139
        < 390
    )


def test_blocks_are_equal_sized_and_interleaved_proportionally(mixture):
    blocks = group_by_key(
        (row.slot, row)
        for row in sorted(mixture.pieces().collect(), key=lambda row: row[:2])
    )
    source_order = [pieces[0].source_key for pieces in blocks.values()]
    totals, seen = Counter(source_order), Counter()
    for n, (source, pieces) in enumerate(zip(source_order, blocks.values()), 1):
        seen[source] += 1
        end_offsets = [piece.position + piece.n_words for piece in pieces]
        assert [piece.position for piece in pieces] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] == 8 or seen[source] == totals[source]
        assert all(
            abs(seen[key] - n * total / len(source_order)) < 3
            for key, total in totals.items()
        )


def test_result_is_independent_of_partitioning_and_join_strategy(
    spark, configure, mixture, no_broadcasts
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    usage_df = plan_mixture(
        make_dataframe(spark, "documents", ROWS[::-1]).repartition(3), PARAMS
    ).usage()
    assert_rows_equal(usage_df, collect_rows(mixture.usage()))
    plan = usage_df._jdf.queryExecution().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Pandas", "Arrow", "NestedLoop", "Broadcast")
    )


def test_whole_documents_are_repeated_or_dropped(mixture):
    mixed_df = mixture.whole_documents().select("row.*")
    assert mixed_df.columns == mixture.docs.columns
    assert Counter(row.source for row in mixed_df.collect()) == {
        "": 3,
        "B": 90,
        "a": 139,
        None: 3,
    }


@pytest.mark.parametrize("share, moves_texts", [(1.0, False), (0.2, True)])
def test_shuffles_texts_only_when_source_cutoff_splits_duplicate_rows(
    spark, share, moves_texts
):
    mixture = plan_mixture(
        make_dataframe(spark, "documents", ROWS), MixParams(share=share, block_words=8)
    )
    unordered_df = mixture.unordered_documents()
    assert (
        "hashpartitioning" in unordered_df._jdf.queryExecution().toString()
    ) == moves_texts
    assert_rows_equal(
        unordered_df, collect_rows(mixture.whole_documents().select("row.*"))
    )


def test_explicit_source_weights_with_downsampling(spark):
    usage_df = plan_mixture(
        make_dataframe(spark, "documents", ROWS),
        MixParams({"a": 3, None: 1}, share=0.1),
    ).usage()
    assert dict(
        usage_df.where("taken > 0").groupBy("source").sum("taken").collect()
    ) == {"a": 450, None: 150}


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, None)], [(1, 0, 0, 0.0, 0, None, None)])]
)
def test_handles_empty_input_and_null_text(spark, rows, expected):
    assert_rows_equal(
        plan_mixture(make_dataframe(spark, "documents", rows)).usage(), expected
    )
