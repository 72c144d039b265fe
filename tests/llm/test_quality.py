"""Tests for positive-unlabeled (PU) learning: risk minimization, class prior, edge cases and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tastetrail.llm import quality, queries
from tastetrail.llm.quality_features import CHARACTER_CLASSES, FEATURES, measure
from tastetrail.llm.tables import read_corpus_table
from tastetrail.llm.texts import build_character_class_table
from tests.llm.corpus import (
    make_dataframe,
    make_corrupted_text,
    make_prose,
    write_tables,
)


def test_features_match_hand_computed_values():
    texts = pa.array(["", "Go go go 42\nGo go go 42\nStop.", " "])
    features = measure(texts, build_character_class_table(*CHARACTER_CLASSES.values()))
    actual = dict(zip(FEATURES, features[1]))
    expected = {
        "capitals": (3 / 30) ** 0.5,
        "digits": (4 / 30) ** 0.5,
        "letterless_words": 2 / 9,
        "commonest_word": 3 / 9,
        "repeated_words": 5 / 9,
        "repeated_pairs": 3 / 8,
        "repeated_lines": 1 / 3,
        "unfinished_lines": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert np.isfinite(features).all()


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_minimizes_non_negative_risk(prior):
    """A prior of 0.9 (true value 0.6) drives the unbiased negative-class risk below zero, triggering the correction."""
    rng = np.random.default_rng(0)
    features = rng.normal(0, 0.1, (500, len(FEATURES)))
    trusted = np.arange(500) < 100
    features[300:, 0] += 1
    weights = quality.minimise_risk(
        lambda coefs: quality.mean_losses(
            quality.compute_loss_sums(features, trusted, coefs)
        ),
        lambda losses: quality.non_negative_risk(losses, prior),
    )

    def compute_risk(coefs):
        margin = features @ coefs[:-1] + coefs[-1]
        positive_loss = np.log1p(np.exp(-margin))
        negative_loss = np.log1p(np.exp(margin))
        penalty = (
            (quality.RIDGE_FLOOR + quality.RIDGE_PER_DOCUMENT / 100) * coefs @ coefs / 2
        )
        return (
            prior * positive_loss[trusted].mean()
            + max(0, negative_loss.mean() - prior * negative_loss[trusted].mean())
            + penalty
        )

    perturbed_risks = [
        compute_risk(weights + rng.normal(0, scale, len(weights)))
        for scale in (0.01, 0.1, 1)
        for _ in range(200)
    ]
    assert compute_risk(weights) < min(perturbed_risks) + 2 * quality.RISK_TOLERANCE


def test_filters_low_quality_text_without_negative_labels_with_edge_case_rows(spark):
    clean_rows = [(n, make_prose(n, 40 + n % 90)) for n in range(1400)] + [
        (None, make_prose(-1)),
        (2001, make_prose(-2, 100_000)),
    ]
    rows = [
        *clean_rows,
        clean_rows[7],
        *((n, make_corrupted_text(n)) for n in range(1400, 2000)),
        (2002, None),
        (2003, ""),
    ]
    docs_df = make_dataframe(spark, "documents", rows)
    trusted_df = make_dataframe(
        spark, "labels", [(n,) for n in [*range(0, 1400, 3), 0, None, 9999]]
    )
    features_df = quality.extract_document_features(docs_df, trusted_df)
    assert (
        features_df.count() == len(rows)
        and features_df.filter("trusted").count() == 467
    )
    assert (
        features_df.filter("doc_id > 2001").select("features").distinct().count() == 1
    )

    model = quality.fit_quality_model(features_df)
    assert model.prior == pytest.approx(0.7, abs=0.07)
    retained_rows = quality.filter_by_quality(
        docs_df.filter("text != ''"), model
    ).collect()
    assert retained_rows == docs_df.collect()[: len(clean_rows) + 1]


def test_training_ignores_held_out_and_negative_labels(spark, tmp_path):
    labels = [(n, int(zlib.crc32(str(n).encode()) % 5 == 0)) for n in range(30)]
    data_dir = write_tables(
        tmp_path / "some",
        documents=[(n, make_prose(n)) for n in range(30)],
        labels=[*labels, (3, None)],
    )
    assert sorted(queries.quality_scores(spark, data_dir).collect()) == [
        (n, bool(held_out), 0.5, 1) for n, held_out in labels
    ]
    assert (
        queries.quality_scores(spark, write_tables(tmp_path / "none")).collect() == []
    )


def test_handles_single_trusted_document(spark):
    docs_df = make_dataframe(spark, "documents", [(1, make_prose(1))])
    assert quality.score_documents(docs_df, docs_df).first().score >= quality.MIN_SCORE


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored_df = queries.quality_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out_df = scored_df.filter("held_out").selectExpr(
        "quality", "int(predicted = quality) AS hit"
    )
    recall_df = held_out_df.groupBy("quality").avg("hit")
    assert [recall > 0.95 for _, recall in recall_df.collect()] == [True, True]
