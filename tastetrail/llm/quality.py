"""Positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled documents with no negative labels.

The corpus is a mixture of good and bad text. Given the positive class ``prior``, the risk on bad text equals the
risk on the whole corpus minus ``prior`` times the risk on the trusted documents. The model minimises this unbiased
estimate, clamped to be non-negative (Kiryo, Niu, du Plessis and Sugiyama 2017). The prior is estimated with best bin
estimation (Garg et al. 2021).

Training uses the full dataset without sampling. Features are extracted once; each Newton step is then one pass over
the materialized features, in which every task returns a few small matrices.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.functions import ragged
from tastetrail.functions.hashing import hash_bucket
from tastetrail.llm.quality_features import FEATURES, quality_features
from tastetrail.operators.skew import skew_safe_lookup_join
from tastetrail.workspace import materialize_as_parquet

MIN_SCORE = 0.3
# The L2 regularisation strength is a floor plus a term that decays with the number of trusted documents.
RIDGE_FLOOR, RIDGE_PER_DOCUMENT = 1e-4, 0.05
# Newton's method stops when the predicted decrease in risk falls below this tolerance.
RISK_TOLERANCE = 1e-4
RANKING_BINS = 1000
# Maximum tasks per pass over the features. Limits the partial sums collected to the driver to about 55 MB.
MAX_TASKS = 4096
_N_WEIGHTS = len(FEATURES) + 1


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights (one per entry of ``FEATURES``, then the intercept) and the estimated class prior."""

    weights: tuple[float, ...]
    prior: float

    def score(self, features: Column) -> Column:
        """Return the probability that a text with these features is good."""
        *coefficients, intercept = self.weights
        margin = sum(
            (features[i].cast("double") * coef for i, coef in enumerate(coefficients)),
            F.lit(intercept),
        )
        return 1 / (1 + F.exp(-margin))


class Risk(NamedTuple):
    """The value, gradient and Hessian of a risk function at a given weight vector."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def after(self, step: np.ndarray) -> float:
        """Return the value predicted by the quadratic approximation after taking ``step``."""
        return self.value + step @ (self.gradient + self.hessian @ step / 2)


class Losses(NamedTuple):
    """Mean logistic losses for labelling trusted documents as good, trusted ones as bad, and all documents as bad."""

    trusted_good: Risk
    trusted_bad: Risk
    all_bad: Risk
    n_trusted: int


def extract_document_features(docs: DataFrame, trusted_df: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``features`` and ``trusted`` for each row of ``docs``, using its full ``text``.

    ``trusted_df`` lists the ``doc_id`` of documents known to be good; its null, duplicate and unknown ids have no
    effect. A null text is treated as empty, a null id as unlabelled, and other columns are ignored.
    """
    features_df = docs.select("doc_id", quality_features("text").alias("features"))
    flags_df = trusted_df.select("doc_id", F.lit(True).alias("trusted")).distinct()
    return materialize_as_parquet(
        skew_safe_lookup_join(features_df, flags_df, "doc_id", "left").fillna(
            False, ["trusted"]
        )
    )


def fit_quality_model(
    features_df: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit a model on all rows from :func:`extract_document_features`, estimating ``prior`` if it is not given.

    If there are no trusted documents, the returned model scores every text as 0.5.
    """
    if features_df.filter("trusted").isEmpty():
        return QualityModel((0.0,) * _N_WEIGHTS, 0.5)
    prior = estimate_prior(features_df) if prior is None else prior
    weights = minimise_risk(
        lambda weights: _compute_losses(features_df, weights),
        lambda losses: non_negative_risk(losses, prior),
    )
    return QualityModel(tuple(weights.tolist()), prior)


def score_documents(docs: DataFrame, trusted_df: DataFrame) -> DataFrame:
    """Fit a model and return ``doc_id`` and ``score`` for each row.

    Identical texts get the same score. Empty input produces empty output.
    """
    features_df = extract_document_features(docs, trusted_df)
    return features_df.select(
        "doc_id", fit_quality_model(features_df).score(F.col("features")).alias("score")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, unchanged and without a shuffle."""
    return docs.filter(model.score(quality_features("text")) >= min_score)


def non_negative_risk(losses: Losses, prior: float) -> list[Risk]:
    """Return two convex risks whose maximum is ``prior * trusted_good + max(0, all_bad - prior * trusted_bad)``."""
    positive_risk = _combine_risks((prior, losses.trusted_good))
    return [
        positive_risk,
        _combine_risks(
            (1, positive_risk), (1, losses.all_bad), (-prior, losses.trusted_bad)
        ),
    ]


def estimate_prior(features_df: DataFrame) -> float:
    """Estimate the fraction of good documents.

    A model is trained on half of the texts to rank trusted documents first, then used to rank the held-out half.
    """
    is_train = hash_bucket(2, "features") == 0
    weights = minimise_risk(
        lambda weights: _compute_losses(features_df.filter(is_train), weights),
        lambda losses: [_combine_risks((1, losses.trusted_good), (1, losses.all_bad))],
    )
    ranker = QualityModel(tuple(weights.tolist()), 0.5)
    score_bin = F.floor((1 - ranker.score(F.col("features"))) * RANKING_BINS)
    bin_counts = (
        features_df.filter(~is_train)
        .groupBy(score_bin)
        .agg(F.count_if("trusted"), F.count("*"))
        .collect()
    )
    _, n_trusted, n_all = np.array(sorted(bin_counts), float).reshape(-1, 3).T
    return best_bin_prior(n_trusted, n_all)


def best_bin_prior(n_trusted: np.ndarray, n_all: np.ndarray) -> float:
    """Estimate the prior from bin counts in descending score order. Return 0.5 if there are no trusted documents.

    If every document above a score cutoff is good, the fraction of the corpus above it divided by the fraction of
    trusted documents above it equals the prior; otherwise the ratio is higher. This selects the cutoff with the
    smallest upper confidence bound and returns its lower bound, because underestimating the prior only slightly
    lowers the scores of good text, while overestimating it lets bad text pass the filter.
    """
    if not n_trusted.any():
        return 0.5
    top_trusted, top_all = (
        np.cumsum(counts)[n_trusted > 0] / counts.sum() for counts in (n_trusted, n_all)
    )
    error = 1 / math.sqrt(n_trusted.sum()) + 1 / math.sqrt(n_all.sum())
    best_bin = np.argmin((top_all + error) / top_trusted)
    return float(min(top_all[best_bin] / top_trusted[best_bin], 1) / (1 + error / 2))


def minimise_risk(
    loss_fn: Callable[[np.ndarray], Losses], risk_fn: Callable[[Losses], Sequence[Risk]]
) -> np.ndarray:
    """Minimise the maximum of one or two convex risks, plus the ridge penalty, using damped Newton's method."""

    def evaluate_risks(weights: np.ndarray) -> list[Risk]:
        losses = loss_fn(weights)
        ridge = RIDGE_FLOOR + RIDGE_PER_DOCUMENT / max(losses.n_trusted, 1)
        penalty = Risk(weights @ weights / 2, weights, np.eye(_N_WEIGHTS))
        return [_combine_risks((1, risk), (ridge, penalty)) for risk in risk_fn(losses)]

    weights, damping = np.zeros(_N_WEIGHTS), 1.0
    risks = evaluate_risks(weights)
    while True:
        step, objective = damping * _newton_step(risks[0], risks[-1]), max(
            risk.value for risk in risks
        )
        if objective - max(risk.after(step) for risk in risks) < RISK_TOLERANCE:
            return weights
        trial_risks = evaluate_risks(weights + step)
        if max(risk.value for risk in trial_risks) < objective:
            weights, risks, damping = weights + step, trial_risks, min(1.0, 2 * damping)
        else:
            damping /= 2


def compute_loss_sums(
    features: np.ndarray, is_trusted: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return one row per loss in :class:`Losses`, with the count, value, gradient and Hessian summed over a batch."""
    inputs = np.column_stack([features, np.ones(len(features))])
    rows = []
    for signed_inputs in (-inputs[is_trusted], inputs[is_trusted], inputs):
        loss = np.logaddexp(0, signed_inputs @ weights)
        sigmoid = -np.expm1(-loss)
        hessian = (signed_inputs.T * (sigmoid * (1 - sigmoid))) @ signed_inputs
        rows.append(
            np.concatenate(
                [
                    [len(signed_inputs), loss.sum()],
                    sigmoid @ signed_inputs,
                    hessian.ravel(),
                ]
            )
        )
    return np.stack(rows)


def mean_losses(sums: np.ndarray) -> Losses:
    """Convert the aggregated output of :func:`compute_loss_sums` to mean losses."""
    means = sums[:, 1:] / np.maximum(sums[:, :1], 1)
    risks = (
        Risk(
            row[0],
            row[1 : 1 + _N_WEIGHTS],
            row[1 + _N_WEIGHTS :].reshape(_N_WEIGHTS, _N_WEIGHTS),
        )
        for row in means
    )
    return Losses(*risks, n_trusted=int(sums[0, 0]))


def _compute_losses(features_df: DataFrame, weights: np.ndarray) -> Losses:
    zero_sums = compute_loss_sums(
        np.empty((0, len(FEATURES))), np.empty(0, bool), weights
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_sums = (
            compute_loss_sums(
                ragged.to_matrix(b["features"]), b["trusted"].to_numpy(False), weights
            )
            for b in batches
        )
        yield pa.record_batch({"sums": [sum(batch_sums, zero_sums).tobytes()]})

    partition_sums = (
        features_df.select("features", "trusted")
        .coalesce(MAX_TASKS)
        .mapInArrow(aggregate_partition, "sums binary")
        .collect()
    )
    return mean_losses(
        sum(
            (
                np.frombuffer(row.sums).reshape(zero_sums.shape)
                for row in partition_sums
            ),
            zero_sums,
        )
    )


def _combine_risks(*terms: tuple[float, Risk]) -> Risk:
    return Risk(
        *(
            sum(factor * risk[i] for factor, risk in terms)
            for i in range(len(Risk._fields))
        )
    )


def _newton_step(risk_a: Risk, risk_b: Risk) -> np.ndarray:
    """Return the step that minimises the maximum of two quadratics, found by bisection on their mixing weight."""
    low, high = 0.0, 1.0
    while True:
        alpha = (low + high) / 2
        combined = _combine_risks((1 - alpha, risk_a), (alpha, risk_b))
        step = -np.linalg.solve(combined.hessian, combined.gradient)
        if high - low < 1e-9:
            return step
        low, high = (
            (alpha, high) if risk_b.after(step) > risk_a.after(step) else (low, alpha)
        )
