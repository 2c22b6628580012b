"""Calibrated logistic regression on hashed n-grams, fitted on a bounded sample of labelled rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, octet_length, row_number, when

from modelmill.functions.hashing import seeded_hash
from modelmill.llm.corpus import Corpus, text_or_empty
from modelmill.llm.ngram_features import FEATURE_BITS, HashedNgrams, SparseRows
from modelmill.llm.optimize import minimize
from modelmill.llm.texts import iter_slices
from modelmill.operators.ordering import first_rows

NUM_FOLDS = 3

_PENALTY = 0.003
_SMOOTHING_ENTRIES = 30
_BIAS_SCALE = 0.1
_FIT_SCHEMA = "model string, fold int, weights binary, logits array<double>, labels array<boolean>"


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total untruncated text size of a training sample."""

    rows: int = 4000
    text_bytes: int = 12 << 20


@dataclass(frozen=True)
class Classifier:
    """A linear model that outputs calibrated log odds; `prior` is the log odds of the class prior."""

    features: HashedNgrams
    weights: np.ndarray
    bias: float
    prior: float

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return the positive-class log odds for rows produced by `features`."""
        return rows.dot(self.weights).astype(np.float64) + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def labels_by_key(corpus: Corpus, labels: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return `key`, `text_bytes` and boolean labels for documents with any of the named 0/1 labels.

    Labels that are null, neither 0 nor 1, or conflicting for the same id are treated as missing.
    """
    parsed = [
        when(col(name).cast("double").isin(0, 1), col(name).cast("boolean"))
        for name in names
    ]
    agg_exprs = [
        when(F.min(label) == F.max(label), F.min(label)).alias(name)
        for name, label in zip(names, parsed)
    ]
    labels_by_id = (
        labels.groupBy("doc_id").agg(*agg_exprs).dropna(how="all", subset=list(names))
    )
    return corpus.select(
        "doc_id", octet_length(text_or_empty()).alias("text_bytes")
    ).join(labels_by_id, "doc_id")


def sample_labelled_documents(labelled: DataFrame, limits: SampleLimits) -> DataFrame:
    """Draw a deterministic in-memory sample of `labels_by_key` rows within `limits`, and assign each a `fold`."""
    order = [seeded_hash("doc_id", seed="labelled"), col("key")]
    window = Window.orderBy(*order)
    candidates = first_rows(
        labelled.filter(col("text_bytes") <= limits.text_bytes), order, limits.rows
    ).withColumns(
        {
            "text_bytes": F.sum("text_bytes").over(window),
            "fold": row_number().over(window) % NUM_FOLDS,
        }
    )
    sample = candidates.filter(col("text_bytes") <= limits.text_bytes).drop(
        "doc_id", "text_bytes"
    )
    return labelled.sparkSession.createDataFrame(sample.toArrow())


def fit_classifiers(
    examples: DataFrame, features: Mapping[str, HashedNgrams]
) -> dict[str, Classifier]:
    """Fit one classifier per name in `features`, on the size-limited `examples` for that `model`.

    Examples have `model`, `key`, `text`, `label` and `fold`. Each fold is held out once, all fits run
    as parallel tasks, and their weights are averaged. The held-out scores calibrate the average by
    Platt scaling. An example with a null fold, such as a pseudo-labelled one, is never held out.
    A model without examples predicts a probability of 0.5.
    """

    def fit_fold(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        model, fold = (value.as_py() for value in group_key)
        table = pa.Table.from_batches(batches).sort_by("key")
        texts = table["text"].combine_chunks()
        labels = table["label"].to_numpy()
        held_out = table["fold"].fill_null(-1).to_numpy() == fold
        x_train = texts.filter(~held_out)
        x_val = texts.filter(held_out)
        y_train = labels[~held_out]
        weights = _fit_logistic(
            [
                (features[model](x_train[chunk]), y_train[chunk])
                for chunk in iter_slices(x_train)
            ]
        )
        scores = [
            features[model](x_val[chunk]).dot(weights) for chunk in iter_slices(x_val)
        ]
        logits = np.concatenate([[], *scores]) + weights[-1]
        fit = {
            "weights": weights.tobytes(),
            "logits": logits,
            "labels": labels[held_out],
        }
        yield pa.RecordBatch.from_pylist(
            [{"model": model, "fold": np.int32(fold), **fit}]
        )

    replicated = examples.dropna(subset="label").withColumn(
        "left_out", explode(lit(list(range(NUM_FOLDS))))
    )
    grouped = replicated.repartition(
        4 * NUM_FOLDS * len(features), "model", "left_out"
    ).groupBy("model", "left_out")
    fits = (
        grouped.applyInArrow(fit_fold, _FIT_SCHEMA)
        .toArrow()
        .sort_by("fold")
        .to_pylist()
    )
    return {
        name: _calibrate_classifier(
            vectorizer, [fit for fit in fits if fit["model"] == name]
        )
        for name, vectorizer in features.items()
    }


def _log_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    return (
        float(np.sum(np.logaddexp(0, logits) - targets * logits)),
        sigmoid(logits) - targets,
    )


def _fit_logistic(batches: Sequence[tuple[SparseRows, np.ndarray]]) -> np.ndarray:
    """Fit logistic regression on (rows, labels) batches and return the weights followed by the bias.

    Features are scaled by their absolute log-count ratio (Wang and Manning, 2012), so the L2 penalty
    preserves the few discriminative n-grams and shrinks the many that differ by chance.
    """
    num_features = 1 << FEATURE_BITS
    positive_rate = (sum(labels.sum() for _, labels in batches) + 1) / (
        sum(len(labels) for _, labels in batches) + 2
    )
    positive_sums, negative_sums = np.zeros((2, num_features), np.float32)
    for rows, labels in batches:
        rows.add_to(positive_sums, labels / positive_rate)
        rows.add_to(negative_sums, ~labels / (1 - positive_rate))
    num_entries = sum(len(rows.values) for rows, _ in batches)
    smoothing = _SMOOTHING_ENTRIES * (
        sum(rows.values.sum() for rows, _ in batches) / num_entries
        if num_entries
        else 1
    )
    scales = np.abs(np.log((positive_sums + smoothing) / (negative_sums + smoothing)))
    scales = np.append(scales, _BIAS_SCALE).astype(np.float32)
    initial_weights = np.zeros(num_features + 1, np.float32)
    initial_weights[-1] = np.log(positive_rate / (1 - positive_rate))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = initial_weights + params * scales
        loss = 0.0
        gradient = np.zeros_like(params)
        for rows, labels in batches:
            batch_loss, residuals = _log_loss(
                rows.dot(weights).astype(np.float64) + weights[-1], labels
            )
            loss += batch_loss
            rows.add_to(gradient, residuals)
            gradient[-1] += residuals.sum()
        return (
            loss + _PENALTY / 2 * float(np.square(params).sum()),
            gradient * scales + _PENALTY * params,
        )

    return (
        initial_weights + minimize(objective, np.zeros_like(initial_weights)) * scales
    )


def _calibrate_classifier(features: HashedNgrams, fits: Sequence[dict]) -> Classifier:
    if not fits:
        return Classifier(features, np.zeros(1 << FEATURE_BITS, np.float32), 0.0, 0.0)
    logits, labels = (
        np.concatenate([fit[name] for fit in fits]) for name in ("logits", "labels")
    )
    positives = np.count_nonzero(labels)
    negatives = len(labels) - np.count_nonzero(labels)
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    prior = float(np.log((positives + 1) / (negatives + 1)))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _log_loss(params[0] * logits + params[1], targets)
        return loss, np.array([np.sum(residuals * logits), residuals.sum()])

    slope, intercept = minimize(
        objective, np.array([0.0, prior]), tolerance=1e-9
    ).tolist()
    if slope < 0 or not (positives and negatives):
        slope, intercept = 0.0, prior
    mean_weights = np.mean(
        [np.frombuffer(fit["weights"], np.float32) for fit in fits], axis=0
    )
    return Classifier(
        features,
        slope * mean_weights[:-1],
        slope * float(mean_weights[-1]) + intercept,
        prior,
    )
