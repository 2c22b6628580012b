"""Evaluation metrics for binary classifiers.

Examples have a `score` in [0, 1] and a `label` of 0 or 1. `keys` are the grouping columns or aliased
expressions; each group is evaluated separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    rint,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from modelmill.functions.columns import named
from modelmill.functions.predictions import DEFAULT_CONFIDENCE
from modelmill.operators.joins import null_safe_join
from modelmill.operators.ordering import running_totals, with_quantile_range
from modelmill.operators.slices import (
    SliceSpec,
    aggregate_slices,
    expand_slices,
    slice_columns,
    slice_keys,
)
from modelmill.sources.tables import materialize

Keys = Sequence[Column | str]

MIN_PROBABILITY = 1e-15
# A power of two, so that binning is exact. Scores that share a bin differ by less than 0.0001.
ROC_BINS = 2**14


def _count_labels(examples: DataFrame, *keys: Column | str) -> DataFrame:
    positives = F.sum("label")
    return examples.groupBy(*keys).agg(
        positives.alias("positives"), (F.count("*") - positives).alias("negatives")
    )


def _resolve_key_names(examples: DataFrame, keys: Keys) -> list[str]:
    return examples.select(*keys).columns


def outcome_sums(
    positives: Column, negatives: Column, confidence: float = DEFAULT_CONFIDENCE
) -> dict[str, Column]:
    """Build additive aggregates over rows that hold the positive and negative counts for a `score`.

    Sums from separate batches can be combined before `summary_metrics` converts them to rates.
    """
    score = col("score")

    def log_loss(probability: Column) -> Column:
        return -log(greatest(probability, lit(MIN_PROBABILITY)))

    return {
        "example_count": F.sum(positives + negatives),
        "positive_count": F.sum(positives),
        "tp": F.sum(when(score >= confidence, positives).otherwise(0)),
        "fp": F.sum(when(score >= confidence, negatives).otherwise(0)),
        "score_sum": F.sum(score * (positives + negatives)),
        "loss_sum": F.sum(
            positives * log_loss(score) + negatives * log_loss(1 - score)
        ),
    }


def example_sums(confidence: float = DEFAULT_CONFIDENCE) -> dict[str, Column]:
    """Build `outcome_sums` for data with one example per row."""
    return outcome_sums(col("label"), 1 - col("label"), confidence)


def _precision_recall_f1(
    tp: Column, fp: Column, positives: Column
) -> dict[str, Column]:
    return {
        "precision": try_divide(tp, tp + fp),
        "recall": try_divide(tp, positives),
        "f1_score": try_divide(2 * tp, tp + fp + positives),
    }


def summary_metrics(sums: dict[str, Column]) -> dict[str, Column]:
    """Derive the non-ranking metrics from `outcome_sums`. A zero denominator yields null."""
    count = sums["example_count"]
    positives = sums["positive_count"]
    return {
        "example_count": count,
        "label_mean": positives / count,
        "score_mean": sums["score_sum"] / count,
        "accuracy": (sums["tp"] + count - positives - sums["fp"]) / count,
        **_precision_recall_f1(sums["tp"], sums["fp"], positives),
        "log_loss": sums["loss_sum"] / count,
    }


def _count_labels_by_score(examples: DataFrame, keys: Keys) -> DataFrame:
    """Count labels per group and distinct score, adding a `score_range` bucket that sorts high scores first.

    Tied scores are aggregated before the shuffle, and buckets stay balanced even when scores are skewed.
    """
    counts = materialize(_count_labels(examples, *keys, "score"), "score-counts")
    bucketed = with_quantile_range(counts, "score", "score_range")
    return bucketed.withColumn("score_range", -col("score_range").cast("int"))


def threshold_table(examples: DataFrame, keys: Keys) -> DataFrame:
    """Compute exact confusion counts at every distinct score of each group.

    Each row has the `positives` and `negatives` at its score, the `tp` and `fp` with that score as
    an inclusive threshold, and the group's `total_positives` and `total_negatives`.
    """
    totals = running_totals(
        _count_labels_by_score(examples, keys),
        groups=_resolve_key_names(examples, keys),
        order=[desc("score")],
        ranges=col("score_range"),
        sums=["positives", "negatives"],
    )
    return totals.drop("score_range").withColumnsRenamed(
        {"running_positives": "tp", "running_negatives": "fp"}
    )


def _roc_auc() -> Column:
    """Compute ROC AUC as the fraction of concordant positive-negative pairs, counting ties as half."""
    positives = col("positives")
    negatives = col("negatives")
    concordant_pairs = F.sum(negatives * (col("tp") - positives / 2))
    return try_divide(
        concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
    )


def ranking_metrics(
    examples: DataFrame, keys: Keys, confidence: float = DEFAULT_CONFIDENCE
) -> DataFrame:
    """Compute `summary_metrics` plus the exact `au_roc` and `au_prc` per group."""
    positives, tp = col("positives"), col("tp")
    metrics = {
        **summary_metrics(outcome_sums(positives, col("negatives"), confidence)),
        "au_roc": _roc_auc(),
        "au_prc": try_divide(
            F.sum(positives * (tp / (tp + col("fp")))), F.sum(positives)
        ),
    }
    return (
        threshold_table(examples, keys)
        .groupBy(*_resolve_key_names(examples, keys))
        .agg(*named(metrics))
    )


def roc_metrics(
    examples: DataFrame, keys: Keys, confidence: float = DEFAULT_CONFIDENCE
) -> DataFrame:
    """Compute `summary_metrics` plus the exact `au_roc` per group.

    Concordant pairs are counted within each score bucket and then across buckets. Unlike
    `ranking_metrics`, this does not need a running total at every score.
    """
    key_names = _resolve_key_names(examples, keys)
    positives = col("positives")
    negatives = col("negatives")
    sums = outcome_sums(positives, negatives, confidence)

    def count_positives_above(order: Column, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(positives).over(window) - positives

    bucket_totals = (
        _count_labels_by_score(examples, keys)
        .withColumn(
            "above", count_positives_above(desc("score"), "score_range", *key_names)
        )
        .groupBy("score_range", *key_names)
        .agg(
            *named(sums),
            F.sum(positives).alias("positives"),
            F.sum(negatives).cast("double").alias("negatives"),
            F.sum(negatives * (col("above") + positives / 2)).alias("ordered_inside"),
        )
    )
    concordant_pairs = F.sum(col("ordered_inside") + negatives * col("above"))
    metrics = summary_metrics({name: F.sum(name) for name in sums})
    metrics["au_roc"] = try_divide(
        concordant_pairs, F.sum(positives) * F.sum(negatives)
    )
    cumulative = bucket_totals.withColumn(
        "above", count_positives_above(col("score_range"), *key_names)
    )
    return cumulative.groupBy(*key_names).agg(*named(metrics))


def evaluate_slices(
    examples: DataFrame,
    specs: Sequence[SliceSpec],
    by: Sequence[str] = (),
    ranking: bool = True,
    confidence: float = DEFAULT_CONFIDENCE,
    **extra_metrics: Column,
) -> DataFrame:
    """Compute the standard metrics and any `extra_metrics` aggregates for every slice of each group.

    With `ranking=False`, ROC AUC is omitted and only a single aggregation is needed.
    """
    if not ranking:
        standard_metrics = summary_metrics(example_sums(confidence))
        return aggregate_slices(
            examples, specs, by, **standard_metrics, **extra_metrics
        )
    keys = [*by, *slice_columns(specs)]
    metrics = roc_metrics(expand_slices(examples, specs), keys, confidence)
    if not extra_metrics:
        return metrics
    extra = aggregate_slices(examples, specs, by, **extra_metrics)
    return null_safe_join(metrics, extra, [*by, *slice_keys(specs)])


def binned_roc_auc(examples: DataFrame, keys: Keys, bins: int = ROC_BINS) -> DataFrame:
    """Approximate ROC AUC using `bins` equal-width bins, treating scores in the same bin as tied.

    Each group is reduced to at most `bins` + 1 rows before the shuffle, regardless of its size.
    """
    key_names = _resolve_key_names(examples, keys)
    counts = _count_labels(examples, *keys, floor(col("score") * bins).alias("bin_no"))
    desc_window = Window.partitionBy(*key_names).orderBy(desc("bin_no"))
    return (
        counts.withColumn("tp", F.sum("positives").over(desc_window))
        .groupBy(*key_names)
        .agg(
            F.sum("positives").alias("positive_count"),
            F.sum("negatives").alias("negative_count"),
            _roc_auc().alias("au_roc"),
        )
    )


def threshold_curve(examples: DataFrame, keys: Keys, steps: int = 100) -> DataFrame:
    """Compute confusion counts and rates per group at each threshold `step` / `steps`, from 0 to 1."""
    key_names = _resolve_key_names(examples, keys)
    # In floating point 0.29 * 100 is just below 29, so round to the nearest step and check its threshold.
    nearest_step = rint(col("score") * steps).cast("int")
    floor_step = nearest_step - (col("score") < nearest_step / steps).cast("int")
    counts = _count_labels(examples, *keys, floor_step.alias("reached"))
    step_entries = collect_list(struct("reached", struct("positives", "negatives")))
    grid = (
        counts.groupBy(*key_names)
        .agg(map_from_entries(step_entries).alias("by_step"))
        .withColumn("step", explode(sequence(lit(0), lit(steps))))
        .select(*key_names, "step", try_element_at("by_step", col("step")).alias("at"))
    )
    group_window = Window.partitionBy(*key_names)
    desc_window = group_window.orderBy(desc("step"))
    tp, fp = (
        zeroifnull(F.sum(name).over(desc_window))
        for name in ("at.positives", "at.negatives")
    )
    positives = F.sum("at.positives").over(group_window)
    negatives = F.sum("at.negatives").over(group_window)
    columns = {
        "tp": tp,
        "fp": fp,
        "tn": negatives - fp,
        "fn": positives - tp,
        "false_positive_rate": try_divide(fp, negatives),
        **_precision_recall_f1(tp, fp, positives),
    }
    return grid.select(*key_names, "step", *named(columns))


def select_operating_points(
    examples: DataFrame,
    keys: Keys,
    confidence: float = DEFAULT_CONFIDENCE,
    min_precision: float = 0.9,
    min_recall: float = 0.9,
) -> DataFrame:
    """Select one threshold per rule from each group's scores and return it with its exact rates.

    'confidence' takes the lowest score at or above `confidence`. 'recall_at_precision' and
    'precision_at_recall' maximise one rate while the other meets its minimum, and prefer the higher
    threshold on ties. Groups without positives are excluded.
    """
    key_names = _resolve_key_names(examples, keys)
    score = col("score")
    rates = _precision_recall_f1(col("tp"), col("fp"), col("total_positives"))
    precision = rates["precision"]
    recall = rates["recall"]
    objectives = {
        "confidence": when(score >= confidence, -score),
        "recall_at_precision": when(precision >= min_precision, recall),
        "precision_at_recall": when(recall >= min_recall, precision),
    }

    def select_best_point(objective: Column) -> Column:
        point = struct(
            objective.alias("merit"), score.alias("threshold"), *named(rates)
        )
        return F.max(when(objective.isNotNull(), point))

    return (
        threshold_table(examples, keys)
        .filter(col("total_positives") > 0)
        .groupBy(*key_names)
        .agg(
            *[
                select_best_point(objective).alias(rule)
                for rule, objective in objectives.items()
            ]
        )
        .unpivot(key_names, list(objectives), "rule_name", "point")
        .select(*key_names, "rule_name", "point.*")
        .drop("merit")
    )


def calibration_bins(examples: DataFrame, keys: Keys, bins: int = 10) -> DataFrame:
    """Compute the count, mean score and mean label for each non-empty score bin of each group."""
    bin_index = least(floor(col("score") * bins), lit(bins - 1)).cast("int")
    return examples.groupBy(*keys, bin_index.alias("bin_no")).agg(
        F.count("*").alias("example_count"),
        avg("score").alias("score_mean"),
        avg("label").alias("label_mean"),
    )
