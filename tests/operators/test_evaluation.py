import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, count, expr, lit

from modelmill.operators import attribution, binary_metrics, multiclass_metrics
from modelmill.operators.comparison import rank_models
from modelmill.operators.regression_metrics import regression_metrics
from modelmill.operators.slices import OVERALL, SliceSpec, aggregate_slices
from tests.support import NAN, assert_same_rows, table, collect_tuples

EXAMPLES_SCHEMA = "group string, score double, label int"


@pytest.mark.parametrize(
    "measure", [binary_metrics.ranking_metrics, binary_metrics.roc_metrics]
)
def test_roc_auc_matches_pairwise_reference(spark, measure):
    rng = random.Random(0)
    scores = [rng.choice([0.0, 0.5, 1.0, rng.random()]) for _ in range(600)]
    rows = [
        (rng.choice([None, "a"]), score, int(rng.random() < score)) for score in scores
    ]
    metrics = measure(table(spark, EXAMPLES_SCHEMA, rows), ["group"])
    for group, auc in collect_tuples(metrics.select("group", "au_roc")):
        positive_scores, negative_scores = (
            [s for g, s, y in rows if (g, y) == (group, label)] for label in (1, 0)
        )
        assert auc == pytest.approx(
            (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1)
            / 2
        )


def test_single_class_gives_null_metrics_and_log_loss_is_clipped(spark):
    examples = table(
        spark, EXAMPLES_SCHEMA, [("negative", 0.0, 0), ("positive", 0.0, 1)]
    )
    metrics = binary_metrics.ranking_metrics(examples, ["group"])
    assert_same_rows(
        collect_tuples(
            metrics.select(
                "group", "au_roc", "au_prc", "precision", "recall", "log_loss"
            )
        ),
        [
            ("negative", None, None, None, None, 0.0),
            ("positive", None, 1.0, None, 0.0, -math.log(1e-15)),
        ],
    )


def test_null_slice_is_distinct_from_overall_slice(spark):
    specs = [
        OVERALL,
        SliceSpec("by", ["group"]),
        SliceSpec("only_a", fixed={"group": "a"}),
    ]
    examples = table(
        spark, EXAMPLES_SCHEMA, [(None, 0.2, 0), ("a", 0.9, 1), ("a", 0.1, 0)]
    )
    metrics = binary_metrics.evaluate_slices(examples, specs, named=count("group"))
    assert_same_rows(
        collect_tuples(
            metrics.select("slice_spec", "group", "example_count", "au_roc", "named")
        ),
        [
            ("overall", None, 3, 1.0, 2),
            ("by", None, 1, None, 0),
            ("by", "a", 2, 1.0, 2),
            ("only_a", "a", 2, 1.0, 2),
        ],
    )


def test_threshold_comparison_is_inclusive_and_exact(spark):
    thresholds = [step / 100 for step in range(101)]
    rows = [("", s, 1) for s in thresholds] + [
        ("", math.nextafter(s, 0), 0) for s in thresholds[1:]
    ]
    curve = binary_metrics.threshold_curve(
        table(spark, EXAMPLES_SCHEMA, rows), ["group"]
    )
    expected = [(step, 101 - step, 100 - step) for step in range(101)]
    assert sorted(collect_tuples(curve.select("step", "tp", "fp"))) == expected


def test_operating_point_is_null_when_no_threshold_qualifies(spark):
    examples = table(
        spark,
        EXAMPLES_SCHEMA,
        [("a", 0.4, 0), ("a", 0.3, 1), ("a", 0.2, 0), ("b", 0.9, 0)],
    )
    points = binary_metrics.select_operating_points(examples, ["group"]).select(
        "rule_name", "threshold"
    )
    expected = {
        "confidence": None,
        "recall_at_precision": None,
        "precision_at_recall": 0.3,
    }
    assert dict(collect_tuples(points)) == expected


def test_confusion_matrix_omits_classes_absent_from_labels_unless_specified(spark):
    examples = table(
        spark, "logits array<double>, cls int", [([1, 1, 0], 0), ([0, 0, 1], 1)]
    )
    matrix = multiclass_metrics.confusion_matrix(examples, "logits", "cls")
    assert sorted(collect_tuples(matrix)) == [
        (0, 0, 1),
        (0, 1, 0),
        (1, 0, 0),
        (1, 1, 0),
    ]
    full_matrix = collect_tuples(
        multiclass_metrics.confusion_matrix(examples, "logits", "cls", classes=range(3))
    )
    assert len(full_matrix) == 9 and (1, 2, 1) in full_matrix


def test_regression_metrics_are_null_where_undefined(spark):
    df = table(spark, "p double, y double", [(-3.0, 0.0), (4.0, 0.0)])
    (metrics,) = collect_tuples(
        aggregate_slices(df, [OVERALL], **regression_metrics("p", "y"))
    )
    assert metrics == ("overall", 2, 12.5, math.sqrt(12.5), 3.5, None, None, None)


def test_exact_shapley_values_match_mean_over_all_permutations(spark):
    def predict(a, b, c):
        return a * b * c + a * a - b / (1 + c * c)

    instance = {"a": 2.0, "b": -3.0, "c": 0.5}
    baseline = {"a": 1.0, "b": 1.0, "c": 2.0}
    expected = dict.fromkeys(instance, 0.0)
    for permutation in itertools.permutations(instance):
        features = dict(baseline)
        for name in permutation:
            previous_prediction = predict(**features)
            features[name] = instance[name]
            expected[name] += (predict(**features) - previous_prediction) / 6

    examples = table(
        spark, "id int, a double, b double, c double", [(1, *instance.values())]
    )
    attributions = attribution.shapley_attributions(
        examples,
        ["id"],
        lambda df: df.withColumn("predicted", predict(df.a, df.b, df.c)),
        baseline,
    )
    assert dict(
        collect_tuples(attributions.select("feature", "attribution"))
    ) == pytest.approx(expected)


def test_sampled_shapley_values_are_exact_for_pairwise_interactions(spark):
    feature_cols = [f"x{i}" for i in range(12)]
    examples = spark.range(1).withColumns(
        {name: lit(i + 1.0) for i, name in enumerate(feature_cols)}
    )
    prediction = sum(map(col, feature_cols)) + col("x0") * col("x11")
    attributions = attribution.shapley_attributions(
        examples,
        ["id"],
        lambda df: df.withColumn("predicted", prediction),
        dict.fromkeys(feature_cols, 0.0),
        orders=2,
    )
    expected = {name: i + 1 + 6 * (i in (0, 11)) for i, name in enumerate(feature_cols)}
    assert dict(
        collect_tuples(attributions.select("feature", "attribution"))
    ) == pytest.approx(expected)


def test_mean_sampled_attributions_approximate_exact_values(spark):
    feature_cols = [f"x{i}" for i in range(12)]
    examples = spark.range(4000).withColumns(dict.fromkeys(feature_cols, lit(1.0)))

    def score(df):
        return df.withColumn("predicted", expr("x0 * x1 * x2 + x3"))

    attributions = attribution.shapley_attributions(
        examples, ["id"], score, dict.fromkeys(feature_cols, 0.0), orders=1
    ).toPandas()
    expected = dict.fromkeys(feature_cols, 0) | {
        "x0": 1 / 3,
        "x1": 1 / 3,
        "x2": 1 / 3,
        "x3": 1,
    }
    assert attributions.groupby(
        "feature"
    ).attribution.mean().to_dict() == pytest.approx(expected, rel=0.05)
    np.testing.assert_allclose(attributions.groupby("id").attribution.sum(), 2)


def test_baseline_uses_finite_mean_and_mode_with_lexicographic_tiebreak(spark):
    rows = [(1.0, "b", None), (NAN, "a", None), (3.0, None, None), (None, None, None)]
    df = table(spark, "x double, name string, absent string", rows)
    assert attribution.compute_baseline(df, df.columns) == {
        "x": 2.0,
        "name": "a",
        "absent": None,
    }


def test_ranks_multiple_models_within_each_slice(spark):
    scores = {
        "a": [(None, 0.7), ("x", 0.5)],
        "b": [(None, 0.9)],
        "c": [(None, 0.7), ("x", 0.6)],
    }
    schema = "model string, slice string, accuracy double"
    results = [
        table(spark, schema, [(model, *row) for row in rows])
        for model, rows in scores.items()
    ]
    expected = [
        ("a", None, None, 2),
        ("b", None, 0.2, 1),
        ("c", None, -0.2, 3),
        ("a", "x", None, 2),
        ("c", "x", None, 1),
    ]
    assert_same_rows(
        collect_tuples(rank_models(results, ["slice"], ["accuracy"]).drop("accuracy")),
        expected,
    )
