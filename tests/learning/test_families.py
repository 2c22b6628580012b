"""Tests for fitting and explaining the MLlib model families."""

from dataclasses import replace

import pytest
from pyspark import StorageLevel
from pyspark.ml.regression import LinearRegression

from modelmill.learning import selection
from modelmill.learning.families import FAMILIES, MllibModel, TrainingProblem
from modelmill.learning.tabular import InputLayout
from modelmill.learning.trainer import Schedule, TrainingSet
from modelmill.operators.attribution import shapley_attributions
from modelmill.operators.transforms import FeatureTransform, Vocabulary, ZScore
from tests.support import (
    NAN,
    assert_same_rows,
    get_physical_plan,
    table,
    collect_tuples,
)

BASELINE = {"distance": 2.5, "bike": "1", "rain": None, "route": "a"}
TRANSFORM = FeatureTransform(
    {
        "route_id": Vocabulary("`route`", 2, 0, ["a", "b"]),
        "rain_xf": ZScore("`rain`", True, 0.5, 2.0),
        "bike_id": Vocabulary("`bike`", 4, 3, ["0", "1", "2", "3"]),
        "distance_xf": ZScore("`distance`", True, 3.0, 2.0),
    }
)


@pytest.fixture(scope="module")
def problem(spark):
    rides = spark.range(400).selectExpr(
        "id",
        "id % 11 AS distance",
        "string(id % 7) AS bike",
        "id % 5 AS rain",
        "char(97 + id % 3) AS route",
        "double((id % 11) * (1 + id % 3) + 2 * (id % 7) - 3 * (id % 5)) AS label",
    )
    layout = InputLayout(["rain_xf", "distance_xf"], wide={"bike_id": 7, "route_id": 2})
    training_set = TrainingSet.prepare(
        TRANSFORM.apply(rides), "id", Schedule(replicas=1)
    )
    return TrainingProblem(True, layout, ZScore("label"), training_set)


@pytest.fixture(scope="module")
def rides(spark):
    edge_cases = [
        (20, NAN, "new", 0, "c"),
        (21, None, None, None, None),
        (None, 2.5, "1", 4, "a"),
    ]
    threshold_rows = [(i, i + 0.5, str(i % 7), i % 5, "abc"[i % 3]) for i in range(11)]
    return table(
        spark,
        "id long, distance double, bike string, rain int, route string",
        [*edge_cases, edge_cases[0], *threshold_rows],
    )


@pytest.mark.parametrize(
    ("family", "settings"),
    [
        ("random_forest", {"numTrees": 5, "maxDepth": 6}),
        ("boosted_trees", {"maxIter": 3, "maxDepth": 3, "stepSize": 0.2}),
        ("decision_tree", {"maxDepth": 7}),
        ("decision_tree", {"maxDepth": 0}),
        ("linear", {"penalty": 0.01}),
    ],
)
def test_saved_regressor_attributions_match_without_exploding_coalitions(
    spark, problem, rides, folder, family, settings
):
    model = replace(FAMILIES[family](problem, **settings), transform=TRANSFORM)
    model.save(spark, folder)
    actual_df = selection.explain_rows(
        MllibModel.load(spark, folder), rides, ["id"], BASELINE, 2
    )
    assert "_step" not in get_physical_plan(actual_df)
    assert_same_rows(
        collect_tuples(actual_df),
        collect_tuples(shapley_attributions(rides, ["id"], model.score, BASELINE, 2)),
    )


def test_linear_fit_caches_and_unpersists_hashed_features(problem, monkeypatch):
    original_fit, calls = LinearRegression.fit, []

    def fit_spy(estimator, df):
        calls.append((df, get_physical_plan(df.select("features"))))
        return original_fit(estimator, df)

    monkeypatch.setattr(LinearRegression, "fit", fit_spy)
    FAMILIES["linear"](problem, penalty=0.01)
    ((df, plan),) = calls
    assert "InMemoryTableScan" in plan and df.storageLevel == StorageLevel.NONE
