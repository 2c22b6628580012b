import json

import numpy as np
import pytest

from modelmill.learning import selection
from modelmill.learning.network import SQUARED, pack
from modelmill.learning.registry import BASELINE_FILE
from modelmill.learning.tabular import InputLayout, TabularModel
from modelmill.learning.trained import TrainedNetwork
from modelmill.operators.attribution import shapley_attributions
from modelmill.operators.transforms import FeatureTransform, Vocabulary, ZScore
from modelmill.plans.bikes import serving
from modelmill.sources import files
from modelmill.sources.versions import export_model
from tests.support import (
    NAN,
    assert_same_rows,
    make_lines_df,
    get_physical_plan,
    table,
    collect_tuples,
)

BASELINE = {"euclidean": 2.5, "bike_id": "1", "prcp": None, "loc_cross": "a"}


@pytest.fixture(scope="module")
def model():
    steps = {
        "route": Vocabulary("`loc_cross`", 2, 0, ["a", "b"]),
        "rain": ZScore("`prcp`", True, 0.5, 2.0),
        "bike": Vocabulary("`bike_id`", 40, 3, [str(i) for i in range(40)]),
        "distance": ZScore("`euclidean`", True, 3.0, 2.0),
    }
    cardinalities = {"bike": 43, "route": 2}
    layout = InputLayout(
        ["rain", "distance"],
        wide=cardinalities,
        embedded=cardinalities,
        embedding_size=3,
    )
    network = layout.network(SQUARED, [8, 4])
    rng = np.random.default_rng(0)
    weights = {name: rng.normal(size=shape) for name, shape in network.shapes().items()}
    return TabularModel(
        FeatureTransform(steps), layout, TrainedNetwork(network, pack(weights))
    )


@pytest.fixture(scope="module")
def rides(spark):
    rows = [
        (1, 1.0, "7", 1, "b"),
        (2, NAN, "new", 0, "c"),
        (3, None, None, None, None),
        (None, 2.5, "1", 4, "a"),
    ]
    return table(
        spark,
        "id long, euclidean double, bike_id string, prcp int, loc_cross string",
        [*rows, rows[0]],
    )


@pytest.mark.parametrize("orders", [1, 3])
def test_network_attributions_match_model_agnostic_shapley(model, rides, orders):
    expected_df = shapley_attributions(rides, ["id"], model.score, BASELINE, orders)
    assert_same_rows(
        collect_tuples(selection.explain_rows(model, rides, ["id"], BASELINE, orders)),
        collect_tuples(expected_df),
    )


def test_network_feature_importances_do_not_explode_coalitions(model, rides):
    assert "_step" in get_physical_plan(
        shapley_attributions(rides, ["id"], model.score, BASELINE, 1)
    )
    assert "_step" not in get_physical_plan(
        selection.feature_importances(model, rides, "id", BASELINE, 1)
    )


def test_requests_are_explained_without_exploding_coalitions(
    spark, model, folder, monkeypatch
):
    version = export_model(spark, model, f"{folder}/models")
    files.write_json(spark, f"{version.folder}/{BASELINE_FILE}", BASELINE)
    # This request is synthetic test data.
    requests_df = make_lines_df(
        spark,
        [json.dumps({"euclidean": 9.0, "bike_id": "1", "prcp": 2.0, "loc_cross": "b"})],
    )
    monkeypatch.setattr(serving, "write_table", lambda df, path: df)
    responses_df = serving.answer_requests(
        spark, f"{folder}/models", requests_df, f"{folder}/answers"
    )
    assert "_step" not in get_physical_plan(responses_df)
    actual = responses_df.toPandas().set_index("feature")
    assert len(actual) == len(BASELINE) and actual.attribution["bike_id"] == 0
    assert actual.attribution.sum() == pytest.approx(
        (actual.predicted - actual.baseline_prediction).iloc[0]
    )
