import pytest
from modelmill.learning.linear import LinearModel
from modelmill.learning.registry import load_latest_model
from modelmill.sources.versions import export_model
from tests.support import NAN, table, values


def test_fit_recovers_coefficients_with_large_feature_offset(spark):
    rows = [(1.5e9 + i, 5.0 * i + 7) for i in range(100)] + [(NAN, 1.0), (1.0, None)]
    model = LinearModel.fit(table(spark, "x double, y double", rows), ["x"], "y")
    assert (model.weights["x"], model.row_count) == (pytest.approx(5), 100)
    assert model.intercept == pytest.approx(7 - 7.5e9)


def test_fit_handles_constant_and_collinear_features(spark):
    points = [(x, 2 * x, 0.1, 3.0 * x) for x in range(50)]
    df = table(spark, "a double, b double, c double, y double", points)
    model = LinearModel.fit(df.repartition(7), ["a", "b", "c"], "y")
    assert model.weights["c"] == 0
    assert values(model.score(df), "predicted") == pytest.approx(
        values(df, "y"), abs=1e-9
    )


def test_load_latest_model_skips_unpublished_versions(spark, folder):
    models = [
        LinearModel({"x": weight}, {"x": 0.0}, 0.0, 1, 0.0)
        for weight in (1.0, 2.0, 3.0)
    ]
    for model, passed in zip(models, (True, True, False)):
        export_model(spark, model, folder, passed)
    assert load_latest_model(spark, folder) == models[1]
