import pytest
from pyspark.sql.functions import format_string

from modelmill.operators import cleaning
from modelmill.operators import transforms as steps
from modelmill.operators.transforms import FeatureTransform, fit_and_save
from tests.support import (
    INF,
    NAN,
    NO_BROADCASTS,
    assert_same_rows,
    settings,
    table,
    collect_tuples,
    values,
)


def _make_single_column_df(spark, data_type, inputs):
    return table(spark, f"x {data_type}", [(value,) for value in inputs])


def _fit_apply(step, train_df, test_df=None):
    transform = FeatureTransform.fit(train_df, {"y": step})
    return values(transform.apply(test_df or train_df), "y")


def test_z_score_imputes_missing_values_with_zero_or_mean(spark):
    df = _make_single_column_df(spark, "double", [2.0, 2.0, 2.0, None, NAN, INF])
    assert _fit_apply(steps.ZScore("x"), df) == pytest.approx([1, 1, 1, -1, -1, -1])
    df = _make_single_column_df(spark, "double", [1.0, 3.0, None])
    assert _fit_apply(steps.ZScore("x", missing_as_mean=True), df) == pytest.approx(
        [-1, 1, 0]
    )


def test_z_score_skips_scaling_for_constant_or_empty_column(spark):
    constant_df = _make_single_column_df(spark, "double", [0.1] * 7)
    test_df = _make_single_column_df(spark, "double", [0.1, 2.1])
    assert _fit_apply(steps.ZScore("x"), constant_df, test_df) == [0, 2]
    assert _fit_apply(steps.ZScore("x"), constant_df.limit(0), test_df) == [0.1, 2.1]


def test_quantile_boundaries_are_deduplicated(spark):
    df = _make_single_column_df(spark, "double", [1.0] * 8 + [2.0] * 2 + [-1.0, 3.0])
    assert _fit_apply(steps.QuantileBuckets("x", 4), df) == [1] * 10 + [0, 1]


def test_vocabulary_breaks_ties_in_byte_order(spark):
    df = _make_single_column_df(spark, "string", ["😀", "～", "b", "b", None, "", "B"])
    assert _fit_apply(steps.Vocabulary("x", 4, extra_buckets=0), df) == [
        -1,
        3,
        1,
        1,
        0,
        0,
        2,
    ]


@pytest.mark.parametrize("changed", [{}, NO_BROADCASTS])
def test_large_vocabulary_maps_unknown_values_to_oov_buckets(spark, changed):
    df = spark.range(400).select("id", format_string("%03d", "id").alias("x"))
    transform = FeatureTransform.fit(df, {"y": steps.Vocabulary("x", size=100)})
    with settings(spark, changed):
        ids = values(transform.apply(df).orderBy("id"), "y")
    assert ids[:100] == list(range(100)) and set(ids[100:]) == set(range(100, 110))


def test_oversized_vocabulary_is_rejected():
    with pytest.raises(ValueError, match="up to"):
        steps.Vocabulary("x", size=steps.MAX_VOCABULARY_SIZE + 1)


def test_all_step_types_round_trip_through_save_and_load(spark, folder):
    df = table(
        spark, "x double, s string", [(i / 7, f'"{i % 50}\n\x00') for i in range(200)]
    )
    definition = {
        "flag": steps.Expression("x > 3"),
        "listed": steps.ListIndex("s", ['"1\n\x00']),
        "own": steps.IdentityBuckets("int(x)", 5),
        "fixed": steps.FixedBuckets("x", [1, 2]),
        "crossed": steps.HashBuckets(["fixed", "s"], 97),
        "scaled": steps.ZScore("x"),
        "decile": steps.QuantileBuckets("x"),
        "known": steps.Vocabulary("s", size=40),
    }
    fitted = FeatureTransform.fit(df, definition)
    loaded = fit_and_save(df, definition, folder)
    assert loaded.fingerprint() == fitted.fingerprint()
    assert_same_rows(collect_tuples(loaded.apply(df)), collect_tuples(fitted.apply(df)))
    assert dict(loaded.apply(df).dtypes)["flag"] == "int"


def test_falsy_to_null_is_idempotent(spark):
    feature_types = {"x": "double", "s": "string", "flag": "boolean", "absent": "long"}
    df = table(
        spark,
        "x double, s string, flag boolean, extra int",
        [(-0.0, "", False, 1), (NAN, "0", True, 1), (-1.0, " ", None, 1)],
    )
    expected = [
        (None, None, None, None),
        (NAN, "0", True, None),
        (-1.0, " ", None, None),
    ]
    cleaned_df = cleaning.falsy_to_null(df, feature_types)
    assert_same_rows(collect_tuples(cleaned_df), expected)
    assert_same_rows(
        collect_tuples(cleaning.falsy_to_null(cleaned_df, feature_types)), expected
    )


def test_include_and_exclude_lists_are_applied_and_validated():
    assert cleaning.choose_features("abcd", include="dba", exclude="b") == ["a", "d"]
    with pytest.raises(ValueError, match="not among"):
        cleaning.choose_features("ab", exclude="z")
