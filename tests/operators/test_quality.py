from pyspark.sql.functions import lit

from modelmill.operators import drift, profiling, validation
from modelmill.operators.validation import Constraint
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_lines_df,
    get_physical_plan,
    table,
    collect_tuples,
)


def test_histograms_handle_constant_empty_and_null_groups(spark):
    df = table(
        spark,
        "g string, x double",
        [(None, 0.0), (None, 1.0), (None, INF), ("c", 5.0), ("e", NAN)],
    )
    histograms = profiling.numeric_histograms(df, ["x"], ["g"], bins=2)
    assert_same_rows(
        collect_tuples(
            histograms.select(
                "g", "row_count", "missing_count", "stddev_value", "histogram"
            )
        ),
        [
            (None, 3, 1, 0.5, [1, 1]),
            ("c", 1, 0, 0.0, [1, 0]),
            ("e", 1, 1, None, [0, 0]),
        ],
    )


def test_numeric_profile_unpivots_after_aggregation(spark):
    df = table(spark, "`a.b` double, n int", [(0.0, None), (4.0, None), (-INF, None)])
    profile = profiling.numeric_profile(df, ["a.b", "n"])
    assert get_physical_plan(profile).rindex("Generate") < get_physical_plan(
        profile
    ).index("HashAggregate") and "Expand" not in get_physical_plan(profile)
    assert collect_tuples(profile) == [
        ("a.b", 3, 1, 1, 2.0, 2.0, 0.0, 4.0),
        ("n", 3, 3, 0, None, None, None, None),
    ]
    assert profiling.numeric_profile(df.limit(0), ["n"]).isEmpty()


def test_table_overview_handles_primitive_and_complex_types(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (0.0D, array(1), map('a', 1), true), (-0.0D, NULL, NULL, false),"
        " (double('NaN'), array(1), NULL, NULL) AS t(`a.b`, list, pairs, flag)"
    )
    overview = profiling.table_overview(df).drop("row_count", "missing_share")
    assert sorted(collect_tuples(overview)) == [
        ("a.b", "numeric", 1, 1),
        ("flag", "boolean", 1, 2),
        ("list", "array", 1, 1),
        ("pairs", "map", 2, 1),
    ]
    assert profiling.table_overview(df.limit(0)).first().missing_share is None


def test_numeric_drift_ranges_from_zero_for_equal_to_one_for_disjoint(spark):
    current_values = {
        "equal": [0.0, 0.0, 2.0, 2.0],
        "disjoint": [-1.0, 3.0],
        "half": [0.0, 9.0],
        "none": [None],
    }
    df = table(
        spark,
        "v string, value double",
        [(k, x) for k, xs in current_values.items() for x in xs],
    )
    baselines = table(
        spark,
        "v string, baseline string, min_value double, max_value double, histogram array<long>",
        [(name, "old", 0.0, 2.0, [1, 1]) for name in current_values]
        + [("half", "empty", None, None, [0, 0])],
    )
    result = drift.numeric_drift(
        df.withColumn("weight", lit(1)), baselines, ["v"], bins=2
    )
    expected = [
        ("equal", "old", 2, 4, 0.0),
        ("disjoint", "old", 2, 2, 1.0),
        ("half", "old", 2, 2, 0.5),
    ]
    assert_same_rows(
        collect_tuples(result),
        [*expected, ("none", "old", 2, 0, None), ("half", "empty", 0, 2, None)],
    )


def test_successive_drift_uses_previous_period_bins(spark):
    values_by_period = {
        1: [0.0, 2.0],
        2: [0.0, 9.0],
        4: [-1.0, 10.0, 11.0],
        5: [NAN],
        6: [3.0],
        7: [3.0, 3.0],
    }
    df = table(
        spark,
        "period int, x double",
        [(k, x) for k, xs in values_by_period.items() for x in xs],
    )
    result = drift.successive_drift(df, ["x"], "period", bins=2).drop("feature")
    null_drift_rows = [(1, None, None, 2, None), (5, 4, 3, 0, None), (6, 5, 0, 1, None)]
    assert_same_rows(
        collect_tuples(result),
        [(2, 1, 2, 2, 0.5), (4, 2, 2, 3, 1.0), (7, 6, 1, 2, 0.0), *null_drift_rows],
    )


def test_categorical_drift_skips_gaps_and_is_null_for_empty_periods(spark):
    values_by_period = {
        1: ["a", ""],
        2: ["a", "a", "", "", None],
        5: ["b"],
        6: [None],
        7: ["b"],
    }
    df = table(
        spark,
        "period int, x string",
        [(k, x) for k, xs in values_by_period.items() for x in xs],
    )
    result = drift.categorical_drift(df, ["x"], "period").drop("feature")
    assert_same_rows(
        collect_tuples(result), [(2, 1, 0.0), (5, 2, 1.0), (6, 5, None), (7, 6, None)]
    )


def test_inferred_schema_detects_anomalies_in_new_data(spark, folder):
    schema = "n double, s string, gone double, kind string"
    baseline_df = table(spark, schema, [(1.0, "a", 0.5, "k"), (2.0, None, 1.0, "k")])
    validation.infer_constraints(baseline_df, baseline_df.columns).write.parquet(
        f"{folder}/schema"
    )
    constraints = validation.load_constraints(spark, f"{folder}/schema")
    assert constraints[:2] == [
        Constraint(0, "n", "INT", True),
        Constraint(1, "s", "BYTES", False, ["a"]),
    ]
    assert validation.find_table_anomalies(baseline_df, constraints).count() == 0

    new_df = table(
        spark,
        "n double, s string, kind int, new int",
        [(1.5, "A", 1, 1), (NAN, None, 1, 1)],
    )
    assert sorted(
        collect_tuples(validation.find_table_anomalies(new_df, constraints))
    ) == [
        ("gone", "absent_column", 2),
        ("kind", "retyped_column", 2),
        ("n", "missing", 1),
        ("n", "wrong_type", 1),
        ("new", "new_column", 2),
        ("s", "out_of_domain", 1),
    ]


def test_domain_is_omitted_above_max_domain_size(spark):
    df = table(spark, "few string, many string", [("b", "1"), ("a", "2"), ("a", "3")])
    inferred = validation.infer_constraints(df, df.columns, max_domain_size=2)
    assert dict(collect_tuples(inferred.select("feature", "domain_values"))) == {
        "few": ["a", "b"],
        "many": None,
    }


def test_headers_are_validated_against_schema(spark):
    constraints = [Constraint(0, "a", "INT"), Constraint(1, "b", "INT")]
    anomalies = validation.find_header_anomalies(
        make_lines_df(spark, ['"a",c'], "f"), constraints
    )
    assert sorted(collect_tuples(anomalies)) == [
        ("f", "b", "absent_column", 1),
        ("f", "c", "new_column", 1),
    ]
