import math

import pytest
from pyspark.sql.functions import col, lit

from modelmill.functions import categories, hashing, histories, predictions, text
from tests.support import INF, NAN, assert_binomial_count, table, collect_tuples, values


def _single_column_df(spark, data_type, inputs):
    return table(spark, f"x {data_type}", [(value,) for value in inputs])


def test_list_index_requires_exact_match(spark):
    df = _single_column_df(spark, "string", [" Male", "Male", None, " Female"])
    assert values(df, categories.list_index("x", [" Female", " Male"])) == [
        1,
        -1,
        -1,
        0,
    ]


def test_boundary_bucket_includes_lower_bound(spark):
    df = _single_column_df(spark, "int", [17, 18, 64, 65, None])
    assert values(df, categories.boundary_bucket("x", [65, 18, 25, 25])) == [
        0,
        1,
        2,
        3,
        None,
    ]


def test_out_of_range_ids_fall_back_to_default(spark):
    df = _single_column_df(spark, "long", [-1, 0, 2, 3, None, 2**40])
    assert values(df, categories.identity_bucket("x", 3)) == [0, 0, 2, 0, 0, 0]
    zeros = [0.0, 0.0, 0.0]
    assert values(df, categories.one_hot("x", 3)) == [
        zeros,
        [1, 0, 0],
        [0, 0, 1],
        *[zeros] * 3,
    ]


def test_offset_feature_ids_assigns_contiguous_ranges(spark):
    df = table(spark, "a int, b int", [(1, 0), (-1, 2), (0, 3)])
    slots_df = df.select(
        categories.offset_feature_ids({"a": 2, "b": 3}, first_slot=10)
    ).toDF("a", "b")
    assert collect_tuples(slots_df) == [(11, 12), (None, 14), (10, None)]


def test_feature_cross_hash_preserves_value_boundaries(spark):
    df = table(
        spark,
        "a string, b string",
        [("ab", "c"), ("a", "bc"), ("", "abc"), ("abc", "")],
    )
    assert len(set(values(df, hashing.hash_bucket("a", "b", buckets=1_000_000)))) == 4


def test_hash_based_samples_are_uniform_and_independent(spark):
    samples = (
        spark.range(20_000)
        .select(
            hashing.hash_split("id").alias("split"),
            hashing.uniform("id", seed=1).alias("first"),
            hashing.uniform("id", seed=2).alias("second"),
        )
        .toPandas()
    )
    assert_binomial_count((samples.split == "eval").sum(), len(samples), 1 / 3)
    assert_binomial_count(
        ((samples["first"] < 0.5) & (samples["second"] < 0.2)).sum(), len(samples), 0.1
    )
    assert 0 <= samples["first"].min() and samples["first"].max() < 1


def test_predictions_are_numerically_stable_for_large_logits(spark):
    df = _single_column_df(
        spark, "array<double>", [[5000.0, 5000.0, -5000.0], [0.0, math.log(3), -INF]]
    )
    assert values(df, predictions.argmax("x")) == [0, 1]
    first, second = values(df, predictions.softmax("x"))
    assert first + second == pytest.approx([0.5, 0.5, 0, 0.25, 0.75, 0])
    losses = values(df, predictions.cross_entropy("x", lit(0)))
    assert losses == pytest.approx([math.log(2), math.log(4)])


def test_early_stopping_ignores_epochs_after_stop(spark):
    losses = [[3.0, 2.0, 2.0, NAN, 0.0], [3.0, 4.0, 1.0], [None, -INF], [1.0, 2.0, 3.0]]
    df = _single_column_df(spark, "array<double>", losses)
    result_df = df.select(
        histories.early_stopping("x", patience=2).alias("stop")
    ).select("stop.*")
    assert collect_tuples(result_df) == [
        (3, True, 1, 2.0),
        (2, False, 2, 1.0),
        (1, True, None, None),
        (2, True, 0, 1.0),
    ]


def test_words_and_gaps_concatenate_to_original_text(spark):
    texts = ["a b  c\r\n\td ", " ", "", "no break"]
    df = _single_column_df(spark, "string", texts)
    assert ["".join(tokens) for tokens in values(df, text.words_and_gaps("x"))] == texts
    assert values(df, text.words("x")) == [["a", "b", "c", "d"], [], [], ["no break"]]


def test_base64_instance_is_single_line_and_round_trips(spark):
    payloads = [b"", b"\x00\n", bytes(range(256)) * 40]
    df = _single_column_df(spark, "binary", payloads)
    instance = text.base64_instance(col("x"))
    assert not any("\n" in line for line in values(df, instance))
    assert values(df, text.base64_payload(instance)) == payloads
