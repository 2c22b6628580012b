import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from modelmill.operators import joins
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    get_physical_plan,
    settings,
    table,
    collect_tuples,
)


def _make_skewed_facts(spark):
    """Build a skewed fact table where a third of the join keys are 0 and another third are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(9000, numPartitions=4).select("id", key.alias("key"))


def _make_lookup_df(spark):
    return spark.range(6000).select(col("id").alias("key"), (-col("id")).alias("value"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_salts_hot_keys_without_losing_rows(spark, how):
    facts = _make_skewed_facts(spark)
    lookup = _make_lookup_df(spark)
    with settings(spark, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"}):
        joined = joins.lookup_join(facts, lookup, ["key"], how)
        assert "Broadcast" not in get_physical_plan(joined)
        with_partition_ids = joined.withColumn("task", spark_partition_id()).toPandas()
        assert_same_rows(
            collect_tuples(joined), collect_tuples(facts.join(lookup, "key", how))
        )
    assert with_partition_ids.task.value_counts(normalize=True).max() < 0.3


def test_streaming_join_salts_hot_keys_from_historical_data(spark, folder):
    facts = _make_skewed_facts(spark)
    lookup = _make_lookup_df(spark)
    facts.write.parquet(f"{folder}/arrivals")
    with settings(spark, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"}):
        stream = spark.readStream.schema(facts.schema).parquet(f"{folder}/arrivals")
        joined = joins.lookup_join(
            stream, lookup, ["key"], "left", key_source=facts.limit(900)
        )
        writer = joined.withColumn("task", spark_partition_id()).writeStream.trigger(
            availableNow=True
        )
        writer.start(
            f"{folder}/joined", checkpointLocation=f"{folder}/checkpoint"
        ).awaitTermination()
    with_partition_ids = spark.read.parquet(f"{folder}/joined")
    assert_same_rows(
        collect_tuples(with_partition_ids.drop("task")),
        collect_tuples(facts.join(lookup, "key", "left")),
    )
    assert with_partition_ids.toPandas().task.value_counts(normalize=True).max() < 0.3


def test_small_lookup_is_broadcast(spark):
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup_join(_make_skewed_facts(spark), _make_lookup_df(spark), ["key"])
    )


def test_null_safe_join_matches_null_keys(spark):
    left = table(spark, "a string, b int, x int", [("k", None, 1), (None, None, 2)])
    right = table(spark, "a string, b int, y int", [("k", None, 3), ("k", 0, 4)])
    expected = [("k", None, 1, 3), (None, None, 2, None), ("k", 0, None, 4)]
    assert_same_rows(
        collect_tuples(joins.null_safe_join(left, right, ["a", "b"], "full")), expected
    )


def test_require_unique_rejects_duplicate_keys(spark):
    joins.require_unique(spark.range(3), ["id"])
    with pytest.raises(ValueError, match="more than one row"):
        joins.require_unique(table(spark, "id int", [(1,), (1,)]), ["id"])


def test_short_and_missing_embeddings_default_to_zero_vectors(spark):
    embeddings = table(
        spark, "id long, vector array<float>", [(1, [1, 2, 3]), (2, [1]), (3, None)]
    )
    users = table(spark, "user long", [(1,), (1,), (2,), (3,), (None,)])
    expected = [(1, True, [1.0, 2.0])] * 2 + [
        (user, False, [0.0, 0.0]) for user in (2, 3, None)
    ]
    assert_same_rows(
        collect_tuples(joins.join_embeddings(users, "user", embeddings, 2, "v")),
        expected,
    )
