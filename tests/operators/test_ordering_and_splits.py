import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, when

from modelmill.operators import ordering, splits
from tests.support import (
    INF,
    NAN,
    NO_BROADCASTS,
    assert_binomial_count,
    get_physical_plan,
    settings,
    table,
    collect_tuples,
)


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group_returns_top_n_rows(spark, limit):
    df = spark.range(5000).withColumn("group", when(col("id") >= 2, "large"))
    top_n = ordering.top_per_group(df, ["group"], [desc("id")], limit, "rank")
    expected = {(5000 - rank, "large", rank) for rank in range(1, limit + 1)}
    assert set(collect_tuples(top_n)) == expected | {(1, None, 1), (0, None, 2)}


def test_running_totals_match_pandas_cumsum(spark):
    df = spark.range(500).selectExpr("id", "nullif(id % 3, 0) AS g", "id % 7 AS x")
    totals = ordering.running_totals(df, ["g"], ["id"], floor(col("id") / 37), ["x"])
    result = totals.toPandas().sort_values("id")
    by_group = result.groupby("g", dropna=False).x
    assert result.running_x.tolist() == by_group.cumsum().tolist()
    assert result.total_x.tolist() == by_group.transform("sum").tolist()


def test_quantile_ranges_are_balanced_for_tightly_clustered_values(spark):
    df = spark.range(20_000).select((0.5 + col("id") * 1e-13).alias("score"))
    sizes = ordering.with_quantile_range(df, "score", "range").groupBy("range").count()
    assert sizes.agg(F.max("count")).first()[0] < 20_000 / 16


def test_order_statistics_are_exact_with_and_without_ties(spark):
    rng = random.Random(0)
    values = [rng.random() for _ in range(20_000)] + [0.25] * 10_000
    df = table(spark, "x double", [(x,) for x in [*values, None]]).repartition(4)
    for position in (1, 3000, 9000, 29_999, 30_000):
        result = ordering.value_at_position(
            df, "x", position, len(values), sort_limit=2
        )
        assert result == sorted(values)[position - 1]


def test_median_time_split_assigns_ties_to_older_half(spark):
    df = table(
        spark, "ts double", [(ts,) for ts in (1.0, 2.0, 2.0, 2.0, 3.0, NAN, INF, None)]
    )
    result = sorted(collect_tuples(splits.split_at_median_time(df, "ts")))
    assert result == [(1, 2, "older"), *[(2, 2, "older")] * 3, (3, 2, "newer")]


@pytest.mark.parametrize(
    ("share", "changed"), [(Fraction(1, 5), {}), (Fraction(2, 7), NO_BROADCASTS)]
)
def test_stratified_split_preserves_class_proportions(spark, share, changed):
    labels = (
        ["hot"] * 1003 + [None] * 17 + [""] * 4 + [f"rare {i % 60}" for i in range(97)]
    )
    df = table(spark, "key long, label string", list(enumerate(labels)))
    with settings(spark, changed):
        result = splits.stratified_split(df, "key", "label", share).toPandas()
    assert len(result) == len(labels)
    assert (result.split == "val").sum() == math.ceil(len(labels) * share)
    for _, stratum in result.groupby("label", dropna=False):
        assert set(stratum.class_count) == {len(stratum)}
        assert abs((stratum.split == "val").sum() - len(stratum) * share) < 1


def test_stratified_split_depends_on_seed_but_not_row_order(spark):
    df = spark.range(2000).withColumn("label", col("id") % 2)

    def get_validation_ids(source_df, seed):
        split_df = splits.stratified_split(source_df, "id", "label", seed=seed)
        return {
            key
            for (key,) in collect_tuples(split_df.where("split = 'val'").select("id"))
        }

    validation_ids = get_validation_ids(df, 25)
    assert (
        validation_ids
        == get_validation_ids(df.orderBy(desc("id")).repartition(3), 25)
        != get_validation_ids(df, 26)
    )
    assert_binomial_count(
        sum(key < 1000 for key in validation_ids), len(validation_ids), 0.5
    )


def test_each_epoch_is_reshuffled_and_batched(spark):
    batches = splits.assign_epoch_batches(
        spark.range(1000), "id", epochs=2, batch_size=64
    )
    assert "SinglePartition" not in get_physical_plan(batches)
    result = batches.toPandas()
    assert (result.batch_no == result.row_position // 64).all() and set(
        result.batch_count
    ) == {16}
    positions = result.pivot(
        index="id", columns="epoch", values="row_position"
    ).reset_index()
    assert sorted(positions[0]) == sorted(positions[1]) == list(range(1000))
    assert (positions.corr().abs() < 5 / math.sqrt(1000)).sum().tolist() == [2, 2, 2]

    limited = splits.assign_epoch_batches(
        spark.range(1000).repartition(5), "id", 2, 64, max_batches=3
    )
    assert set(collect_tuples(limited)) == set(
        result[result.batch_no < 3].itertuples(index=False, name=None)
    )


def test_shard_sizes_are_balanced(spark):
    sharded = splits.shard_split(spark.range(20_000), "id", {"train": 9, "eval": 1})
    sizes = {
        (split, shard): row_count
        for split, shard, row_count in collect_tuples(
            sharded.groupBy("split", "shard").count()
        )
    }
    assert set(sizes) == {("eval", 0), *[("train", shard) for shard in range(9)]}
    for row_count in sizes.values():
        assert_binomial_count(row_count, 20_000, 0.1)


def test_random_sample_is_deterministic_and_capped_at_table_size(spark):
    sample = collect_tuples(splits.random_sample(spark.range(1000), "id", 10))
    assert [row_number for _, row_number in sample] == list(range(1, 11))
    assert sample == collect_tuples(
        splits.random_sample(spark.range(1000).repartition(7), "id", 10)
    )
    assert sample != collect_tuples(
        splits.random_sample(spark.range(1000), "id", 10, seed=1)
    )
    assert splits.random_sample(spark.range(3), "id", 10).count() == 3
