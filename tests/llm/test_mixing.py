from collections import Counter

import pytest

from modelmill.llm.mixing import explode_copies, plan_mix
from modelmill.llm.queries import source_mix
from tests.llm.support import sort_by_id
from tests.support import (
    NO_BROADCASTS,
    assert_binomial_count,
    settings,
    table,
    collect_tuples,
)

DOC_SCHEMA = "doc_id long, text string, source string"


def make_sources_with_sizes(spark, sizes):
    return table(
        spark,
        DOC_SCHEMA,
        [
            (doc_id, "w " * size or None, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )


def test_cycles_weights_in_code_point_order_and_redistributes_excess(spark):
    docs_df = make_sources_with_sizes(
        spark, {None: 400, "é": 90, "b": 500, "a": 0, "Z": 10, "c": 0}
    )
    plan_df = plan_mix(docs_df, (3, 1, 2), budget_share=1.5)
    expected = {"Z": 20, "a": 0, "b": 650, "c": 0, "é": 180, None: 650}
    assert dict(collect_tuples(plan_df.select("source", "target"))) == pytest.approx(
        expected
    )


def test_named_weights_leave_budget_unused_when_capped_by_max_repeats(spark):
    plan_df = plan_mix(
        make_sources_with_sizes(spark, {"a": 10, None: 20, "b": 500}),
        {"a": 1, None: 9, "gone": 5},
        max_repeats=3,
    )
    assert {
        row["source"]: (row["target"], row["copies"]) for row in sort_by_id(plan_df)
    } == {
        "a": (30, 3),
        None: (60, 3),
        "b": (0, 0),
    }


def test_copy_counts_match_sampling_rates_regardless_of_partitioning(spark):
    docs_df = table(
        spark,
        DOC_SCHEMA,
        [
            (doc_id, "one two", "hot" if doc_id % 3 else "rare")
            for doc_id in range(9000)
        ],
    )
    plan_rows = sort_by_id(plan_mix(docs_df, {"hot": 2, "rare": 3}))
    copy_counts = Counter((row["source"], row["copies"]) for row in plan_rows)
    assert set(copy_counts) == {("hot", 0), ("hot", 1), ("rare", 1), ("rare", 2)}
    assert_binomial_count(copy_counts["hot", 1], 6000, 0.6)
    assert_binomial_count(copy_counts["rare", 2], 3000, 0.8)
    with settings(spark, NO_BROADCASTS):
        exploded_rows = collect_tuples(
            explode_copies(
                plan_mix(docs_df.repartition(11), {"hot": 2, "rare": 3})
            ).select("doc_id", "copy")
        )
    assert sorted(exploded_rows) == [
        (row["doc_id"], copy) for row in plan_rows for copy in range(row["copies"])
    ]


def test_report_allocates_full_budget_and_meets_targets_within_tolerance(spark, tables):
    report_pdf = source_mix(spark, tables).toPandas()
    source_stats = (
        report_pdf.assign(spread=report_pdf["size"] ** 2 / 4)
        .groupby("source")
        .agg({"target": "max", "taken": "sum", "spread": "sum"})
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * report_pdf["size"].sum())
    assert (
        abs(source_stats.taken - source_stats.target) <= 4 * source_stats.spread**0.5
    ).all()
    assert (report_pdf.taken <= 2 * report_pdf["size"]).all()
