"""Incrementally update tip model metrics by day and company from the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from modelmill.functions.columns import named
from modelmill.operators.binary_metrics import example_sums, summary_metrics
from modelmill.operators.joins import lookup_join
from modelmill.plans.taxi.evaluation import MODEL_COLUMN, has_score, get_trip_labels
from modelmill.plans.taxi.schema import load_trips
from modelmill.session import new_scratch_path
from modelmill.sources.tables import Source, read_source, write_bucketed
from modelmill.streaming import core
from modelmill.streaming.core import MicroBatchConfig
from modelmill.streaming.upserts import UpsertTable

LOG_SCHEMA = (
    "prediction_id long, model_name string, example_key string, scored_at timestamp_ntz, "
    "score double"
)
_SLICE_COLUMNS = (MODEL_COLUMN, "scored_date", "company")
_TOTALS_SCHEMA = (
    "model_name string, scored_date date, company string, example_count long, "
    "positive_count long, tp long, fp long, score_sum double, loss_sum double, "
    "accuracy double, log_loss double"
)


def _get_metrics_table(output: str) -> UpsertTable:
    return UpsertTable(
        f"{output}/metrics",
        _TOTALS_SCHEMA,
        _SLICE_COLUMNS,
        partition_by=["scored_date"],
    )


def _merge_slice_totals(
    examples_df: DataFrame, previous_totals_df: DataFrame
) -> DataFrame:
    """Add new examples to the previous totals and return only the updated slices."""
    sum_exprs = example_sums()
    batch_totals_df = examples_df.groupBy(*_SLICE_COLUMNS).agg(
        *named(sum_exprs), lit(True).alias("changed")
    )
    totals = {name: F.sum(name) for name in sum_exprs}
    metrics = summary_metrics(totals)
    return (
        batch_totals_df.unionByName(previous_totals_df, allowMissingColumns=True)
        .groupBy(*_SLICE_COLUMNS)
        .agg(
            *named(totals),
            *[metrics[name].alias(name) for name in ("accuracy", "log_loss")],
            bool_or("changed").alias("changed"),
        )
        .filter("changed")
        .drop("changed")
    )


def start_sliced_metrics(
    spark: SparkSession,
    source: str,
    trips: Source,
    output: str,
    cadence: MicroBatchConfig = MicroBatchConfig(),
) -> StreamingQuery:
    """Upsert the slices updated by each micro-batch into `<output>/metrics`.

    Each batch adds to the pre-batch totals for its dates, so replays do not double-count.
    Labels from `trips` are written once at startup, bucketed by key; after that only each
    batch's keys are shuffled. Restart the job to pick up new trips.
    """
    table = _get_metrics_table(output)
    labels_df = write_bucketed(
        get_trip_labels(read_source(spark, trips), ["company"]),
        "example_key",
        "outcomes",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores_df = batch_df.persist()
        keys_df = scores_df.select("example_key").distinct().hint("shuffle_hash")
        batch_labels_df = labels_df.join(keys_df, "example_key", "semi").persist()
        try:
            # Collecting the dates evaluates every partition, which commits the state even if the join skips some.
            dates = [
                date for (date,) in scores_df.select("scored_date").distinct().collect()
            ]
            date_filter = col("scored_date").isin(dates) | isnull("scored_date")
            # Materialize the cached labels so the join can use their actual size to decide whether to broadcast.
            batch_labels_df.count()
            examples_df = lookup_join(
                scores_df, batch_labels_df.select("*"), ["example_key"]
            )
            table.upsert(
                _merge_slice_totals(
                    examples_df, table.read(spark, before=batch_id).filter(date_filter)
                ),
                batch_id,
            )
        finally:
            batch_labels_df.unpersist()
            scores_df.unpersist()

    log_df = core.read_parquet_stream(spark, source, LOG_SCHEMA, cadence).filter(
        has_score()
    )
    predictions_df = log_df.withColumn(
        "scored_date", col("scored_at").cast("date")
    ).drop("scored_at")
    return core.for_each_batch(
        core.deduplicate_stream(predictions_df, "prediction_id"),
        process_batch,
        output,
        cadence,
    )


def read_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the current metrics for each slice."""
    metric_cols = ["example_count", "positive_count", "accuracy", "log_loss"]
    return _get_metrics_table(output).read(spark).select(*_SLICE_COLUMNS, *metric_cols)


def stream_sliced_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the prediction log and return each tip model's accuracy and log loss by day and company."""
    trips = load_trips(spark, sf_dir)
    output = new_scratch_path(spark, "live-metrics")
    core.replay_table(
        spark,
        sf_dir,
        "prediction_log",
        start_sliced_metrics,
        trips=trips,
        output=output,
    )
    return read_metrics(spark, output)
