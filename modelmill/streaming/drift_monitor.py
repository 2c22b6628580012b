"""Check incoming datasets for drift and request retraining when needed.

Each check is started by a two-line trigger file: the dataset's data directory, then either `none` or
the name of the baseline statistics, which is the baseline's data directory followed by `stats`.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    explode,
    get,
    isnull,
    lit,
    regexp_extract,
    size,
    split,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from modelmill.operators.drift import DRIFT_THRESHOLD, has_drifted, numeric_drift
from modelmill.operators.joins import lookup_join
from modelmill.plans.bikes.retraining import NO_BASELINE
from modelmill.plans.bikes.schema import VERSION, load_rides
from modelmill.plans.bikes.statistics import (
    label_baselines,
    label_counts,
    save_snapshots,
)
from modelmill.session import new_scratch_path
from modelmill.sources import files
from modelmill.sources.tables import (
    Source,
    get_file_fingerprints,
    read_source,
    write_groups,
    write_table,
)
from modelmill.streaming import core
from modelmill.streaming.core import MicroBatchConfig
from modelmill.streaming.file_events import EVENT_SCHEMA

TRIGGER_BUCKET = "triggers.example"

_STATS_SUFFIX = "stats"
_WHITESPACE = " \t\n\v\f\r"
_STATS_SCHEMA = "data_dir string, split string, feature string, min_value double, max_value double, histogram array<long>"
_DECISION_SCHEMA = (
    "event_id long, data_dir string, baseline string, status string, divergence double, "
    "retrain boolean"
)


def parse_triggers(events_df: DataFrame) -> DataFrame:
    """Parse each event's `data_dir` and `baseline`; both are null if its text has fewer than two lines."""

    def trim_whitespace(text: Column) -> Column:
        return btrim(text, lit(_WHITESPACE))

    lines = split(trim_whitespace(col("file_text")), "\n")
    data_dir, baseline = (
        when(size(lines) >= 2, trim_whitespace(get(lines, i))) for i in range(2)
    )
    return events_df.select(
        "event_id", data_dir.alias(VERSION), baseline.alias("baseline")
    )


def _stats_name(data_dir_col: str) -> Column:
    return concat(data_dir_col, lit(_STATS_SUFFIX))


def profile_changed_versions(
    rides: DataFrame, versions: Collection[str], output: str
) -> None:
    """Refresh `<output>/stats` and `<output>/duration_counts` for the given versions.

    A version is read, using predicate pushdown, only if its files have changed since it was last
    profiled. If the table is not partitioned by version, any file change invalidates every version.
    """
    spark = rides.sparkSession
    state_path = f"{output}/profiled.json"
    previous = (
        files.read_json(spark, state_path) if files.exists(spark, state_path) else {}
    )
    fingerprints = get_file_fingerprints(rides, VERSION)
    current = {
        name: fingerprints.get(name, fingerprints.get("", "no files"))
        for name in versions
    }
    if changed := [
        name
        for name, digest in current.items()
        if not fingerprints or previous.get(name) != digest
    ]:
        changed_df = rides.filter(col(VERSION).isin(changed))
        save_snapshots(spark, changed_df, f"{output}/stats")
        write_groups(label_counts(changed_df), f"{output}/duration_counts", VERSION)
        files.write_json(spark, state_path, previous | current)


def check_triggers(
    triggers_df: DataFrame,
    rides: DataFrame,
    output: str,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Save statistics for the referenced versions under `output` and return a drift decision per trigger.

    Each distinct (version, baseline) pair is compared once using the saved statistics, however many
    triggers reference it. Every call overwrites the intermediate tables in `<output>/working`.
    """
    spark = rides.sparkSession
    join_keys = [VERSION, "baseline"]
    pairs_df = write_table(
        triggers_df.select(*join_keys).dropna().distinct(), f"{output}/working/pairs"
    )
    versions = explode(
        array(VERSION, regexp_extract("baseline", f"(?s)^(.*){_STATS_SUFFIX}\\z", 1))
    )
    profile_changed_versions(
        rides,
        {name for (name,) in pairs_df.select(versions).distinct().collect()},
        output,
    )
    baselines_df = label_baselines(
        core.read_output(spark, f"{output}/stats", _STATS_SCHEMA)
    )

    known_versions_df = baselines_df.select(
        col("baseline").alias(VERSION), lit(True).alias("has_values")
    )
    comparisons_df = pairs_df.join(
        baselines_df.withColumn("baseline", _stats_name("baseline")), "baseline"
    )
    counts_df = core.read_output(
        spark,
        f"{output}/duration_counts",
        f"{VERSION} string, value double, weight long",
    )
    drift_df = numeric_drift(
        counts_df,
        write_table(comparisons_df, f"{output}/working/comparisons"),
        [VERSION],
    )
    results_df = pairs_df.join(known_versions_df, VERSION, "left").join(
        drift_df, join_keys, "left"
    )

    status = (
        when(isnull(VERSION), "invalid")
        .when(isnull("has_values"), "unknown_data")
        .when(col("baseline") == NO_BASELINE, "no_baseline")
        .when(isnull("divergence"), "unknown_baseline")
        .when(has_drifted(col("divergence"), threshold), "drift")
        .otherwise("stable")
    )
    return lookup_join(
        triggers_df,
        write_table(results_df, f"{output}/working/findings"),
        join_keys,
        "left",
    ).select(
        "event_id",
        *join_keys,
        status.alias("status"),
        "divergence",
        status.isin("no_baseline", "drift").alias("retrain"),
    )


def start_drift_monitor(
    spark: SparkSession,
    source: str,
    rides: Source,
    output: str,
    cadence: MicroBatchConfig = MicroBatchConfig(),
    bucket: str = TRIGGER_BUCKET,
    threshold: float = DRIFT_THRESHOLD,
) -> StreamingQuery:
    """Write a decision per trigger to `<output>/decisions` and retraining requests to `<output>/retrain_requests`.

    `rides` is reloaded for each batch. An unusable trigger gets an explanatory status instead of failing
    the stream. Each batch overwrites its own output partitions, so replays are idempotent.
    """
    return watch_triggers(spark, source, rides, output, cadence, bucket, threshold)


def watch_triggers(
    spark: SparkSession,
    source: str,
    rides: Source,
    output: str,
    cadence: MicroBatchConfig,
    bucket: str,
    threshold: float,
    on_requests: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the drift monitor. A batch commits only after `on_requests` has processed its written requests."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Read back through the job's session, because the stream's session disables adaptive query execution.
        path = f"{output}/triggers/batch={batch_id}"
        triggers_df = spark.read.schema(write_table(batch_df, path).schema).parquet(
            path
        )
        if triggers_df.isEmpty():
            return
        checked_df = check_triggers(
            triggers_df, read_source(spark, rides), output, threshold
        )
        decisions_df = write_table(checked_df, f"{output}/decisions/batch={batch_id}")
        retrain_df = decisions_df.filter("retrain").select(
            "event_id", VERSION, "baseline"
        )
        requests_df = write_table(
            retrain_df, f"{output}/retrain_requests/batch={batch_id}"
        )
        if on_requests:
            on_requests(requests_df, batch_id)

    events_df = core.read_parquet_stream(spark, source, EVENT_SCHEMA, cadence)
    parsed_df = parse_triggers(events_df.filter(col("bucket_name") == bucket))
    return core.for_each_batch(
        core.deduplicate_stream(parsed_df, "event_id"), process_batch, output, cadence
    )


def read_decisions(spark: SparkSession, output: str) -> DataFrame:
    """Read the drift decisions written so far."""
    return core.read_output(spark, f"{output}/decisions", _DECISION_SCHEMA)


def stream_drift_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the storage events and return the drift decision for each trigger file."""
    rides = load_rides(spark, sf_dir)
    output = new_scratch_path(spark, "drift-monitor")
    core.replay_table(
        spark, sf_dir, "storage_events", start_drift_monitor, rides=rides, output=output
    )
    return read_decisions(spark, output)
