"""Feature interchange formats: CSV with list and sparse fields, JSON and embeddings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelmill.operators.joins import join_embeddings
from modelmill.plans.bikes.schema import LABEL, RIDE_COLUMNS
from modelmill.session import new_scratch_path
from modelmill.sources.csv_records import (
    CsvSchema,
    Scalar,
    SparsePair,
    ValueList,
    decode_lines,
)
from modelmill.sources.json_instances import decode_instances
from modelmill.sources.landing import Lines, read_archived_lines, read_lines
from modelmill.sources.quarantine import accepted, write_outcomes
from modelmill.sources.tables import load_table

# CSV fields of the `examples` feed, in file order.
EXAMPLE_FIELDS = (
    "example_no",
    "active",
    "weight",
    "grid",
    "tags",
    "sparse_index",
    "sparse_value",
)
REQUEST_COLUMNS = {name: dtype for name, dtype in RIDE_COLUMNS.items() if name != LABEL}


def decode_files(
    spark: SparkSession,
    files: Lines,
    schema: CsvSchema,
    output: str,
    fail_on_reject: bool = False,
) -> DataFrame:
    """Decode CSV files with `schema` and write accepted and quarantined rows to `<output>/records`."""
    decoded_df = decode_lines(read_lines(spark, files), schema, fail_on_reject)
    return write_outcomes(decoded_df, f"{output}/records")


def scan_requests(spark: SparkSession, files: Lines, output: str) -> DataFrame:
    """Parse ride instances from JSON requests into `<output>/instances`, quarantining invalid lines."""
    decoded_df = decode_instances(read_lines(spark, files), REQUEST_COLUMNS)
    return accepted(write_outcomes(decoded_df, f"{output}/instances"))


def _load_decoded_examples(
    spark: SparkSession, sf_dir: str, features: Sequence
) -> DataFrame:
    lines_df = read_archived_lines(spark, sf_dir, "examples")
    output = new_scratch_path(spark, "examples")
    decoded_df = decode_files(
        spark, lines_df, CsvSchema(features, fields=EXAMPLE_FIELDS), output
    )
    return decoded_df.drop("file_path", "line_text", "outcome")


def csv_decode_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the decoded scalar fields, or the reject reason, for each example line."""
    scalar_features = [
        Scalar("example_no", "long", required=True),
        Scalar("active", "boolean", required=True),
        Scalar("weight", "double", default=1.0),
    ]
    return _load_decoded_examples(spark, sf_dir, scalar_features)


def csv_decode_multivalent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the decoded 2x3 grid and tags, or the reject reason, for each example line."""
    list_features = [ValueList("grid", "double", shape=(2, 3)), ValueList("tags")]
    return _load_decoded_examples(spark, sf_dir, list_features)


def csv_decode_sparse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the decoded sparse feature, or the reject reason, for each example line."""
    sparse_feature = SparsePair("sparse", "sparse_index", "sparse_value", size=1000)
    return _load_decoded_examples(spark, sf_dir, [sparse_feature])


def json_instances_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the scoring request feed into one typed row per instance."""
    lines_df = read_archived_lines(spark, sf_dir, "requests")
    return scan_requests(spark, lines_df, new_scratch_path(spark, "requests")).drop(
        "file_path"
    )


def embedding_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each event to its user's 10-dimensional embedding."""
    events_df = load_table(spark, sf_dir, "events").select("event_id", "user_id")
    embeddings_df = load_table(spark, sf_dir, "embeddings").select(
        col("vec_id").alias("id"), col("embedding").alias("vector")
    )
    return join_embeddings(
        events_df, "user_id", embeddings_df, size=10, output="user_vector"
    )
