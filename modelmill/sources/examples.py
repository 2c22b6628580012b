"""Read and write transformed training examples as shuffled, compressed shards with a saved schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from modelmill.sources import files
from modelmill.sources.tables import write_table

ROWS_PER_SHARD = 5_000_000

_SCHEMA_FILE = "transformed_schema.json"


def write_examples(examples: DataFrame, path: str, schema_dir: str) -> DataFrame:
    """Write shards to `<path>/split=<split>`, save their schema, and read them back with that schema."""
    spark = examples.sparkSession
    write_table(
        examples, path, ["split"], compression="zstd", maxRecordsPerFile=ROWS_PER_SHARD
    )
    files.write_json(spark, f"{schema_dir}/{_SCHEMA_FILE}", examples.schema.jsonValue())
    return read_examples(spark, path, schema_dir)


def read_examples(spark: SparkSession, path: str, schema_dir: str) -> DataFrame:
    """Read all shards, or a single split partition, using the saved schema.

    The first column is the example key. An empty split has no partition directory, so a split is
    read by filtering the full dataset. Partition pruning skips the other splits' files.
    """
    schema = StructType.fromJson(files.read_json(spark, f"{schema_dir}/{_SCHEMA_FILE}"))
    root, _, split = path.rstrip("/").partition("/split=")
    examples = spark.read.schema(schema).parquet(root).select(*schema.names)
    return examples.filter(col("split") == split) if split else examples
