"""Prepare issues for a prediction service: sampling, URL rewriting and payload encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, coalesce, col, isnotnull, length, lit

from modelmill.functions.text import (
    base64_instance,
    base64_payload,
    last_segment,
    replace_through,
)
from modelmill.operators import splits
from modelmill.plans.issues.corpus import KEY, load_issues
from modelmill.session import new_scratch_path
from modelmill.sources.tables import Source, read_source, safe_overwrite_writer

PAGE_HOST = "forge.example/"
API_ROOT = "https://api.forge.example/repos/"


def export_instances(
    spark: SparkSession, table: Source, payload: str, output: str
) -> DataFrame:
    """Write each non-null value of the column `payload` as a JSON line in `<output>/instances`."""
    payload_bytes = col(payload).cast("binary")
    instances = (
        read_source(spark, table)
        .filter(isnotnull(payload))
        .withColumns(
            {
                "byte_length": length(payload_bytes),
                "instance_json": base64_instance(payload_bytes),
            }
        )
    )
    path = f"{output}/instances"
    safe_overwrite_writer(instances.select("instance_json"), path).text(path)
    return instances


def read_instances(spark: SparkSession, output: str) -> DataFrame:
    """Read the exported instances and decode them into a binary `payload` column."""
    return spark.read.text(f"{output}/instances").select(
        base64_payload("value").alias("payload")
    )


def with_api_urls(
    issues: DataFrame, page_host: str = PAGE_HOST, api_root: str = API_ROOT
) -> DataFrame:
    """Add `api_url`, its `last_segment`, and a `rewritten` flag for URLs that contain `page_host`."""
    url = btrim("issue_url", lit('"'))
    return issues.withColumn(
        "api_url", replace_through(url, page_host, api_root)
    ).withColumns(
        {
            "last_segment": last_segment("api_url"),
            "rewritten": coalesce(url.contains(page_host), lit(False)),
        }
    )


def base64_instances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every non-null issue body as a base64 JSON instance."""
    output = new_scratch_path(spark, "instances")
    instances = export_instances(
        spark, load_issues(spark, sf_dir), "issue_body", output
    )
    return instances.select(KEY, "byte_length", "instance_json")


def url_rewrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tracker API URL for every issue."""
    return with_api_urls(load_issues(spark, sf_dir)).select(
        KEY, "api_url", "last_segment", "rewritten"
    )


def random_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly sample 100 issues for spot-checking a model."""
    sampled_df = splits.random_sample(load_issues(spark, sf_dir), KEY, size=100)
    return sampled_df.select("draw_no", KEY, "issue_title", "issue_body")
