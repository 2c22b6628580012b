"""Streaming job that generates replies to incoming photo messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from modelmill.plans.messages import KEY, MESSAGE_SCHEMA, build_reply_text
from modelmill.session import new_scratch_path
from modelmill.streaming import core
from modelmill.streaming.core import MicroBatchConfig


def start_replies(
    spark: SparkSession,
    source: str,
    output: str,
    cadence: MicroBatchConfig = MicroBatchConfig(),
) -> StreamingQuery:
    """Append one reply per message to `<output>/replies`, deduplicating redelivered messages."""
    messages_df = core.read_parquet_stream(spark, source, MESSAGE_SCHEMA, cadence)
    replies_df = core.deduplicate_stream(
        messages_df.select(KEY, build_reply_text().alias("reply")), KEY
    )
    return core.append_to_table(replies_df, output, "replies", cadence)


def read_replies(spark: SparkSession, output: str) -> DataFrame:
    """Read the replies written so far."""
    return core.read_output(spark, f"{output}/replies", f"{KEY} long, reply string")


def stream_photo_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the photo messages and return one reply per distinct message."""
    output = new_scratch_path(spark, "replies")
    core.replay_table(spark, sf_dir, "photo_messages", start_replies, output=output)
    return read_replies(spark, output)
