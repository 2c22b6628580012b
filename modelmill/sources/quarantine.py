"""Write accepted records and rejected lines to separate outputs in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from modelmill.sources.tables import write_table


def unless_rejected(name: str) -> Column:
    """Return the named column, set to null for rejected lines."""
    return when(isnull("reject_reason"), col(name)).alias(name)


def with_outcome(decoded_df: DataFrame) -> DataFrame:
    """Mark each row 'accepted' or 'quarantined'. Only quarantined rows keep their raw text."""
    is_rejected = col("reject_reason").isNotNull()
    return decoded_df.drop("first_line").withColumns(
        {
            "line_text": when(is_rejected, col("line_text")),
            "outcome": when(is_rejected, "quarantined").otherwise("accepted"),
        }
    )


def write_outcomes(
    decoded_df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write decoded lines under `<path>/outcome=accepted` and `<path>/outcome=quarantined`.

    Both outputs come from one scan and one commit, so they always describe the same run.
    """
    return write_table(with_outcome(decoded_df), path, ["outcome", *partition_by])


def accepted(outcomes_df: DataFrame) -> DataFrame:
    """Return the accepted, typed records without scanning the quarantine partition."""
    accepted_df = outcomes_df.filter(col("outcome") == "accepted")
    return accepted_df.drop("outcome", "line_text", "reject_reason")


def quarantined(outcomes_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their source file and rejection reason."""
    rejected_df = outcomes_df.filter(col("outcome") == "quarantined")
    return rejected_df.select("line_id", "file_path", "line_text", "reject_reason")
