"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask PII and resample.

Each stage takes the session, the previous stage's output, and the directory containing the `labels`
and `benchmark` tables. All stages but the last preserve the input columns, regardless of their
names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from modelmill.functions.columns import column
from modelmill.llm.corpus import save_step
from modelmill.llm.decontamination import find_benchmark_items
from modelmill.llm.mixing import explode_copies, plan_mix
from modelmill.llm.near_dedup import group_near_duplicates
from modelmill.llm.pii import find_personal_data
from modelmill.llm.quality_rules import fit_quality_model, score_quality
from modelmill.llm.queries import STANDARD_MIX
from modelmill.sources.tables import load_table

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "source")


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or toxic documents, including null and empty texts. Duplicate rows get the same result."""
    prefixed_df = _prefix_passthrough_columns(docs)
    scored_df = score_quality(
        prefixed_df, fit_quality_model(prefixed_df, load_table(spark, sf_dir, "labels"))
    )
    return _restore_column_names(scored_df.filter(col("kept") & ~col("toxic")), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate group, ordering null IDs last. Texts without words are all kept."""
    return _restore_column_names(
        group_near_duplicates(_prefix_passthrough_columns(docs)).filter("kept"), docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark item. Null and empty texts are kept; duplicate rows get the same result."""
    flagged_df = find_benchmark_items(
        _prefix_passthrough_columns(docs), load_table(spark, sf_dir, "benchmark")
    )
    return _restore_column_names(flagged_df.filter(~col("contaminated")), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`. Rows with no PII or null text are unchanged."""
    pii_df = find_personal_data(_prefix_passthrough_columns(docs))
    has_pii = size("pii_spans") > 0
    updates = {"text": col("redacted_text")}
    if "n_chars" in docs.columns:
        updates[_prefixed_name("n_chars")] = length("redacted_text").cast(
            docs.schema["n_chars"].dataType
        )
    masked_columns = {
        name: when(has_pii, value).otherwise(column(name))
        for name, value in updates.items()
    }
    return _restore_column_names(pii_df.withColumns(masked_columns), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target; `copy` indexes a row's copies.

    Null texts have size 0, duplicate rows count separately, and an existing `copy` column is replaced.
    """
    docs = docs.drop("copy")
    return _restore_column_names(
        explode_copies(plan_mix(_prefix_passthrough_columns(docs), **STANDARD_MIX)),
        docs,
        "copy",
    )


STAGES = [
    ("quality_rules", drop_poor_quality),
    ("near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `<sf_dir>/documents.parquet`, writing each result to the shared scratch folder."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir), name)
    return docs


def _prefixed_name(name: str) -> str:
    return name if name in _OPERATOR_INPUT_COLUMNS else f"given_{name}"


def _prefix_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Prefix passthrough columns to avoid name collisions with operator output columns."""
    return docs.toDF(*map(_prefixed_name, docs.columns))


def _restore_column_names(
    df: DataFrame, docs: DataFrame, *extra_columns: str
) -> DataFrame:
    return df.select(
        *[column(_prefixed_name(name)).alias(name) for name in docs.columns],
        *extra_columns,
    )
