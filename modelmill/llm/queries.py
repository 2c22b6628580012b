"""Each corpus operator with its standard settings over `<sf_dir>/documents.parquet`, as a report.

A report has one row per document, with digests in place of the texts that the operators return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_min,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from modelmill.llm.co_training import co_train_quality
from modelmill.llm.corpus import words
from modelmill.llm.decontamination import find_benchmark_items
from modelmill.llm.language_model import score_texts
from modelmill.llm.licenses import scan_licenses
from modelmill.llm.mixing import plan_mix
from modelmill.llm.near_dedup import group_near_duplicates
from modelmill.llm.pii import PATTERN_KINDS, find_personal_data
from modelmill.llm.quality_rules import fit_quality_model, score_quality
from modelmill.llm.substring_dedup import remove_repeated_windows
from modelmill.llm.suffix_dedup import remove_earlier_strings
from modelmill.sources.tables import load_table

STANDARD_MIX = {"weights": (3, 1, 2), "budget_share": 1.5, "max_repeats": 2}

# A page's URL path ends with the id of the document that was extracted from it.
_URL_DOC_ID_PATTERN = r"/(\d+)(?:\.html?|/)?(?:[?#]|$)"


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best-matching license and the names of all detected licenses."""
    scanned_df = scan_licenses(load_table(spark, sf_dir, "documents"))
    license_names = array_join("licenses.license", ",").alias("licenses")
    return scanned_df.select(
        "doc_id", "license", "license_category", "license_dice", license_names
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, calibrated probabilities and filter decisions."""
    docs = load_table(spark, sf_dir, "documents")
    scored_df = score_quality(
        docs, fit_quality_model(docs, load_table(spark, sf_dir, "labels"))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    prediction_cols = [
        "base_failed",
        "kept",
        "quality_probability",
        "toxic",
        "toxic_probability",
    ]
    return scored_df.select("doc_id", *metric_cols, *prediction_cols)


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's content, metadata and combined quality probabilities after co-training."""
    docs, labels, pages = (
        load_table(spark, sf_dir, name) for name in ("documents", "labels", "pages")
    )
    pages_with_doc_id = pages.withColumn(
        "doc_id", regexp_extract("url", _URL_DOC_ID_PATTERN, 1).try_cast("long")
    )
    probability_cols = [
        "content_probability",
        "metadata_probability",
        "quality_probability",
    ]
    return co_train_quality(docs, labels, pages_with_doc_id).select(
        "doc_id", *probability_cols, "kept", "pseudo_labelled"
    )


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit distance."""
    docs, benchmark = (
        load_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("benchmark_matches").cast("long").alias("n_items"),
        array_min("benchmark_matches.distance").alias("least_distance"),
        concat_ws(",", col("benchmark_matches.item_id").cast("array<string>")).alias(
            "item_ids"
        ),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contribution to a data mix whose source weights cycle through 3, 1, 2."""
    plan_df = plan_mix(load_table(spark, sf_dir, "documents"), **STANDARD_MIX)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and a digest of each document's PII pattern matches, plus all detected PII spans."""
    pii_df = find_personal_data(load_table(spark, sf_dir, "documents"))
    pattern_matches = F.filter("pii_spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(_format_spans(pattern_matches), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        digest,
        _format_spans(col("pii_spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end`, sorted by kind (pattern-based first) and start."""

    def to_sortable_struct(span: Column) -> Column:
        rank = array_position(
            array_append(lit(list(PATTERN_KINDS)), span["kind"]), span["kind"]
        )
        entry = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(rank, span["kind"], span["start"], entry.alias("entry"))

    return array_join(sort_array(transform(spans, to_sortable_struct))["entry"], ",")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word counts and digest after removing all duplicated 35-word windows."""
    deduplicated_df = remove_repeated_windows(load_table(spark, sf_dir, "documents"))
    digest = sha2(array_join(words("kept_text"), " "), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 4-word shingles and a 0.8 similarity threshold."""
    clustered_df = group_near_duplicates(
        load_table(spark, sf_dir, "documents"), shingle_words=4
    )
    return clustered_df.select("doc_id", "n_shingles", "component_id", "kept")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on about 6/7 of the documents."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scored_df = score_texts(
        load_table(spark, sf_dir, "documents"), training=~is_held_out
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        *count_cols,
        "base_score",
        "score",
        "perplexity",
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's removal counts and digest after removing previously seen 100-byte substrings."""
    return remove_earlier_strings(load_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
