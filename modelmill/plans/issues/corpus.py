"""Convert issues into subword-encoded training pairs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from modelmill.functions.hashing import seeded_hash
from modelmill.functions.text import clean_text, words, words_and_gaps
from modelmill.operators import splits
from modelmill.operators.joins import lookup_join
from modelmill.operators.subwords import (
    VOCABULARY_SIZE,
    SubwordVocabulary,
    learn_vocabulary,
)
from modelmill.session import new_scratch_path
from modelmill.sources.tables import (
    Source,
    load_table,
    materialize,
    read_csv,
    read_source,
    spread,
    write_table,
)

KEY = "issue_id"
SHARD_COUNTS = {"train": 90, "eval": 10}

_CSV_SCHEMA = "issue_url string, issue_title string, issue_body string"
_PAIR_SCHEMA = (
    "issue_id long, inputs string, targets string, input_ids array<int>, target_ids array<int>, "
    "split string, shard int"
)


def load_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `issues` table exported from the bug tracker."""
    return load_table(spark, data_dir, "issues")


def read_issue_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read issue URLs, titles and bodies from multiline CSV files with a header row.

    Multiline CSV is not splittable, so it is parsed once and materialized as Parquet. Each id is
    derived from the file path and the row number within that file, so ids do not depend on how files
    are assigned to tasks, and duplicate issues remain separate rows.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    issues = read_csv(spark, path_list, _CSV_SCHEMA, lineSep=None)
    position_cols = {
        "file": xxhash64("_metadata.file_path"),
        "place": monotonically_increasing_id(),
    }
    parsed_df = materialize(issues.withColumns(position_cols), "issues")
    file_offsets = materialize(
        parsed_df.groupBy("file").agg(F.min("place").alias("first_place")),
        "issue-files",
    )
    surrogate_key = shiftrightunsigned("file", 2) + (col("place") - col("first_place"))
    return lookup_join(parsed_df, file_offsets, ["file"]).select(
        *issues.columns, surrogate_key.alias(KEY)
    )


def build_text_pairs(issues: DataFrame) -> DataFrame:
    """Select each issue's body as `inputs` and title as `targets`, removing NUL characters."""
    inputs = clean_text("issue_body")
    targets = clean_text("issue_title")
    return issues.select(KEY, inputs.alias("inputs"), targets.alias("targets"))


def save_vocabulary(
    pairs: DataFrame,
    tokenize: Callable[[str], Column],
    path: str,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Learn a subword vocabulary from the tokenized inputs and targets, and write it in id order."""
    tokens = pairs.select(
        explode(concat(tokenize("inputs"), tokenize("targets"))).alias("word")
    )
    return write_table(
        learn_vocabulary(tokens, size).sortWithinPartitions("piece_id"), path
    )


def prepare_corpus(
    spark: SparkSession,
    output: str,
    table: Source | None = None,
    csv_files: str | Sequence[str] | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Encode issues from a table or CSV files and write them to `<output>/pairs/split=*/shard=*`.

    The vocabulary is saved to `<output>/vocabulary`. It includes whitespace, so the encoding is
    lossless.
    """
    if (table is None) == (csv_files is None):
        raise ValueError("give either a table or CSV files")
    issues = (
        read_issue_files(spark, csv_files)
        if table is None
        else read_source(spark, table)
    )
    pairs = build_text_pairs(issues)
    save_vocabulary(
        spread(pairs), words_and_gaps, f"{output}/vocabulary", vocabulary_size
    )
    vocabulary = SubwordVocabulary.load(spark, f"{output}/vocabulary")

    # Range partitioning keeps the file count per shard low while letting several tasks write a large shard.
    sort_keys = ["split", "shard", seeded_hash(KEY)]
    num_partitions = max(
        spark.sparkContext.defaultParallelism, pairs.rdd.getNumPartitions()
    )
    sharded_df = splits.shard_split(pairs, KEY, SHARD_COUNTS).repartitionByRange(
        num_partitions, *sort_keys
    )
    encoded_df = sharded_df.sortWithinPartitions(*sort_keys).select(
        *[KEY, "split", "shard", "inputs", "targets"],
        vocabulary.encode(words_and_gaps("inputs")).alias("input_ids"),
        vocabulary.encode(words_and_gaps("targets")).alias("target_ids"),
    )
    return write_table(encoded_df, f"{output}/pairs", ["split", "shard"])


def read_corpus(spark: SparkSession, output: str) -> DataFrame:
    """Read the encoded pairs written by `prepare_corpus`."""
    return spark.read.schema(_PAIR_SCHEMA).parquet(f"{output}/pairs")


def text_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a full-text (body, title) pair for every issue."""
    return build_text_pairs(load_issues(spark, sf_dir))


def shard_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each issue to a train or eval shard."""
    return splits.shard_split(load_issues(spark, sf_dir).select(KEY), KEY, SHARD_COUNTS)


def issue_corpus_prepare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sharded, encoded (body, title) pairs with the decoded subword for each id."""
    output = new_scratch_path(spark, "issue-corpus")
    pairs = prepare_corpus(spark, output, load_issues(spark, sf_dir))
    vocabulary = SubwordVocabulary.load(spark, f"{output}/vocabulary")
    return pairs.withColumns(
        {
            f"{prefix}_pieces": vocabulary.decode(f"{prefix}_ids")
            for prefix in ("input", "target")
        }
    )


def subword_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent subwords of up to four characters across all titles and bodies."""
    pairs = spread(build_text_pairs(load_issues(spark, sf_dir)))
    return save_vocabulary(pairs, words, new_scratch_path(spark, "subwords"))


def subword_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the words of every title and body as subword ids from the saved vocabulary."""
    pairs = spread(build_text_pairs(load_issues(spark, sf_dir)))
    path = new_scratch_path(spark, "subwords")
    save_vocabulary(pairs, words, path)
    vocabulary = SubwordVocabulary.load(spark, path)
    return pairs.select(
        KEY,
        vocabulary.encode(words("targets")).alias("title_ids"),
        vocabulary.encode(words("inputs")).alias("body_ids"),
    )
