"""Generate an issue title from the issue body.

A network scores every word in the full body from its subword ids, neighbours and position. A
co-occurrence lexicon built from the encoded pairs adds candidates that are absent from the body but
appear in titles when the body contains a given cue word. The title length is the expected word count
for that body, capped at the longest training title. The most probable words are output in body order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from modelmill.functions.columns import evaluate_once, named
from modelmill.functions.text import words, words_and_gaps
from modelmill.learning.network import LOGISTIC
from modelmill.learning.tabular import InputLayout, TabularModel
from modelmill.learning.trainer import Schedule, TrainingSet, resume_or_start, train
from modelmill.operators.joins import lookup_join
from modelmill.operators.subwords import SubwordVocabulary
from modelmill.operators.transforms import Expression, FeatureTransform, HashBuckets
from modelmill.plans.issues.corpus import (
    KEY,
    load_issues,
    prepare_corpus,
    read_corpus,
    build_text_pairs,
)
from modelmill.session import new_scratch_path
from modelmill.sources import files
from modelmill.sources.tables import (
    Source,
    materialize,
    read_source,
    spread,
    write_table,
)
from modelmill.sources.versions import Version, export_model, get_latest_version

# Each body word is a separate training example, so use a large batch size.
WORD_SCHEDULE = Schedule(batch_size=64)

_LEARNING_RATE = 0.02
_POSITION_BUCKETS = 64
_WORD_BUCKETS = 2**16
_WORD_FEATURES = FeatureTransform(
    {
        # These two features saturate, so bodies far longer than any seen in training score like long ones.
        "depth": Expression("1 - 32 / (position + 16)"),
        "remaining": Expression("1 - 32 / (word_count - position + 16)"),
        "place": Expression(f"least(position, {_POSITION_BUCKETS - 1})"),
        "word_bucket": HashBuckets(["word"], _WORD_BUCKETS),
    }
)


def _build_input_layout(vocabulary: SubwordVocabulary) -> InputLayout:
    subword_cols = ["piece_before", "first_piece", "last_piece", "piece_after"]
    return InputLayout(
        numeric=["depth", "remaining"],
        wide={"place": _POSITION_BUCKETS, "word_bucket": _WORD_BUCKETS},
        embedded=dict.fromkeys(subword_cols, len(vocabulary.pieces)),
        embedding_size=4,
    )


def _tokenize_for_title(text: Column | str) -> Column:
    """Split text into words, stripping sentence-ending punctuation because titles omit it."""
    return words(regexp_replace(text, r"(?<=[^\s.?!])[.?!]++(?!\S)", ""))


def _explode_body_words(
    pairs: DataFrame, vocabulary: SubwordVocabulary, *passthrough_cols: str
) -> DataFrame:
    """Explode each encoded body to one row per distinct word, with its first position and boundary subword ids.

    A body with no words produces a single row with null word columns.
    """
    input_ids = col("input_ids")
    word_starts = col("starts")

    def get_word_start(piece_id: Column, index: Column) -> Column:
        at_boundary = (index == 0) | vocabulary.matches(
            get(input_ids, index - 1), r"[ \t\r\n]\Z"
        )
        is_unprefixed_start = at_boundary & vocabulary.matches(
            piece_id, r"\A[^ \t\r\n]"
        )
        return when(
            vocabulary.matches(piece_id, r"\A [^ \t\r\n]") | is_unprefixed_start, index
        )

    def build_word_features(start: Column, word_index: Column) -> Column:
        end = coalesce(get(word_starts, word_index + 1), size(input_ids))
        columns = {
            "word": get("texts", word_index),
            "position": word_index,
            "word_count": size(word_starts),
            "piece_before": get(input_ids, start - 1),
            "first_piece": get(input_ids, start),
            "last_piece": get(input_ids, end - 1),
            "piece_after": get(input_ids, end),
        }
        return struct(*named(columns))

    def is_first_occurrence(entry: Column, index: Column) -> Column:
        return (index == 0) | (entry["word"] != get("by_word", index - 1)["word"])

    for step in (
        {"texts": _tokenize_for_title("inputs")},
        {"starts": array_compact(transform(input_ids, get_word_start))},
        {"by_word": sort_array(transform(word_starts, build_word_features))},
    ):
        pairs = evaluate_once(pairs, step)
    return pairs.select(
        KEY, *passthrough_cols, inline_outer(F.filter("by_word", is_first_occurrence))
    )


@dataclass(frozen=True)
class Summarizer:
    """Title generation model: vocabulary, word-scoring network, cue lexicon and maximum title length."""

    vocabulary: SubwordVocabulary
    rater: TabularModel
    lexicon: DataFrame
    longest_title: int

    def summarize(self, pairs: DataFrame) -> DataFrame:
        """Return a `generated_title` for each issue's `inputs`; empty if the body has no words."""
        encoded_df = pairs.withColumn(
            "input_ids", self.vocabulary.encode(words_and_gaps("inputs"))
        )
        scored_df = lookup_join(
            self.rater.score(_explode_body_words(encoded_df, self.vocabulary)),
            self.lexicon,
            ["word"],
            "left",
        )
        candidate_words = array_prepend(
            coalesce("cued", array()), struct("word", "probability")
        )
        by_word = scored_df.select(KEY, "position", inline(candidate_words)).groupBy(
            KEY, "word"
        )
        candidates = by_word.agg(
            F.max("probability").alias("probability"),
            F.min("position").alias("position"),
        )

        ranked_words = sort_array(
            collect_list(
                struct(-col("probability"), struct("position", "word").alias("use"))
            )
        )
        title_length = greatest(
            least(F.round(F.sum("probability")), lit(self.longest_title)).cast("int"),
            lit(1),
        )
        title_words = sort_array(F.slice(ranked_words["use"], 1, title_length))
        return candidates.groupBy(KEY).agg(
            array_join(title_words["word"], " ").alias("generated_title")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save all model artifacts to `folder`."""
        self.vocabulary.save(spark, f"{folder}/vocabulary")
        self.rater.save(spark, f"{folder}/rater")
        write_table(self.lexicon, f"{folder}/lexicon")
        files.write_json(spark, f"{folder}/longest_title.json", self.longest_title)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Summarizer:
        """Load a model written by `save`."""
        return cls(
            SubwordVocabulary.load(spark, f"{folder}/vocabulary"),
            TabularModel.load(spark, f"{folder}/rater"),
            spark.read.parquet(f"{folder}/lexicon"),
            files.read_json(spark, f"{folder}/longest_title.json"),
        )


def _build_lexicon(
    body_words: DataFrame, min_support: int, min_probability: float
) -> DataFrame:
    """Map each body `word` to its co-occurring title-only words (`cued`) and their conditional probabilities."""
    new_word = explode(array_append("new_words", lit(None).cast("string"))).alias(
        "new_word"
    )
    counts = materialize(
        body_words.select("word", new_word).groupBy("word", "new_word").count(),
        "cue-counts",
    )
    frequent_df = counts.filter(col("count") >= min_support)
    totals = frequent_df.filter(isnull("new_word")).select(
        "word", col("count").alias("total")
    )
    cues = lookup_join(frequent_df.dropna(), totals, ["word"]).withColumn(
        "probability", col("count") / col("total")
    )
    cued_words = collect_list(
        struct(col("new_word").alias("word"), "probability")
    ).alias("cued")
    return materialize(
        cues.filter(col("probability") >= min_probability)
        .groupBy("word")
        .agg(cued_words),
        "lexicon",
    )


@dataclass(frozen=True)
class TitleTask:
    """Training data and statistics from a prepared corpus's train shards, reused across training runs."""

    vocabulary: SubwordVocabulary
    data: TrainingSet
    lexicon: DataFrame
    longest_title: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        corpus: str,
        schedule: Schedule = WORD_SCHEDULE,
        min_cue_support: int = 5,
        min_cue_probability: float = 0.3,
    ) -> TitleTask:
        """Build the task, labelling each body word by whether it appears in the encoded title.

        A lexicon entry must occur in at least `min_cue_support` issues, and in at least a
        `min_cue_probability` fraction of the issues that contain its cue word.
        """
        vocabulary = SubwordVocabulary.load(spark, f"{corpus}/vocabulary")
        pairs = read_corpus(spark, corpus).filter(col("split") == "train")
        title_words = _tokenize_for_title(
            array_join(vocabulary.decode("target_ids"), "")
        )
        with_title_df = evaluate_once(pairs, {"title": title_words}).filter(
            size("title") > 0
        )
        with_title_df = evaluate_once(
            with_title_df,
            {"new_words": array_except("title", _tokenize_for_title("inputs"))},
        )
        body_words = _explode_body_words(
            with_title_df, vocabulary, "title", "new_words"
        ).filter(isnotnull("word"))
        in_title = array_contains("title", col("word")).cast("int")
        body_words = materialize(
            body_words.withColumns(
                {"in_title": in_title, "length": size("title")}
            ).drop("title"),
            "body-words",
        )
        max_title_length = body_words.agg(F.max("length")).first()[0] or 1

        features = _WORD_FEATURES.apply(body_words).withColumn(
            "word_key", xxhash64(KEY, "position")
        )
        training_set = TrainingSet.prepare(
            _build_input_layout(vocabulary).examples(features, "in_title", "word_key"),
            "word_key",
            schedule,
        )
        return cls(
            vocabulary,
            training_set,
            _build_lexicon(body_words, min_cue_support, min_cue_probability),
            max_title_length,
        )

    def train(
        self, working: str, epochs: int, checkpoint: str | None = None
    ) -> Version:
        """Run training and export the model. See `train_summarizer` for details."""
        # Weights are only valid for the subword ids they were trained on, so checkpoints are stored per vocabulary.
        checkpoint_dir = f"{working}/checkpoints/{self.vocabulary.fingerprint()}"
        resume_dir = checkpoint and f"{checkpoint}/{self.vocabulary.fingerprint()}"
        layout = _build_input_layout(self.vocabulary)
        initial_state, last_epoch = resume_or_start(
            self.data,
            layout.network(LOGISTIC, [16]),
            _LEARNING_RATE,
            epochs,
            checkpoint_dir,
            resume_dir,
        )
        (run,) = train(self.data, [initial_state], last_epoch)
        word_scorer = TabularModel(_WORD_FEATURES, layout, run.model)
        model = Summarizer(
            self.vocabulary, word_scorer, self.lexicon, self.longest_title
        )
        return export_model(self.lexicon.sparkSession, model, f"{working}/models")


def train_summarizer(
    spark: SparkSession,
    corpus: str,
    working: str,
    epochs: int = 1,
    checkpoint: str | None = None,
    schedule: Schedule = WORD_SCHEDULE,
) -> Version:
    """Train on a prepared corpus's train shards, from scratch or resuming from a `checkpoint` directory.

    Checkpoints are written to `<working>/checkpoints` and the model to `<working>/models`. Resuming
    requires a corpus with the same vocabulary that the checkpoint was trained on.
    """
    return TitleTask.of(spark, corpus, schedule).train(working, epochs, checkpoint)


def write_titles(
    spark: SparkSession, models: str, issues: Source, output: str
) -> DataFrame:
    """Generate a title for every issue with the latest model and write the results to `<output>/titles`."""
    model = Summarizer.load(spark, get_latest_version(spark, models).folder)
    pairs = build_text_pairs(spread(read_source(spark, issues)))
    return write_table(model.summarize(pairs), f"{output}/titles")


def word_overlap(left_col: str, right_col: str) -> Column:
    """Compute the F1 score between the distinct words of two titles; null if neither has any words."""
    left_words, right_words = (
        array_distinct(_tokenize_for_title(text)) for text in (left_col, right_col)
    )
    return try_divide(
        2 * size(array_intersect(left_words, right_words)),
        size(left_words) + size(right_words),
    )


def issue_title_summarizer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model, resume it from its checkpoint, and compare each issue's generated and actual titles."""
    issues = load_issues(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "summarizer")
    pairs = prepare_corpus(spark, scratch_dir, issues)
    task = TitleTask.of(spark, scratch_dir)
    task.train(f"{scratch_dir}/first", epochs=1)
    task.train(scratch_dir, epochs=2, checkpoint=f"{scratch_dir}/first/checkpoints")
    return pairs.join(
        write_titles(spark, f"{scratch_dir}/models", issues, scratch_dir), KEY
    ).select(
        KEY,
        "split",
        col("targets").alias("issue_title"),
        "generated_title",
        word_overlap("targets", "generated_title").alias("word_overlap"),
    )
