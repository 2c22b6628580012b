"""Score text quality and toxicity using two heuristic rules and calibrated n-gram models with fixed thresholds."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from modelmill.llm import arrays
from modelmill.llm.classifiers import (
    Classifier,
    SampleLimits,
    fit_classifiers,
    sample_labelled_documents,
    labels_by_key,
    sigmoid,
)
from modelmill.llm.corpus import Corpus, Results, annotate
from modelmill.llm.ngram_features import HashedNgrams
from modelmill.llm.texts import (
    NOT_LINE_FEED,
    UTF8_CONTINUATION,
    Spans,
    Texts,
    byte_class,
)
from modelmill.sources.tables import spread

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

_SYMBOLS = byte_class(b"#*$%&|<>")
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "quality_probability double, toxic_probability double"
)


@dataclass(frozen=True)
class QualityModel:
    """Quality and toxicity classifiers that share the same features."""

    quality: Classifier
    toxic: Classifier


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> QualityModel:
    """Fit both classifiers on a sample of the labelled documents, capped by `limits`.

    `labels` provides the 0/1 columns `quality` and `toxic`. Null and conflicting labels are ignored.
    If a label has no examples or its column is missing, its classifier predicts 0.5 for every text.
    If only one class is present, it predicts the prior.
    """
    corpus = Corpus.of(docs)
    label_names = ["quality", "toxic"]
    labels = labels.withColumns(
        {
            name: lit(None).cast("int")
            for name in label_names
            if name not in labels.columns
        }
    )
    sample = sample_labelled_documents(
        labels_by_key(corpus, labels, label_names), limits
    )
    texts = corpus.select("text").join(broadcast(sample), "key")
    examples = texts.unpivot(["key", "text", "fold"], label_names, "model", "label")
    return QualityModel(
        **fit_classifiers(examples, dict.fromkeys(label_names, HashedNgrams()))
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_quality: float = 0.5,
    max_toxicity: float = 0.7,
) -> DataFrame:
    """Compute metrics and scores for each document's full text, in a single pass without a shuffle.

    Adds `n_words`, `word_chars` (code points in words), `n_symbols` (count of `#*$%&|<>`), `n_dup_lines`
    (non-blank lines that duplicate an earlier line), `n_repeat_words` (words in 8-grams that occur more
    than once in the text), `quality_probability`, `toxic_probability`, and these flags:

    - `base_failed`: the text has fewer than 20 words, or more than 30% of its words are repeated.
    - `kept`: not `base_failed`, and `quality_probability` is at least `min_quality`.
    - `toxic`: `toxic_probability` exceeds `max_toxicity`, regardless of quality.

    Null or empty text has no words and fails. Ids are ignored, and duplicate rows get the same
    result. Existing columns with the output names are overwritten.
    """
    scored_docs = annotate(
        spread(docs), partial(_compute_quality_metrics, model), _METRICS_SCHEMA, "text"
    )
    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
    return scored_docs.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("quality_probability") >= min_quality),
            "toxic": col("toxic_probability") > max_toxicity,
        }
    )


def _compute_quality_metrics(model: QualityModel, column: pa.Array) -> Results:
    texts = Texts.of(column)
    features = model.quality.features(column)
    words = texts.runs()
    return {
        "n_words": words.counts,
        "word_chars": arrays.row_sums(words.ends - words.starts, words.bounds)
        - texts.count(UTF8_CONTINUATION),
        "n_symbols": texts.count(_SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(texts, words),
        "quality_probability": sigmoid(model.quality.log_odds(features)),
        "toxic_probability": sigmoid(model.toxic.log_odds(features)),
    }


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = texts.runs(NOT_LINE_FEED)
    is_duplicate, representatives = arrays.find_duplicates_by_row(
        arrays.offsets_to_row_ids(lines.bounds), texts.hashes(lines)
    )
    is_duplicate[representatives] = False
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    return arrays.row_sums(is_duplicate & has_word, lines.bounds, np.int64)


def _count_repeated_words(texts: Texts, words: Spans) -> np.ndarray:
    row_ids, window_starts = words.windows(REPEAT_WINDOW)
    window_hashes = arrays.range_hashes(
        texts.hashes(words), window_starts, window_starts + REPEAT_WINDOW
    )
    is_duplicate, _ = arrays.find_duplicates_by_row(row_ids, window_hashes)
    row_ids, starts, ends = arrays.merge_intervals(
        row_ids[is_duplicate],
        window_starts[is_duplicate],
        window_starts[is_duplicate] + REPEAT_WINDOW,
    )
    return np.bincount(row_ids, ends - starts, len(texts)).astype(np.int64)
