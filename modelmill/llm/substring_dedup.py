"""Remove duplicate passages, detected by counting Rabin-Karp hashes of sliding word windows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelmill.llm import arrays
from modelmill.llm.corpus import Corpus, Results, annotate, unique_column_name
from modelmill.llm.recurrence import Fingerprints, find_duplicate_positions
from modelmill.llm.texts import Texts, iter_slices

WINDOW_WORDS = 35

_BYTES_PER_WORD = 6
_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, within and across documents. Duplicates are detected on the original
    input. Words are compared exactly, ignoring the whitespace between them.

    Adds `n_words`, `n_removed`, `removed_spans` (maximal ranges of zero-based word indices, end
    exclusive) and `kept_text`, which preserves the trailing whitespace of each remaining word.

    Null or empty texts have no words, and texts shorter than the window are unchanged. Identical rows count
    as duplicates, null ids are treated like any other id, and conflicting columns are overwritten.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    corpus = Corpus.of(docs)
    fingerprint_fn = partial(_fingerprint_windows, window)
    duplicates_df = find_duplicate_positions(
        corpus.texts(), fingerprint_fn, corpus.text_bytes / _BYTES_PER_WORD
    )
    positions_col = unique_column_name(docs, "places")
    joined_df = corpus.attach(duplicates_df.withColumnRenamed("places", positions_col))
    return annotate(
        joined_df,
        partial(_remove_duplicate_windows, window),
        _RESULT_SCHEMA,
        "text",
        positions_col,
    ).drop(positions_col)


def _fingerprint_windows(window: int, batch: pa.RecordBatch) -> Iterator[Fingerprints]:
    for row_slice in iter_slices(batch["text"]):
        texts = Texts.of(batch["text"][row_slice])
        words = texts.runs()
        word_hashes = texts.hashes(words)
        row_ids, window_starts = words.windows(window)
        yield Fingerprints(
            hashes=arrays.range_hashes(
                word_hashes, window_starts, window_starts + window
            ),
            keys=batch["key"][row_slice].to_numpy()[row_ids],
            places=window_starts - words.bounds[row_ids],
            routes=arrays.range_hashes(
                arrays.mix64(word_hashes), window_starts, window_starts + window
            ),
        )


def _remove_duplicate_windows(
    window: int, column: pa.Array, places: pa.Array
) -> Results:
    texts = Texts.of(column)
    words = texts.runs()
    row_ids, window_starts = arrays.flatten(places)
    row_ids, starts, ends = arrays.merge_intervals(
        row_ids, window_starts.to_numpy(), window_starts.to_numpy() + window
    )
    word_starts = np.append(words.starts, len(texts.data))
    byte_starts = word_starts[words.bounds[row_ids] + starts]
    byte_ends = np.minimum(
        word_starts[words.bounds[row_ids] + ends], texts.bounds[row_ids + 1] - 1
    )
    return {
        "n_words": words.counts,
        "n_removed": np.bincount(row_ids, ends - starts, len(texts)).astype(np.int64),
        "removed_spans": arrays.to_span_lists(len(texts), row_ids, starts, ends),
        "kept_text": texts.without(row_ids, byte_starts, byte_ends).view(pa.string()),
    }
