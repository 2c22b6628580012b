"""Frequency-based subword vocabularies and greedy longest-match tokenization."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    desc,
    explode,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    sequence,
    split,
    substring,
    transform,
)

from modelmill.operators.ordering import first_rows, top_rows
from modelmill.sources.tables import materialize, write_report

VOCABULARY_SIZE = 8192
MAX_PIECE_LENGTH = 4

_VOCABULARY_SCHEMA = "piece string, piece_id int"
_CACHED_WORDS = 2**16
_UNKNOWN_PIECE = "\N{REPLACEMENT CHARACTER}"


def count_pieces(words_df: DataFrame, max_length: int = MAX_PIECE_LENGTH) -> DataFrame:
    """Count the character n-grams of up to `max_length` code points in the `word` column.

    Word counts are aggregated first, so each distinct word is split only once.
    """
    counts_df = words_df.groupBy("word").agg(count("*").alias("frequency"))
    # One regex pass yields the window at every position; substring() would rescan the word each time.
    windows = regexp_extract_all("word", lit(f"(?s)(?=(.{{1,{max_length}}}))."))
    return (
        counts_df.select("frequency", explode(windows).alias("window"))
        .withColumn("length", explode(sequence(lit(1), length("window"))))
        .groupBy(left("window", "length").alias("piece"))
        .agg(F.sum("frequency").alias("frequency"))
    )


def learn_vocabulary(
    words_df: DataFrame, size: int = VOCABULARY_SIZE, max_length: int = MAX_PIECE_LENGTH
) -> DataFrame:
    """Build a vocabulary of all observed code points, filled up to `size` with the most frequent longer pieces.

    `piece_id` starts at 0 and follows descending frequency, with ties broken by byte order.
    """
    pieces_df = materialize(count_pieces(words_df, max_length), "pieces")
    is_single_char = length("piece") == 1
    chars_df = pieces_df.filter(is_single_char)
    char_count = chars_df.count()
    order = [desc("frequency"), "piece"]
    ngrams_df = first_rows(
        pieces_df.filter(~is_single_char), order, max(0, size - char_count)
    )
    vocabulary_df = top_rows(
        chars_df.union(ngrams_df), order, max(size, char_count), "piece_id", start=0
    )
    return vocabulary_df.select("piece", "piece_id", "frequency")


def _encode_longest_match(
    ids: Mapping[str, int], max_length: int, word: str
) -> list[int]:
    encoded, start = [], 0
    while start < len(word):
        end = min(start + max_length, len(word))
        while end > start + 1 and word[start:end] not in ids:
            end -= 1
        encoded.append(ids.get(word[start:end], len(ids)))
        start = end
    return encoded


@dataclass(frozen=True)
class SubwordVocabulary:
    """Subword pieces in id order. The size is fixed at training time, so every task can hold a copy."""

    pieces: Sequence[str]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SubwordVocabulary:
        """Load a vocabulary from a saved `learn_vocabulary` table."""
        table = spark.read.schema(_VOCABULARY_SCHEMA).parquet(path).toArrow()
        return cls(table.sort_by("piece_id")["piece"].to_pylist())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary in the format that `load` reads."""
        entries = [
            {"piece": piece, "piece_id": piece_id}
            for piece_id, piece in enumerate(self.pieces)
        ]
        write_report(spark, entries, _VOCABULARY_SCHEMA, path)

    def fingerprint(self) -> str:
        """Return a short digest that changes whenever a piece or its id changes."""
        return hashlib.sha256("\x00".join(self.pieces).encode()).hexdigest()[:16]

    def encode(self, words: Column) -> Column:
        """Encode an array of words as piece ids using greedy left-to-right longest match.

        Out-of-vocabulary code points get the id after the last vocabulary id. Encoding requires
        no shuffle, and each distinct word is tokenized at most once per batch.
        """
        ids = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        max_length = max(map(len, ids), default=1)

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode_word = lru_cache(_CACHED_WORDS)(
                partial(_encode_longest_match, ids, max_length)
            )
            for texts in batches:
                indexed_words = texts.flatten().dictionary_encode()
                encodings = pa.array(
                    map(encode_word, indexed_words.dictionary.to_pylist()),
                    pa.list_(pa.int32()),
                )
                ids_per_word = encodings.take(indexed_words.indices)
                word_offsets = pc.subtract(texts.offsets, texts.offsets[0])
                yield pa.ListArray.from_arrays(
                    ids_per_word.offsets.take(word_offsets), ids_per_word.values
                )

        return arrow_udf(encode_batches, "array<int>")(words)

    def matches(self, piece_id: Column, pattern: str) -> Column:
        """Return whether the piece for `piece_id` matches a regex, evaluated once per vocabulary piece."""
        match_flags = bytes(
            bool(re.search(pattern, piece)) for piece in [*self.pieces, _UNKNOWN_PIECE]
        )
        return substring(lit(match_flags), piece_id + 1, 1) == lit(b"\x01")

    def decode(self, ids: Column | str) -> Column:
        """Map each id to its piece, or to null for the out-of-vocabulary id."""
        # Texts never contain NUL, so all pieces can be embedded in the plan as one NUL-delimited literal.
        pieces = split(lit("\x00".join(self.pieces)), "\x00")
        return transform(ids, lambda piece_id: get(pieces, piece_id))
