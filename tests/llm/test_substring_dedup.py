import random
from collections import Counter

import numpy as np
import pytest

from modelmill.llm import arrays, duckdb_sql
from modelmill.llm.queries import substring_dedup
from modelmill.llm.recurrence import Fingerprints, find_duplicate_positions
from modelmill.llm.substring_dedup import remove_repeated_windows
from tests.llm.support import (
    sort_by_id,
    documents,
    replace_words,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, table, collect_tuples


def brute_force_dedup(texts, window_size):
    """Yield the words remaining in each text after removing all duplicated windows."""
    tokenized = [split_words(text) for text in texts]
    windows = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_windows in windows for ngram in doc_windows)
    for words, doc_windows in zip(tokenized, windows):
        removed_positions = {
            i + offset
            for i, ngram in enumerate(doc_windows)
            if counts[ngram] > 1
            for offset in range(window_size)
        }
        yield [word for i, word in enumerate(words) if i not in removed_positions]


@pytest.mark.parametrize("window", [1, 8, 35])
def test_matches_brute_force(spark, window):
    original = generate_text(0, 300)
    passage = generate_text(1, 35)
    rng = random.Random(0)
    texts = [
        original,
        replace_words(original, {100: "changed", 130: "too"}).replace(" ", "\n\t"),
        None,
        " \n",
        f"{generate_text(2, 10)} {passage} {generate_text(3, 10)}",
        passage,
        passage.rpartition(" ")[0],
        passage.upper(),
        "la " * 36,
        f"{generate_text(4, 50_000)} {generate_text(4, 100)}",
        *(" ".join(rng.choices("abc", k=50)) for _ in range(40)),
    ]
    rows = sort_by_id(remove_repeated_windows(documents(spark, texts), window))
    assert [split_words(row["kept_text"]) for row in rows] == list(
        brute_force_dedup(texts, window)
    )
    assert all(
        row["n_words"] - row["n_removed"] == len(split_words(row["kept_text"]))
        for row in rows
    )


def test_merges_adjacent_spans_and_preserves_remaining_whitespace(spark):
    first, second = sort_by_id(
        remove_repeated_windows(
            documents(spark, ["x\n\na b c d e f  y\tz", "d e f q a b c"]), 3
        )
    )
    assert (first["removed_spans"], first["kept_text"]) == (
        [{"start": 1, "end": 7}],
        "x\n\ny\tz",
    )
    assert (len(second["removed_spans"]), second["kept_text"]) == (2, "q ")


@pytest.mark.parametrize("fan_out", [1024, 3], ids=["one hop", "three hops"])
def test_finds_duplicates_across_small_blocks_with_skewed_values(spark, fan_out):
    rng = random.Random(0)
    values = [1 if key % 3 == 0 else rng.randrange(2, 9000) for key in range(6000)]

    def fingerprint(batch):
        hashes = arrays.mix64(batch["value"].to_numpy().view(np.uint64))
        yield Fingerprints(
            hashes, batch["key"].to_numpy(), np.full(len(batch), 7), hashes
        )

    def fingerprint_in_chunks(batch):
        return (
            chunk
            for start in range(0, len(batch), 10)
            for chunk in fingerprint(batch[start : start + 10])
        )

    df = table(spark, "key long, value long", list(enumerate(values)))
    duplicates = collect_tuples(
        find_duplicate_positions(
            df, fingerprint_in_chunks, expected=1800, in_memory=40, fan_out=fan_out
        )
    )
    counts = Counter(values)
    assert sorted(duplicates) == [
        (key, [7]) for key, value in enumerate(values) if counts[value] > 1
    ]


def test_report_matches_sql(spark, tables):
    assert_matches_sql(
        substring_dedup(spark, tables), tables, duckdb_sql.WINDOW_DEDUP_SQL
    )
