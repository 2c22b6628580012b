import hashlib
import random
import re

import pytest

from modelmill.llm.queries import suffix_array_dedup
from modelmill.llm.suffix_dedup import remove_earlier_strings
from tests.llm.support import sort_by_id, documents, replace_words, generate_text
from tests.support import run_sql


def brute_force_dedup(texts, min_length):
    """Yield the removed spans and remaining bytes of each text after dropping previously seen substrings."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (substring := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(substring)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, texts, min_length, **options):
    rows = sort_by_id(
        remove_earlier_strings(documents(spark, texts), min_length, **options)
    )
    assert [(row["removed_spans"], row["kept_bytes"]) for row in rows] == list(
        brute_force_dedup(texts, min_length)
    )
    assert all(
        row["n_bytes"] == row["n_removed"] + len(row["kept_bytes"]) for row in rows
    )
    return rows


def test_deduplicates_substrings_and_respects_document_boundaries(spark):
    original = generate_text(0, 200)
    min_length_text = "".join(random.Random(0).choices("xyz", k=100))
    texts = [
        original,
        None,
        "",
        original,
        replace_words(original, {50: "changed", 120: "too"}),
        f"{generate_text(1, 30)} {original[300:520]} {generate_text(2, 30)}",
        "a" * 5000,
        "é😀" * 200,
        f"<{min_length_text}>",
        min_length_text[:99],
        min_length_text[:50],
        min_length_text[50:],
        min_length_text,
        generate_text(3, 60_000) * 2,
    ]
    rows = assert_matches_brute_force(spark, texts, 100)
    assert [row["n_removed"] for row in rows[8:13]] == [0, 0, 0, 0, 100]
    assert rows[6]["kept_bytes"] == b"a"


@pytest.mark.parametrize("length", [1, 11])
def test_matches_brute_force_on_small_alphabet(spark, length):
    rng = random.Random(length)
    assert_matches_brute_force(
        spark,
        ["".join(rng.choices("ab\n", k=rng.randrange(300))) for _ in range(60)],
        length,
    )


def test_deduplicates_boilerplate_across_shards_with_external_sort(spark):
    boilerplate = "this line is on every page"
    texts = [
        f"{generate_text(i, 5)}{boilerplate}{generate_text(-i % 150, 5)}"
        for i in range(400)
    ]
    assert_matches_brute_force(spark, texts, 30, shard_bytes=3000, memory_bytes=20_000)


def test_report_matches_brute_force(spark, small_tables):
    texts = run_sql(small_tables, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    expected = [
        (len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for spans, kept_bytes in brute_force_dedup(texts, 100)
    ]
    assert [
        (row["n_spans"], row["kept_sha256"])
        for row in sort_by_id(suffix_array_dedup(spark, small_tables))
    ] == expected
