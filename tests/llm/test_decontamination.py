import random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelmill.llm import decontamination
from modelmill.llm.decontamination import (
    find_benchmark_items,
    min_substring_edit_distance,
)
from modelmill.llm.queries import benchmark_decontamination
from tests.llm.support import sort_by_id, documents, replace_words, generate_text
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    settings,
    table,
    collect_tuples,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def matches(spark, texts, items, **options):
    rows = sort_by_id(
        find_benchmark_items(
            documents(spark, texts), table(spark, ITEM_SCHEMA, items), **options
        )
    )
    assert all(row["contaminated"] == bool(row["benchmark_matches"]) for row in rows)
    return [
        [tuple(match.values()) for match in row["benchmark_matches"]] for row in rows
    ]


def build_index(items):
    return decontamination._index_items(
        pa.table({"item_id": range(len(items)), "text": items}), 0.2, 4
    )


def count_hits_per_part(items, texts):
    batches = decontamination._iter_probe_hits(
        build_index(items), *decontamination._normalised_words(pa.array(texts))
    )
    return [len(doc_indices) for doc_indices, _, _ in batches]


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=30),
    st.integers(1, 5),
    st.lists(st.integers(0, 3)),
)
def test_bit_parallel_edit_distance_matches_reference(unit, repeats, text):
    assert min_substring_edit_distance(
        unit * repeats, text * repeats
    ) == reference_edit_distance(unit * repeats, text * repeats)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_finds_all_matches_within_max_edit_distance(spark, block_bytes):
    rng, vocabulary = random.Random(0), "abcdef"
    items = [rng.choices(vocabulary, k=rng.randint(10, 70)) for _ in range(8)]
    texts = []
    for _ in range(120):
        words = list(rng.choice(items))
        for _ in range(rng.randrange(len(words) // 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choices(
                vocabulary, k=rng.randrange(2)
            )
        texts.append(
            rng.choices(vocabulary, k=rng.randrange(20))
            + words
            + rng.choices(vocabulary, k=rng.randrange(3))
        )
    distances = [
        [(i, reference_edit_distance(item, text)) for i, item in enumerate(items)]
        for text in texts
    ]
    expected = [
        [(i, distance) for i, distance in row if distance <= len(items[i]) // 5]
        for row in distances
    ]
    actual = matches(
        spark,
        list(map(" ".join, texts)),
        list(enumerate(map(" ".join, items))),
        block_bytes=block_bytes,
    )
    assert actual == expected and 40 < sum(map(bool, actual)) < 115


@pytest.mark.parametrize("hits_at_once", [7, 1 << 17])
def test_finds_all_items_with_common_passage(monkeypatch, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng, vocabulary = random.Random(1), "abcdefghijkl"
    common_words = rng.choices(vocabulary, k=12)
    items = []
    texts = []
    for item_id in range(120):
        item_words = rng.choices(vocabulary, k=rng.choice([0, 3, 28, 28]))
        items.append(
            common_words + item_words if item_id % 2 else item_words + common_words
        )
    for _ in range(50):
        words = list(rng.choice(items))
        for _ in range(rng.randrange(len(words) // 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choices(
                vocabulary, k=rng.randrange(2)
            )
        texts.append(rng.choices(vocabulary, k=rng.randrange(5)) + words)
    distances = [
        [(i, reference_edit_distance(item, text)) for i, item in enumerate(items)]
        for text in texts
    ]
    expected = [
        [(i, distance) for i, distance in row if distance <= len(items[i]) // 5]
        for row in distances
    ]
    index = build_index(list(map(" ".join, items)))
    (actual,) = decontamination._match_benchmark_items(
        SimpleNamespace(value=index), pa.array(map(" ".join, texts))
    ).values()
    assert list(map(sorted, actual)) == expected and 20 < sum(map(bool, actual)) < 50
    assert 3 in index["probe_lengths"]


def test_shared_instruction_prefix_yields_few_probe_hits():
    instruction = generate_text(0, 12)
    items = [f"{instruction} {generate_text(seed, 30)}" for seed in range(1, 2001)]
    assert (
        sum(count_hits_per_part(items, [f"{instruction} {generate_text(-5000, 30)}"]))
        < 100
    )


def test_probe_hit_batches_are_bounded_when_items_are_mostly_shared_prefix():
    instruction = generate_text(0, 18)
    items = [f"{instruction} {generate_text(seed, 2)}" for seed in range(1, 1001)]
    batch_sizes = count_hits_per_part(items, [f"{instruction} " * 500])
    assert sum(batch_sizes) >= 4 * 500 * len(items) and max(
        batch_sizes
    ) <= decontamination._HITS_AT_ONCE + len(items)


def test_multiple_blocks_match_single_block_without_persisting_text(spark, monkeypatch):
    saved_dfs = []
    save_step = decontamination.save_step
    monkeypatch.setattr(
        decontamination,
        "save_step",
        lambda df, label: saved_dfs.append(df) or save_step(df, label),
    )
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(6)]
    all_items_text = " ".join(text for _, text in items)
    rows = [(1, all_items_text, "a", "b")] * 30 + [
        (None, items[2][1], None, "c"),
        (2, None, "d", None),
        (3, "", "e", "f"),
    ]
    docs_df = table(
        spark,
        "doc_id long, text string, benchmark_matches string, _digest string",
        rows,
    )
    benchmark_df = table(spark, ITEM_SCHEMA, items)
    with settings(spark, NO_BROADCASTS):
        single_block_df = find_benchmark_items(docs_df, benchmark_df)
        multi_block_df = find_benchmark_items(
            docs_df, benchmark_df, block_bytes=len(all_items_text)
        )
        assert (
            multi_block_df.dtypes == single_block_df.dtypes
            and multi_block_df.filter("contaminated").count() == 31
        )
        assert_same_rows(
            collect_tuples(multi_block_df), collect_tuples(single_block_df)
        )
    assert saved_dfs and not any("text" in df.columns for df in saved_dfs)


def test_normalizes_text_and_handles_short_and_edge_case_items(spark):
    item = generate_text(0, 20)
    cjk_item = "春眠不覺曉處處聞啼鳥夜來風雨聲"
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, "..."),
        (4, "yes"),
        (5, "one two three four five"),
        (None, cjk_item),
    ]
    texts = [
        f"{generate_text(1, 60_000)} “{item.upper().replace(' ', ', ')}”",
        replace_words(item, dict.fromkeys([1, 6, 11, 16], "other")),
        replace_words(item, dict.fromkeys([1, 5, 9, 13, 17], "other")),
        "Yes: one, two, three, four, five.",
        "one two three four six",
        f"前{cjk_item}。後",
        None,
    ]
    assert matches(spark, texts, items) == [
        [(1, 0)],
        [(1, 4)],
        [],
        [(5, 0)],
        [],
        [(None, 0)],
        [],
    ]
    assert matches(spark, texts[1:3], []) == [[], []]


def test_report_finds_every_verbatim_item_without_a_join(spark, tables):
    report_df = benchmark_decontamination(spark, tables)
    actual = {
        (row["doc_id"], item_id)
        for row in sort_by_id(report_df)
        if row["contaminated"]
        for item_id in row["item_ids"].split(",")
    }
    verbatim_matches = run_sql(
        tables,
        "SELECT doc_id, item_id::text FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
    )
    expected = {tuple(row.values()) for row in verbatim_matches.to_pylist()}
    assert expected and expected <= actual and len(actual) <= 1.1 * len(expected)
    assert "Join" not in get_physical_plan(report_df)
