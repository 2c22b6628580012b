import random
from itertools import combinations

import numpy as np
import pytest

from modelmill.llm import duckdb_sql
from modelmill.llm.components import EDGE_SCHEMA, connected_components
from modelmill.llm.near_dedup import group_near_duplicates
from modelmill.llm.odd_sketches import SketchScheme
from modelmill.llm.queries import near_dedup
from tests.llm.support import (
    sort_by_id,
    documents,
    replace_words,
    lower_ascii,
    generate_text,
    split_words,
)
from tests.support import (
    NO_BROADCASTS,
    assert_matches_sql,
    settings,
    table,
    collect_tuples,
)


def reference_component_ids(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def brute_force_components(texts, shingle_size):
    tokenized = [split_words(lower_ascii(text)) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in tokenized
    ]
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        (len(shingles), component_id)
        for shingles, component_id in zip(
            shingle_sets, reference_component_ids(len(shingle_sets), edges)
        )
    ]


def assert_matches_brute_force(spark, texts, **options):
    rows = sort_by_id(group_near_duplicates(documents(spark, texts), **options))
    assert [
        (row["n_shingles"], row["component_id"]) for row in rows
    ] == brute_force_components(texts, 5)
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)
    return [row["component_id"] for row in rows]


def test_handles_threshold_boundary_transitive_matches_and_short_texts(spark):
    words = generate_text(0, 105).split()
    chain_words = generate_text(1, 400).split()
    texts = [
        " ".join(words[:84]),
        " ".join(words[:104]),
        " ".join(words[22:]),
        "A b",
        "a\nB",
        "a b c",
        None,
        "",
        " ",
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    component_ids = assert_matches_brute_force(
        spark,
        [*texts, "É x", "é x", generate_text(2, 40_000), generate_text(2, 39_000)],
    )
    assert component_ids[:10] == [0, 0, 2, 3, 3, 5, 6, 7, 8, 9]
    assert set(component_ids[9:39]) == {9}


@pytest.mark.parametrize("block_documents", [4096, 12])
def test_large_groups_match_brute_force_regardless_of_block_size(
    spark, block_documents
):
    """Cover near-duplicates, variants connected only via their original, and non-duplicates sharing a passage."""
    rng = random.Random(0)
    first_text = generate_text(0, 200)
    second_text = generate_text(1, 200)
    passage = generate_text(2, 160)
    texts = [
        replace_words(first_text, {rng.randrange(200): f"x{i}"}) for i in range(70)
    ]
    texts += [
        replace_words(second_text, dict.fromkeys(rng.sample(range(200), 4), f"y{i}"))
        for i in range(50)
    ]
    texts += [
        f"{passage} {generate_text(f'own {i // 2}', 40 + i % 2)}" for i in range(50)
    ]
    texts += [second_text] + [first_text] * 60
    rng.shuffle(texts)
    with settings(spark, NO_BROADCASTS):
        assert (
            len(
                set(
                    assert_matches_brute_force(
                        spark, texts, block_documents=block_documents
                    )
                )
            )
            == 27
        )


def test_sketches_estimate_high_similarities_and_retain_all_pairs_at_threshold():
    scheme = SketchScheme.for_threshold(0.8, 1e-6)
    rng = np.random.default_rng(0)
    for overlap, max_rmse in [(190, 0.02), (160, 0.04), (60, 1.0)]:
        hashes = rng.integers(2**64, size=(2000, 200), dtype=np.uint64)
        set_size = (200 + overlap) // 2
        (left_bands, left_sketches), (right_bands, right_sketches) = (
            scheme.summarize(sets.ravel(), np.full(2000, set_size))
            for sets in (hashes[:, :set_size], hashes[:, -set_size:])
        )
        assert (
            np.sqrt(
                np.mean(
                    (scheme.estimate(left_sketches, right_sketches) - overlap / 200)
                    ** 2
                )
            )
            < max_rmse
        )
        if overlap >= 160:
            assert (left_bands == right_bands).any(
                axis=1
            ).all() and scheme.may_reach_threshold(left_sketches, right_sketches).all()
        else:
            assert (
                scheme.may_reach_threshold(left_sketches, right_sketches).mean() < 0.01
            )


def test_finds_connected_components_across_partitions(spark):
    rng = random.Random(0)
    path = rng.sample(range(30), 30)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 99) for leaf in range(40, 99)),
        (31, 30),
        (31, 30),
    ]
    components_df = connected_components(
        table(spark, EDGE_SCHEMA, [sorted(edge, reverse=True) for edge in edges]), 32
    )
    assert sorted(collect_tuples(components_df)) == [
        pair
        for pair in enumerate(reference_component_ids(100, edges))
        if pair[0] != pair[1]
    ]


def test_report_matches_sql(spark, tables):
    assert_matches_sql(
        near_dedup(spark, tables), tables, duckdb_sql.NEAR_DUPLICATE_GROUPS_SQL
    )
