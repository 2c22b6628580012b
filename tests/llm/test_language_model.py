import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from modelmill.functions.hashing import uniform
from modelmill.llm.language_model import fit_mixture_weights, score_texts
from modelmill.llm.queries import language_model_scores
from tests.llm.support import sort_by_id, documents, lower_ascii, split_words
from tests.support import run_sql, values


def trigrams(text):
    tokens = [0, 0, *split_words(lower_ascii(text)), 1]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    """In-memory trigram model with deleted interpolation; `weights` maps (order, bucket) to a weight."""

    def __init__(self, texts, weights):
        self.weights = weights
        self.grams = Counter(
            ngram[start:]
            for text in texts
            for ngram in trigrams(text)
            for start in range(3)
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.grams.elements())
        self.distinct = sum(len(ngram) == 1 for ngram in self.grams)

    def estimate(self, ngram):
        context_count = self.contexts[ngram[:-1]]
        return context_count.bit_length(), self.grams[ngram] / max(context_count, 1)

    def probability(self, ngram):
        if not ngram:
            return 1 / (self.distinct + 1)
        bucket, likelihood = self.estimate(ngram)
        weight = self.weights(len(ngram), bucket) if bucket else 0
        return weight * likelihood + (1 - weight) * self.probability(ngram[1:])

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in trigrams(text))


def fit_reference_weights(train_texts, held_out_texts):
    """Fit interpolation weights with token-level EM, one n-gram order at a time."""
    weights_by_order = {}
    model = ReferenceModel(
        train_texts,
        lambda order, bucket: np.interp(bucket, *zip(*weights_by_order[order])),
    )
    for order in (1, 2, 3):
        ratios = defaultdict(list)
        for ngram in (
            trigram[-order:] for text in held_out_texts for trigram in trigrams(text)
        ):
            bucket, likelihood = model.estimate(ngram)
            ratios[bucket].append(likelihood / model.probability(ngram[1:]))
        weights_by_order[order] = []
        for bucket in sorted(set(ratios) - {0}):
            weight, ratio = 0.5, np.array(ratios[bucket])
            for _ in range(3000):
                weight = (
                    np.sum(weight * ratio / (weight * ratio + 1 - weight)) + 0.5
                ) / (len(ratio) + 1)
            weights_by_order[order].append((bucket, weight))
    return model.weights


def chain_text(seed, length=60):
    """Generate text from a noisy second-order Markov chain."""
    rng, token_ids = random.Random(seed), [0, 0]
    for _ in range(length):
        token_ids.append(
            (3 * token_ids[-1] + token_ids[-2] + 1) % 40
            if rng.random() < 0.7
            else int(rng.expovariate(0.03))
        )
    return " ".join(f"W{token_id}" for token_id in token_ids[2:])


def test_counts_and_equal_weight_scores_match_reference(spark):
    texts = [
        *map(chain_text, range(40)),
        None,
        "",
        "É é w1\tW1",
        "unseen words only",
        chain_text(0, 5000),
    ]
    is_train = when(col("doc_id") != 5, col("doc_id") % 4 != 3)
    rows = sort_by_id(
        score_texts(
            documents(spark, texts), is_train, deleted_share=0, block_tokens=200
        )
    )
    model = ReferenceModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 4 != 3 and doc_id != 5],
        lambda *_: 0.5,
    )
    train_tokens = model.contexts[()]
    for row, text in zip(rows, texts, strict=True):
        counts = [model.grams[ngram[-1:]] for ngram in trigrams(text)]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(counts),
            np.count_nonzero(counts),
            train_tokens,
        )
        assert row["base_score"] == pytest.approx(
            np.log10((np.array(counts) + 1) / (train_tokens + model.distinct + 1)).sum()
        )
        assert row["score"] == pytest.approx(model.score(text))


def test_fitted_weights_match_reference_em_and_outperform_equal_weights_on_unseen_texts(
    spark,
):
    texts = [chain_text(seed) for seed in range(330)]
    docs_df = documents(spark, texts)
    scores = [
        row["score"] for row in sort_by_id(score_texts(docs_df, col("doc_id") < 300))
    ][300:]
    is_held_out = values(docs_df, uniform("doc_id", seed="deleted") < 0.1)[:300]
    train_texts, held_out_texts = (
        [text for text, flag in zip(texts, is_held_out) if flag == split]
        for split in (False, True)
    )
    tuned_model = ReferenceModel(
        texts[:300], fit_reference_weights(train_texts, held_out_texts)
    )
    assert scores == pytest.approx(
        [tuned_model.score(text) for text in texts[300:]], rel=2e-3
    )
    assert sum(scores) > sum(
        map(ReferenceModel(texts[:300], lambda *_: 0.5).score, texts[300:])
    )


def test_em_recovers_known_mixture_weights():
    higher_order = np.array([0.9, 0.1, 0.0])
    lower_order = np.array([0.2, 0.3, 0.5])
    counts = np.concatenate(
        [
            1e6 * (weight * higher_order + (1 - weight) * lower_order)
            for weight in (0.2, 0.8)
        ]
    )
    weights = fit_mixture_weights(
        np.repeat([2, 4], 3), np.tile(higher_order / lower_order, 2), counts
    )
    assert weights[:6] == pytest.approx([0, 0.2, 0.2, 0.5, 0.8, 0.8], abs=1e-3)


def test_scores_are_zero_without_training_documents(spark):
    rows = sort_by_id(score_texts(documents(spark, ["a b", None]), lit(False), order=2))
    assert [
        (row["n_tokens"], row["n_known"], row["base_score"], row["score"])
        for row in rows
    ] == [(3, 0, 0, 0), (1, 0, 0, 0)]


def test_report_outperforms_baseline_on_one_seventh_holdout(spark, tables):
    rows = sort_by_id(language_model_scores(spark, tables))
    texts = run_sql(tables, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2 for row in rows
    ]
    assert [row["n_tokens"] for row in rows] == [
        len(split_words(text)) + 1 for text in texts
    ]
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_tokens"] for row in rows if not row["held_out"])
    }
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_multi_stage_request_merging_preserves_scores(spark):
    texts = [
        " ".join(f"w{(doc_id * pos) % 53}" for pos in range(40))
        for doc_id in range(120)
    ]
    docs_df = documents(spark, texts)
    is_train = col("doc_id") % 7 != 2
    direct_rows, merged_rows = (
        sort_by_id(score_texts(docs_df, is_train, order=2, fan_out=fan_out))
        for fan_out in (1024, 2)
    )
    assert merged_rows == direct_rows
