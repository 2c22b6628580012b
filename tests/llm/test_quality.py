import os
import random
import re
from collections import Counter

import pytest

from modelmill.llm.classifiers import (
    SampleLimits,
    sample_labelled_documents,
    labels_by_key,
)
from modelmill.llm.co_training import co_train_quality
from modelmill.llm.corpus import Corpus
from modelmill.llm.quality_rules import fit_quality_model, score_quality
from modelmill.llm.queries import quality_classifier
from modelmill.sources.tables import load_table
from tests.llm.support import sort_by_id, documents, generate_text, split_words
from tests.support import query_pandas, roc_auc, table, collect_tuples

PAGES_SCHEMA = "doc_id long, url string, html string"


@pytest.fixture(scope="module")
def large_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="module")
def model(spark, large_tables):
    """Fit a quality model, holding out the labels of every third document."""
    docs, labels = (
        load_table(spark, large_tables, name) for name in ("documents", "labels")
    )
    return fit_quality_model(docs, labels.where("doc_id % 3 > 0"))


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeat_words = len(
        {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    }


def test_quality_metrics_match_reference(spark, model):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "\n \n \n",
        "a\na\na \n\na",
        "😀 é <#>",
        "x " * 9,
        generate_text(0, 19),
        generate_text(0, 20),
        generate_text(1, 70_000),
    ]
    texts += [
        f"{generate_text(2, 15)} {generate_text(3, n_filler_words)} {generate_text(2, 15)}"
        for n_filler_words in (69, 70)
    ]
    texts += [
        "".join(rng.choices(["a", "é", " ", " ", "\n", "\r", "$"], k=200))
        for _ in range(50)
    ]
    for row, text in zip(
        sort_by_id(score_quality(documents(spark, texts), model)), texts, strict=True
    ):
        assert row.items() >= reference_quality_metrics(text).items()
        assert not (row["kept"] and row["base_failed"])


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_tables, model):
    scores = score_quality(
        load_table(spark, large_tables, "documents"), model
    ).toPandas()
    holdout = scores.merge(
        query_pandas(
            large_tables,
            "SELECT doc_id, quality, toxic AS abusive FROM labels WHERE doc_id % 3 = 0",
        )
    )
    assert (holdout.kept == holdout.quality).mean() >= 0.95
    assert holdout.kept[(holdout.quality == 1) & ~holdout.base_failed].mean() >= 0.99
    assert abs(holdout.quality_probability.mean() - holdout.quality.mean()) < 0.04
    assert roc_auc(holdout.abusive, holdout.toxic_probability) >= 0.95
    assert holdout.toxic[holdout.abusive == 0].mean() <= 0.01


def test_invalid_labels_are_ignored_and_sample_respects_limits(spark):
    corpus = Corpus.of(documents(spark, ["x" * 10] * 50 + ["x" * 1000]))
    label_rows = [
        (0, 1),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (99, 1),
        (3, 1),
        *((doc_id, 1) for doc_id in range(3, 51)),
    ]
    labelled = labels_by_key(
        corpus, table(spark, "doc_id long, quality int", label_rows), ["quality"]
    )
    assert sorted(key for (key,) in collect_tuples(labelled.select("key"))) == list(
        range(3, 51)
    )
    assert (
        sample_labelled_documents(
            labelled, SampleLimits(rows=20, text_bytes=10_000)
        ).count()
        == 20
    )
    assert (
        sample_labelled_documents(
            labelled, SampleLimits(rows=100, text_bytes=95)
        ).count()
        == 9
    )


@pytest.mark.parametrize("given", [[], [(0, 1), (1, 1)]])
def test_falls_back_to_base_rules_without_negative_examples(spark, given):
    docs = documents(spark, [generate_text(0, 50), generate_text(1, 50), "short"])
    scores = score_quality(
        docs, fit_quality_model(docs, table(spark, "doc_id long, quality int", given))
    )
    assert [(row["kept"], row["toxic"]) for row in sort_by_id(scores)] == [
        (True, False),
        (True, False),
        (False, False),
    ]


def test_co_training_propagates_labels_between_views(spark):
    """Only one synthetic spam style and host are labelled; the rest must be learned via a shared style or host."""
    style_host_pairs = [("", "good")] * 3 + [
        ("cheap pills", "spam"),
        ("free casino", "spam"),
        ("cheap pills", "mirror"),
    ]
    rows = [(*style_host_pairs[i % 6], i < 150 and i % 6 < 4) for i in range(600)]
    rows += [("free casino", None, False), ("", "mirror", False), ("", None, False)]
    docs = documents(
        spark,
        [
            " ".join([generate_text(i, 30), *[style or "plain words"] * 8])
            for i, (style, _, _) in enumerate(rows)
        ],
    )
    labels = table(
        spark,
        "doc_id long, quality int",
        [(i, int(not row[0])) for i, row in enumerate(rows) if row[2]],
    )
    pages = table(
        spark,
        PAGES_SCHEMA,
        [
            (i, f"https://{row[1]}.example/", None)
            for i, row in enumerate(rows)
            if row[1]
        ],
    )

    *_, new_style, new_host, _ = sort_by_id(
        co_train_quality(docs, labels, pages, exchanges=0)
    )
    assert (
        new_style["content_probability"] > 0.5
        and new_host["metadata_probability"] > 0.2
    )
    *other_rows, new_style, new_host, clean = sort_by_id(
        co_train_quality(docs, labels, pages, confidence=0.9)
    )
    assert (
        new_style["content_probability"] < 0.2
        and new_host["metadata_probability"] < 0.2
    )
    assert clean["kept"] and not new_style["kept"]
    assert not any(
        row["pseudo_labelled"] and is_labelled
        for row, (_, _, is_labelled) in zip(other_rows, rows)
    )


def test_co_trained_report_predicts_held_out_labels(spark, tables, folder):
    for name in ("documents", "pages"):
        os.symlink(f"{tables}/{name}.parquet", f"{folder}/{name}.parquet")
    load_table(spark, tables, "labels").where("doc_id % 2 > 0").write.parquet(
        f"{folder}/labels.parquet"
    )
    scores = quality_classifier(spark, folder).toPandas().set_index("doc_id")
    holdout = query_pandas(
        tables, "SELECT doc_id, quality FROM labels WHERE doc_id % 2 = 0", "doc_id"
    ).join(scores)
    assert (holdout.kept == holdout.quality).mean() >= 0.98
    assert (
        holdout.pseudo_labelled.any() and scores.quality_probability.between(0, 1).all()
    )
