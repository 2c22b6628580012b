import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from modelmill.llm.corpus import save_step
from tests.llm.support import sort_by_id, replace_words, junk, generate_text
from tests.support import table

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 30)


def make_document(doc_id, text, source="web"):
    return doc_id, text, None, source, None if text is None else len(text)


def make_toxic_text(seed):
    """Generate synthetic toxic text for testing."""
    return replace_words(
        generate_text(seed, 80), dict.fromkeys(range(5, 80, 15), "nincompoop")
    )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        make_document(
            doc_id, generate_text(doc_id, 80), ["web", "books", None][doc_id % 3]
        )
        for doc_id in range(60)
    ]
    rows += [make_document(doc_id, junk(doc_id, 80)) for doc_id in range(100, 130)]
    rows += [
        make_document(doc_id, make_toxic_text(doc_id)) for doc_id in range(200, 230)
    ]
    rows += [
        make_document(300, generate_text(1, 80)),
        make_document(301, replace_words(generate_text(2, 80), {79: "changed"})),
        make_document(
            302,
            f"{generate_text(302, 50)} {replace_words(BENCHMARK_ITEM, {10: 'changed'})}",
        ),
        # The email address is synthetic test data.
        make_document(303, f"{generate_text(303, 80)} someone@example.org"),
        make_document(304, None),
        make_document(305, ""),
        make_document(306, generate_text(306, 50_000)),
        make_document(None, generate_text("no id", 80)),
        rows[3],
    ]
    labels = [
        (doc_id, int(doc_id // 100 != 1), int(doc_id // 100 == 2))
        for doc_id in range(230)
        if doc_id % 5
    ]
    extra_cols = dict.fromkeys(
        ["kept", "size", "toxic", "contaminated", "given_lang", "copy"], lit("given")
    )
    table(spark, DOCS_SCHEMA, rows).withColumns(extra_cols).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", [(0, BENCHMARK_ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return data_dir


def test_each_stage_removes_only_expected_documents(spark, planted):
    docs_df = input_df = spark.read.parquet(f"{planted}/documents.parquet")
    removed_ids, before = {}, {row["doc_id"]: row for row in sort_by_id(docs_df)}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = save_step(stage(spark, docs_df, planted), name)
        after = {row["doc_id"]: row for row in sort_by_id(docs_df)}
        assert docs_df.dtypes == input_df.dtypes
        assert all(
            row == before[doc_id]
            for doc_id, row in after.items()
            if (name, doc_id) != ("personal_data", 303)
        )
        removed_ids[name], before = set(before) - set(after), after
    assert removed_ids == {
        "quality_rules": {*range(100, 130), *range(200, 230), 304, 305},
        "near_dedup": {300, 301},
        "benchmark_decontamination": {302},
        "personal_data": set(),
    }
    assert docs_df.count() == len(after)
    assert after[303]["text"].endswith(" [EMAIL]") and after[303]["n_chars"] == len(
        after[303]["text"]
    )

    mixed_rows = sort_by_id(corpus_pipeline.run(spark, planted))
    assert all({**row, "copy": "given"} == after[row["doc_id"]] for row in mixed_rows)
    assert (
        sorted(row["copy"] for row in mixed_rows if row["source"] is None)
        == [0] * 20 + [1] * 20
    )


def test_stages_handle_empty_input(spark, planted):
    docs_df = table(spark, DOCS_SCHEMA, [])
    for name, stage in corpus_pipeline.STAGES:
        docs_df = save_step(stage(spark, docs_df, planted), name)
    assert docs_df.isEmpty()
