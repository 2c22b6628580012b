"""Test every operator on nulls, duplicate rows and IDs, column name collisions, invalid UTF-8 and empty input."""

import pytest
from pyspark.sql.functions import col, create_map, lit, unhex, when

from modelmill.llm.co_training import co_train_quality
from modelmill.llm.decontamination import find_benchmark_items
from modelmill.llm.language_model import score_texts
from modelmill.llm.licenses import scan_licenses
from modelmill.llm.mixing import plan_mix
from modelmill.llm.near_dedup import group_near_duplicates
from modelmill.llm.pii import find_personal_data
from modelmill.llm.quality_rules import fit_quality_model, score_quality
from modelmill.llm.substring_dedup import remove_repeated_windows
from modelmill.llm.suffix_dedup import remove_earlier_strings
from tests.llm.support import generate_text
from tests.support import table, collect_tuples

# The email address is synthetic test data.
DUPLICATE_TEXT = f"{generate_text(0, 60)} someone@example.org\nAll rights reserved."
ROWS = [
    ("repeated", 1, DUPLICATE_TEXT, "a"),
    ("repeated", 1, DUPLICATE_TEXT, "a"),
    ("same id", 1, generate_text(1, 60), None),
    ("no id", None, DUPLICATE_TEXT, "a"),
    ("no text", 2, None, "b"),
    ("nothing", None, None, None),
    ("empty", -(2**63), "", "b"),
    ("broken", 2**63 - 1, "placeholder", "a"),
]
CONFLICTING_COLUMNS = (
    "key _key _places _found _results _source places node group role kept n_words n_removed score license copies"
).split()


def labels(docs_df):
    return table(
        docs_df.sparkSession,
        "doc_id long, quality int, toxic int",
        [(1, 1, 0), (1, 1, None), (None, 0, 1)],
    )


def pages(docs_df):
    rows = [
        (1, None, None),
        (1, "not a url", "<title>"),
        (None, "https://a.example/", ""),
    ]
    return table(docs_df.sparkSession, "doc_id long, url string, html string", rows)


def benchmark(docs_df):
    return table(
        docs_df.sparkSession,
        "item_id string, text string",
        [("item", generate_text(0, 30)), (None, None)],
    )


# (operator, result expression, expected values for the three `DUPLICATE_TEXT` rows with the null-ID row first)
OPERATORS = {
    "licenses": (scan_licenses, "license_category", ["restricted"] * 3),
    "quality_rules": (
        lambda df: score_quality(df, fit_quality_model(df, labels(df))),
        "kept",
        [True] * 3,
    ),
    "co_training": (
        lambda df: co_train_quality(df, labels(df), pages(df), exchanges=1),
        "kept",
        [True] * 3,
    ),
    "decontamination": (
        lambda df: find_benchmark_items(df, benchmark(df)),
        "contaminated",
        [True] * 3,
    ),
    "mixing": (lambda df: plan_mix(df, [1], budget_share=2), "copies", [2] * 3),
    "personal_data": (find_personal_data, "size(pii_spans)", [1] * 3),
    "substrings": (remove_repeated_windows, "n_removed", [64] * 3),
    "near_copies": (group_near_duplicates, "kept", [False, False, True]),
    "language_model": (
        lambda df: score_texts(df, col("doc_id") == 1, order=2),
        "train_tokens",
        [191] * 3,
    ),
    "suffixes": (remove_earlier_strings, "n_removed = n_bytes", [True, False, True]),
}


@pytest.fixture
def odd_docs(spark):
    # Deliberately corrupt one text to test invalid UTF-8.
    text_col = when(
        col("case") == "broken", unhex(lit("61ff20c3")).cast("string")
    ).otherwise(col("text"))
    extra_cols = {
        **dict.fromkeys(CONFLICTING_COLUMNS, lit("given")),
        "a.b": create_map(lit(1), lit(2)),
    }
    return table(
        spark, "case string, doc_id long, text string, source string", ROWS
    ).withColumns({"text": text_col, **extra_cols})


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_each_input_row_exactly_once(odd_docs, name):
    operator, result_expr, expected = OPERATORS[name]
    output_df = operator(odd_docs)
    assert len(set(output_df.columns)) == len(output_df.columns) and set(
        output_df.columns
    ) >= set(odd_docs.columns)
    rows = collect_tuples(
        output_df.selectExpr(
            "case",
            result_expr,
            "concat(key, _key, _places, _found, _results, _source, node)",
        )
    )
    assert sorted(case for case, _, _ in rows) == sorted(row[0] for row in ROWS)
    assert [
        row[1] for row in sorted(row for row in rows if row[0] in ("no id", "repeated"))
    ] == expected
    assert {passthrough for _, _, passthrough in rows} == {"given" * 7}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, result_expr, _ = OPERATORS[name]
    assert (
        operator(table(spark, "doc_id long, text string, source string", []))
        .selectExpr(result_expr)
        .collect()
        == []
    )
