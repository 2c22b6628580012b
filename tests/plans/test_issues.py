import csv
import re

import numpy as np
import pytest

from modelmill.plans.issues import corpus, requests, summarizer
from modelmill.plans.issues import duckdb_sql as sql
from tests.support import (
    assert_matches_sql,
    query_pandas,
    settings,
    table,
    collect_tuples,
    values,
)

ISSUES_SCHEMA = "issue_id long, issue_title string, issue_body string"


def _words(text):
    return re.findall(r"[^ \t\r\n]+", text)


def test_subword_encoding_matches_longest_match_regex(spark, rough_tables):
    vocab = dict(
        zip(
            *query_pandas(rough_tables, sql.FREQUENT_SUBWORDS)[
                ["piece", "piece_id"]
            ].T.to_numpy()
        )
    )
    longest_match_regex = re.compile(
        "|".join(map(re.escape, sorted(vocab, key=len, reverse=True)))
    )
    pairs = query_pandas(rough_tables, sql.TEXT_PAIRS, "issue_id")
    encoded = collect_tuples(corpus.subword_encode(spark, rough_tables))
    assert len(encoded) == len(pairs)
    for issue_id, title_ids, body_ids in encoded:
        for actual, text in (
            (title_ids, pairs.targets[issue_id]),
            (body_ids, pairs.inputs[issue_id]),
        ):
            assert actual == [
                vocab[piece] for piece in longest_match_regex.findall(text)
            ]


def test_prepared_corpus_decodes_to_original_text(spark, rough_tables):
    pairs = corpus.issue_corpus_prepare(spark, rough_tables)
    assert_matches_sql(
        pairs.select("issue_id", "inputs", "targets"), rough_tables, sql.TEXT_PAIRS
    )
    assert sorted(collect_tuples(pairs.select("issue_id", "split", "shard"))) == sorted(
        collect_tuples(corpus.shard_split(spark, rough_tables))
    )
    tokens = []
    for row in pairs.collect():
        assert ("".join(row.input_pieces), "".join(row.target_pieces)) == (
            row.inputs,
            row.targets,
        )
        tokens += zip(
            row.input_ids + row.target_ids, row.input_pieces + row.target_pieces
        )
    assert (
        len(set(tokens))
        == len(dict(tokens))
        == len({piece for _, piece in tokens})
        <= 8192
    )
    assert 1.5 < np.mean([len(piece) for _, piece in tokens]) <= 4


def test_csv_files_with_multiline_fields_are_accepted(spark, tmp_path):
    # Synthetic issues.
    issues = [
        ["u1", 'A "title"', "two\nlines, \x00one NUL"],
        ["u2", "", "same"],
        ["u2", "", "same"],
    ]
    with open(tmp_path / "issues.csv", "w", newline="") as csv_file:
        csv.writer(csv_file).writerows([["issue_url", "issue_title", "body"], *issues])
    pairs = corpus.prepare_corpus(
        spark, str(tmp_path), csv_files=str(tmp_path / "issues.csv")
    )
    expected = [("same", ""), ("same", ""), ("two\nlines, one NUL", 'A "title"')]
    assert sorted(collect_tuples(pairs.select("inputs", "targets"))) == expected
    assert len(set(values(pairs, "issue_id"))) == 3


def test_csv_issue_ids_are_independent_of_input_partitioning(spark, tmp_path):
    for file_index in range(12):
        records = "".join(f"u,{file_index}-{line // 2},body\n" for line in range(10))
        (tmp_path / f"{file_index}.csv").write_text(f"url,title,body\n{records}")
    results = []
    for max_partition_bytes in ("100", "128m"):
        with settings(
            spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
        ):
            results.append(
                dict(
                    collect_tuples(
                        corpus.read_issue_files(spark, str(tmp_path)).select(
                            "issue_id", "issue_title"
                        )
                    )
                )
            )
    assert len(results[0]) == 120 and results[0] == results[1]


def test_exported_instances_round_trip_issue_bodies(spark, rough_tables, folder):
    issues = corpus.load_issues(spark, rough_tables)
    requests.export_instances(spark, issues, "issue_body", folder)
    bodies = [
        body.encode() for body in values(issues, "issue_body") if body is not None
    ]
    assert sorted(values(requests.read_instances(spark, folder), "payload")) == sorted(
        bodies
    )


def test_random_sample_returns_100_unmodified_issues(spark, rough_tables):
    sample = collect_tuples(requests.random_sample(spark, rough_tables))
    issues = set(
        collect_tuples(corpus.load_issues(spark, rough_tables).drop("issue_url"))
    )
    assert [row[0] for row in sample] == list(range(1, 101))
    assert len({row[1:] for row in sample} & issues) == 100


def test_summarizer_learns_to_extract_titles_from_start_of_body(spark, tables):
    predictions = (
        summarizer.issue_title_summarizer(spark, tables)
        .toPandas()
        .set_index("issue_id")
    )
    pairs = query_pandas(tables, sql.TEXT_PAIRS, "issue_id")
    assert (
        sorted(predictions.index) == sorted(pairs.index)
        and predictions.generated_title.notna().all()
    )

    # Fixture titles are sampled at random from the first 16 words of the body. This is the only
    # learnable signal, so the expected overlap of any six words is at most about 0.42.
    held_out = predictions[predictions.split == "eval"].join(pairs)
    in_body_prefix = [
        word in [body_word.rstrip(".?!") for body_word in _words(row.inputs)[:16]]
        for row in held_out.itertuples()
        for word in _words(row.generated_title)
    ]
    assert np.mean(in_body_prefix) > 0.95 and held_out.word_overlap.mean() > 0.37


def test_summarizer_extracts_title_word_from_any_position(spark, folder):
    # Synthetic issues: the title is the word after "re:", whose position in the body varies.
    def make_issue(issue_id):
        return (
            issue_id,
            f"t{issue_id}",
            "x  y\n" * (issue_id % 40) + f"re: t{issue_id}. z",
        )

    corpus.prepare_corpus(
        spark, folder, table(spark, ISSUES_SCHEMA, [make_issue(i) for i in range(400)])
    )
    summarizer.train_summarizer(spark, folder, folder, epochs=2)
    long_body = "x ☃ y\n" * 3000 + "re: t977. z"
    unseen_issues = table(
        spark, ISSUES_SCHEMA, [(1, None, long_body), (2, None, " "), (3, None, None)]
    )
    titles = summarizer.write_titles(spark, f"{folder}/models", unseen_issues, folder)
    assert dict(collect_tuples(titles)) == {1: "t977", 2: "", 3: ""}

    other_folder = f"{folder}/other"
    corpus.prepare_corpus(
        spark, other_folder, table(spark, ISSUES_SCHEMA, [make_issue(1)])
    )
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        summarizer.train_summarizer(
            spark, other_folder, other_folder, checkpoint=f"{folder}/checkpoints"
        )


def test_generated_titles_vary_in_length_and_include_words_not_in_body(spark, folder):
    # Synthetic issues: the title lists the parts and adds "crash" when the body contains "dies".
    def make_issue(issue_id):
        parts = " ".join(["pump", "valve", "motor"][: 1 + issue_id % 3])
        return (
            issue_id,
            parts + " crash" * (issue_id % 4 == 0),
            f"the {parts} {'runs' if issue_id % 4 else 'dies'} today",
        )

    corpus.prepare_corpus(
        spark, folder, table(spark, ISSUES_SCHEMA, [make_issue(i) for i in range(1200)])
    )
    summarizer.train_summarizer(spark, folder, folder, epochs=2)
    unseen_issues = table(
        spark,
        ISSUES_SCHEMA,
        [(1, None, "the pump runs today"), (2, None, "the pump valve dies today")],
    )
    titles = summarizer.write_titles(spark, f"{folder}/models", unseen_issues, folder)
    assert dict(collect_tuples(titles)) == {1: "pump", 2: "pump valve crash"}
