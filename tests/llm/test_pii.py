"""All names, numbers, addresses and credentials in this file are synthetic test data."""

import hashlib
import math
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from modelmill.llm.pii import default_model, find_personal_data, find_pattern_spans
from modelmill.llm.pii_examples import generate_examples
from modelmill.llm.queries import personal_data
from modelmill.llm.span_model import (
    AnnotatedText,
    Lattice,
    Span,
    viterbi_decode,
    train_span_model,
)
from tests.llm.support import sort_by_id, documents, generate_text
from tests.support import run_sql

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a",
    "@",
    "b.c",
    ".",
    "_",
    " ",
    "-",
    "+1",
    "(",
    "0",
    "0000",
    "255.",
    "256",
    "1.2.",
    "4111 1111",
    "é",
    "٣",
]


def reference_pii_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
                for i, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def enumerate_segmentations(segments, start, end):
    """Yield every non-overlapping segmentation as a list of (segment index, kind), where kind is 0 or 1."""
    yield []
    for i, (first, last) in enumerate(segments):
        if start <= first and last < end:
            yield from (
                [(i, kind), *rest]
                for rest in enumerate_segmentations(segments, last + 1, end)
                for kind in (0, 1)
            )


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@example(
    "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1.1 4111 1111 1111 1111 +1 (555) 010-9999."
)
def test_pattern_spans_match_reference(text):
    assert list(find_pattern_spans(text)) == list(reference_pii_spans(text))


def test_scans_long_character_runs_in_linear_time():
    assert list(
        find_pattern_spans(f"{'a' * 500_000} @ {'1' * 500_000} {'0' * 5000}1.2.3.4")
    ) == [("ip", 1_000_004, 1_005_011)]


@pytest.mark.parametrize("seed", range(5))
def test_expectations_and_viterbi_path_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 4, 4, 7])
    doc_indices = np.array([0, 0, 0, 0, 2, 2, 2])
    segments = [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 1),
        (1, 3),
        (2, 3),
        (3, 3),
        (4, 4),
        (4, 6),
        (5, 5),
        (6, 6),
    ]
    scores = rng.normal(size=(len(segments), 2))
    transitions = rng.normal(size=(2, 2))
    log_normalizer = 0
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((2, 2))
    best_path = []

    def get_adjacent_kinds(path):
        return [
            (a[1], b[1])
            for a, b in pairwise(path)
            if segments[a[0]][1] + 1 == segments[b[0]][0]
        ]

    def compute_weight(path):
        return math.exp(
            sum(scores[span] for span in path)
            + sum(transitions[pair] for pair in get_adjacent_kinds(path))
        )

    for paths in (
        list(enumerate_segmentations(segments, start, end))
        for start, end in pairwise(offsets)
    ):
        normalizer = sum(map(compute_weight, paths))
        log_normalizer += math.log(normalizer)
        best_path += [
            (*segments[i], kind) for i, kind in max(paths, key=compute_weight)
        ]
        for path in paths:
            for counts, indices in (
                (marginals, path),
                (transition_counts, get_adjacent_kinds(path)),
            ):
                for index in indices:
                    counts[index] += compute_weight(path) / normalizer

    actual = Lattice(offsets, *np.array(segments).T).expectations(scores, transitions)
    assert actual == (
        pytest.approx(log_normalizer),
        pytest.approx(marginals),
        pytest.approx(transition_counts),
    )
    candidates = [
        (*segment, kind, scores[i, kind])
        for i, segment in enumerate(segments)
        for kind in (0, 1)
    ]
    assert viterbi_decode(candidates, doc_indices, transitions) == best_path


def test_predicts_span_boundaries_and_types_on_unseen_sentences(spark):
    examples = generate_examples(600, seed=1)
    rows = sort_by_id(
        find_personal_data(documents(spark, [example.text for example in examples]))
    )
    actual = {
        (row["doc_id"], span["kind"], span["start"], span["end"])
        for row in rows
        for span in row["pii_spans"]
    }
    expected = {
        (doc_id, *span)
        for doc_id, example in enumerate(examples)
        for span in example.spans
    }
    assert len(actual & expected) >= 0.92 * max(len(actual), len(expected))


def test_model_redacts_pii_missed_by_patterns_without_false_positives(spark):
    cases = {
        "é😀 write to jo.ann@mail.example.org today": "é😀 write to [EMAIL] today",
        "or to joann [at] example [dot] org instead": "or to [EMAIL] instead",
        "ask Dr. Quillfeather on (212) 555-0142 or +1 (212) 555-0143.": "ask Dr. [NAME] on [PHONE] or [PHONE].",
        "we met Maria Vantongeren at 42 Larkspur Road in town": "we met [NAME] at [ADDRESS] in town",
        "a mistyped 4111 1111 1111 1112 and id 000-12-3456 here": "a mistyped [CARD] and id [NATIONAL_ID] here",
        "set password=0a1b2c3d4e5f6a7b8c on 192.0.2.7": "set password=[SECRET] on [IP]",
    }
    non_pii_texts = [
        "In 1999 the Grand Hotel sold 1,250 rooms at $49.99, see version 2.0.",
        generate_text(0, 80_000),
        "",
    ]
    rows = sort_by_id(
        find_personal_data(documents(spark, [*cases, *non_pii_texts, None]))
    )
    assert [row["redacted_text"] for row in rows] == [
        *cases.values(),
        *non_pii_texts,
        "",
    ]


def test_trains_model_on_custom_annotations():
    examples = [
        AnnotatedText(f"badge {number} X{number} seen", [Span("badge", 6, 14)])
        for number in range(100, 130)
    ]
    examples += [
        AnnotatedText(f"page {number} of {number} read", [])
        for number in range(100, 130)
    ]
    model = train_span_model(examples, cues=[], names=[])
    assert list(
        model.find(pa.array(["page 512 of 900", "", "ü badge 777 X123 was"]))
    ) == [(2, ("badge", 8, 16))]
    assert list(default_model().find(pa.array(["", "..."]))) == []


def test_report_hashes_pattern_spans_and_flags_only_documents_with_pii(spark, tables):
    texts = run_sql(tables, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    for row, text in zip(sort_by_id(personal_data(spark, tables)), texts, strict=True):
        pattern_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_pii_spans(text)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span in pattern_spans
        ] == pattern_spans
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in pattern_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert bool(row["spans"]) == bool(
            pattern_spans or re.search(r"(?i)\d{16}|token = ", text)
        )
