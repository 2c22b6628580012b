"""Detect and redact PII using validated regex matches, plus a semi-Markov model for what they miss."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from modelmill.llm.corpus import Results, annotate
from modelmill.llm.pii_examples import CUE_WORDS, GIVEN_NAMES, generate_examples
from modelmill.llm.span_model import Span, SpanModel, train_span_model
from modelmill.sources.tables import spread

# The lookbehinds only skip start positions that cannot match, which keeps matching linear on long runs.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PATTERN_KINDS = tuple(_PATTERNS)

# A pattern can only match text that contains at least one of its prefilter characters.
_PREFILTER_CHARACTERS = {
    "email": "@",
    "ip": "0123456789",
    "card": "0123456789",
    "phone": "+",
}
_RESULT_SCHEMA = "pii_spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>, redacted_text string"


@cache
def default_model() -> SpanModel:
    """Return the default model, trained on synthetic sentences. Training is deterministic and takes seconds."""
    return train_span_model(generate_examples(), CUE_WORDS, GIVEN_NAMES)


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Detect and redact PII in each document's full text, in a single pass without a shuffle.

    Regex patterns detect email addresses, IPv4 addresses with octets up to 255, card numbers of 13 to
    19 digits that pass the Luhn check, and international phone numbers of 9 to 15 digits. These spans
    are always included. The model adds spans of up to eight tokens that no pattern covers: other formats
    of those four types, names, street addresses, national ids and secrets. Pass a `model` trained on
    your own annotations to override the default.

    Adds `pii_spans`, a list of (`kind`, `start`, `end`, `by_pattern`) sorted by start, and
    `redacted_text`, in which the spans are replaced by placeholders such as `[EMAIL]`. Offsets are in
    code points, and `end` is exclusive.

    Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Overlapping spans use the first
    span's placeholder. Ids are ignored, and duplicate rows get the same spans. Existing columns with
    the output names are overwritten.
    """
    return annotate(
        spread(docs),
        partial(_detect_and_redact, model or default_model()),
        _RESULT_SCHEMA,
        make_valid_utf8("text"),
    )


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each pattern's leftmost non-overlapping matches, skipping those that fail validation."""
    for kind, pattern in _PATTERNS.items():
        if any(character in text for character in _PREFILTER_CHARACTERS[kind]):
            yield from (
                Span(kind, *match.span())
                for match in regex.finditer(pattern, text)
                if _is_valid_match(kind, match[0])
            )


def _is_valid_match(kind: str, matched_text: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in matched_text.split(".")
        )
    digits = [int(character) for character in matched_text if character.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _detect_and_redact(model: SpanModel, column: pa.Array) -> Results:
    texts = column.to_pylist()
    predictions: list[list[Span]] = [[] for _ in texts]
    for row_id, span in model.find(column):
        # Model tokens are alphanumeric, so extend phone spans to include a leading "+" or "(".
        has_phone_prefix = span.kind == "phone" and texts[row_id].endswith(
            ("+", "("), 0, span.start
        )
        predictions[row_id].append(span._replace(start=span.start - has_phone_prefix))
    spans = [
        _merge_spans(list(find_pattern_spans(text)), model_spans)
        for text, model_spans in zip(texts, predictions)
    ]
    return {"pii_spans": spans, "redacted_text": list(map(_redact_text, texts, spans))}


def _merge_spans(pattern_spans: list[Span], model_spans: Sequence[Span]) -> list[tuple]:
    """Merge pattern and model spans, dropping model spans that are fully contained in a pattern span."""
    pattern_spans.sort(key=lambda span: span.start)
    starts = [span.start for span in pattern_spans]
    max_ends = [0, *accumulate((span.end for span in pattern_spans), max)]
    extra_spans = [
        (*span, False)
        for span in model_spans
        if max_ends[bisect_right(starts, span.start)] < span.end
    ]
    return sorted(
        [*((*span, True) for span in pattern_spans), *extra_spans],
        key=lambda span: (span[1], -span[2]),
    )


def _redact_text(text: str, spans: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
