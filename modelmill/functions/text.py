"""Text cleaning, tokenization, URL rewriting and base64 encoding for prediction services."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    coalesce,
    concat,
    get_json_object,
    lit,
    regexp_extract_all,
    replace,
    substring_index,
    unbase64,
    when,
)

from modelmill.functions.columns import as_column

_WORD = r"[^ \t\r\n]++"
_WORD_OR_WHITESPACE = r" ?+[^ \t\r\n]++|[ \t\r\n]++"


def clean_text(text: Column | str) -> Column:
    """Remove NUL characters and replace null with an empty string."""
    return replace(coalesce(text, lit("")), lit("\x00"))


def words(text: Column | str) -> Column:
    """Tokenize text on spaces, tabs and line breaks."""
    return regexp_extract_all(text, lit(_WORD), 0)


def words_and_gaps(text: Column | str) -> Column:
    """Split text losslessly into word and whitespace tokens; a single space prefixes the next word."""
    return regexp_extract_all(text, lit(_WORD_OR_WHITESPACE), 0)


def last_segment(path: Column | str) -> Column:
    """Return the part of a path or URL after the last slash, or the whole string if it has none."""
    return substring_index(path, "/", -1)


def matching_prefix(text: Column | str, prefixes: Sequence[str]) -> Column:
    """Return the first prefix that the text starts with, or null if none matches."""
    text = as_column(text)
    return coalesce(*[when(text.startswith(prefix), prefix) for prefix in prefixes])


def replace_through(text: Column, marker: str, replacement: str) -> Column:
    """Replace everything up to and including the last `marker`. Text without it is unchanged."""
    suffix = substring_index(text, marker, -1)
    return when(text.contains(marker), concat(lit(replacement), suffix)).otherwise(text)


def base64_instance(payload: Column) -> Column:
    """Base64-encode bytes into a single-line JSON prediction instance."""
    encoded = replace(base64(payload), lit("\r\n"))
    return concat(lit('{ "inputs": { "b64": "'), encoded, lit('" } }'))


def base64_payload(instance: Column | str) -> Column:
    """Decode the payload of an instance created by `base64_instance`."""
    return unbase64(get_json_object(instance, "$.inputs.b64"))
