"""Split and join delimited text using strict quoting rules.

A field that starts with `"` is quoted, and `""` inside it is an escaped quote. The closing quote must
be followed by a delimiter or the end of the text; otherwise the quoting is malformed. Any other
quote, backslash or space is literal. Spark's CSV parser silently repairs malformed quoting, so it
cannot identify the lines to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)


def _escape_delimiter(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter == '"':
        raise ValueError(
            f"the delimiter must be one character other than a quote: {delimiter!r}"
        )
    return delimiter if delimiter.isalnum() else "\\" + delimiter


def split_plain(text: Column, delimiter: str) -> Column:
    """Split on every delimiter, treating quotes as ordinary characters."""
    return split(text, _escape_delimiter(delimiter))


def split_quoted(text: Column, delimiter: str = ",") -> Column:
    """Split text into unquoted fields, or return null if the quoting is malformed."""
    separator = _escape_delimiter(delimiter)
    # Possessive quantifiers keep matching linear-time and avoid stack overflows on long text.
    field_pattern = f'"(?:[^"]++|"")*+"|(?!")[^{separator}]*+'
    is_well_formed = text.rlike(
        rf"\A(?:{field_pattern})(?:{separator}(?:{field_pattern}))*+\z"
    )
    fields = regexp_extract_all(
        concat(lit(delimiter), text), lit(f"{separator}({field_pattern})")
    )
    plain_fields = when(~text.contains('"'), split_plain(text, delimiter))
    return plain_fields.when(is_well_formed, transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def join_quoted(items: Column, delimiter: str = ",") -> Column:
    """Join strings, quoting those that contain the delimiter, a quote or a line break.

    Null items are written as empty strings. `split_quoted` is the inverse operation.
    """
    special_chars_pattern = rf'["\r\n{_escape_delimiter(delimiter)}]'

    def quote_if_needed(item: Column) -> Column:
        quoted = concat(lit('"'), replace(item, lit('"'), lit('""')), lit('"'))
        return when(item.rlike(special_chars_pattern), quoted).otherwise(item)

    return array_join(transform(items, quote_if_needed), delimiter, "")
