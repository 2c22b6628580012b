"""Decode CSV lines against a declared schema, recording a reason for each rejected line."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    exists,
    initcap,
    lit,
    raise_error,
    struct,
    transform,
    when,
)

from modelmill.functions.columns import column, evaluate_once
from modelmill.functions.delimited import join_quoted, split_plain, split_quoted
from modelmill.functions.numbers import (
    parse_boolean,
    parse_integer,
    parse_number,
    plain_decimal,
)

_PARSERS = {
    "string": lambda text: text,
    "long": parse_integer,
    "double": parse_number,
    "boolean": parse_boolean,
}
_FORMATTERS = {
    "double": plain_decimal,
    "boolean": lambda value: initcap(value.cast("string")),
}

# If a line matches several reject rules, the first by stage and then by field order is reported.
_SPLITTING, _PARSING, _SHAPING = range(3)


class RejectRule(NamedTuple):
    """A reason to reject a line, and the condition under which it applies."""

    stage: int
    reason: str
    applies: Column


def parse_field(text: Column, dtype: str) -> Column:
    """Parse text as 'string', 'long', 'double' or 'boolean', returning null if it is invalid."""
    return _PARSERS[dtype](text)


def _parse_error_reason(dtype: str) -> str:
    return "bad_boolean" if dtype == "boolean" else "bad_number"


def _has_null(items: Column) -> Column:
    return exists(items, lambda item: item.isNull())


def _parse_items(text: Column, items: Column, dtype: str) -> Column:
    return when(text == "", array()).otherwise(transform(items, _PARSERS[dtype]))


@dataclass(frozen=True)
class Scalar:
    """A scalar field. Empty values use `default` if set; otherwise they are null, or rejected if required."""

    name: str
    kind: str = "string"
    default: Any = None
    required: bool = False

    def parse(self, texts: dict[str, Column]) -> Column:
        """Parse the field to its declared type, returning null if it is empty or invalid."""
        text = texts[self.name]
        return (
            when(text != "", text)
            if self.kind == "string"
            else parse_field(text, self.kind)
        )

    def faults(self, texts: dict[str, Column], parsed: Column) -> list[RejectRule]:
        """Return the reject rules for this field."""
        rules = []
        if self.required and self.default is None:
            rules.append(RejectRule(_PARSING, "missing_value", texts[self.name] == ""))
        if self.kind != "string":
            is_invalid = parsed.isNull() & (texts[self.name] != "")
            rules.append(
                RejectRule(_PARSING, _parse_error_reason(self.kind), is_invalid)
            )
        return rules

    def outputs(self, parsed: Column) -> dict[str, Column]:
        """Return the output columns for an accepted line."""
        value = parsed if self.default is None else coalesce(parsed, lit(self.default))
        return {self.name: value}


@dataclass(frozen=True)
class ValueList:
    """A delimited list field, either variable-length or with a fixed `shape`."""

    name: str
    kind: str = "string"
    shape: tuple[int, ...] | None = None
    delimiter: str = "|"

    def parse(self, texts: dict[str, Column]) -> Column:
        """Parse a typed array with nulls for invalid items. Return null if the quoting is malformed."""
        text = texts[self.name]
        return _parse_items(text, split_quoted(text, self.delimiter), self.kind)

    def faults(self, texts: dict[str, Column], parsed: Column) -> list[RejectRule]:
        """Return the reject rules for this field."""
        rules = [
            RejectRule(_SPLITTING, "bad_list", parsed.isNull()),
            RejectRule(_PARSING, _parse_error_reason(self.kind), _has_null(parsed)),
        ]
        if self.shape:
            rules.append(
                RejectRule(
                    _SHAPING, "wrong_length", F.size(parsed) != math.prod(self.shape)
                )
            )
        return rules

    def outputs(self, parsed: Column) -> dict[str, Column]:
        """Return the output columns for an accepted line."""
        return {self.name: _reshape(parsed, self.shape) if self.shape else parsed}


def _reshape(items: Column, shape: Sequence[int], offset: int = 0) -> Column:
    length, *inner_shape = shape
    if not inner_shape:
        return F.slice(items, offset + 1, length)
    stride = math.prod(inner_shape)
    return array(
        *[_reshape(items, inner_shape, offset + row * stride) for row in range(length)]
    )


@dataclass(frozen=True)
class SparsePair:
    """A sparse vector of length `size`, built from an index field and a value field."""

    name: str
    index_field: str
    value_field: str
    size: int
    delimiter: str = "|"

    def parse(self, texts: dict[str, Column]) -> Column:
        """Parse the indices and values into a struct of arrays, with nulls for invalid items."""

        def parse_array(field: str, dtype: str) -> Column:
            return _parse_items(
                texts[field], split_plain(texts[field], self.delimiter), dtype
            )

        return struct(
            parse_array(self.index_field, "long").alias("indices"),
            parse_array(self.value_field, "double").alias("values"),
        )

    def faults(self, texts: dict[str, Column], parsed: Column) -> list[RejectRule]:
        """Return the reject rules for the index and value fields."""
        indices = parsed["indices"]
        values = parsed["values"]
        out_of_range = (array_min(indices) < 0) | (array_max(indices) >= self.size)
        return [
            RejectRule(_PARSING, "bad_number", _has_null(indices) | _has_null(values)),
            RejectRule(_SHAPING, "index_range", out_of_range),
            RejectRule(_SHAPING, "length_mismatch", F.size(indices) != F.size(values)),
        ]

    def outputs(self, parsed: Column) -> dict[str, Column]:
        """Return the output columns for an accepted line."""
        return {
            f"{self.name}_indices": parsed["indices"].try_cast("array<int>"),
            f"{self.name}_values": parsed["values"],
        }


@dataclass(frozen=True)
class CsvSchema:
    """The features to decode from CSV. Set `fields` if the file's column names or order differ."""

    features: Sequence[Scalar | ValueList | SparsePair]
    header: bool = False
    delimiter: str = ","
    fields: Sequence[str] | None = None

    @property
    def field_names(self) -> list[str]:
        """The CSV field names, in file order."""
        return list(self.fields or [feature.name for feature in self.features])

    @property
    def header_line(self) -> str | None:
        """The header line, or None if the files have no header."""
        return self.delimiter.join(self.field_names) if self.header else None


def parse_schema(described: Mapping[str, Any]) -> CsvSchema:
    """Build a schema from its JSON config, where a feature's `form` is 'scalar', 'list' or 'sparse'."""
    feature_classes = {"scalar": Scalar, "list": ValueList, "sparse": SparsePair}

    def parse_feature(
        form: str = "scalar", **kwargs: Any
    ) -> Scalar | ValueList | SparsePair:
        return feature_classes[form](**kwargs)

    return CsvSchema(
        **{
            **described,
            "features": [parse_feature(**spec) for spec in described["features"]],
        }
    )


def split_lines(lines: DataFrame, field_count: int, delimiter: str = ",") -> DataFrame:
    """Add a `fields` array, which is null for a blank line, malformed quoting or a wrong field count."""
    split_df = evaluate_once(
        lines, {"fields": split_quoted(col("line_text"), delimiter)}
    )
    return split_df.withColumn(
        "fields", when(F.size("fields") == field_count, col("fields"))
    )


def decode_lines(
    lines: DataFrame, schema: CsvSchema, fail_on_reject: bool = False
) -> DataFrame:
    """Drop header lines and add the schema's typed columns and `reject_reason`.

    A rejected line gets a reason and null values, or fails the job if `fail_on_reject` is set.
    """
    if schema.header:
        lines = lines.filter(~col("first_line"))
    field_names = schema.field_names
    fields = col("fields")
    texts = {name: fields[position] for position, name in enumerate(field_names)}
    features = {
        f"_parsed_{index}": feature for index, feature in enumerate(schema.features)
    }
    parsed_df = split_lines(lines, len(field_names), schema.delimiter).withColumns(
        {temp_col: feature.parse(texts) for temp_col, feature in features.items()}
    )

    rules, outputs = [], {}
    for temp_col, feature in features.items():
        rules += feature.faults(texts, col(temp_col))
        outputs |= feature.outputs(col(temp_col))
    reason = when(fields.isNull(), "field_count")
    for rule in sorted(rules, key=lambda rule: rule.stage):
        reason = reason.when(rule.applies, rule.reason)
    if fail_on_reject:
        message = concat_ws(": ", lit("rejected line"), "file_path", reason)
        reason = when(reason.isNotNull(), raise_error(message)).cast("string")

    is_accepted = col("reject_reason").isNull()
    return evaluate_once(parsed_df, {"reject_reason": reason}).select(
        *lines.columns,
        *[when(is_accepted, value).alias(name) for name, value in outputs.items()],
        "reject_reason",
    )


def decode_valid_records(lines: DataFrame, schema: CsvSchema) -> DataFrame:
    """Return only valid records, for readers that rely on the ingest job to quarantine rejects."""
    valid_df = decode_lines(lines, schema).filter(col("reject_reason").isNull())
    return valid_df.drop("first_line", "line_text", "reject_reason")


def encode_fields(
    df: DataFrame, column_names: Sequence[str], list_delimiter: str = "|"
) -> dict[str, Column]:
    """Serialize columns to the text format `decode_lines` reads. Each array becomes one field."""

    def format_value(value: Column, dtype: str) -> Column:
        return (
            _FORMATTERS[dtype](value) if dtype in _FORMATTERS else value.cast("string")
        )

    def encode_column(name: str) -> Column:
        dtype = df.schema[name].dataType
        if dtype.typeName() != "array":
            return format_value(column(name), dtype.typeName())
        items = transform(
            column(name), lambda item: format_value(item, dtype.elementType.typeName())
        )
        return join_quoted(items, list_delimiter)

    return {name: encode_column(name) for name in column_names}
