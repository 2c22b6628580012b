"""Decode scoring requests, where each line is a JSON instance or an `{"instances": [...]}` envelope."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    forall,
    from_json,
    get,
    isnull,
    json_object_keys,
    lit,
    posexplode_outer,
    schema_of_variant,
    size,
    when,
)

from modelmill.functions.columns import evaluate_once
from modelmill.functions.numbers import finite
from modelmill.sources.csv_records import parse_field

ENVELOPE_KEY = "instances"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMERIC_TYPE_PATTERN = "^(BIGINT|DECIMAL|DOUBLE)"
# Integers that overflow 64 bits are stored as decimals with a precision of at least 19.
_STRING_OR_INTEGER_TYPE_PATTERN = r"^(STRING|BIGINT|DECIMAL\((19|[23]\d),0\))$"


def decode_instances(lines: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Return one typed row per instance, and one row with a `reject_reason` per malformed line.

    `dtypes` maps each key to 'string', 'long' or 'double'. Numeric fields also accept numeric strings,
    and string fields accept integers. An invalid or missing value sets only its own column to null.
    """
    text = col("line_text")
    parsed_df = evaluate_once(
        evaluate_once(lines, {"_request": _parse_request(text, dtypes)}),
        {"_instances": _instances(text, col("_request"))},
    )
    is_malformed = col("_instances").isNull()
    # Null out the raw text of valid lines before exploding to avoid copying it for every instance.
    instances = (
        parsed_df.filter(is_malformed | (size("_instances") > 0))
        .withColumn("line_text", when(is_malformed, text))
        .select(
            *lines.columns,
            posexplode_outer("_instances").alias("instance_no", "_instance"),
        )
    )
    return instances.select(
        *lines.columns,
        "instance_no",
        *[
            _cast_variant(col("_instance")[key], dtype).alias(key)
            for key, dtype in dtypes.items()
        ],
        when(col("instance_no").isNull(), "not_a_request").alias("reject_reason"),
    )


def decode_complete_objects(lines: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Decode each line as one JSON object with all keys required. Invalid lines get a `reject_reason`.

    A 'string' key accepts only a JSON string and a 'double' key only a finite JSON number. Extra keys
    are ignored.
    """
    parsed_df = evaluate_once(
        lines,
        {"_object": _parse_object(col("line_text"), _build_variant_fields(dtypes))},
    )

    def cast_strict(value: Column, dtype: str) -> Column:
        if dtype == "string":
            return when(schema_of_variant(value) == "STRING", value.try_cast(dtype))
        return when(
            schema_of_variant(value).rlike(_NUMERIC_TYPE_PATTERN),
            finite(value.try_cast(dtype)),
        )

    typed_df = evaluate_once(
        parsed_df,
        {key: cast_strict(col("_object")[key], dtype) for key, dtype in dtypes.items()},
    )
    has_null_field = array_contains(array(*map(isnull, dtypes)), True)
    reason = when(isnull("_object"), "not_an_object").when(
        has_null_field, "missing_or_mistyped"
    )
    return typed_df.withColumn("reject_reason", reason).drop("_object")


def _build_variant_fields(dtypes: Mapping[str, str]) -> str:
    return ", ".join(f"`{key}`: variant" for key in dtypes)


def _parse_request(text: Column, dtypes: Mapping[str, str]) -> Column:
    return _parse_object(
        text,
        f"{_build_variant_fields(dtypes)}, {ENVELOPE_KEY}: array<struct<{_build_variant_fields(dtypes)}>>",
    )


def _parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse a line into a struct of the given fields, or null if it is not a single JSON object."""
    schema = f"array<struct<{fields_ddl}>>"
    # `from_json` ignores content after the first value. Wrap the line as the first element of a
    # two-element array so that trailing content is rejected.
    parsed = from_json(concat(lit("["), text, lit(",null]")), schema, _STRICT_JSON)
    return when(size(parsed) == 2, get(parsed, 0))


def _instances(text: Column, request: Column) -> Column:
    instances = request[ENVELOPE_KEY]
    # `json_object_keys` parses the line again, so only call it when the key could be present.
    may_have_key = text.contains(ENVELOPE_KEY) | text.contains("\\u")
    has_key = may_have_key & array_contains(json_object_keys(text), ENVELOPE_KEY)
    all_objects = forall(instances, lambda instance: instance.isNotNull())
    return when(all_objects, instances).when(
        request.isNotNull() & ~has_key, array(request.dropFields(ENVELOPE_KEY))
    )


def _cast_variant(value: Column, dtype: str) -> Column:
    text = value.try_cast("string")
    if dtype == "string":
        return when(
            schema_of_variant(value).rlike(_STRING_OR_INTEGER_TYPE_PATTERN), text
        )
    return parse_field(text, dtype)
