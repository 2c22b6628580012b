"""DuckDB reference queries for validating the census query results."""

from __future__ import annotations

from collections.abc import Sequence

from modelmill.plans.census.schema import (
    AGE_BOUNDARIES,
    CENSUS_COLUMNS,
    FEATURES,
    INCOME_BRACKETS,
    VALUE_LISTS,
)
from modelmill.plans.duckdb_sql import feed_records


def _list_index_sql(name: str, values: Sequence[str]) -> str:
    return f"coalesce(list_position({list(values)}, {name}) - 1, -1)::INTEGER"


_FILLED_FEATURES = ", ".join(
    f"coalesce({name}, {0 if dtype == 'long' else repr('')}) AS {name}"
    for name, dtype in FEATURES.items()
)
_LIST_IDS = ", ".join(
    f"{_list_index_sql(name, values)} AS {name}_id"
    for name, values in VALUE_LISTS.items()
)
_AGE_BUCKET = (
    f"len([1 FOR boundary IN {list(AGE_BOUNDARIES)} IF boundary <= age])::INTEGER"
)

CENSUS_RECORDS = f"""
SELECT line_id, regexp_extract(file_path, '(?:^|/)(train|test)[^/]*$', 1) AS split, {_FILLED_FEATURES},
    {_list_index_sql("income_bracket", INCOME_BRACKETS)} AS label
FROM ({feed_records("census", CENSUS_COLUMNS)})"""

TYPED_RECORDS = f"SELECT * EXCLUDE (line_id) FROM ({CENSUS_RECORDS}) WHERE split <> ''"

CATEGORY_INDEXES = f"""
SELECT line_id, {_LIST_IDS}, {_AGE_BUCKET} AS age_bucket, label FROM ({CENSUS_RECORDS})"""
