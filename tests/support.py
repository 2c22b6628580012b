"""Shared test helpers."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelmill.sources.landing import LINES_SCHEMA
from modelmill.sources.tables import create_local_table

NAN, INF = math.nan, math.inf
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def table(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    column_names = StructType.fromDDL(schema).names
    return create_local_table(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def make_lines_df(
    spark: SparkSession, lines: Sequence[str], path: str = "feed/train-0.csv"
) -> DataFrame:
    """Create a DataFrame of lines from a single file, using each line's index as its ID."""
    return table(
        spark, LINES_SCHEMA, [(i, path, i == 0, line) for i, line in enumerate(lines)]
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return _as_tuples(df.toArrow())


def values(df: DataFrame, expression) -> list:
    """Evaluate an expression for each row and collect the results in row order."""
    return [value for (value,) in collect_tuples(df.select(expression))]


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def query_pandas(
    tables_dir: str, sql: str, index_col: str | None = None
) -> pd.DataFrame:
    """Run a DuckDB query and return the result as a pandas DataFrame."""
    pdf = run_sql(tables_dir, sql).to_pandas()
    return pdf.set_index(index_col) if index_col else pdf


def finite_values(series: pd.Series) -> np.ndarray:
    """Return the finite values of a pandas Series."""
    return series[np.isfinite(series)].to_numpy()


def _as_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _is_close(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: tuple) -> tuple[str, ...]:
    """Order by non-floats, then rounded floats, then full-precision floats, so rounding error only breaks ties."""
    floats = [value + 0.0 if isinstance(value, float) else NAN for value in row]
    non_floats = [value for value in row if not isinstance(value, float)]
    return (
        repr(non_floats),
        repr([f"{value:.6g}" for value in floats]),
        repr(floats),
        repr(row),
    )


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    expected = run_sql(tables_dir, sql)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} != {expected.column_names}"
    assert_same_rows(collect_tuples(df), _as_tuples(expected))


def assert_binomial_count(successes: int, trials: int, prob: float) -> None:
    """Assert that a binomial count is within five standard deviations of its expected value."""
    assert abs(successes - trials * prob) <= 5 * math.sqrt(
        trials * prob * (1 - prob)
    ), (successes, trials)


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC, the fraction of correctly ranked positive-negative pairs, from the rank sum."""
    is_positive = np.asarray(labels) == 1
    positive_ranks = pd.Series(np.asarray(scores)).rank()[is_positive]
    num_positives = is_positive.sum()
    return (positive_ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~is_positive).sum()
    )


def rmse(predicted, actual) -> float:
    """Compute the root mean squared error."""
    return math.sqrt(np.mean(np.square(np.asarray(predicted) - np.asarray(actual))))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def completed_tasks(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the completed task count of each stage in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    task_counts += [
        info.numCompletedTasks
        for stage in stages
        if (info := tracker.getStageInfo(stage))
    ]
