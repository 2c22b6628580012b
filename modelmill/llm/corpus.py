"""Spark helpers shared by the operators: document keys, materialized steps and result columns."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from modelmill.functions.columns import as_column
from modelmill.llm.texts import iter_slices
from modelmill.sources.tables import materialize, spread

Results = Mapping[str, np.ndarray | pa.Array | list]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(as_column(text), lit(""))


def words(text: Column | str = "text") -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with existing columns."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def save_step(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a step's result in the shared scratch directory and let Spark delete its shuffle files.

    A multi-step job then needs local disk only for its largest shuffle, and losing an executor
    requires recomputing only part of one step.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def choose_group_count(rows: DataFrame, total_work: float, work_per_group: int) -> int:
    """Return a group count that bounds the work per group and is at least the shuffle partition count."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, math.ceil(total_work / work_per_group))


def annotate(
    rows: DataFrame,
    compute: Callable[..., Results],
    schema: str,
    text: Column | str,
    *extra_columns: Column | str,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to small slices of the input columns.

    Only the input columns are sent to Python, and only once, however often later steps use the results.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        outputs = (
            compute(*(column[chunk] for column in columns))
            for chunk in iter_slices(columns[0])
        )
        return pa.concat_arrays(
            [
                pa.record_batch(dict(output), arrow_schema).to_struct_array()
                for output in outputs
            ]
        )

    results = arrow_udf(compute_batch, spark_schema)(
        text_or_empty(text), *extra_columns
    )
    struct_column = unique_column_name(rows, "results")
    # The generator blocks predicate pushdown, which would duplicate the UDF call in downstream filters.
    computed = rows.withColumn(struct_column, explode(array(results)))
    return (
        computed.drop(*spark_schema.names)
        .select("*", f"{struct_column}.*")
        .drop(struct_column)
    )


@dataclass(frozen=True)
class Corpus:
    """Documents with a unique long key in the column `key_name` that preserves document id order."""

    rows: DataFrame
    key_name: str
    documents: int
    text_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        """Build a corpus with size statistics, keyed by unique integer ids or else materialized surrogate keys."""
        key = unique_column_name(docs, "key")
        num_docs, num_distinct_ids, text_bytes = docs.agg(
            count("*"), count_distinct("doc_id"), F.sum(octet_length("text"))
        ).first()
        if num_distinct_ids == num_docs and isinstance(
            docs.schema["doc_id"].dataType, IntegralType
        ):
            rows = docs.withColumn(key, col("doc_id").cast("long"))
        else:
            # This first id is only a tiebreaker, so the sort can distribute duplicate rows across tasks.
            numbered = docs.withColumn(key, monotonically_increasing_id())
            ordered = numbered.orderBy(asc_nulls_last("doc_id"), xxhash64("text"), key)
            rows = save_step(
                ordered.withColumn(key, monotonically_increasing_id()), "keyed"
            )
        return cls(rows, key, num_docs, text_bytes or 0)

    def select(self, *columns: Column | str) -> DataFrame:
        """Select `key` and the given columns for each document."""
        return self.rows.select(col(self.key_name).alias("key"), *columns)

    def texts(self) -> DataFrame:
        """Return `key` and `text` with enough partitions to use all cores."""
        return spread(self.select(text_or_empty().alias("text")))

    def attach(self, results: DataFrame) -> DataFrame:
        """Left join the documents with `results`, which must have at most one row per `key`."""
        rows = self.rows.drop(*[name for name in results.columns if name != "key"])
        keyed = results.withColumnRenamed("key", self.key_name)
        return rows.join(keyed, self.key_name, "left").drop(self.key_name)
