"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from modelmill.functions.columns import column
from modelmill.sources.tables import estimate_size_bytes

# A hot key accounts for more than this fraction of the rows, so there are at most 200 of them.
HOT_KEY_SHARE = 0.005
MAX_SALTS = 256


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Equi-join a fact table with potentially skewed keys to a lookup table with few rows per key.

    The lookup is broadcast if it is small enough. Otherwise one pass over the join keys finds the hot
    keys, including null; their fact rows are salted and their lookup rows replicated for each salt.
    Pass `key_source` to scan a cheaper table than `facts`. A stream cannot be scanned in advance, so it
    is salted only if `key_source` is a static table with representative keys, such as historical data.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup join is 'inner' or 'left', not {how!r}")
    keys = list(keys)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    key_source = facts if key_source is None else key_source
    if key_source.isStreaming:
        return facts.join(lookup, keys, how)

    key_hash = xxhash64(*keys)
    hashes = key_source.select(key_hash.alias("key_hash"))
    is_hot = key_hash.isin(hashes.freqItems(["key_hash"], HOT_KEY_SHARE).first()[0])
    n_salts = min(
        MAX_SALTS, int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # The partition ID spreads exact duplicate rows across salts and is stable across task retries.
    salt = pmod(F.hash(spark_partition_id(), *_hashable_columns(facts)), lit(n_salts))
    max_salt = when(is_hot, n_salts - 1).otherwise(0)
    salted_facts = facts.withColumn("_salt", when(is_hot, salt).otherwise(0))
    salted_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted_facts.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def _hashable_columns(df: DataFrame) -> list[Column]:
    return [
        column(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two aggregated tables, treating null join keys as equal."""

    def pack_keys(df: DataFrame) -> DataFrame:
        return df.withColumn("_keys", struct(*keys)).drop(*keys)

    return (
        pack_keys(left)
        .join(pack_keys(right), "_keys", how)
        .select("_keys.*", "*")
        .drop("_keys")
    )


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `ValueError` on duplicate keys, which would cause a join to fan out."""
    duplicate = df.groupBy(*keys).count().filter(col("count") > 1).first()
    if duplicate is not None:
        raise ValueError(f"more than one row per key: {duplicate.asDict()}")


def join_embeddings(
    df: DataFrame, key: str, vectors: DataFrame, size: int, output: str
) -> DataFrame:
    """Left join each ID's embedding as `output`; unmatched rows get a zero vector and `found` set to false.

    `vectors` holds a unique `id` and a `vector`. Vectors are truncated to `size` values, and shorter
    ones are treated as missing.
    """
    embeddings = vectors.filter(F.size("vector") >= size).select(
        col("id").alias(key), F.slice("vector", 1, size).alias(output)
    )
    zero_vector = array_repeat(lit(0), size).cast(embeddings.schema[output].dataType)
    return lookup_join(df, embeddings, [key], "left").select(
        *df.columns,
        col(output).isNotNull().alias("found"),
        coalesce(output, zero_vector).alias(output),
    )
