"""Deterministic hash-based sampling, splitting and digests.

Every random choice in the library is derived from a hash of the row key, so results are
reproducible across clusters, partitionings and task retries.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

_MANTISSA_BITS = 53


def seeded_hash(*keys: Column | str, seed: int | str = 0) -> Column:
    """Return a uniform signed 64-bit hash. Different seeds give independent hashes."""
    return xxhash64(lit(str(seed)), *keys)


def hash_bucket(*values: Column | str, buckets: int, seed: int | str = 0) -> Column:
    """Hash values into a bucket from 0 to `buckets - 1`. Multiple values form a feature cross.

    Values are hashed sequentially, so ('ab', 'c') and ('a', 'bc') are different inputs.
    """
    return pmod(seeded_hash(*values, seed=seed), lit(buckets)).cast("int")


def uniform(*keys: Column | str, seed: int | str = 0) -> Column:
    """Return a deterministic uniform sample from [0, 1) for each key."""
    bits = shiftrightunsigned(seeded_hash(*keys, seed=seed), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def hash_split(
    key: Column | str, buckets: int = 3, holdout_name: str = "eval"
) -> Column:
    """Deterministically assign about one in `buckets` keys to `holdout_name` and the rest to 'train'."""
    is_holdout = hash_bucket(key, buckets=buckets, seed=holdout_name) == 0
    return when(is_holdout, holdout_name).otherwise("train")


def rows_digest(*columns: Column | str) -> Column:
    """Aggregate a group's rows into an order-independent checksum."""
    hash_sums = [F.sum(F.hash(lit(seed), *columns)) for seed in range(2)]
    return concat_ws(":", count("*"), *hash_sums)


def settings_digest(*values: object) -> str:
    """Return a short digest of JSON-serializable values."""
    return hashlib.sha256(json.dumps(values, sort_keys=True).encode()).hexdigest()[:16]
