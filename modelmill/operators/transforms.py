"""Feature transforms that are fitted once, saved, and applied identically in training and scoring.

A preprocessing definition maps each output name to a step::

    {
        "fare_xf": ZScore("fare"),
        "company_xf": Vocabulary("company", size=1000, extra_buckets=10),
        "by_card_xf": Expression("payment_type <=> 'Credit Card'"),
    }

A step's `source` is a Spark SQL expression over the raw columns, so a fitted transform is plain
JSON and loads without the code that defined it. A stateless step may also reference the outputs
of earlier steps.
"""

from __future__ import annotations

import hashlib
import json
import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    stddev_pop,
    zeroifnull,
)
from pyspark.sql.types import BooleanType

from modelmill.functions.categories import (
    UNKNOWN_INDEX,
    boundary_bucket,
    identity_bucket,
    list_index,
)
from modelmill.functions.columns import named
from modelmill.functions.hashing import hash_bucket
from modelmill.functions.numbers import finite, finite_or_zero
from modelmill.operators.vocabulary import (
    to_vocabulary_key,
    fit_vocabularies,
    oov_id,
    with_vocabulary_id,
)
from modelmill.session import run_concurrently
from modelmill.sources import files
from modelmill.sources.tables import create_local_table

# A transform keeps its vocabularies in memory. Store larger ones as tables: see `fit_vocabularies`.
MAX_VOCABULARY_SIZE = 100_000
# Up to this length, searching a literal list is cheaper than a join.
_MAX_SEARCHED_VALUES = 32
_BOUNDARY_RANK_ERROR = 0.001
_FILE_NAME = "transform.json"


@dataclass(frozen=True)
class Expression:
    """A stateless SQL expression. Boolean results are cast to the integer id 0 or 1."""

    source: str

    def apply(self) -> Column:
        """Return the expression as a column."""
        return expr(self.source)


def _numeric_or_zero(source: str) -> Column:
    return finite_or_zero(expr(source).cast("double"))


@dataclass(frozen=True)
class ListIndex:
    """Encodes a value as its index in a fixed list, or -1 if it is not listed."""

    source: str
    values: Sequence[str]

    def apply(self) -> Column:
        """Return the value's index in the list."""
        return list_index(expr(self.source), self.values)


@dataclass(frozen=True)
class IdentityBuckets:
    """Uses a small integer directly as its bucket id. Null and out-of-range values map to 0."""

    source: str
    buckets: int

    def apply(self) -> Column:
        """Return the bucket id."""
        return identity_bucket(expr(self.source), self.buckets)


@dataclass(frozen=True)
class FixedBuckets:
    """Buckets a value using fixed boundaries. Missing values are treated as zero."""

    source: str
    boundaries: Sequence[float]

    def apply(self) -> Column:
        """Return the bucket id: the number of boundaries at or below the value."""
        return boundary_bucket(_numeric_or_zero(self.source), self.boundaries)


@dataclass(frozen=True)
class HashBuckets:
    """Applies feature hashing to a single feature or a feature cross (Weinberger et al., 2009)."""

    sources: Sequence[str]
    buckets: int
    missing: str = ""

    def apply(self) -> Column:
        """Return the bucket id."""
        string_values = [expr(source).cast("string") for source in self.sources]
        filled_values = [coalesce(value, lit(self.missing)) for value in string_values]
        return hash_bucket(*filled_values, buckets=self.buckets)


@dataclass(frozen=True)
class ZScore:
    """Standardizes a value using the mean and population standard deviation.

    Missing values are imputed with zero, or with the mean if `missing_as_mean` is set.
    """

    source: str
    missing_as_mean: bool = False
    mean: float = 0.0
    deviation: float = 1.0

    def _value(self) -> Column:
        value = expr(self.source).cast("double")
        return finite(value) if self.missing_as_mean else finite_or_zero(value)

    def statistic(self) -> Column:
        """Return the [mean, stddev, min, max] aggregate that `fitted` requires."""
        value = self._value()
        return array(avg(value), stddev_pop(value), F.min(value), F.max(value))

    def fitted(self, stats: Sequence[float | None]) -> ZScore:
        """Return a fitted copy of this step. A constant column is centered but not scaled."""
        mean, stddev, min_value, max_value = stats
        if min_value == max_value:
            return replace(self, mean=min_value or 0.0, deviation=1.0)
        return replace(
            self, mean=mean, deviation=stddev if 0 < stddev < math.inf else 1.0
        )

    def apply(self) -> Column:
        """Return the standardized value."""
        return zeroifnull((self._value() - self.mean) / self.deviation)


@dataclass(frozen=True)
class QuantileBuckets:
    """Assigns equal-frequency buckets with deduplicated boundaries. Missing values are treated as zero."""

    source: str
    buckets: int = 10
    boundaries: Sequence[float] = ()

    @property
    def shares(self) -> list[float]:
        """The quantile probabilities of the bucket boundaries."""
        return [i / self.buckets for i in range(1, self.buckets)]

    def apply(self) -> Column:
        """Return the bucket id."""
        return boundary_bucket(_numeric_or_zero(self.source), self.boundaries)


@dataclass(frozen=True)
class Vocabulary:
    """Encodes the top `size` values by frequency rank. Out-of-vocabulary values share `extra_buckets` ids."""

    source: str
    size: int = 1000
    extra_buckets: int = 10
    values: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.size > MAX_VOCABULARY_SIZE:
            raise ValueError(
                f"a transform holds vocabularies of up to {MAX_VOCABULARY_SIZE} values"
            )

    def look_up(self, rows: DataFrame, temp_col: str) -> tuple[DataFrame, Column]:
        """Return the DataFrame and the id expression. A large vocabulary uses a join that adds `temp_col`."""
        value = expr(self.source)
        if len(self.values) <= _MAX_SEARCHED_VALUES:
            value_id = nullif(
                list_index(to_vocabulary_key(value), self.values), lit(UNKNOWN_INDEX)
            )
        else:
            entries = [
                {"value_id": i, "feature_value": text}
                for i, text in enumerate(self.values)
            ]
            vocabulary_df = create_local_table(
                rows.sparkSession, entries, "value_id int, feature_value string"
            )
            rows = with_vocabulary_id(rows, value, vocabulary_df, temp_col)
            value_id = col(temp_col)
        return rows, coalesce(
            value_id, oov_id(value, len(self.values), self.extra_buckets)
        )


StatelessStep = Expression | ListIndex | IdentityBuckets | FixedBuckets | HashBuckets
Step = StatelessStep | ZScore | QuantileBuckets | Vocabulary
Definition = Mapping[str, Step]

_STEP_CLASSES = {step_class.__name__: step_class for step_class in Step.__args__}


def parse_definition(described: Mapping[str, Mapping[str, Any]]) -> dict[str, Step]:
    """Parse a definition from its JSON form, e.g. `{"fare_xf": {"kind": "ZScore", "source": "fare"}}`."""

    def parse_step(kind: str, **params: Any) -> Step:
        return _STEP_CLASSES[kind](**params)

    return {name: parse_step(**step_config) for name, step_config in described.items()}


@dataclass(frozen=True)
class FeatureTransform:
    """A fitted preprocessing definition. It is applied as a projection and also supports streaming."""

    steps: Definition

    @classmethod
    def fit(cls, rows: DataFrame, definition: Definition) -> FeatureTransform:
        """Fit the definition with one scan per step type, running the scans concurrently."""
        fit_tasks = [
            partial(fitter, rows, steps)
            for step_class, fitter in _FITTERS.items()
            if (
                steps := {
                    k: step
                    for k, step in definition.items()
                    if isinstance(step, step_class)
                }
            )
        ]
        return cls(
            reduce(
                operator.or_,
                run_concurrently(rows.sparkSession, fit_tasks),
                dict(definition),
            )
        )

    def without(self, *outputs: str) -> FeatureTransform:
        """Return a copy without the given outputs, such as a label that is absent at scoring time."""
        return FeatureTransform(
            {k: step for k, step in self.steps.items() if k not in outputs}
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add one column per step."""
        outputs, temp_cols = {}, []
        for name, step in self.steps.items():
            if isinstance(step, Vocabulary):
                temp_cols.append(f"_known_{len(temp_cols)}")
                rows, outputs[name] = step.look_up(rows, temp_cols[-1])
            else:
                outputs[name] = step.apply()
        result_df = rows.withColumns(outputs).drop(*temp_cols)
        boolean_cols = [
            name
            for name in outputs
            if isinstance(result_df.schema[name].dataType, BooleanType)
        ]
        return result_df.withColumns(
            {name: col(name).cast("int") for name in boolean_cols}
        )

    def code_names(self, features: Sequence[str]) -> list[str] | None:
        """Return each feature's output name if the steps are exactly one `ZScore` or `Vocabulary` per feature."""
        outputs = {
            step.source: name
            for name, step in self.steps.items()
            if isinstance(step, ZScore | Vocabulary)
        }
        names = [outputs.get(f"`{feature}`") for feature in features]
        return names if set(names) == set(self.steps) else None

    def encode(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Replace each feature column with its transformed output, as listed by `code_names`."""
        return self.apply(rows).withColumns(
            dict(zip(features, map(col, self.code_names(features))))
        )

    def _described(self) -> dict[str, dict[str, Any]]:
        return {
            k: {"kind": type(step).__name__, **asdict(step)}
            for k, step in self.steps.items()
        }

    def fingerprint(self) -> str:
        """Return a short digest that changes whenever a step or its fitted state changes."""
        return hashlib.sha256(json.dumps(self._described()).encode()).hexdigest()[:16]

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the steps and their fitted state as JSON."""
        files.write_json(spark, f"{directory}/{_FILE_NAME}", self._described())

    @staticmethod
    def is_saved(spark: SparkSession, directory: str) -> bool:
        """Return whether `directory` contains a saved transform."""
        return files.exists(spark, f"{directory}/{_FILE_NAME}")

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> FeatureTransform:
        """Load a transform written by `save`."""
        return cls(
            parse_definition(files.read_json(spark, f"{directory}/{_FILE_NAME}"))
        )


def _fit_z_scores(rows: DataFrame, steps: Mapping[str, ZScore]) -> dict[str, Step]:
    stats_row = rows.agg(*[step.statistic() for step in steps.values()]).first()
    return {
        name: step.fitted(stats)
        for (name, step), stats in zip(steps.items(), stats_row)
    }


def _fit_quantiles(
    rows: DataFrame, steps: Mapping[str, QuantileBuckets]
) -> dict[str, Step]:
    sources_df = rows.select(
        named({k: _numeric_or_zero(step.source) for k, step in steps.items()})
    )
    probabilities = sorted(
        {probability for step in steps.values() for probability in step.shares}
    )
    quantiles_per_step = sources_df.approxQuantile(
        list(steps), probabilities, _BOUNDARY_RANK_ERROR
    )
    fitted_steps = {}
    for (name, step), quantiles in zip(steps.items(), quantiles_per_step):
        boundaries = {
            value
            for probability, value in zip(probabilities, quantiles)
            if probability in step.shares
        }
        fitted_steps[name] = replace(step, boundaries=sorted(boundaries))
    return fitted_steps


def _fit_vocabularies(
    rows: DataFrame, steps: Mapping[str, Vocabulary]
) -> dict[str, Step]:
    sources_df = rows.select(
        named({name: expr(step.source) for name, step in steps.items()})
    )
    max_size = max(step.size for step in steps.values())
    entries = fit_vocabularies(sources_df, list(steps), max_size).collect()
    values = {name: [] for name in steps}
    for entry in sorted(entries, key=lambda entry: entry.value_id):
        values[entry.feature].append(entry.feature_value)
    return {
        name: replace(step, values=values[name][: step.size])
        for name, step in steps.items()
    }


_FITTERS = {
    ZScore: _fit_z_scores,
    QuantileBuckets: _fit_quantiles,
    Vocabulary: _fit_vocabularies,
}


def fit_and_save(
    rows: DataFrame, definition: Definition, directory: str
) -> FeatureTransform:
    """Fit and save a transform, then reload it so the result matches what downstream jobs will load."""
    FeatureTransform.fit(rows, definition).save(rows.sparkSession, directory)
    return FeatureTransform.load(rows.sparkSession, directory)
