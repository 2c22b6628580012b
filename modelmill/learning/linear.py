"""Ordinary least squares in two aggregation passes: means first, then covariances."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr

from modelmill.functions.numbers import all_finite, finite_or_zero
from modelmill.operators.joins import lookup_join
from modelmill.sources import files
from modelmill.sources.tables import materialize, create_local_table

# Relative tolerances below which a standard deviation or singular value is treated as rounding error.
_CONSTANT_TOLERANCE = 1e-13
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A linear model on mean-centred features, with its training row count and RMSE.

    `unique` is True if the least-squares solution is unique, i.e. the features have full rank.
    """

    MAIN_FILE = "linear_model.json"

    weights: Mapping[str, float]
    means: Mapping[str, float]
    label_mean: float
    row_count: int
    rmse: float | None
    unique: bool = False

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], label_col: str) -> LinearModel:
        """Fit an unregularised model with an intercept on rows whose features and label are finite.

        Centring first preserves precision for features far from zero, such as epoch seconds.
        Only the small covariance matrix is solved on the driver. Constant and collinear features
        get the minimum-norm solution.
        """
        columns = [*features, label_col]
        valid_df = df.filter(all_finite(columns))
        count, *means = valid_df.agg(F.count("*"), *map(avg, columns)).first()
        if not count:
            return cls(
                dict.fromkeys(features, 0.0), dict.fromkeys(features, 0.0), 0.0, 0, None
            )
        centred = [
            (col(name) - means[i]).alias(f"x{i}") for i, name in enumerate(columns)
        ]
        (sums,) = valid_df.select(*centred).agg(_product_sums(len(columns))).first()
        return cls._from_sums(features, count, means, sums)

    @classmethod
    def fit_each(
        cls, df: DataFrame, group_col: str, features: Sequence[str], label_col: str
    ) -> dict[str, LinearModel]:
        """Fit one model per group with valid rows, in two scans overall. Results are sorted by group name."""
        columns = [*features, label_col]
        valid_df = df.filter(all_finite(columns)).select(group_col, *columns)
        means_df = valid_df.groupBy(group_col).agg(
            array(*map(avg, columns)).alias("_means")
        )
        means_df = materialize(means_df, "group-means")
        centred = [
            (col(name) - col("_means")[i]).alias(f"x{i}")
            for i, name in enumerate(columns)
        ]
        grouped = (
            lookup_join(valid_df, means_df, [group_col])
            .select(group_col, *centred)
            .groupBy(group_col)
        )
        moments = (
            grouped.agg(F.count("*"), _product_sums(len(columns)))
            .join(means_df, group_col)
            .collect()
        )
        return {
            name: cls._from_sums(features, count, means, sums)
            for name, count, sums, means in sorted(moments)
        }

    @classmethod
    def _from_sums(
        cls,
        features: Sequence[str],
        count: int,
        means: Sequence[float],
        sums: Sequence[float],
    ) -> LinearModel:
        upper_indices = np.triu_indices(len(means))
        cov = np.zeros((len(means), len(means)))
        cov[upper_indices] = cov.T[upper_indices] = np.array(sums) / count
        weights, rank = _solve_normal_equations(
            cov[:-1, :-1], cov[:-1, -1], np.array(means[:-1])
        )
        rmse = math.sqrt(max(0.0, cov[-1, -1] - weights @ cov[:-1, -1]))
        feature_weights = dict(zip(features, weights.tolist()))
        return cls(
            feature_weights,
            dict(zip(features, means)),
            means[-1],
            count,
            rmse,
            rank == len(features),
        )

    @property
    def intercept(self) -> float:
        """The prediction when all features are zero."""
        return self.label_mean - sum(
            w * self.means[name] for name, w in self.weights.items()
        )

    def contributions(self) -> dict[str, Column]:
        """Return each feature's contribution relative to the label mean. Missing values are treated as zero."""
        return {
            name: weight * (finite_or_zero(name) - self.means[name])
            for name, weight in self.weights.items()
        }

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `predicted` column."""
        return df.withColumn(
            "predicted", sum(self.contributions().values(), self.label_mean)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as JSON."""
        files.write_json(spark, f"{model_dir}/{self.MAIN_FILE}", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LinearModel:
        """Load a model written by `save`."""
        return cls(**files.read_json(spark, f"{model_dir}/{cls.MAIN_FILE}"))


def score_by_group(
    df: DataFrame, group_col: str, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Add `predicted` using each group's model, dropping unmatched rows. All models must share the same features."""
    records = [
        {
            group_col: name,
            "_base": m.label_mean,
            "_weights": [*m.weights.values()],
            "_means": [*m.means.values()],
        }
        for name, m in models.items()
    ]
    schema = f"{group_col} string, _base double, _weights array<double>, _means array<double>"
    features = next((model.weights for model in models.values()), ())
    terms = [
        col("_weights")[i] * (finite_or_zero(name) - col("_means")[i])
        for i, name in enumerate(features)
    ]
    joined_df = lookup_join(
        df, create_local_table(df.sparkSession, records, schema), [group_col]
    )
    return joined_df.select(*df.columns, sum(terms, col("_base")).alias("predicted"))


def _product_sums(num_cols: int) -> Column:
    """Sum the pairwise products of columns `x0`, `x1`, ... as a flattened upper-triangular matrix."""
    return expr(
        f"array({', '.join(f'sum(x{i} * x{j})' for i, j in zip(*np.triu_indices(num_cols)))})"
    )


def _solve_normal_equations(
    cov_xx: np.ndarray, cov_xy: np.ndarray, means: np.ndarray
) -> tuple[np.ndarray, int]:
    stddevs = np.sqrt(np.diag(cov_xx))
    non_constant = stddevs > _CONSTANT_TOLERANCE * np.abs(means)
    scale = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=non_constant)
    correlations = cov_xx * np.outer(scale, scale)
    weights, _, rank, _ = np.linalg.lstsq(
        correlations, cov_xy * scale, _COLLINEARITY_TOLERANCE
    )
    return scale * weights, int(rank)
