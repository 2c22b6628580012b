"""NumPy representations of fitted MLlib regressors, for scoring encoded feature matrices within a task.

MLlib only scores DataFrame rows. Explaining a row requires scoring dozens of perturbed copies, and
doing that through a DataFrame costs more than fitting the model.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, explode, sequence, when

from modelmill.functions.categories import UNKNOWN_INDEX
from modelmill.sources.tables import create_local_table

TreeRegressor = (
    DecisionTreeRegressionModel | GBTRegressionModel | RandomForestRegressionModel
)

# MLlib's debug string lists nodes depth first, left before right, and its numbers round-trip exactly.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class FlattenedTrees:
    """A tree ensemble as flat node arrays. `children` holds (right, left) indices; leaves point to themselves."""

    roots: np.ndarray
    columns: np.ndarray
    # The split threshold for internal nodes, or the prediction for leaves.
    values: np.ndarray
    children: np.ndarray
    weights: np.ndarray
    depth: int

    @classmethod
    def of(
        cls, pipeline: PipelineModel, inputs: Sequence[str]
    ) -> FlattenedTrees | None:
        """Flatten an assembler and tree model for matrices with columns `inputs`; None if a split is categorical."""
        assembler, model = pipeline.stages
        debug_string = model.toDebugString
        if " in {" in debug_string:
            return None
        nodes = _NODE_PATTERN.findall(debug_string)
        indices = [inputs.index(name) for name in assembler.getInputCols()]
        children = np.arange(len(nodes)).repeat(2).reshape(-1, 2)
        roots = []
        branch_stack = []
        depths = [0] * len(nodes)
        for node, (feature, _, _) in enumerate(nodes):
            if branch_stack:
                parent, side = branch_stack.pop()
                children[parent, side], depths[node] = node, depths[parent] + 1
            else:
                roots.append(node)
            if feature:
                branch_stack += [(node, 0), (node, 1)]
        is_boosted = isinstance(model, GBTRegressionModel)
        return cls(
            roots=np.array(roots),
            columns=np.array([indices[int(feature or 0)] for feature, _, _ in nodes]),
            values=np.array(
                [float(threshold or prediction) for _, threshold, prediction in nodes]
            ),
            children=children,
            weights=(
                np.array(model.treeWeights)
                if is_boosted
                else np.full(len(roots), 1 / len(roots))
            ),
            depth=max(depths),
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict all rows by traversing all trees together, one level at a time."""
        flat_features = features.ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        nodes = self.roots[:, None].repeat(len(features), axis=1)
        for _ in range(self.depth):
            go_left = flat_features.take(
                self.columns.take(nodes) + row_offsets
            ) <= self.values.take(nodes)
            nodes = self.children.take(2 * nodes + go_left)
        return (self.weights[:, None] * self.values.take(nodes)).sum(axis=0)


@dataclass(frozen=True)
class LinearTerms:
    """Coefficients by column index: numeric slopes, and weights per category id starting at `UNKNOWN_INDEX`."""

    intercept: float
    slopes: Mapping[int, float]
    id_weights: Mapping[int, np.ndarray]

    @classmethod
    def of(
        cls, pipeline: PipelineModel, inputs: Sequence[str], sizes: Mapping[str, int]
    ) -> LinearTerms:
        """Extract coefficients from a hasher and linear model, for columns `inputs` with vocabulary `sizes`.

        The hasher skips nulls, so scoring a row with one non-null value isolates that value's contribution.
        """
        code_ranges = [
            {
                "input": i,
                "low": UNKNOWN_INDEX if name in sizes else 1,
                "high": sizes[name] - 1 if name in sizes else 1,
            }
            for i, name in enumerate(inputs)
        ]
        single_value_df = (
            create_local_table(
                SparkSession.active(), code_ranges, "input int, low int, high int"
            )
            .select("input", explode(sequence("low", "high")).alias("code"))
            .withColumns(
                {
                    name: when(col("input") == i, col("code"))
                    for i, name in enumerate(inputs)
                }
            )
        )
        scored = (
            pipeline.transform(single_value_df)
            .select("input", "code", "prediction")
            .toArrow()
            .sort_by("code")
        )
        intercept = pipeline.stages[-1].intercept
        col_indices = scored["input"].to_numpy()
        coefficients = scored["prediction"].to_numpy() - intercept
        return cls(
            intercept,
            slopes={
                i: coefficients[col_indices == i].item()
                for i, name in enumerate(inputs)
                if name not in sizes
            },
            id_weights={
                i: coefficients[col_indices == i]
                for i, name in enumerate(inputs)
                if name in sizes
            },
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the intercept plus the numeric and categorical terms for each row."""
        terms = [slope * features[:, i] for i, slope in self.slopes.items()]
        terms += [
            weights.take(features[:, i].astype(int) - UNKNOWN_INDEX)
            for i, weights in self.id_weights.items()
        ]
        return sum(terms, self.intercept)
