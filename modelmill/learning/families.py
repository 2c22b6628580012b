"""Candidate model families for model selection, all fitted on the same encoded data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, zeroifnull

from modelmill.functions.columns import named
from modelmill.functions.predictions import predict_label
from modelmill.learning.network import LOGISTIC, SQUARED
from modelmill.learning.regressors import LinearTerms, TreeRegressor, FlattenedTrees
from modelmill.learning.tabular import InputLayout, TabularModel
from modelmill.learning.trained import TrainedNetwork
from modelmill.learning.trainer import Run, TrainingSet, train
from modelmill.operators.attribution import CodedModel
from modelmill.operators.transforms import FeatureTransform, Vocabulary, ZScore

# Extra buckets reduce hash collisions when a table has only a few features.
_EXTRA_HASH_BUCKETS = 2**14
# Linear models have no iteration limit and stop only on their convergence tolerance.
_UNLIMITED = 2**31 - 1
# Fitted candidates score rows that are already encoded; only the selected model gets the feature transform.
_IDENTITY_TRANSFORM = FeatureTransform({})


@dataclass(frozen=True)
class MllibModel:
    """A feature transform followed by an MLlib model, with the same scoring interface as `TabularModel`."""

    MAIN_FILE = "mllib"

    transform: FeatureTransform
    stages: PipelineModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `predicted` column and, for classifiers, the `probability` of label 1."""
        scored_df = self.stages.transform(self.transform.apply(df))
        output_cols = {"predicted": col("prediction")}
        if "rawPrediction" in scored_df.columns:
            # The probability vector has no entry for label 1 if it was absent from the training data.
            probability = zeroifnull(get(vector_to_array("probability"), 1))
            output_cols = {
                "probability": probability,
                "predicted": predict_label(probability),
            }
        return scored_df.select(*df.columns, *named(output_cols))

    def coded(self, features: Sequence[str]) -> CodedModel | None:
        """Return an encoder and predictor for a regressor with one scaled value or id per feature, else None."""
        input_cols = self.transform.code_names(features)
        model = self.stages.stages[-1]
        predictor = None
        if input_cols and isinstance(model, TreeRegressor):
            predictor = FlattenedTrees.of(self.stages, input_cols)
        elif input_cols and isinstance(model, LinearRegressionModel):
            steps = self.transform.steps.items()
            sizes = {
                k: len(step.values) + step.extra_buckets
                for k, step in steps
                if isinstance(step, Vocabulary)
            }
            predictor = LinearTerms.of(self.stages, input_cols, sizes)
        if predictor is None:
            return None
        broadcast_model = SparkSession.active().sparkContext.broadcast(predictor)
        return CodedModel(
            partial(self.transform.encode, features=features),
            lambda: broadcast_model.value.predict,
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the feature transform and the MLlib pipeline."""
        self.transform.save(spark, model_dir)
        self.stages.save(f"{model_dir}/{self.MAIN_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> MllibModel:
        """Load a model written by `save`."""
        pipeline = PipelineModel.load(f"{model_dir}/{cls.MAIN_FILE}")
        return cls(FeatureTransform.load(spark, model_dir), pipeline)


Model = MllibModel | TabularModel


@dataclass(frozen=True)
class TrainingProblem:
    """Shuffled training data in each family's input format, with the task type, layout and label scaling."""

    regression: bool
    layout: InputLayout
    label_scaling: ZScore
    shuffled: TrainingSet


def _fit_linear_model(
    problem: TrainingProblem, penalty: float, tolerance: float = 1e-4
) -> Model:
    cardinalities = problem.layout.wide
    hasher = FeatureHasher(
        inputCols=[*problem.layout.numeric, *cardinalities],
        categoricalCols=list(cardinalities),
        numFeatures=sum(cardinalities.values()) + _EXTRA_HASH_BUCKETS,
        outputCol="features",
    )
    if problem.regression:
        # MLlib divides the penalty by the label's standard deviation.
        reg_param = penalty * problem.label_scaling.deviation
        estimator = LinearRegression(regParam=reg_param, solver="l-bfgs")
    else:
        estimator = LogisticRegression(regParam=penalty)
    # Persist to disk: MLlib scans its input up to three times and needs the memory for its own copy.
    hashed_df = (
        hasher.transform(problem.shuffled.rows)
        .select("label", "features")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        model = (
            estimator.setStandardization(False)
            .setTol(tolerance)
            .setMaxIter(_UNLIMITED)
            .fit(hashed_df)
        )
    finally:
        hashed_df.unpersist()
    return MllibModel(_IDENTITY_TRANSFORM, PipelineModel([hasher, model]))


def _fit_tree_model(
    regressor: type, classifier: type, problem: TrainingProblem, **settings: Any
) -> Model:
    """Fit a tree model, treating category frequency ranks as numeric so that splits group rare values."""
    input_cols = [*problem.layout.numeric, *problem.layout.wide]
    estimator = (regressor if problem.regression else classifier)(
        minInstancesPerNode=10, seed=0, **settings
    )
    stages = [VectorAssembler(inputCols=input_cols, outputCol="features"), estimator]
    return MllibModel(
        _IDENTITY_TRANSFORM, Pipeline(stages=stages).fit(problem.shuffled.rows)
    )


def _fit_wide_and_deep_model(
    problem: TrainingProblem, hidden: Sequence[int], epochs: int
) -> Model:
    layout = problem.layout
    scaling = problem.label_scaling
    if problem.regression:
        network = layout.network(
            SQUARED, hidden, label_mean=scaling.mean, label_scale=scaling.deviation
        )
    else:
        network = layout.network(LOGISTIC, hidden)
    (run,) = train(
        problem.shuffled, [Run(TrainedNetwork.untrained(network), 0.005)], epochs
    )
    return TabularModel(_IDENTITY_TRANSFORM, layout, run.model)


FAMILIES: dict[str, Callable[..., Model]] = {
    "linear": _fit_linear_model,
    "decision_tree": partial(
        _fit_tree_model, DecisionTreeRegressor, DecisionTreeClassifier
    ),
    "random_forest": partial(
        _fit_tree_model, RandomForestRegressor, RandomForestClassifier
    ),
    "boosted_trees": partial(_fit_tree_model, GBTRegressor, GBTClassifier),
    "wide_and_deep": _fit_wide_and_deep_model,
}
