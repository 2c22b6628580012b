"""Model selection across model families for an imported dataset, within a trial budget."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit

from modelmill.functions.columns import named
from modelmill.learning.families import FAMILIES, Model, TrainingProblem
from modelmill.learning.registry import RowModel
from modelmill.learning.search import Interval, Trial, draw_trials, rank_trials
from modelmill.learning.tabular import InputLayout
from modelmill.learning.trainer import Schedule, TrainingSet
from modelmill.operators.attribution import shapley_attributions
from modelmill.operators.binary_metrics import select_operating_points, ranking_metrics
from modelmill.operators.gates import lower_is_better
from modelmill.operators.regression_metrics import regression_metrics
from modelmill.operators.transforms import FeatureTransform, Vocabulary, ZScore
from modelmill.session import run_concurrently
from modelmill.sources.datasets import NUMERIC, ColumnSpec
from modelmill.sources.tables import materialize, spread

REGRESSION_OBJECTIVES = ("rmse", "mae", "rmsle")
_OPERATING_POINT_OBJECTIVES = ("recall_at_precision", "precision_at_recall")
OBJECTIVES = (
    *REGRESSION_OBJECTIVES,
    "au_roc",
    "au_prc",
    "log_loss",
    *_OPERATING_POINT_OBJECTIVES,
)

# Presets are tried first: one per model family, then alternative hyperparameters.
_PRESETS = (
    ("linear", {"penalty": 0.01}),
    ("random_forest", {"numTrees": 20, "maxDepth": 6, "featureSubsetStrategy": "0.6"}),
    ("wide_and_deep", {"hidden": [64, 32], "epochs": 4}),
    ("boosted_trees", {"maxIter": 12, "maxDepth": 3, "stepSize": 0.2}),
    ("decision_tree", {"maxDepth": 7}),
    ("wide_and_deep", {"hidden": [128, 64, 32], "epochs": 6}),
    ("linear", {"penalty": 0.001}),
    ("random_forest", {"numTrees": 60, "maxDepth": 10, "featureSubsetStrategy": "0.6"}),
    ("boosted_trees", {"maxIter": 60, "maxDepth": 5, "stepSize": 0.05}),
)
# Any remaining budget is spent on random search, round-robin across these families.
_SEARCH_SPACES = {
    "wide_and_deep": {
        "hidden": [[size, size // 2] for size in range(16, 257)],
        "epochs": range(3, 11),
    },
    "boosted_trees": {
        "maxIter": range(10, 61),
        "maxDepth": range(2, 7),
        "stepSize": Interval(0.03, 0.3, "log"),
    },
    "linear": {"penalty": Interval(1e-4, 1, "log")},
    "random_forest": {
        "numTrees": range(10, 81),
        "maxDepth": range(4, 11),
        "subsamplingRate": Interval(0.5, 1),
    },
}
_UNTRAINED_CANDIDATE = ("wide_and_deep", {"hidden": [], "epochs": 0})


@dataclass(frozen=True)
class CategoryEncoding:
    """Categorical encoding: the top `frequent` values get dedicated ids; the rest share `hashed` hash buckets."""

    frequent: int = 1000
    hashed: int = 16_384


def candidates_for(budget: int) -> list[tuple[str, dict]]:
    """Return `budget` (family, hyperparameters) pairs. Raising the budget only appends candidates."""
    candidates = list(_PRESETS[:budget])
    for i in range(budget - len(candidates)):
        family = list(_SEARCH_SPACES)[i % len(_SEARCH_SPACES)]
        (sampled_params,) = draw_trials(_SEARCH_SPACES[family], 1, seed=i)
        candidates.append(
            (family, {name: sampled_params[name] for name in _SEARCH_SPACES[family]})
        )
    return candidates


def _fit_encoding(
    rows: DataFrame, features: Sequence[ColumnSpec], categories: CategoryEncoding
) -> tuple[FeatureTransform, InputLayout, ZScore]:
    """Return the fitted feature transform, the input layout and the scaler for `label`."""

    def build_step(spec: ColumnSpec) -> ZScore | Vocabulary:
        if spec.final_type == NUMERIC:
            return ZScore(f"`{spec.column_name}`", missing_as_mean=True)
        return Vocabulary(
            f"`{spec.column_name}`", categories.frequent, categories.hashed
        )

    feature_steps = {
        f"_feature_{i}": build_step(spec) for i, spec in enumerate(features)
    }
    steps = dict(
        FeatureTransform.fit(rows, {**feature_steps, "label": ZScore("label")}).steps
    )
    vocab_sizes = {}
    label_scaling = steps.pop("label")
    for name, step in steps.items():
        if isinstance(step, Vocabulary):
            # If the vocabulary covers every training value, one out-of-vocabulary bucket is enough.
            steps[name] = (
                step
                if len(step.values) == step.size
                else replace(step, extra_buckets=1)
            )
            vocab_sizes[name] = len(step.values) + steps[name].extra_buckets
    layout = InputLayout(
        [name for name in steps if name not in vocab_sizes],
        wide=vocab_sizes,
        embedded=vocab_sizes,
        embedding_size=8,
    )
    return FeatureTransform(steps), layout, label_scaling


def measure(
    scored_df: DataFrame, label: Column, objective: str
) -> dict[str, float | None]:
    """Compute the regression or classification metrics for scored rows, including `objective` itself."""
    if objective in REGRESSION_OBJECTIVES:
        # Clip at zero for RMSLE so that a single negative prediction does not disqualify a model.
        lower_bound = lit(0.0 if objective == "rmsle" else None)
        metrics = regression_metrics(greatest("predicted", lower_bound), label)
        return scored_df.agg(*named(metrics)).first().asDict()
    examples = scored_df.select(
        col("probability").alias("score"), label.cast("int").alias("label")
    )
    metrics = ranking_metrics(examples, []).first().asDict()
    if objective in _OPERATING_POINT_OBJECTIVES:
        operating_point = (
            select_operating_points(examples, [])
            .filter(col("rule_name") == objective)
            .first()
        )
        metrics[objective] = operating_point[objective.partition("_at_")[0]]
    return metrics


def select_model(
    train: DataFrame,
    validation: DataFrame,
    key: str,
    features: Sequence[ColumnSpec],
    label: Column,
    objective: str,
    budget: int,
    categories: CategoryEncoding = CategoryEncoding(),
    schedule: Schedule = Schedule(),
) -> tuple[Model, list[Trial]]:
    """Fit `budget` candidates on `train` and rank them on `validation`.

    Returns the best model and every candidate's validation result, best first. If the training set
    is empty, the only candidate is an untrained model whose `fitted_rows` is 0.
    """
    if objective not in OBJECTIVES or budget < 1:
        raise ValueError(
            f"the objective must be one of {OBJECTIVES}, and the budget positive"
        )
    spark = train.sparkSession
    input_cols = [
        key,
        *[f"`{spec.column_name}`" for spec in features],
        label.cast("double").alias("label"),
    ]
    train = train.select(*input_cols)
    validation = validation.select(*input_cols)
    transform, layout, label_scaling = _fit_encoding(train, features, categories)
    examples = layout.examples(transform.apply(train), "label", key, *transform.steps)
    row_count = train.count()
    problem = TrainingProblem(
        regression=objective in REGRESSION_OBJECTIVES,
        layout=layout,
        label_scaling=label_scaling,
        shuffled=TrainingSet.prepare(examples, key, schedule, row_count),
    )
    encoded_validation_df = materialize(
        transform.apply(validation).select("label", *transform.steps), "validation"
    )

    def run_trial(trial_no: int, family: str, params: dict) -> tuple[Model, Trial]:
        model = FAMILIES[family](problem, **params)
        metrics = measure(model.score(encoded_validation_df), col("label"), objective)
        trial = {
            "trial_no": trial_no,
            "family": family,
            "settings": params,
            "fitted_rows": row_count,
        }
        return model, trial | metrics

    # MLlib cannot fit an empty dataset. An untrained network still gives the quality gate a model to reject.
    candidates = candidates_for(budget) if row_count else [_UNTRAINED_CANDIDATE]
    trial_fns = [
        partial(run_trial, trial_no, *candidate)
        for trial_no, candidate in enumerate(candidates, 1)
    ]
    models, trials = zip(*run_concurrently(spark, trial_fns, parallelism=8))
    ranked_trials = rank_trials(
        trials, objective, maximize=not lower_is_better(objective)
    )
    return (
        replace(models[ranked_trials[0]["trial_no"] - 1], transform=transform),
        ranked_trials,
    )


def explain_rows(
    model: RowModel,
    rows: DataFrame,
    keys: Sequence[str],
    baseline: Mapping[str, object],
    orders: int | None,
) -> DataFrame:
    """Compute `shapley_attributions` for raw rows, using a model of any family."""
    coded_model = (
        model.coded(list(baseline)) if orders and isinstance(model, Model) else None
    )
    return shapley_attributions(
        spread(rows), keys, model.score, baseline, orders, coded=coded_model
    )


def feature_importances(
    model: Model,
    rows: DataFrame,
    key: str,
    baseline: Mapping[str, object],
    orders: int | None,
) -> DataFrame:
    """Return each feature's mean absolute Shapley value, exact or estimated from `orders` permutations per row."""
    attributions_df = explain_rows(model, rows, [key], baseline, orders)
    return attributions_df.groupBy("feature").agg(
        avg(F.abs("attribution")).alias("importance")
    )
