"""Wide-and-deep models for tabular data, exported together with their feature transform."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, concat, lit

from modelmill.functions.categories import offset_feature_ids, one_hot
from modelmill.functions.columns import as_column, named
from modelmill.functions.predictions import predict_label, sigmoid
from modelmill.functions.tensors import BatchFunction
from modelmill.learning.network import SQUARED, Batch, Network
from modelmill.learning.trained import TrainedNetwork
from modelmill.operators.attribution import CodedModel
from modelmill.operators.transforms import FeatureTransform
from modelmill.sources import files


def decaying_layer_sizes(first: int, count: int, factor: float) -> tuple[int, ...]:
    """Return layer sizes that decay geometrically by `factor`, with a minimum of two units."""
    return tuple(max(2, int(first * factor**layer)) for layer in range(count))


def _offset_feature_ids(ids: np.ndarray, vocab_sizes: Mapping[str, int]) -> np.ndarray:
    """Map a matrix with one id column per feature to the same slot indices as `InputLayout.inputs`."""
    sizes = np.fromiter(vocab_sizes.values(), int)
    return np.where(
        (ids >= 0) & (ids < sizes), ids + (sizes.cumsum() - sizes), sizes.sum()
    ).astype(int)


@dataclass(frozen=True)
class InputLayout:
    """Assignment of transformed columns to network inputs. Id columns map to their vocabulary sizes.

    `wide` ids each have a linear weight. The deep part takes `one_hot` ids, `numeric` columns and a
    learned embedding of length `embedding_size` per `embedded` id.
    """

    numeric: Sequence[str] = ()
    one_hot: Mapping[str, int] = field(default_factory=dict)
    wide: Mapping[str, int] = field(default_factory=dict)
    embedded: Mapping[str, int] = field(default_factory=dict)
    embedding_size: int = 0

    def dense_input(self) -> Column:
        """Concatenate the one-hot vectors and the numeric columns, in that order."""
        one_hot_cols = [one_hot(name, size) for name, size in self.one_hot.items()]
        return concat(*one_hot_cols, array(*self.numeric).cast("array<double>"))

    def inputs(self) -> dict[str, Column]:
        """Build the network's input columns. Out-of-range ids share a final out-of-vocabulary slot."""
        columns = {"dense": self.dense_input()}
        for name, vocab_sizes in (("wide", self.wide), ("embedded", self.embedded)):
            if vocab_sizes:
                oov_slot = lit(sum(vocab_sizes.values()))
                columns[name] = array(
                    *[
                        coalesce(slot, oov_slot)
                        for slot in offset_feature_ids(vocab_sizes)
                    ]
                )
        return columns

    def examples(
        self, transformed_df: DataFrame, label: Column | str, *passthrough_cols: str
    ) -> DataFrame:
        """Project transformed rows to the schema that the trainer expects."""
        return transformed_df.select(
            *passthrough_cols, *named(self.inputs()), as_column(label).alias("label")
        )

    def network(
        self, loss: str, hidden: Sequence[int], **label_scaling: float
    ) -> Network:
        """Build a network whose input dimensions match this layout."""
        return Network(
            loss,
            dense_width=sum(self.one_hot.values()) + len(self.numeric),
            hidden=tuple(hidden),
            wide_slots=sum(self.wide.values()) + bool(self.wide),
            embedding_slots=sum(self.embedded.values()) + bool(self.embedded),
            embedded_features=len(self.embedded),
            embedding_size=self.embedding_size,
            **label_scaling,
        )


@dataclass(frozen=True)
class TabularModel:
    """The feature transform, input layout and trained network needed to score raw rows."""

    MAIN_FILE = "inputs.json"

    transform: FeatureTransform
    layout: InputLayout
    trained: TrainedNetwork

    def score(self, df: DataFrame) -> DataFrame:
        """Add `predicted`; a classifier also adds the `logit` and `probability` of label 1."""
        output = self.trained.outputs(self.layout.inputs())[0]
        transformed_df = self.transform.apply(df)
        temp_cols = [name for name in self.transform.steps if name not in df.columns]
        if self.trained.network.loss == SQUARED:
            return transformed_df.withColumn("predicted", output).drop(*temp_cols)
        probability = sigmoid("logit")
        scored_df = transformed_df.withColumn("logit", output).drop(*temp_cols)
        return scored_df.withColumns(
            {"probability": probability, "predicted": predict_label(probability)}
        )

    def coded(self, features: Sequence[str]) -> CodedModel | None:
        """Split the model into a feature encoder and a batch predictor.

        Returns None unless the model is a regressor with one scaled value or one id per feature.
        """
        layout = self.layout
        encoded_cols = self.transform.code_names(features)
        if (
            self.trained.network.loss != SQUARED
            or layout.one_hot
            or encoded_cols is None
        ):
            return None
        col_groups = layout.numeric, layout.wide, layout.embedded
        dense_idx, wide_idx, embedded_idx = (
            [encoded_cols.index(name) for name in group] for group in col_groups
        )
        load_network = self.trained.loader()

        def load_predictor() -> BatchFunction:
            predict = load_network()

            def predict_encoded(encoded: np.ndarray) -> np.ndarray:
                slots = _offset_feature_ids(
                    encoded[:, wide_idx], layout.wide
                ), _offset_feature_ids(encoded[:, embedded_idx], layout.embedded)
                return predict(Batch(encoded[:, dense_idx], *slots, encoded[:, :0]))[
                    :, 0
                ]

            return predict_encoded

        return CodedModel(
            partial(self.transform.encode, features=features), load_predictor
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the transform, the input layout and the network."""
        self.transform.save(spark, model_dir)
        files.write_json(spark, f"{model_dir}/{self.MAIN_FILE}", asdict(self.layout))
        self.trained.save(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TabularModel:
        """Load a model written by `save`."""
        layout = InputLayout(**files.read_json(spark, f"{model_dir}/{cls.MAIN_FILE}"))
        return cls(
            FeatureTransform.load(spark, model_dir),
            layout,
            TrainedNetwork.load(spark, model_dir),
        )
