"""Load exported tabular models, detecting the model type automatically."""

from __future__ import annotations

from pyspark.sql import SparkSession

from modelmill.learning.families import MllibModel
from modelmill.learning.linear import LinearModel
from modelmill.learning.tabular import TabularModel
from modelmill.sources import files
from modelmill.sources.versions import get_latest_version

BASELINE_FILE = "baseline.json"

RowModel = LinearModel | MllibModel | TabularModel


def load_model(spark: SparkSession, model_dir: str) -> RowModel:
    """Load the model in `model_dir`. Every model type has a `score` method that adds `predicted` to raw rows."""
    file_names = files.list_names(spark, model_dir)
    for model_cls in RowModel.__args__:
        if model_cls.MAIN_FILE in file_names:
            return model_cls.load(spark, model_dir)
    raise FileNotFoundError(f"no model of table rows in {model_dir}")


def load_latest_model(spark: SparkSession, root: str) -> RowModel:
    """Load the latest published model version under `root`."""
    return load_model(spark, get_latest_version(spark, root).folder)
