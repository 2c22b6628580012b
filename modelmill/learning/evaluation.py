"""Measuring networks on encoded examples while they are being trained."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from modelmill.learning.network import SQUARED, Network, unpack
from modelmill.learning.trained import (
    EpochMetrics,
    TrainedNetwork,
    select_input_columns,
    iter_input_slices,
    read_batch,
)


def evaluate(
    subsets: Mapping[str, DataFrame], models: Sequence[TrainedNetwork]
) -> list[EpochMetrics]:
    """Each model's metrics on all subsets, whose keys prefix the metric names, from a single stage.

    A metric is None where there are no rows or the model has diverged.
    """
    if not subsets:
        return [{} for _ in models]
    tagged = [
        select_input_columns(rows, subset=lit(no))
        for no, rows in enumerate(subsets.values())
    ]
    context = tagged[0].sparkSession.sparkContext
    networks = [model.network for model in models]
    shared = context.broadcast([model.weights for model in models])
    # Per model and subset: the rows, and the two sums of `Network.error_sums`.
    shape = (len(models), len(subsets), 3)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = list(map(unpack, networks, shared.value))
        sums = np.zeros(shape)
        for rows in batches:
            batch = read_batch(rows)
            owners = rows["subset"].to_numpy()
            for subset in np.unique(owners):
                for part in iter_input_slices(batch.take(owners == subset)):
                    sums[:, subset, 0] += len(part.dense)
                    with np.errstate(over="ignore", invalid="ignore"):
                        sums[:, subset, 1:] += [
                            n.error_sums(w, part) for n, w in zip(networks, weights)
                        ]
        yield pa.record_batch({"sums": [sums.tobytes()]})

    # One task per core, each of which reports a single row.
    examples = reduce(DataFrame.unionByName, tagged).coalesce(
        context.defaultParallelism
    )
    reports = examples.mapInArrow(add_up, "sums binary").collect()
    shared.destroy()
    totals = sum(
        (np.frombuffer(report.sums).reshape(shape) for report in reports),
        np.zeros(shape),
    )
    return [
        {
            prefix + name: value if math.isfinite(value) else None
            for prefix, sums in zip(subsets, own)
            for name, value in _compute_metrics(network, *sums).items()
        }
        for network, own in zip(networks, totals.tolist())
    ]


def _compute_metrics(
    network: Network, rows: float, loss_sum: float, other_sum: float
) -> dict[str, float]:
    loss, other = (
        total / rows if rows else math.nan for total in (loss_sum, other_sum)
    )
    if network.loss == SQUARED:
        return {"loss": loss, "mae": other, "rmse": math.sqrt(loss)}
    return {"loss": loss, "accuracy": other}
