"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from modelmill.functions.hashing import hash_bucket
from modelmill.llm.corpus import save_step
from modelmill.operators.joins import lookup_join

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 1 << 20


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place in `roots`, which maps each index to the minimum of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to the minimum node of its component, as `parent`; root nodes have no row.

    Input edges must have `parent` less than `node`, and are first contracted in buckets of bounded size.
    Components that span buckets are then merged by the large-star and small-star steps of Kiveris et al.
    (2014), which never increase the edge count or collect a node's neighbours in one task.
    """
    links = save_step(links, "links")
    num_buckets = math.ceil(links.count() / edges_per_task)
    bucket = hash_bucket("node", "parent", buckets=max(num_buckets, 1)).alias("part")
    links = save_step(
        links.groupBy(bucket).applyInArrow(_contract_edges, EDGE_SCHEMA), "links"
    )
    while num_buckets > 1 and not _is_star_forest(links):
        links = _small_star(_large_star(links))
    return links


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["parent"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_sets(roots, *endpoints.reshape(2, -1))
    has_parent = nodes != nodes[roots]
    return pa.table({"node": nodes[has_parent], "parent": nodes[roots[has_parent]]})


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's children to its minimum parent."""
    joined = lookup_join(
        links, _min_parents(links).toDF("parent", "least"), ["parent"], "left"
    )
    return save_step(
        joined.select("node", coalesce("least", "parent").alias("parent")), "links"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's other parents to its minimum parent."""
    joined = lookup_join(links, _min_parents(links), ["node"])
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return save_step(
        joined.select(child, "least").toDF("node", "parent").distinct(), "links"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = links.select("node", lit(True).alias("is_child")).union(
        links.select("parent", lit(False))
    )
    node_status = endpoints.groupBy("node").agg(
        (bool_or("is_child") & (count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
