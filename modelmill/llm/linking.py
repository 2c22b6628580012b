"""Cluster the members of each group by a pairwise predicate, without materializing all pairs.

Each task compares the members of a *tile*, skips pairs that are already connected, and returns only a
spanning forest. A small group is a single tile. A larger group is first clustered within small random
blocks, which connects a large set of near duplicates in linear time. The only remaining pairs have a
member outside the group's largest component, and are covered exhaustively by tiles of two blocks each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from modelmill.functions.hashing import seeded_hash
from modelmill.llm import arrays
from modelmill.llm.components import EDGE_SCHEMA, connected_components, union_sets
from modelmill.llm.corpus import save_step
from modelmill.operators.joins import lookup_join

# Takes a table of members and returns a vectorized predicate: which pairs of row indices are linked.
PairPredicateFactory = Callable[
    [pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# Block weights range from this fraction of the limit up to the full limit. Small blocks increase parallelism,
# but each member is replicated to one tile per block, so blocks grow once the remainder has `_REMAINDER_BLOCKS`.
_MIN_BLOCK_FRACTION = 1 / 64
_REMAINDER_BLOCKS = 8


def cluster_within_groups(
    members: DataFrame, test: PairPredicateFactory, max_block_weight: int
) -> DataFrame:
    """Return the `connected_components` of the edges that `test` finds within each group.

    `members` is a materialized table with `group`, `node`, `weight` and any columns that `test` reads.
    A node may belong to many groups. `max_block_weight` is an approximate cap on the total weight of
    a block, which bounds memory use per task.
    """
    min_block_weight = min(
        max_block_weight,
        max(_REMAINDER_BLOCKS, int(max_block_weight * _MIN_BLOCK_FRACTION)),
    )

    def build_spanning_forests(tiled: DataFrame) -> DataFrame:
        partitioned = (
            tiled.select("tile", *members.columns).drop("group").repartition("tile")
        )
        return partitioned.sortWithinPartitions("tile").mapInArrow(
            partial(_find_edges, test, max_block_weight), EDGE_SCHEMA
        )

    def assign_block(num_blocks: Column, seed: int) -> Column:
        return pmod(seeded_hash("group", "node", seed=seed), num_blocks)

    group_weights = members.groupBy("group").agg(F.sum("weight").alias("group_weight"))
    large_groups = save_step(
        group_weights.filter(col("group_weight") > min_block_weight), "large-groups"
    )
    weighted = lookup_join(members, large_groups, ["group"], "left")
    is_large = col("group_weight").isNotNull()
    # Two independent block assignments overlap, which connects the per-block spanning forests.
    num_initial_blocks = ceil(col("group_weight") / min_block_weight)
    block_ids = array(
        *[
            xxhash64("group", lit(seed), assign_block(num_initial_blocks, seed))
            for seed in (0, 1)
        ]
    )
    tile_ids = when(is_large, block_ids).otherwise(array("group"))
    initial_components = connected_components(
        build_spanning_forests(weighted.withColumn("tile", explode(tile_ids)))
    )
    if large_groups.isEmpty():
        return initial_components

    labelled = weighted.filter(is_large).join(initial_components, "node", "left")
    labelled = save_step(
        labelled.withColumn("parent", coalesce("parent", "node")), "large-members"
    )
    component_weights = labelled.groupBy("group", "parent").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = component_weights.groupBy("group").agg(
        F.max(struct("weight", "parent")).alias("core")
    )
    remainder_weight = col("group_weight") - col("core.weight")
    unresolved = lookup_join(
        labelled, save_step(largest_components, "cores"), ["group"]
    ).filter(remainder_weight > 0)

    in_core = col("parent") == col("core.parent")
    block_weight = least(
        greatest(remainder_weight / _REMAINDER_BLOCKS, lit(min_block_weight)),
        lit(max_block_weight),
    )
    num_remainder_blocks = ceil(remainder_weight / block_weight)
    num_core_blocks = ceil(col("core.weight") / block_weight)
    own_block = when(
        in_core, num_remainder_blocks + assign_block(num_core_blocks, 2)
    ).otherwise(assign_block(num_remainder_blocks, 2))
    partner_blocks = sequence(
        lit(0), num_remainder_blocks + when(in_core, 0).otherwise(num_core_blocks) - 1
    )
    paired = unresolved.withColumn("own", own_block).withColumn(
        "partner", explode(partner_blocks)
    )
    tile_id = xxhash64("group", least("own", "partner"), greatest("own", "partner"))
    remaining_edges = build_spanning_forests(
        paired.withColumns({"tile": tile_id, "node": col("parent")})
    )
    return connected_components(initial_components.union(remaining_edges))


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile into tables with a total weight of about `limit`, never splitting a tile."""
    buffered = []
    buffered_weight = 0
    last_tile_id = None
    for batch in batches:
        tile_ids, offset = batch["tile"].to_numpy(), 0
        starts = np.flatnonzero(arrays.run_start_mask(tile_ids))[
            int(tile_ids[0] == last_tile_id) :
        ]
        prefix_weights = buffered_weight + arrays.counts_to_offsets(
            batch["weight"].to_numpy()
        )
        while len(starts := starts[prefix_weights[starts] >= limit]):
            yield pa.Table.from_batches([*buffered, batch[offset : starts[0]]])
            buffered = []
            offset = starts[0]
            prefix_weights = prefix_weights - prefix_weights[starts[0]]
        buffered.append(batch[offset:])
        buffered_weight = prefix_weights[-1]
        last_tile_id = tile_ids[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_edges(
    test: PairPredicateFactory, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges by comparing members at increasing row offsets, vectorized across tiles."""
    for members in _rebatch_by_tile(batches, limit):
        are_linked = test(members)
        tile_ids = members["tile"].to_numpy()
        tile_starts = tile_ids.searchsorted(tile_ids)
        tile_ends = tile_ids.searchsorted(tile_ids, "right")
        nodes, row_to_node = np.unique(members["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        active_rows = np.arange(len(tile_ids))
        offset = 1
        while len(
            active_rows := active_rows[active_rows + offset < tile_ends[active_rows]]
        ):
            left = active_rows[
                roots[row_to_node[active_rows]]
                != roots[row_to_node[active_rows + offset]]
            ]
            left = left[are_linked(left, left + offset)]
            union_sets(roots, row_to_node[left], row_to_node[left + offset])
            if len(left) or offset == 1:
                unresolved_tiles = tile_starts[
                    roots[row_to_node] != roots[row_to_node[tile_starts]]
                ]
                active_rows = active_rows[
                    np.isin(tile_starts[active_rows], unresolved_tiles)
                ]
            offset += 1
        has_parent = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
        )
