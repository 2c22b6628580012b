"""Cluster near duplicates using MinHash LSH candidates, an odd sketch filter and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, explode, lit, transform

from modelmill.llm import arrays
from modelmill.llm.corpus import Corpus, Results, annotate, save_step
from modelmill.llm.linking import cluster_within_groups
from modelmill.llm.odd_sketches import SketchScheme, shingle_sets
from modelmill.llm.recurrence import Fingerprints, find_duplicate_positions
from modelmill.llm.texts import Texts, iter_slices
from modelmill.operators.joins import lookup_join

BLOCK_DOCUMENTS = 4096

# During exact verification, a document gets one unit of weight per this many shingles.
_SHINGLES_PER_WEIGHT = 512
_SIGNATURE_SCHEMA = "n_shingles long, set_hash long, set_check long, bands array<long>, sketch array<long>"


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster documents by linking pairs whose word shingle sets have Jaccard similarity >= `threshold`.

    ASCII letters are lowercased, and a text with fewer than `shingle_words` words is a single shingle.
    Documents with identical shingle sets are deduplicated first. Those that share an LSH band are
    compared by their odd sketches, which produces candidate clusters without shuffling any text. Every
    edge within a cluster is then verified on the full sets. A pair exactly at the threshold is missed
    with probability `miss_rate`, and more similar pairs far less often. Bucket sizes are not capped;
    `block_documents` only controls task size.

    Adds `n_shingles`, `component_id` (the minimum `doc_id` in the connected component) and `kept`,
    which is true only for the first row of each component.

    Null, empty or blank text has no shingles and never matches. Only one of a set of duplicate rows is
    kept, and null ids sort last. Existing columns with the output names are overwritten.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")
    corpus = Corpus.of(docs)
    sketching = SketchScheme.for_threshold(threshold, miss_rate)
    annotated = annotate(
        corpus.texts(),
        partial(_compute_signatures, sketching, shingle_words),
        _SIGNATURE_SCHEMA,
        "text",
    )
    signatures = save_step(annotated.drop("text"), "signatures")

    dedup_keys = ["set_hash", "set_check"]
    representatives = (
        signatures.filter("n_shingles > 0")
        .groupBy(*dedup_keys)
        .agg(F.min("key").alias("node"))
    )
    representatives = save_step(representatives, "distinct-sets")
    distinct_signatures = signatures.withColumnRenamed("key", "node").join(
        representatives, "node", "semi"
    )

    bucket_members = _band_buckets(
        distinct_signatures, corpus.documents * sketching.bands
    )
    candidate_clusters = cluster_within_groups(
        bucket_members, partial(_make_sketch_predicate, sketching), block_documents
    )
    cluster_members = _join_cluster_texts(candidate_clusters, signatures, corpus)
    components = cluster_within_groups(
        cluster_members,
        partial(_make_exact_predicate, sketching, shingle_words),
        block_documents,
    )

    roots = representatives.join(components, "node", "left").select(
        *dedup_keys, coalesce("parent", "node").alias("root")
    )
    component_ids = roots.join(
        corpus.select("doc_id").toDF("root", "component_id"), "root"
    )
    assignments = lookup_join(
        signatures.select("key", "n_shingles", *dedup_keys),
        component_ids,
        dedup_keys,
        "left",
    )
    is_canonical = coalesce(col("root") == col("key"), lit(True)).alias("kept")
    results = save_step(
        assignments.select("key", "n_shingles", "component_id", is_canonical),
        "components",
    )
    return corpus.attach(results).withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _band_buckets(signatures: DataFrame, expected_bands: int) -> DataFrame:
    """Return one member row, including the sketch, for each LSH band that a node shares with another node."""
    collisions = find_duplicate_positions(
        signatures.select("node", "bands"), _band_fingerprints, expected_bands
    )
    shared_bands = transform("places", lambda position: col("bands")[position])
    candidates = signatures.join(collisions.withColumnRenamed("key", "node"), "node")
    members = candidates.select(
        explode(shared_bands).alias("group"), "node", lit(1).alias("weight"), "sketch"
    )
    return save_step(members, "band-buckets")


def _join_cluster_texts(
    clusters: DataFrame, signatures: DataFrame, corpus: Corpus
) -> DataFrame:
    """Return one member row per clustered node, joined with its text and sketch."""
    nodes = clusters.union(
        clusters.select("parent", "parent").toDF("node", "parent").distinct()
    )
    members = (
        nodes.toDF("key", "group")
        .join(signatures, "key")
        .join(corpus.select("text"), "key")
    )
    weight = ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT).alias("weight")
    return save_step(
        members.select("group", col("key").alias("node"), weight, "sketch", "text"),
        "clusters",
    )


def _to_list_array(matrix: np.ndarray, is_nonempty: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        arrays.counts_to_offsets(is_nonempty * matrix.shape[1]),
        matrix.ravel().view(np.int64),
    )


def _compute_signatures(
    sketching: SketchScheme, shingle_words: int, column: pa.Array
) -> Results:
    shingles, counts = shingle_sets(Texts.of(column), shingle_words)
    bands, sketches = sketching.summarize(shingles, counts[counts > 0])
    offsets = arrays.counts_to_offsets(counts)
    return {
        "n_shingles": counts,
        "set_hash": arrays.row_sums(shingles, offsets).view(np.int64),
        "set_check": arrays.row_sums(arrays.mix64(shingles), offsets).view(np.int64),
        "bands": _to_list_array(bands, counts > 0),
        "sketch": _to_list_array(sketches, counts > 0),
    }


def _band_fingerprints(batch: pa.RecordBatch) -> Iterator[Fingerprints]:
    row_ids, bands = arrays.flatten(batch["bands"])
    hashes = bands.to_numpy().view(np.uint64)
    band_indices = arrays.expand_ranges(0, batch["bands"].value_lengths().to_numpy())
    yield Fingerprints(
        hashes, batch["node"].to_numpy()[row_ids], band_indices, arrays.mix64(hashes)
    )


def _make_sketch_predicate(
    sketching: SketchScheme, members: pa.Table
) -> Callable[..., np.ndarray]:
    sketches = (
        members["sketch"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(members), -1)
    )
    return lambda left, right: sketching.may_reach_threshold(
        sketches[left], sketches[right]
    )


def _make_exact_predicate(
    sketching: SketchScheme, shingle_words: int, members: pa.Table
) -> Callable[..., np.ndarray]:
    sketch_predicate = _make_sketch_predicate(sketching, members)
    column = members["text"].combine_chunks()
    shingle_chunks = (
        shingle_sets(Texts.of(column[row_slice]), shingle_words)
        for row_slice in iter_slices(column)
    )
    shingles, sizes = arrays.concatenate(shingle_chunks)
    offsets = arrays.counts_to_offsets(sizes)
    # Shingles unique to one member cannot be in an intersection. This upper bound prunes most pairs.
    max_overlap = arrays.row_sums(
        arrays.find_duplicates(shingles)[0], offsets, np.int64
    )
    threshold = Fraction(sketching.threshold).limit_denominator(10_000)

    def meets_threshold(
        overlap: np.ndarray | int, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray:
        return threshold.denominator * overlap >= threshold.numerator * (
            sizes[left] + sizes[right] - overlap
        )

    def count_overlap(left: int, right: int) -> int:
        left_set = shingles[offsets[left] : offsets[left + 1]]
        right_set = shingles[offsets[right] : offsets[right + 1]]
        return np.count_nonzero(
            left_set.take(left_set.searchsorted(right_set), mode="clip") == right_set
        )

    def are_near_duplicates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = sketch_predicate(left, right) & meets_threshold(
            np.minimum(max_overlap[left], max_overlap[right]), left, right
        )
        left, right = left[is_match], right[is_match]
        overlap = np.fromiter(
            map(count_overlap, left.tolist(), right.tolist()), np.int64, len(left)
        )
        is_match[is_match] = meets_threshold(overlap, left, right)
        return is_match

    return are_near_duplicates
