"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) for entity recognition.

A text is segmented into single non-entity tokens and entities of bounded length. An entity's score is
the sum of its segment-level feature weights for its type, plus a transition weight if it directly follows
another entity. Non-entity tokens score zero. Training maximizes the likelihood of the annotated
segmentation, and decoding finds the best segmentation, predicting boundaries and types jointly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from modelmill.llm import arrays
from modelmill.llm.cells import bucket_slices
from modelmill.llm.optimize import minimize
from modelmill.llm.span_features import MAX_SEGMENT_TOKENS, Tokens, hash_words
from modelmill.llm.texts import UTF8_CONTINUATION, Texts

MAX_TRAINING_BYTES = 1 << 20

_REG_PARAM = 0.05
_START_TOKENS_PER_BATCH = 1 << 13


class Span(NamedTuple):
    """An entity type and its range of code points, end exclusive."""

    kind: str
    start: int
    end: int


class AnnotatedText(NamedTuple):
    """A short text and all of its entity spans, which must not overlap."""

    text: str
    spans: Sequence[Span]


@dataclass(frozen=True)
class SpanModel:
    """A trained model. `weights` has a column per entity type and a row per sorted feature, plus a zero row."""

    kinds: Sequence[str]
    cues: np.ndarray
    names: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def find(self, column: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield (row index, span) for each entity in the best segmentation of each text."""
        texts = Texts.of(column)
        tokens = Tokens(texts, self.cues, self.names)
        continuation_offsets = np.flatnonzero(texts.flags(UTF8_CONTINUATION))
        for first, last, label in viterbi_decode(
            self._contenders(tokens), tokens.owners, self.transitions
        ):
            row_id = int(tokens.owners[first])
            byte_offsets = np.array(
                [
                    texts.bounds[row_id],
                    tokens.spans.starts[first],
                    tokens.spans.ends[last],
                ]
            )
            text_start, start, end = (
                byte_offsets - continuation_offsets.searchsorted(byte_offsets)
            ).tolist()
            yield row_id, Span(self.kinds[label], start - text_start, end - text_start)

    def _contenders(self, tokens: Tokens) -> list[tuple[int, int, int, float]]:
        """Return (first, last, label, score) for each segment that could outscore the non-entity label."""
        gains = self.transitions.clip(min=0)
        max_gains = gains.max(axis=0) + gains.max(axis=1)
        start_tokens = tokens.openers()
        candidates = []
        for offset in range(0, len(start_tokens), _START_TOKENS_PER_BATCH):
            first_tokens, last_tokens = tokens.segments(
                start_tokens[offset : offset + _START_TOKENS_PER_BATCH]
            )
            feature_indices = (
                _lookup_feature_indices(self.features, hashes)
                for hashes in tokens.features(first_tokens, last_tokens)
            )
            scores = sum(
                self.weights.take(indices, axis=0) for indices in feature_indices
            )
            segment_ids, labels = np.nonzero(scores + max_gains > 0)
            fields = (
                first_tokens[segment_ids],
                last_tokens[segment_ids],
                labels,
                scores[segment_ids, labels],
            )
            candidates += zip(*(field.tolist() for field in fields))
        return candidates


def viterbi_decode(
    segments: Sequence[tuple[int, int, int, float]],
    row_ids: np.ndarray,
    transitions: np.ndarray,
) -> list[tuple[int, int, int]]:
    """Select the highest-scoring non-overlapping subset of (first, last, label, score) segments.

    A path is (score, segment, backpointer). `best_path` is the best path that ends before the current
    token and is not adjacent to it, and `paths_by_end` indexes paths by their last token.
    """
    segments_by_start = defaultdict(list)
    paths_by_end = defaultdict(list)
    for segment in segments:
        segments_by_start[segment[0]].append(segment)
    best_path = (0.0, None, None)
    for token in sorted(
        {boundary for first, last, _, _ in segments for boundary in (first, last + 1)}
    ):
        adjacent_paths = paths_by_end.pop(token - 1, [])
        for first, last, label, score in segments_by_start[token]:
            is_same_text = row_ids[token] == row_ids[token - 1]
            candidates = [
                (path[0] + is_same_text * transitions[path[1][2], label], path)
                for path in adjacent_paths
            ]
            prefix_score, prev_path = max(
                [(best_path[0], best_path), *candidates],
                key=lambda candidate: candidate[0],
            )
            paths_by_end[last].append(
                (prefix_score + score, (first, last, label), prev_path)
            )
        best_path = max([best_path, *adjacent_paths], key=lambda path: path[0])
    best_segments = []
    while best_path[1]:
        _, segment, best_path = best_path
        best_segments.append(segment)
    return best_segments[::-1]


def train_span_model(
    examples: Sequence[AnnotatedText], cues: Collection[str], names: Collection[str]
) -> SpanModel:
    """Fit the model to at most 1 MB of annotated sentences by L2-regularized maximum likelihood.

    `cues` are words after which an entity may start regardless of token shape. `names` are given names.
    """
    texts = Texts.of(pa.array([example.text for example in examples], pa.string()))
    entity_types = sorted({span.kind for example in examples for span in example.spans})
    if not entity_types or len(texts.data) > MAX_TRAINING_BYTES:
        raise ValueError(
            f"train on at least one entity and at most {MAX_TRAINING_BYTES} bytes"
        )
    cue_hashes = hash_words(cues)
    name_hashes = hash_words(names)
    tokens = Tokens(texts, cue_hashes, name_hashes)
    gold_first_tokens, gold_last_tokens, gold_labels = _align_annotations(
        examples, tokens, entity_types
    )
    first_tokens, last_tokens = tokens.segments(
        np.union1d(tokens.openers(), gold_first_tokens)
    )
    gold_indices = (
        first_tokens.searchsorted(gold_first_tokens)
        + gold_last_tokens
        - gold_first_tokens,
        gold_labels,
    )
    is_adjacent = (gold_last_tokens[:-1] + 1 == gold_first_tokens[1:]) & (
        np.diff(tokens.owners[gold_first_tokens]) == 0
    )
    gold_transitions = gold_labels[:-1][is_adjacent], gold_labels[1:][is_adjacent]

    hashes = np.stack(list(tokens.features(first_tokens, last_tokens)))
    features, feature_counts = np.unique(hashes, return_counts=True)
    # One start token yields several segments, so a feature needs a higher count than that to be considered recurring.
    features = np.union1d(
        features[feature_counts > 2 * MAX_SEGMENT_TOKENS], hashes[:, gold_indices[0]]
    )
    feature_indices = _lookup_feature_indices(features, hashes)
    n_weight_rows = len(features) + 1
    lattice = Lattice(tokens.spans.bounds, first_tokens, last_tokens)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_weight_rows]
        transitions = params[n_weight_rows:]
        scores = sum(weights.take(indices, axis=0) for indices in feature_indices)
        log_partition, score_grad, transition_grad = lattice.expectations(
            scores, transitions
        )
        loss = (
            log_partition
            - scores[gold_indices].sum()
            - transitions[gold_transitions].sum()
        )
        score_grad[gold_indices] -= 1
        np.subtract.at(transition_grad, gold_transitions, 1)
        weight_grad = np.zeros_like(weights)
        for label, residuals in enumerate(np.ascontiguousarray(score_grad.T)):
            weight_grad[:-1, label] = sum(
                np.bincount(indices, residuals, n_weight_rows)
                for indices in feature_indices
            )[:-1]
        return (
            loss + _REG_PARAM / 2 * np.square(params).sum(),
            np.vstack([weight_grad, transition_grad]) + _REG_PARAM * params,
        )

    params = minimize(
        objective,
        np.zeros((n_weight_rows + len(entity_types), len(entity_types))),
        tolerance=0.05,
    )
    return SpanModel(
        entity_types,
        cue_hashes,
        name_hashes,
        features,
        params[:n_weight_rows].astype(np.float32),
        params[n_weight_rows:],
    )


class Lattice:
    """All segmentations of a batch of texts into candidate segments and non-entity tokens, for forward-backward.

    Nodes are the token boundaries of each text. Label 0 is the non-entity label; entity types start at 1.
    """

    def __init__(
        self, bounds: np.ndarray, first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> None:
        row_ids = arrays.offsets_to_row_ids(bounds)
        all_tokens = np.arange(bounds[-1])
        text_ids = np.arange(len(bounds) - 1)
        self._segments = len(first_tokens)
        first_tokens = np.append(first_tokens, all_tokens)
        last_tokens = np.append(last_tokens, all_tokens)
        self._texts = row_ids[first_tokens]
        self._sources, self._targets = (
            first_tokens + self._texts,
            last_tokens + 1 + self._texts,
        )
        self._text_starts = bounds[:-1] + text_ids
        self._text_ends = bounds[1:] + text_ids
        # Edges in the same step have the same offset and length, so each belongs to a different text.
        is_non_entity = np.arange(len(first_tokens)) >= self._segments
        step_ids = (first_tokens - bounds[self._texts]) * (MAX_SEGMENT_TOKENS + 1) + (
            last_tokens - first_tokens + 1
        ) * ~is_non_entity
        order = np.argsort(step_ids, kind="stable")
        self._steps = [order[run] for _, run in bucket_slices(step_ids[order])]

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log partition function, per-segment label marginals and expected transition counts."""
        n_labels = len(transitions) + 1
        edge_potentials = np.zeros((len(self._sources), n_labels))
        edge_potentials[: self._segments, 1:], edge_potentials[self._segments :, 0] = (
            np.exp(scores),
            1,
        )
        transition_potentials = np.exp(np.pad(transitions, (1, 0)))

        forward, backward = np.zeros((2, self._text_ends[-1] + 1, n_labels))
        forward[self._text_starts, 0] = backward[self._text_ends, 0] = 1
        edge_forward, edge_backward = np.empty((2, *edge_potentials.shape))
        for edges in self._steps:
            edge_forward[edges] = (
                forward[self._sources[edges]]
                @ transition_potentials
                * edge_potentials[edges]
            )
            forward[self._targets[edges]] += edge_forward[edges]
        for edges in reversed(self._steps):
            edge_backward[edges] = (
                backward[self._targets[edges]] @ transition_potentials.T
            )
            backward[self._sources[edges]] += (
                edge_backward[edges] * edge_potentials[edges]
            )

        normalizers = forward[self._text_ends].sum(axis=1, keepdims=True)
        marginals = edge_forward * edge_backward / normalizers[self._texts]
        forward /= np.repeat(
            normalizers, self._text_ends - self._text_starts + 1, axis=0
        )
        transition_counts = (
            np.einsum("na,nb->ab", forward, backward) * transition_potentials
        )
        return (
            float(np.log(normalizers).sum()),
            marginals[: self._segments, 1:],
            transition_counts[1:, 1:],
        )


def _lookup_feature_indices(features: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    indices = features.searchsorted(hashes)
    return np.where(
        features.take(indices, mode="clip") == hashes, indices, len(features)
    )


def _align_annotations(
    examples: Sequence[AnnotatedText], tokens: Tokens, entity_types: Sequence[str]
) -> arrays.Fields:
    """Return the first token, last token and label of each annotated entity, sorted by position."""
    starts, ends, labels = np.array(
        sorted(
            (
                text_start + len(text[:start].encode()),
                text_start + len(text[:end].encode()),
                entity_types.index(entity_type),
            )
            for (text, spans), text_start in zip(examples, tokens.texts.bounds)
            for entity_type, start, end in spans
        )
    ).T
    first_tokens = tokens.spans.ends.searchsorted(starts, "right")
    last_tokens = tokens.spans.starts.searchsorted(ends) - 1
    if np.any(
        (last_tokens < first_tokens)
        | (last_tokens - first_tokens >= MAX_SEGMENT_TOKENS)
    ) or np.any(first_tokens[1:] <= last_tokens[:-1]):
        raise ValueError(
            f"entities must have 1 to {MAX_SEGMENT_TOKENS} tokens and share none"
        )
    return first_tokens, last_tokens, labels
