"""Score texts with an n-gram model of the corpus, smoothed by deleted interpolation.

    P_n(word | context) = w * count(context, word) / count(context) + (1 - w) * P_(n-1)(word | ...)

The base distribution is uniform over the vocabulary plus one unknown token. The weight `w` depends on
the order and on the context frequency, bucketed by powers of two. Weights are fitted by expectation
maximisation (EM) on documents held out from the counts (Jelinek and Mercer, 1980).

The counts grow with the corpus, so they are never broadcast or collected. Documents are saved in
blocks; each block sends its distinct n-grams to hash buckets, which respond with the corpus counts.
Multi-stage requests are merged at each stage to limit skew, so even the bucket of a word that occurs
in every block receives a bounded number of requests.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from modelmill.functions.hashing import uniform
from modelmill.llm import arrays
from modelmill.llm.cells import FAN_OUT, CellCodec, address, bucket_slices, next_span
from modelmill.llm.corpus import Corpus, choose_group_count, save_step, text_or_empty
from modelmill.llm.texts import Texts, iter_slices
from modelmill.sources.tables import spread

BLOCK_TOKENS = 1 << 19

# Document roles: counted; counted but held out for weight tuning; excluded from training.
_RETAINED, _DELETED, _UNSEEN = range(3)
# Role of a request that aggregates the requests of multiple blocks.
_MERGED_ROLE = 3
_START, _END = np.uint64(1), np.uint64(2)
_FREQUENCY_BUCKETS = 64
_BINS_PER_OCTAVE = 32
_MIN_LIKELIHOOD_RATIO = 2.0**-64

_BLOCK_SCHEMA = "block long, role int, documents long, size long, keys binary, lengths binary, words binary, tokens binary"
_REQUEST_SCHEMA = (
    "bucket long, block long, role int, grams binary, counts binary, retained binary"
)
_RESPONSE_SCHEMA = "block long, role int, bucket long, counts binary, retained binary, distinct long, distinct_retained long"
_SCORE_SCHEMA = "key long, n_tokens long, n_known long, base_score double, score double"


class _NgramCounts(NamedTuple):
    """Sorted n-gram hashes, with their training counts including and excluding held-out documents."""

    grams: np.ndarray
    counts: np.ndarray
    retained: np.ndarray


@dataclass(frozen=True)
class _NgramModel:
    """Training corpus totals, and interpolation weights per order and frequency bucket."""

    documents: int
    tokens: int
    distinct: int
    weights: Sequence[np.ndarray] = ()

    def estimates(
        self, lengths: np.ndarray, counts: Sequence[np.ndarray]
    ) -> Iterator[arrays.Fields]:
        """Yield each token's context frequency bucket and maximum-likelihood estimate, per order."""
        context_counts = np.full(len(counts[0]), self.tokens)
        for ngram_counts in counts:
            yield np.frexp(context_counts)[1], ngram_counts / np.maximum(
                context_counts, 1
            )
            # Only the end token has no successor, so a context's count equals the previous n-gram's count.
            context_counts = _lag_within_document(ngram_counts, lengths, self.documents)

    def probabilities(self, estimates: Sequence[arrays.Fields]) -> np.ndarray | float:
        """Return each token's probability, interpolated over the orders that have fitted weights."""
        probs = 1 / (self.distinct + 1)
        for weights, (buckets, likelihoods) in zip(self.weights, estimates):
            probs = probs + weights[buckets] * (likelihoods - probs)
        return probs


def score_texts(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    deleted_share: float = 0.1,
    block_tokens: int = BLOCK_TOKENS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train a model on the documents where `training` is true, and score every document with it.

    Tokens are ASCII-lowercased words plus one end token. A `deleted_share` fraction of the training
    documents is held out to tune the weights; the final counts include these documents.

    Adds `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10 probability
    under add-one smoothed unigrams), `score` (log10 probability under the model) and `perplexity`.

    A null or empty text has only the end token, and a null `training` is treated as false. Duplicate
    rows and rows with null ids are all counted. Without training documents every score is zero, and
    without held-out documents the weights default to 0.5. Existing output columns are overwritten.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1, not {order}")
    corpus = Corpus.of(docs)
    is_held_out = uniform("doc_id", seed="deleted") < deleted_share
    role = (
        when(training & is_held_out, _DELETED)
        .when(training, _RETAINED)
        .otherwise(_UNSEEN)
    )
    texts = spread(corpus.select(role.alias("role"), text_or_empty().alias("text")))
    blocks = save_step(
        texts.mapInArrow(partial(_encode_blocks, block_tokens), _BLOCK_SCHEMA),
        "token-blocks",
    )

    role_sizes = np.zeros((3, 2), np.int64)
    for role_id, *sizes in blocks.groupBy("role").sum("documents", "size").collect():
        role_sizes[role_id] = sizes
    buckets = choose_group_count(docs, role_sizes[:, 1].sum(), block_tokens)
    counts = [_count_ngrams(blocks, n, buckets, fan_out) for n in range(1, order + 1)]
    vocab_size, retained_vocab_size = (
        counts[0].agg(F.sum("distinct"), F.sum("distinct_retained")).first()
    )
    responses = reduce(DataFrame.union, counts)

    tuning_model = _NgramModel(
        *role_sizes[_RETAINED].tolist(), retained_vocab_size or 0
    )
    for sizes in range(1, order + 1):
        held_out = [
            df.filter(col("role") == _DELETED)
            for df in (blocks, responses.filter(col("order") <= sizes))
        ]
        tuning_model = replace(
            tuning_model,
            weights=[*tuning_model.weights, _learn_weights(tuning_model, *held_out)],
        )
    model = _NgramModel(
        *(role_sizes[_RETAINED] + role_sizes[_DELETED]).tolist(),
        vocab_size or 0,
        tuning_model.weights,
    )

    scores = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    scores = scores.applyInArrow(
        lambda block, block_responses: _score_block(model, block, block_responses),
        _SCORE_SCHEMA,
    )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    extra_columns = {
        "train_tokens": lit(model.tokens).cast("long"),
        "perplexity": perplexity,
    }
    return corpus.attach(save_step(scores, "text-scores").withColumns(extra_columns))


def fit_mixture_weights(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit one weight per frequency bucket by EM, maximising the likelihood of held-out tokens.

    The inputs form a histogram: `counts[i]` tokens in `buckets[i]` have a higher-to-lower-order likelihood
    ratio of `ratios[i]`. A pseudocount of 0.5 per component keeps weights away from 0 and 1. Empty buckets
    are interpolated from their neighbours, and bucket 0 (unseen contexts) gets zero weight.
    """
    totals = np.bincount(buckets, counts, _FREQUENCY_BUCKETS)
    weights = np.full(_FREQUENCY_BUCKETS, 0.5)
    max_delta = 1.0
    while max_delta > 1e-6:
        weighted = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            counts * weighted / (weighted + 1 - weights[buckets]),
            _FREQUENCY_BUCKETS,
        )
        updated = (expected_counts + 0.5) / (totals + 1)
        weights, max_delta = updated, np.abs(updated - weights).max()
    if len(nonempty_buckets := np.flatnonzero(totals[1:]) + 1):
        weights = np.interp(
            np.arange(_FREQUENCY_BUCKETS), nonempty_buckets, weights[nonempty_buckets]
        )
    weights[0] = 0
    return weights


def _count_ngrams(
    blocks: DataFrame, order: int, buckets: int, fan_out: int
) -> DataFrame:
    """Return the corpus counts of each block's distinct n-grams."""

    def resolve_requests(requests: DataFrame, span: int) -> DataFrame:
        if span == 1:
            return requests.groupBy("bucket").applyInArrow(
                _respond_to_bucket, _RESPONSE_SCHEMA
            )
        saved = save_step(requests, "ngram-requests")
        child_span = next_span(span, fan_out)
        merged = saved.groupBy("bucket").applyInArrow(
            lambda group: _merge_requests(group, buckets, child_span), _REQUEST_SCHEMA
        )
        responses = save_step(resolve_requests(merged, child_span), "merged-counts")
        return (
            saved.groupBy("bucket")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(_propagate_responses, _RESPONSE_SCHEMA)
        )

    span = next_span(buckets, fan_out)
    counts = resolve_requests(
        blocks.mapInArrow(
            partial(_request_counts, order, buckets, span), _REQUEST_SCHEMA
        ),
        span,
    )
    return save_step(counts, "ngram-counts").withColumn("order", lit(order))


def _learn_weights(
    model: _NgramModel, blocks: DataFrame, responses: DataFrame
) -> np.ndarray:
    """Fit the next order's weights. EM only needs a bounded-size histogram of likelihood ratios."""

    def build_histogram(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        lengths, counts = _token_counts(block, block_responses, "retained")
        estimates = list(model.estimates(lengths, counts))
        buckets, likelihoods = estimates[-1]
        ratios = np.maximum(
            likelihoods / model.probabilities(estimates), _MIN_LIKELIHOOD_RATIO
        )
        bins = np.rint(_BINS_PER_OCTAVE * np.log2(ratios)).astype(np.int64)
        return pa.table(
            list(np.unique(bins * _FREQUENCY_BUCKETS + buckets, return_counts=True)),
            ["cell", "tokens"],
        )

    partials = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(build_histogram, "cell long, tokens long")
    )
    histogram = (
        partials.groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .toArrow()
        .sort_by("cell")
    )
    bins, buckets = np.divmod(histogram["cell"].to_numpy(), _FREQUENCY_BUCKETS)
    return fit_mixture_weights(
        buckets, np.exp2(bins / _BINS_PER_OCTAVE), histogram["tokens"].to_numpy()
    )


def _lag_within_document(
    values: np.ndarray, lengths: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag values by one token within each document, using `fill_value` for the first token."""
    shifted = np.roll(values, 1)
    shifted[arrays.counts_to_offsets(lengths)[:-1]] = fill_value
    return shifted


def _tokenize(column: pa.Array) -> arrays.Fields:
    texts = Texts.of(column).lower()
    words = texts.runs()
    return np.insert(texts.hashes(words), words.bounds[1:], _END), words.counts + 1


def _encode_blocks(
    block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of documents with the same role, using the first key as the block id."""
    codec = CellCodec()
    for batch in batches:
        for role in pc.unique(batch["role"]):
            rows = batch.filter(pc.equal(batch["role"], role))
            chunks = (
                (*_tokenize(rows["text"][part]), rows["key"][part].to_numpy())
                for part in iter_slices(rows["text"])
            )
            for tokens, lengths, keys in arrays.coalesce_chunks(chunks, block_tokens):
                encoded = pc.dictionary_encode(tokens)
                block = {
                    "block": keys[0],
                    "role": role,
                    "documents": len(keys),
                    "size": len(tokens),
                    "keys": codec.pack_ascending(keys),
                    "lengths": codec.pack(lengths),
                    "words": encoded.dictionary.to_numpy().tobytes(),
                    "tokens": codec.pack(encoded.indices.to_numpy().astype(np.int64)),
                }
                yield pa.RecordBatch.from_pylist([block])


def _ngram_hashes(block: dict, order: int) -> np.ndarray:
    """Hash the n-gram ending at each token of a block."""
    codec = CellCodec()
    ngrams = tokens = np.frombuffer(block["words"], np.uint64)[
        codec.unpack(block["tokens"])
    ]
    for _ in range(order - 1):
        ngrams = (
            arrays.mix64(
                _lag_within_document(ngrams, codec.unpack(block["lengths"]), _START)
            )
            + tokens
        )
    return ngrams


def _request_counts(
    order: int, buckets: int, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            (block,) = batch.slice(row_index, 1).to_pylist()
            ngrams, counts = np.unique(_ngram_hashes(block, order), return_counts=True)
            ngram_counts = _NgramCounts(
                ngrams,
                counts * (block["role"] != _UNSEEN),
                counts * (block["role"] == _RETAINED),
            )
            yield _build_requests(
                block["block"], block["role"], ngram_counts, buckets, span
            )


def _build_requests(
    sender_id: int, role: int, ngram_counts: _NgramCounts, buckets: int, span: int
) -> pa.RecordBatch:
    """Range-partition n-grams by hash into requests, so responses align with the sender's sorted n-grams."""
    codec = CellCodec()
    return pa.RecordBatch.from_pylist(
        [
            {
                "bucket": address(bucket_index, span, sender_id),
                "block": sender_id,
                "role": np.int32(role),
                "grams": codec.pack_ascending(ngram_counts.grams[bucket_slice]),
                "counts": codec.pack(ngram_counts.counts[bucket_slice]),
                "retained": (
                    codec.pack(ngram_counts.retained[bucket_slice])
                    if role == _MERGED_ROLE
                    else b""
                ),
            }
            for bucket_index, bucket_slice in bucket_slices(
                ((ngram_counts.grams >> 32) * buckets >> 32) // span
            )
        ]
    )


def _aggregate_requests(requests: pa.Table) -> tuple[_NgramCounts, list[np.ndarray]]:
    """Sum n-gram counts across requests, and return the totals with each request's indices into them."""
    codec, rows = CellCodec(), requests.to_pylist()

    def unpack_request(row: dict) -> arrays.Fields:
        counts = codec.unpack(row["counts"])
        retained = (
            codec.unpack(row["retained"])
            if row["role"] == _MERGED_ROLE
            else counts * (row["role"] == _RETAINED)
        )
        return (
            codec.unpack_ascending(row["grams"]).view(np.uint64),
            counts,
            retained,
            np.array([len(counts)]),
        )

    requested_ngrams, counts, retained, lengths = arrays.concatenate(
        map(unpack_request, rows)
    )
    ngrams, inverse = np.unique(requested_ngrams, return_inverse=True)
    sums = (
        np.bincount(inverse, weights).astype(np.int64) for weights in (counts, retained)
    )
    return _NgramCounts(ngrams, *sums), np.split(inverse, np.cumsum(lengths)[:-1])


def _merge_requests(requests: pa.Table, buckets: int, span: int) -> pa.Table:
    return pa.table(
        _build_requests(
            requests["bucket"][0].as_py(),
            _MERGED_ROLE,
            _aggregate_requests(requests)[0],
            buckets,
            span,
        )
    )


def _respond_to_bucket(requests: pa.Table) -> pa.Table:
    totals, request_indices = _aggregate_requests(requests)
    return _build_responses(
        requests,
        totals,
        request_indices,
        np.count_nonzero(totals.counts),
        np.count_nonzero(totals.retained),
    )


def _propagate_responses(requests: pa.Table, further: pa.Table) -> pa.Table:
    """Build a response to each request from `further`, the next stage's responses to the merged request."""
    (totals, request_indices), codec, further = (
        _aggregate_requests(requests),
        CellCodec(),
        further.sort_by("bucket"),
    )
    sums = (
        np.concatenate([*map(codec.unpack, further[name].to_pylist())])
        for name in ("counts", "retained")
    )
    distinct_counts = (
        pc.sum(further[name]).as_py() for name in ("distinct", "distinct_retained")
    )
    return _build_responses(
        requests, _NgramCounts(totals.grams, *sums), request_indices, *distinct_counts
    )


def _build_responses(
    requests: pa.Table,
    totals: _NgramCounts,
    request_indices: Sequence[np.ndarray],
    n_distinct: int,
    n_distinct_retained: int,
) -> pa.Table:
    codec = CellCodec()
    is_first_row = np.arange(len(requests)) == 0
    needs_retained = np.isin(requests["role"], [_DELETED, _MERGED_ROLE])
    return pa.table(
        {
            **{name: requests[name] for name in ("block", "role", "bucket")},
            "counts": [codec.pack(totals.counts[idx]) for idx in request_indices],
            "retained": [
                codec.pack(totals.retained[idx]) if needed else b""
                for idx, needed in zip(request_indices, needs_retained)
            ],
            "distinct": is_first_row * n_distinct,
            "distinct_retained": is_first_row * n_distinct_retained,
        }
    )


def _token_counts(
    blocks: pa.Table, responses: pa.Table, count_column: str
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a block's document lengths and, per order, the count of the n-gram ending at each token."""
    (block,), codec, counts = blocks.to_pylist(), CellCodec(), []
    for order in range(1, pc.max(responses["order"]).as_py() + 1):
        packed_counts = (
            responses.filter(pc.equal(responses["order"], order))
            .sort_by("bucket")[count_column]
            .to_pylist()
        )
        _, inverse = np.unique(_ngram_hashes(block, order), return_inverse=True)
        counts.append(
            np.concatenate([codec.unpack(cell) for cell in packed_counts])[inverse]
        )
    return codec.unpack(block["lengths"]), counts


def _score_block(model: _NgramModel, block: pa.Table, responses: pa.Table) -> pa.Table:
    lengths, counts = _token_counts(block, responses, "counts")
    offsets = arrays.counts_to_offsets(lengths)
    add_one_probs = (counts[0] + 1) / (model.tokens + model.distinct + 1)
    interpolated_probs = model.probabilities(list(model.estimates(lengths, counts)))
    return pa.table(
        {
            "key": CellCodec().unpack_ascending(block["keys"][0].as_py()),
            "n_tokens": lengths,
            "n_known": arrays.row_sums(counts[0] > 0, offsets, np.int64),
            "base_score": arrays.row_sums(np.log10(add_one_probs), offsets),
            "score": arrays.row_sums(np.log10(interpolated_probs), offsets),
        }
    )
