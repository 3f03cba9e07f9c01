"""Score documents with a log-bilinear language model and a unigram baseline.

A softmax over millions of words would be too slow, so the model predicts word classes. The most
frequent words each get their own class, and the rest are bucketed by suffix. Within a class, a
word's probability is proportional to its corpus count, so all word probabilities sum to one.

Tokens are keyed by a 64-bit hash whose low bits are a hash of the token's suffix.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.batches import (
    map_texts,
    sum_over_tasks,
    iter_text_chunks,
    prepare_text_batches,
)
from chaintally.llm.log_bilinear import LogBilinear, ModelShape
from chaintally.llm.rows import row_key
from chaintally.llm.weights import BROADCAST_ENTRIES, PARTIAL_SCHEMA, ShardedWeights
from chaintally.llm.words import (
    WordSpans,
    add_boundary_markers,
    hash_spans,
    positions_in_lists,
    totals,
)
from chaintally.sources.scratch import written

# Additive smoothing: added to every count, and used as the count of an out-of-vocabulary token.
SMOOTHING = 0.5

_SUFFIX_BYTES = 3
_SUFFIX_BUCKETS = 2**11
_END_OF_TEXT = 1
_CHUNKS_PER_COUNT_BATCH = 64
# Size of a group of examples that share noise samples. Mini-batches grow from one group to many,
# so that a small corpus gets enough updates and a large one still trains quickly.
_SHARE = 128
_MOST_SHARES = 32


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all tokens and the token count of each text."""
    words = WordSpans.of([text.lower() for text in texts])
    suffix_starts = np.maximum(words.ends - _SUFFIX_BYTES, words.starts)
    suffix_hashes = hash_spans(words.data, suffix_starts, words.ends)
    keys = words.hashes() * _SUFFIX_BUCKETS + (suffix_hashes & (_SUFFIX_BUCKETS - 1))
    return (
        add_boundary_markers(keys, words.counts, [], [_END_OF_TEXT]),
        words.counts + 1,
    )


def _encode_symbols(keys: np.ndarray, ranks: np.ndarray, n_symbols: int) -> np.ndarray:
    """Map tokens to symbol ids: half for the most frequent tokens, the rest for suffix buckets."""
    n_frequent = n_symbols // 2
    bucket_symbols = n_frequent + np.arange(_SUFFIX_BUCKETS) % (n_symbols - n_frequent)
    buckets = keys.view(np.int64) & (_SUFFIX_BUCKETS - 1)
    return np.where((ranks >= 0) & (ranks < n_frequent), ranks, bucket_symbols[buckets])


def _build_examples(
    keys: np.ndarray, ranks: np.ndarray, lengths: np.ndarray, shape: ModelShape
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's context and class, left-padding contexts with the end-of-text symbol."""
    inputs = _encode_symbols(keys, ranks, shape.inputs)
    positions = positions_in_lists(lengths)
    lags = range(1, shape.context + 1)
    contexts = [
        np.where(positions >= lag, np.roll(inputs, lag), inputs[-1]) for lag in lags
    ]
    return np.column_stack(contexts), _encode_symbols(keys, ranks, shape.outputs)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate token counts over many chunks within a task to reduce shuffle volume."""
    key_chunks = (_tokenize(texts)[0] for texts in iter_text_chunks(batches))
    for first_chunk in key_chunks:
        keys = np.concatenate(
            [first_chunk, *islice(key_chunks, _CHUNKS_PER_COUNT_BATCH)]
        ).view(np.int64)
        yield pa.record_batch(
            list(np.unique(keys, return_counts=True)), ["key", "uses"]
        )


@dataclass(frozen=True)
class LanguageModel:
    """The corpus counts, the smoothed count of each class, and the trained parameters."""

    counts: ShardedWeights
    tokens: int
    distinct_tokens: int
    class_sizes: np.ndarray
    shape: ModelShape
    state: np.ndarray


def train(
    documents: DataFrame,
    shape: ModelShape = ModelShape(),
    *,
    averagings: int = 3,
    n_noise_samples: int = 16,
    learning_rate: float = 0.1,
    seed: int = 0,
    broadcast_entries: int = BROADCAST_ENTRIES,
) -> LanguageModel:
    """Count all tokens in ``documents`` and train for one epoch.

    Documents are hash-partitioned into ``averagings`` shards. For each shard, every task trains a
    model replica on its own rows, and the replicas are averaged, weighted by tokens processed.
    Task retries are deterministic, but the model does depend on the input partitioning.
    """
    counts_df = prepare_text_batches(documents).mapInArrow(
        _count_tokens, "key long, uses long"
    )
    counts_df = counts_df.groupBy("key").agg(F.sum("uses").alias("uses"))
    counts_df = written(counts_df).withColumn(
        "weight", F.log10(F.col("uses") / SMOOTHING + 1)
    )
    counts = ShardedWeights.split(counts_df, broadcast_entries)
    suffix_df = counts_df.groupBy(F.expr(f"key & {_SUFFIX_BUCKETS - 1}")).agg(
        F.sum("uses"), F.count("*")
    )
    buckets, token_counts, distinct_counts = (
        np.array(suffix_df.collect(), np.int64).reshape(-1, 3).T
    )

    # Subtract the most frequent tokens from their suffix classes. Each suffix class reserves
    # smoothing mass for one out-of-vocabulary token.
    frequent_counts = counts.local_uses[: shape.outputs // 2] + SMOOTHING
    class_sizes = np.full(shape.outputs, SMOOTHING)
    class_sizes[: len(frequent_counts)] = frequent_counts
    for keys, delta in (
        (buckets, token_counts + SMOOTHING * distinct_counts),
        (counts.local_keys, -frequent_counts),
    ):
        keys = np.ascontiguousarray(keys[: len(delta)])
        np.add.at(
            class_sizes,
            _encode_symbols(keys, np.full(len(keys), -1), shape.outputs),
            delta,
        )

    get_local_weights, state = counts.local, shape.initial_state(seed)

    def train_replica(chunks: Iterator[list[bytes]]) -> np.ndarray:
        model = LogBilinear(shape, state, class_sizes / class_sizes.sum())
        n_seen = 0
        for keys, lengths in map(_tokenize, chunks):
            contexts, targets = _build_examples(
                keys, get_local_weights().ranks(keys), lengths, shape
            )
            rng = np.random.default_rng([seed, np.bitwise_xor.reduce(keys)])
            indices = np.resize(
                rng.permutation(len(keys)), math.ceil(len(keys) / _SHARE) * _SHARE
            )
            while len(indices):
                batch_size = _SHARE * min(1 + n_seen // (64 * _SHARE), _MOST_SHARES)
                batch = indices[:batch_size]
                indices = indices[batch_size:]
                noise = model.draw_noise(len(batch) // _SHARE, n_noise_samples, rng)
                gradient = model.gradient(
                    contexts.take(batch, axis=0), targets[batch], noise
                )
                model.descend(gradient, learning_rate)
                n_seen += len(batch)
        return np.append(model.state, 1) * float(n_seen)

    for shard in range(averagings):
        shard_df = documents.filter(F.pmod(row_key(), F.lit(averagings)) == shard)
        weighted_sum = sum_over_tasks(shard_df, train_replica, state.size + 1)
        if weighted_sum[-1]:
            state = (
                (weighted_sum[:-1] / weighted_sum[-1])
                .astype(np.float32)
                .reshape(state.shape)
            )
    return LanguageModel(
        counts,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        class_sizes,
        shape,
        state,
    )


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end marker appended. Both scores
    are base-10 log-probabilities of the whole text: ``base_score`` uses only smoothed unigram
    counts, and ``score`` uses the model. ``n_known`` is the number of in-vocabulary tokens.

    Null or empty text is scored as a single end marker, and texts are never truncated. Null ids
    pass through and duplicate rows get identical scores. Other columns are ignored, and empty input
    gives empty output. A model trained on an empty corpus has an empty vocabulary.
    """
    get_local_weights = model.counts.local
    shape = model.shape
    state = model.state
    class_sizes = model.class_sizes

    def compute_partial_scores(texts: list[bytes]) -> list:
        keys, lengths = _tokenize(texts)
        ranks = get_local_weights().ranks(keys)
        contexts, classes = _build_examples(keys, ranks, lengths, shape)
        network = LogBilinear(shape, state, class_sizes / class_sizes.sum())
        log_prob_per_count = (
            network.log_probabilities(contexts, classes) - np.log(class_sizes)[classes]
        )
        class_score = totals(log_prob_per_count, lengths) / math.log(10)
        return [
            lengths,
            class_score,
            *get_local_weights().partial_sums(keys, ranks, lengths),
        ]

    schema = f"n_tokens long, class_score double, {PARTIAL_SCHEMA}"
    partial_df = map_texts(
        documents, ["doc_id", row_key()], compute_partial_scores, schema
    )
    log_counts = F.col("weight_sum") + F.col("n_tokens") * math.log10(SMOOTHING)
    log_total = math.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    return model.counts.completed(partial_df).select(
        "doc_id",
        "n_tokens",
        F.col("n_found").alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("class_score")).alias("score"),
    )
