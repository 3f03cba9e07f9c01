"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman 1998), estimated with joins.

In back-off form, a token's log-probability is that of an unknown token, plus the back-off weight
of each known context before it, plus a correction for each known n-gram that ends in it. Every
n-gram in a text both ends in one token and is the context of the next. The model therefore stores
one weight per n-gram, and a text's log-probability is an order-independent sum.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.llm.batches import to_list_array, map_texts
from chaintally.llm.rows import row_key
from chaintally.llm.weights import BROADCAST_ENTRIES, PARTIAL_SCHEMA, ShardedWeights
from chaintally.llm.words import (
    WordSpans,
    chain,
    add_boundary_markers,
    mix64,
    positions_in_lists,
)
from chaintally.operators.joins import lookup, get_shuffle_partitions
from chaintally.sources.scratch import discard, materialize_with_metric, written

ORDER = 3

_START, _END = mix64(np.uint64([1, 2])).tolist()
# Fallback discounts for n-gram counts of 1, 2 and 3+, when data is too sparse to estimate them.
_DEFAULT_DISCOUNTS = [0.5, 1.0, 1.5]


def _ngram_keys(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of keys for the 1- to n-grams ending at each start marker, word and end marker.

    Also returns the number of rows per text, which is its token count plus one.
    """
    words = WordSpans.of([text.lower() for text in texts])
    tokens = add_boundary_markers(words.hashes(), words.counts, [_START], [_END])
    row_counts = words.counts + 2
    prev_indices = np.arange(len(tokens)) - (positions_in_lists(row_counts) > 0)
    keys = [tokens]
    for _ in range(order - 1):
        keys.append(chain(keys[-1][prev_indices], tokens))
    return np.column_stack(keys), row_counts


def _ngram_occurrences(documents: DataFrame, order: int) -> DataFrame:
    """Return a row per token: the k-gram ending in it (``gram<k>``) and its ``context<k>``."""
    names = [f"{kind}{k}" for kind in ("gram", "context") for k in range(1, order + 1)]

    def extract_ngrams(texts: list[bytes]) -> list:
        keys, row_counts = _ngram_keys(texts, order)
        indices = np.flatnonzero(positions_in_lists(row_counts) > 0)
        columns = [
            *keys[indices].T,
            np.zeros(len(indices), np.uint64),
            *keys[indices - 1, :-1].T,
        ]
        return [
            to_list_array(column.astype(np.int64), row_counts - 1) for column in columns
        ]

    arrays_df = map_texts(
        documents,
        [],
        extract_ngrams,
        ", ".join(f"{name} array<long>" for name in names),
    )
    return arrays_df.select(F.inline(F.arrays_zip(*names)))


def estimate_discounts(count_freqs: Mapping[int, int]) -> list[float]:
    """Estimate discounts for counts 1, 2 and 3+, where ``count_freqs[c]`` n-grams occur c times."""
    if not all(count_freqs[count] for count in (1, 2, 3, 4)):
        return _DEFAULT_DISCOUNTS
    ratio = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
    discounts = [
        c - (c + 1) * ratio * count_freqs[c + 1] / count_freqs[c] for c in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


@dataclass(frozen=True)
class KneserNey:
    """One base-10 log weight per n-gram, and the log-probability of an unknown token."""

    order: int
    weights: ShardedWeights
    unknown: float


def train(
    documents: DataFrame, order: int = ORDER, broadcast_entries: int = BROADCAST_ENTRIES
) -> KneserNey:
    """Train the model on the ``text`` column of all ``documents``.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end marker appended. Initial
    contexts are padded with start markers. Lower orders use continuation counts (the number of
    distinct tokens preceding an n-gram), and unigrams are interpolated with a uniform distribution
    over the vocabulary plus one unknown token.
    """
    df = _ngram_occurrences(
        documents.repartition(get_shuffle_partitions(documents), "text"), order
    )
    df = df.withColumn("uses", F.lit(1))
    count_freqs_expr = "array(count(*), count_if(n = 1), count_if(n = 2), count_if(n = 3), count_if(n = 4))"
    counts_by_order = {}
    for k in range(order, 0, -1):
        group_cols = [
            f"{kind}{j}" for kind in ("gram", "context") for j in range(1, k + 1)
        ]
        grouped_df = df.groupBy(*group_cols).agg(
            F.expr("count(*) AS n"), F.expr("sum(uses) AS uses")
        )
        counts_by_order[k] = df, _ = materialize_with_metric(
            written, grouped_df, count_freqs_expr
        )

    estimate_dfs, weight_dfs = [], []
    for k, (ngrams_df, count_freqs) in sorted(counts_by_order.items()):
        discounts = estimate_discounts(dict(enumerate(count_freqs)))
        df = ngrams_df.withColumn(
            "discount", F.get(F.lit(discounts), F.expr("int(least(n, 3)) - 1"))
        )
        if k == 1:
            total, backoff_weight = df.selectExpr(
                "sum(n)", "sum(discount) / sum(n)"
            ).first()
            uniform_prob = 1 / (count_freqs[0] + 1)
            unknown_log_prob = math.log10((backoff_weight or 1) * uniform_prob)
            constants = {
                "total": total or 1,
                "spare": backoff_weight or 1.0,
                "lower": uniform_prob,
            }
            df = df.withColumns(
                {name: F.lit(value) for name, value in constants.items()}
            )
        else:
            context_col = f"context{k}"
            suffix_col = f"gram{k - 1}"
            df = df.select(f"gram{k}", context_col, suffix_col, "n", "uses", "discount")
            contexts_df = df.groupBy(context_col).agg(
                F.expr("sum(n) AS total"), F.expr("sum(discount) / sum(n) AS spare")
            )
            weight_dfs.append(
                contexts_df.selectExpr(context_col, "log10(spare)", f"total / {k - 1}")
            )
            lower_order_df = estimate_dfs[-1].selectExpr(
                f"key AS {suffix_col}", "probability AS lower"
            )
            df = lookup(
                df, contexts_df, context_col, spread_by=f"gram{k}", sized_like=ngrams_df
            )
            df = lookup(
                df,
                lower_order_df,
                suffix_col,
                spread_by=f"gram{k}",
                measured_on=ngrams_df,
            )
        estimate_df = df.selectExpr(
            f"gram{k} AS key",
            "(n - discount) / total + spare * lower AS probability",
            "log10(1 + (n - discount) / total / (spare * lower)) AS weight",
            f"uses / {k} AS uses",
        )
        estimate_dfs.append(written(estimate_df))
        weight_dfs.append(estimate_dfs[-1].drop("probability"))

    summed_df = (
        reduce(
            DataFrame.union, [part.toDF("key", "weight", "uses") for part in weight_dfs]
        )
        .groupBy("key")
        .agg(F.sum("weight").alias("weight"), F.max("uses").alias("uses"))
    )
    model_df = written(summed_df)
    for intermediate_df in [
        *estimate_dfs,
        *(ngrams_df for ngrams_df, _ in counts_by_order.values()),
    ]:
        discard(intermediate_df)
    return KneserNey(
        order, ShardedWeights.split(model_df, broadcast_entries), unknown_log_prob
    )


def compute_perplexities(
    documents: DataFrame, model: KneserNey, keep: tuple = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``row_key, n_tokens, log10_probability, perplexity`` per row.

    Null or empty text is scored as a single end marker, and texts are never truncated. A model
    trained on an empty corpus gives every text a perplexity of 1.
    """
    get_local_weights = model.weights.local
    order = model.order

    def compute_partial_sums(texts: list[bytes]) -> list:
        keys, row_counts = _ngram_keys(texts, order)
        keys = keys.ravel()
        return [
            row_counts - 1,
            *get_local_weights().partial_sums(
                keys, get_local_weights().ranks(keys), row_counts * order
            ),
        ]

    schema = f"n_tokens long, {PARTIAL_SCHEMA}"
    return (
        model.weights.completed(
            map_texts(documents, [*keep, row_key()], compute_partial_sums, schema)
        )
        .withColumn(
            "log10_probability", F.col("weight_sum") + F.col("n_tokens") * model.unknown
        )
        .withColumn("perplexity", F.expr("pow(10, -log10_probability / n_tokens)"))
        .drop("weight_sum", "n_found")
    )
