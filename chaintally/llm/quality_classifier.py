"""Filter out documents with unusually high perplexity under a model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaintally.llm.batches import text_bytes
from chaintally.llm.kneser_ney import ORDER, compute_perplexities, train
from chaintally.llm.rows import (
    group_key,
    sample_labelled_texts,
    get_consistent_labels,
    drop_rejected,
)
from chaintally.operators.joins import lookup
from chaintally.sources.scratch import written

TRAINING_BYTES = 6 * 2**20

# One in this many trusted texts is held out from training, along with all its duplicates.
_HOLDOUT_ONE_IN = 4
_STEPS_PER_DECADE = 1000


def baseline_perplexities(scored: DataFrame, quantile: float) -> DataFrame:
    """Compute each language's baseline perplexity from ``language, perplexity, reference`` rows.

    Returns ``language, usual``, where ``usual`` is the weighted geometric mean of two quantiles:
    that of the reference documents, weighted by their count, and that of all documents, with
    weight 1. Low-quality documents therefore have less influence as references are added. Both
    quantiles are estimated from a histogram of all rows with buckets 0.2% wide.
    """
    bucket = F.ceil(F.log10("perplexity") * _STEPS_PER_DECADE).alias("step")
    histogram = scored.groupBy("language", bucket).agg(
        F.count_if("reference").alias("references"), F.count("*").alias("documents")
    )
    lang_window = Window.partitionBy("language")

    def bucket_if_quantile_reached(count_col: str) -> Column:
        cumulative, total = (
            F.sum(count_col).over(w) for w in (lang_window.orderBy("step"), lang_window)
        )
        return F.when(cumulative >= quantile * total, F.col("step"))

    weight = F.sum("references")
    weighted_mean = (weight * F.min("of_references") + F.min("of_documents")) / (
        weight + 1
    )
    return (
        histogram.withColumns(
            {
                f"of_{name}": bucket_if_quantile_reached(name)
                for name in ("references", "documents")
            }
        )
        .groupBy("language")
        .agg(F.pow(10.0, weighted_mean / _STEPS_PER_DECADE).alias("usual"))
    )


def classify(
    documents: DataFrame,
    labels: DataFrame,
    *,
    order: int = ORDER,
    training_bytes: int = TRAINING_BYTES,
    quantile: float = 0.9,
    margin: float = 2.0,
) -> DataFrame:
    """Return ``doc_id, lang, row_key, n_tokens, perplexity, threshold, kept`` for every row.

    Documents with ``quality`` 1 in ``labels`` are trusted. A Kneser-Ney model is trained on a
    sample of at most ``training_bytes`` of them, and then scores every document. A language's
    threshold is ``margin`` times the perplexity ``quantile`` of its trusted documents, excluding
    the training sample, whose perplexities are biased low. The quantile over all its documents has
    the weight of one extra trusted document, so it is the fallback when there are none. A document
    exactly at the threshold is kept.

    A null text is treated as empty, and a null language as a separate language. Null ids and ids
    with conflicting labels are unlabelled. If there is no trusted text, all documents are kept.
    Duplicate rows get identical results, other columns are ignored, and empty input produces empty
    output.
    """
    trusted = get_consistent_labels(labels, "quality").filter("label = 1")
    text_hash = F.xxhash64(text_bytes()).alias("text_hash")
    train_split = documents.filter(F.pmod(text_hash, F.lit(_HOLDOUT_ONE_IN)) != 0)
    sample = written(sample_labelled_texts(train_split, trusted, {1: training_bytes}))
    scored = compute_perplexities(
        documents, train(sample, order), ("doc_id", "lang", text_hash)
    )

    # Safe to broadcast: the sample has at most training_bytes / ROW_BYTES rows.
    sample_hashes = F.broadcast(
        sample.select(text_hash, F.lit(True).alias("sampled")).distinct()
    )
    scored = scored.join(sample_hashes, "text_hash", "left").join(
        trusted, "doc_id", "left"
    )
    output_cols = ["doc_id", "lang", "row_key", "n_tokens", "perplexity"]
    is_reference = F.expr("label IS NOT NULL AND sampled IS NULL").alias("reference")
    scored = written(
        scored.select(*output_cols, is_reference, group_key("lang").alias("language"))
    )

    baselines = written(baseline_perplexities(scored, quantile))
    return (
        lookup(scored, baselines, "language", spread_by="row_key")
        .select(*output_cols, (F.col("usual") * margin).alias("threshold"))
        .withColumn("kept", F.expr("perplexity <= threshold"))
    )


def filter_fluent_documents(
    documents: DataFrame, labels: DataFrame, **options
) -> DataFrame:
    """Return the documents that :func:`classify` keeps, with all their original columns."""
    return drop_rejected(
        documents, classify(documents, labels, **options).filter("NOT kept")
    )
