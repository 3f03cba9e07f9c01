"""Document toxicity scoring with per-language thresholds."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaintally.llm.batches import map_texts, cache_per_worker, text_bytes
from chaintally.llm.rows import (
    group_key,
    sample_labelled_texts,
    get_consistent_labels,
    row_key,
    drop_rejected,
)
from chaintally.llm.text_cnn import TextCnnConfig, TextCnn, fit
from chaintally.operators.joins import lookup
from chaintally.sources.scratch import written

# Maximum training sample size in bytes for each label (0 = non-toxic, 1 = toxic).
TRAINING_BYTES = {0: 12 * 2**20, 1: 3 * 2**20}
DEFAULT_THRESHOLD = 0.7

# One in this many texts, along with its duplicates, is held out to calibrate the thresholds.
_HOLDOUT_ONE_IN = 8
_THRESHOLD_STEPS = 100
# Regularization: moving a threshold by 0.1 must avoid this many errors on the language's labels.
_ERRORS_PER_TENTH = 0.5


def train(
    documents: DataFrame,
    labels: DataFrame,
    settings: TextCnnConfig = TextCnnConfig(),
    training_bytes: dict[int, int] = TRAINING_BYTES,
) -> bytes:
    """Fit the network to the ``toxic`` column of ``labels``, on a bounded sample of full texts.

    Training runs in a single task, and only the compact serialized model is collected to the driver
    (see :class:`TextCnn`).
    """

    def fit_sample(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
        network = fit(sample["text"].to_pylist(), sample["label"].to_numpy(), settings)
        return pa.table({"network": [network.to_bytes(settings)]})

    sample = sample_labelled_texts(
        documents, get_consistent_labels(labels, "toxic"), training_bytes
    )
    model_rows = sample.groupBy().applyInArrow(fit_sample, "network binary").collect()
    return (
        model_rows[0].network
        if model_rows
        else fit([], np.empty(0), settings).to_bytes(settings)
    )


def score(
    documents: DataFrame, network: bytes, keep: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and a text-only ``score`` from 0 to 1, without a shuffle."""
    get_network = cache_per_worker(documents.sparkSession, TextCnn.from_bytes, network)
    return map_texts(
        documents, keep, lambda texts: [get_network().scores(texts)], "score double"
    )


def calibrate(labelled: DataFrame, default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Find the threshold that minimizes classification errors for each language.

    Takes ``language, score, label`` rows and returns ``language, threshold``. Thresholds are
    multiples of 0.01. Distance from ``default`` is penalized, so a language with few labels stays
    close to it.
    """
    score_bin = F.expr(f"int(floor(score * {_THRESHOLD_STEPS})) AS step")
    histogram = labelled.groupBy("language", score_bin).agg(
        F.expr("sum(2 * label - 1) AS excess")
    )
    candidates = histogram.select("language").distinct()
    candidates = candidates.selectExpr(
        "language", f"explode(sequence(1, {_THRESHOLD_STEPS - 1})) AS step", "0L"
    )
    lower_bins_window = Window.partitionBy("language").orderBy("step")
    lower_bins_window = lower_bins_window.rangeBetween(Window.unboundedPreceding, -1)
    # Below the threshold, each toxic document adds an error and each non-toxic one removes an error.
    net_errors = F.coalesce(F.sum("excess").over(lower_bins_window), F.lit(0))
    threshold = (F.col("step") / _THRESHOLD_STEPS).alias("threshold")
    deviation = F.abs(threshold - default)
    return (
        histogram.union(candidates)
        .withColumn("cost", net_errors + 10 * _ERRORS_PER_TENTH * deviation)
        .filter(F.col("step").between(1, _THRESHOLD_STEPS - 1))
        .groupBy("language")
        .agg(
            F.min(F.struct("cost", deviation, threshold))["threshold"].alias(
                "threshold"
            )
        )
    )


def classify(
    documents: DataFrame,
    labels: DataFrame,
    settings: TextCnnConfig = TextCnnConfig(),
    training_bytes: dict[int, int] = TRAINING_BYTES,
) -> DataFrame:
    """Classify every row and return ``doc_id, lang, row_key, score, threshold, toxic``.

    Thresholds are calibrated on all held-out labelled documents, because scores on training data
    are optimistically biased. A language with no held-out labels uses the default threshold. A
    score equal to the threshold counts as toxic.

    Null texts are treated as empty and score as non-toxic, and long texts are not truncated. A null
    language forms its own group. Null ids and ids with conflicting labels are treated as
    unlabelled. If either class is missing, all texts get the same low score. Duplicate rows get
    identical results, other columns are ignored, and empty input produces empty output.
    """
    is_holdout = (F.xxhash64(text_bytes()) % _HOLDOUT_ONE_IN == 0).alias("held_back")
    network = train(documents.filter(~is_holdout), labels, settings, training_bytes)
    keep = [
        "doc_id",
        "lang",
        row_key(),
        group_key("lang").alias("language"),
        is_holdout,
    ]
    scored = written(score(documents, network, keep))
    holdout = scored.filter("held_back").join(
        get_consistent_labels(labels, "toxic"), "doc_id"
    )
    thresholds = written(calibrate(holdout))
    return (
        lookup(scored, thresholds, "language", "left", spread_by="row_key")
        .drop("language", "held_back")
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .withColumn("toxic", F.expr("score >= threshold"))
    )


def drop_toxic(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Filter out documents that :func:`classify` flags as toxic, preserving all columns."""
    return drop_rejected(
        documents, classify(documents, labels, **options).filter("toxic")
    )
