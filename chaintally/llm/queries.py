"""Predefined queries over a directory's ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.llm import (
    byte_bpe,
    infilling,
    lm_scoring,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
    surrogates,
    toxicity,
    whitening,
)
from chaintally.llm.batches import text_bytes
from chaintally.llm.vocabularies import ID_BYTES, resolve_vocabulary_path
from chaintally.sources.files import table_path
from chaintally.sources.scratch import written

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
NUM_SHARDS = 16

# Quantize embeddings to integers in steps of 1/64, with a large offset from zero.
# Non-finite or out-of-range values become null.
_QUANTIZED_EMBEDDING_EXPR = "transform(embedding, c -> if(abs(c) < 1e17, floor(64 * double(c)) + 1000000, NULL))"


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB reference SQL for a query. Not every query has one."""
    return (Path(__file__).parent / "statements" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def _table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _is_holdout(num_folds: int) -> Column:
    """Flag ids in the holdout fold, using CRC32 for portability. Null ids are never held out."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> 1")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a model trained on 80% of the documents."""
    documents = _table(spark, data_dir)
    model = lm_scoring.train(documents.filter(~_is_holdout(5)))
    return lm_scoring.score(documents, model).select(
        "doc_id",
        _is_holdout(5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    pieces = packing.tokenize_into_pieces(
        _table(spark, data_dir), resolve_vocabulary_path(WORD_TOKENIZER_FILE)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on two thirds of the labels.

    ``predicted`` uses the global threshold, while ``flagged`` uses a per-language threshold.
    """
    labels = _table(spark, data_dir, "labels").filter(~_is_holdout(3))
    return toxicity.classify(_table(spark, data_dir), labels).select(
        "doc_id",
        _is_holdout(3).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        F.col("toxic").alias("flagged"),
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    return quality_rules.evaluate_quality(_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    return simhash.near_duplicate_groups(_table(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = byte_bpe.encode(
        _table(spark, data_dir),
        resolve_vocabulary_path(BYTE_RANKS_FILE),
        round_trip=True,
    )
    return encoded.selectExpr(
        "doc_id",
        f"length(ids) div {ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def perplexity_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text and whether it is kept."""
    results = quality_classifier.classify(
        _table(spark, data_dir), _table(spark, data_dir, "labels")
    )
    return results.drop("row_key")


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, plus the replacement count."""
    return surrogates.replace_personal_data(
        _table(spark, data_dir).select("doc_id", "text")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating identical texts.

    Changing the shard count requires a full reassignment, so ``grown_shard`` is always null.
    """
    keep_columns = ["doc_id", F.crc32(text_bytes()).alias("text_crc32")]
    return sharding.assign_shards(
        _table(spark, data_dir), NUM_SHARDS, keep_columns
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 16 whitened components of each valid embedding after integer quantization.

    The model is fitted on the ``n`` distinct vectors. ``deviation`` is a vector's squared distance
    from the mean times ``n**2``, computed exactly. It is null on 64-bit overflow.
    """
    vectors = _table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{_QUANTIZED_EMBEDDING_EXPR} AS x"
    )
    vectors = vectors.filter("forall(x, entry -> entry IS NOT NULL)")
    dimensions = whitening.infer_dimensions(vectors, "x")
    distinct_vectors = written(
        vectors.filter(F.array_size("x") == dimensions).select("x").distinct()
    )
    model = whitening.fit(distinct_vectors, "x", dimensions=dimensions)

    sums = F.array(*(F.try_sum(F.col("x")[axis]) for axis in range(dimensions))).cast(
        "array<long>"
    )
    n, sums = distinct_vectors.agg(F.count("*"), sums).first()
    centred_expr = "zip_with(x, sums, (entry, total) -> try_subtract(try_multiply(n, entry), total))"
    deviation_expr = f"aggregate({centred_expr}, 0L, (sum, gap) -> try_add(sum, try_multiply(gap, gap)))"
    whitened_df = vectors.withColumns(
        {"n": F.lit(n).cast("long"), "sums": F.lit(sums).cast("array<long>")}
    ).withColumns(
        {
            "deviation": F.expr(deviation_expr),
            "components": whitening.whitened(model, "x"),
        }
    )
    return whitened_df.select(
        "*", F.posexplode("components").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(whitening.identity_error(distinct_vectors, model, "x")).alias(
            "identity_error"
        ),
    )


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings, returning each document's removed word count and output digest."""
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"
    normalized_text = F.trim(F.regexp_replace("text", whitespace_pattern, " "))
    return substring_dedup.deduplicate_substrings(_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's infilling split and digests of the output and restored text."""
    return infilling.fill_in_middle(_table(spark, data_dir)).select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore_text(), 256).alias("restored_sha256"),
    )
