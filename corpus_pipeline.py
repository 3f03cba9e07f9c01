"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All but the last preserve the input columns.

    python corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.llm.batches import release_memory
from chaintally.llm.packing import assemble_sequences, pack_documents
from chaintally.llm.quality_classifier import filter_fluent_documents
from chaintally.llm.queries import WORD_TOKENIZER_FILE
from chaintally.llm.simhash import drop_near_duplicates
from chaintally.llm.surrogates import replace_personal_data
from chaintally.llm.toxicity import drop_toxic
from chaintally.llm.vocabularies import resolve_vocabulary_path
from chaintally.session import build_session
from chaintally.sources.files import TemporaryFolder, table_path
from chaintally.sources.scratch import new_scratch_path, scratch_scope

# Packing uses a smaller word cache because the executors have already run four other stages.
_MEMO_BITS = 18


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on trusted documents rates too unlikely for their language.

    Null text is scored as empty, and long text is not truncated. A null language forms its own
    group, and a null id is unlabeled. Scores equal to the threshold are kept, duplicate rows are
    kept or dropped together, other columns pass through, and empty input gives empty output.
    """
    release_memory(spark)
    return filter_fluent_documents(
        docs, spark.read.parquet(table_path(sf_dir, "labels"))
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold for their language.

    Null text is scored as empty, and long text is not truncated. A null language forms its own
    group, and a null id is unlabeled. Duplicate rows are kept or dropped together, other columns
    pass through, and empty input gives empty output.
    """
    release_memory(spark)
    return drop_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Null, empty and blank texts are duplicates of each other, and long text is not truncated. Null
    ids sort last, and a hash breaks ties between texts with the same id. Duplicate rows are reduced
    to one, other columns pass through, and empty input gives empty output.
    """
    release_memory(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the changed texts.

    Null and empty texts are unchanged, and long text is scanned in full. Null ids and duplicate
    rows pass through, as do other columns of any name. Empty input gives empty output.
    """
    release_memory(spark)
    count_column = "n_replaced".ljust(max(map(len, docs.columns)) + 1, "_")
    replaced = replace_personal_data(docs, count_as=count_column)
    if "n_chars" in docs.columns:
        updated_n_chars = F.expr(f"if({count_column} > 0, char_length(text), n_chars)")
        replaced = replaced.withColumn("n_chars", updated_n_chars)
    return replaced.to(docs.schema.toNullable())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk a position in a 2,048-token sequence.

    Null or empty text yields only the end-of-text token, and long text is split into chunks. Null
    ids and duplicate rows are packed like any other row, and chunks of equal length are placed in
    a deterministic order. Other columns are ignored, and empty input gives empty output.
    """
    release_memory(spark)
    chunks = pack_documents(
        docs, resolve_vocabulary_path(WORD_TOKENIZER_FILE), memo_bits=_MEMO_BITS
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("pii", pseudonymise),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to a folder's ``documents``, writing each result to shared storage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    previous_folder = None
    for name, stage in STAGES:
        folder = TemporaryFolder(spark, new_scratch_path(spark, name))
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(table_path(folder.path, name))
        if previous_folder is not None:
            previous_folder.remove()
        docs = spark.read.parquet(table_path(folder.path, name))
        previous_folder = folder
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus pipeline"), args.tables)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
