from __future__ import annotations

import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from chaintally.sources.files import table_path
from chaintally.sources.scratch import written
from tests.llm.corpora import make_documents_df, make_labels_df


def test_every_stage_takes_effect_on_sample_with_edge_cases(spark, sample_data, odd):
    data_dir = f"{sample_data}/sf0.01"
    labels = pq.read_table(table_path(data_dir, "labels")).to_pylist()
    edge_case_df = make_documents_df(spark, odd, clashing=True).withColumn(
        "doc_id", F.col("doc_id") + 10**6
    )
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    docs = docs.unionByName(edge_case_df, allowMissingColumns=True)
    input_dtypes, stage_texts = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        stage_texts.append(dict(docs.select("doc_id", "text").collect()))
    fluent, non_toxic, deduplicated, pseudonymised = stage_texts

    def retention_rate(output_ids, input_ids, **filters) -> float:
        ids = {row["doc_id"] for row in labels if filters.items() <= row.items()} & set(
            input_ids
        )
        return sum(doc_id in output_ids for doc_id in ids) / len(ids)

    assert retention_rate(fluent, range(10**6), quality=1) > 0.97
    assert retention_rate(fluent, range(10**6), quality=0) < 0.25
    assert (
        retention_rate(non_toxic, fluent, toxic=0) > 0.97
        and retention_rate(non_toxic, fluent, toxic=1) < 0.15
    )
    assert len(set(deduplicated.values())) == len(deduplicated) < len(non_toxic)
    assert pseudonymised.keys() == deduplicated.keys()
    emails = re.findall(r"\S+@\S+", " ".join(filter(None, deduplicated.values())))
    output_text = " ".join(filter(None, pseudonymised.values()))
    assert emails and not any(email in output_text for email in emails)
    assert docs.filter("n_chars != char_length(text)").isEmpty()
    assert {row.n_replaced for row in docs.select("n_replaced").collect()} == {
        None,
        "extra",
    }

    packed_rows = (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).drop("ids").collect()
    )
    assert {row.doc_id for row in packed_rows} == deduplicated.keys()
    sequence_ids = {row.sequence_id for row in packed_rows}
    assert sum(row.length for row in packed_rows) > 0.98 * 2048 * len(sequence_ids)


def test_empty_corpus_returns_no_sequences(spark, no_documents, tmp_path):
    no_documents.write.parquet(table_path(tmp_path, "documents"))
    labels = make_labels_df(spark, "quality", []).selectExpr("*", "0 AS toxic")
    labels.write.parquet(table_path(tmp_path, "labels"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
