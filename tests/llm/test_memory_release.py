"""Tests for releasing memory between jobs."""

from __future__ import annotations

import platform

import pytest

from chaintally.llm import batches


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc's heap can be trimmed"
)
def test_native_memory_is_trimmed(spark):
    assert batches.trim_native_memory(spark)


def test_release_memory_succeeds_when_jvm_cannot_trim(spark, monkeypatch):
    monkeypatch.setattr(batches, "_JVM_COMMANDS", "com.sun.management:type=Absent")
    assert not batches.trim_native_memory(spark)
    batches.release_memory(spark)


def test_model_in_use_remains_available_after_release(spark):
    get_offset = batches.cache_per_worker(spark, sum, [3, 4])
    documents = spark.sql("SELECT 1 AS doc_id, 'abc' AS text")
    scored_df = batches.map_texts(
        documents,
        [],
        lambda texts: [[len(text) + get_offset() for text in texts]],
        "score long",
    )
    batches.release_memory(spark)
    assert scored_df.first().score == 10
