"""Helpers for running NumPy and tokenizer code over a text column in size-bounded chunks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Soft limit on chunk size. A text that exceeds it is still processed whole.
CHUNK_BYTES = 2**19
# Fixed per-row overhead, so that chunks of empty texts are also bounded.
ROW_BYTES = 64

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * CHUNK_BYTES
_VECTOR_BLOCK_SIZE = 512
_JVM_COMMANDS = "com.sun.management:type=DiagnosticCommand"


def text_bytes(column: str | Column = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text.cast("binary"), F.lit(b""))


def prepare_text_batches(documents_df: DataFrame, *keep: str | Column) -> DataFrame:
    """Select the ``keep`` columns and ``text`` as bytes for processing in Python workers.

    Also lowers the session's Arrow batch size limit unless one is already set. A task holds several
    off-heap copies of each batch, and by default a batch of texts is tens of megabytes.
    """
    conf = documents_df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return documents_df.select(*keep, text_bytes().alias("text"))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that split ``texts`` into consecutive chunks of about ``CHUNK_BYTES``."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Yield the ``text`` column of a task's batches in chunks."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            yield batch["text"][chunk].to_pylist()


def map_texts(
    documents_df: DataFrame,
    keep: Sequence[str | Column],
    func: Callable[[list[bytes]], Sequence[Any]],
    schema: str,
) -> DataFrame:
    """Return one row per document: the ``keep`` columns followed by the output of ``func``.

    ``func`` takes a chunk of UTF-8 texts and returns one array per column of ``schema``.
    """
    input_df = prepare_text_batches(documents_df, *keep)
    func_schema = StructType.fromDDL(schema)
    output_schema = StructType(input_df.schema.fields[:-1] + func_schema.fields)
    names = output_schema.names
    types = [to_arrow_type(field.dataType) for field in func_schema]

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                *passthrough_cols, texts = batch[chunk].columns
                computed_cols = map(pa.array, func(texts.to_pylist()), types)
                yield pa.record_batch([*passthrough_cols, *computed_cols], names=names)

    return input_df.mapInArrow(map_partition, output_schema)


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def _release_process_memory() -> None:
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def trim_native_memory(spark: SparkSession) -> bool:
    """Release the driver JVM's freed native memory to the OS. Return False if the JVM cannot.

    Compiling generated code for many plans allocates memory that the C allocator retains. Garbage
    collection does not release it, and it still counts against the container's memory limit.
    """
    jvm = spark._jvm
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Py4J cannot access the implementation class's methods, so call through the interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(_JVM_COMMANDS)
    arguments[1] = "systemTrimNativeHeap"
    try:
        invoke.invoke(mbean_server, arguments)
    except Py4JJavaError:
        return False
    return True


def release_memory(spark: SparkSession) -> None:
    """Release memory retained by finished jobs so that the next job can use it.

    Spark drops a job's broadcasts and shuffle files only once its plan has been garbage-collected.
    Executor heaps also shrink only during GC, and until then Python cannot use that memory.
    """
    _release_process_memory()
    spark._jvm.System.gc()
    trim_native_memory(spark)
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(parallelism, numPartitions=parallelism)
    df.selectExpr("reflect('java.lang.System', 'gc')").write.format("noop").mode(
        "append"
    ).save()


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Any], *data: Any
) -> Callable[[], Any]:
    """Broadcast ``data`` and return a getter that caches ``build(*data)`` per worker process.

    This lets tasks reuse lookup tables and caches. The caller must ensure that ``data`` is small
    enough to broadcast.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            # First release memory left in this process by earlier jobs.
            _release_process_memory()
            cache["built"] = build(*cache["data"])
        return cache["built"]

    return get_or_build


def sum_over_tasks(
    documents_df: DataFrame,
    func: Callable[[Iterator[list[bytes]]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply ``func`` to each task's text chunks and sum the resulting vectors of length ``size``.

    The vectors are shuffled in small blocks so that no task has to receive full vectors.
    """
    schema = "first long, block binary"

    def to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = pa.array([block.tobytes() for block in blocks.values()], pa.binary())
        return pa.record_batch(
            {"first": pa.array(list(blocks), pa.int64()), "block": values}
        )

    def compute_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = func(iter_text_chunks(batches)).astype(np.float64)
        yield to_record_batch(
            {
                i: vector[i : i + _VECTOR_BLOCK_SIZE]
                for i in range(0, size, _VECTOR_BLOCK_SIZE)
            }
        )

    def sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, block in zip(*batch.to_pydict().values()):
                sums[offset] = sums.get(offset, 0) + np.frombuffer(block)
        yield to_record_batch(sums)

    blocks_df = prepare_text_batches(documents_df).mapInArrow(compute_blocks, schema)
    total = np.zeros(size)
    for offset, block in (
        blocks_df.repartition("first").mapInArrow(sum_blocks, schema).collect()
    ):
        total[offset : offset + _VECTOR_BLOCK_SIZE] = np.frombuffer(block)
    return total
