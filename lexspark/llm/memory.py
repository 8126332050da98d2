"""Keeping Python workers small between batches."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import SparkSession

ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1000


def small_batches(spark: SparkSession) -> None:
    """Let this session hand rows to Python a thousand at a time at most; whole texts are large rows."""
    rows = int(spark.conf.get(ROWS_PER_BATCH))
    if not 0 < rows <= TEXTS_PER_BATCH:
        spark.conf.set(ROWS_PER_BATCH, str(TEXTS_PER_BATCH))


# glibc's names for two limits: from which size memory is mapped, and how much free memory at the end of the heap is kept.
MMAP_THRESHOLD, TRIM_THRESHOLD = -3, -1
KEPT_BYTES = 4 << 20


def spare_memory() -> None:
    """Hand freed memory back to the system, now and from now on; call it in a task before each batch.

    Spark keeps its Python workers for the next stage. What their allocators hold
    on to would otherwise count against the executor's memory all that time.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    libc = ctypes.CDLL(None)
    if hasattr(libc, "malloc_trim"):
        libc.mallopt(MMAP_THRESHOLD, KEPT_BYTES)
        libc.mallopt(TRIM_THRESHOLD, KEPT_BYTES)
        libc.malloc_trim(0)
