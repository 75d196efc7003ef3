"""Small helpers for functions that receive Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """From now on the session ends Arrow batches at 2 MB, unless it has a bound of its own.

    By default a batch takes thousands of rows.  With whole texts in them it fills much
    memory, in the executor and again in its Python workers.  The setting stays, as plans
    read it when they run.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "2m")


def rows_of(batches: Iterable[pa.RecordBatch], size: int = 256) -> Iterator[tuple]:
    """The rows of ``batches`` as tuples, a few turned into Python objects at a time.

    Long texts then never exist twice for a whole batch.  What the batches took is given
    back at the end, as a worker may then wait for long.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, size).columns), strict=True)
    batch = None
    pa.default_memory_pool().release_unused()


class RowBuffer:
    """Collects output rows and hands them back as Arrow batches of bounded length."""

    def __init__(self, schema: pa.Schema, size: int = 4096):
        self.schema, self.size, self._rows = schema, size, []

    def add(self, *row) -> Iterator[pa.RecordBatch]:
        self._rows.append(row)
        if len(self._rows) >= self.size:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self._rows:
            columns = zip(*self._rows, strict=True)
            arrays = [pa.array(c, f.type) for c, f in zip(columns, self.schema, strict=True)]
            self._rows = []
            yield pa.RecordBatch.from_arrays(arrays, schema=self.schema)
