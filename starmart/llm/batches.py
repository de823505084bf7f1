"""Small helpers shared by the operators that work on Arrow batches or scratch tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.session import new_run_dir


def slices_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each piece.

    Memory then follows ``limit`` rather than the number of rows. A value longer than
    the limit is a piece of its own; nothing is cut inside a value.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = value_offsets(batch.column(column))
        piece = (offsets[:-1] - offsets[0]) // limit
        edges = np.flatnonzero(np.diff(piece)) + 1
        for a, b in zip([0, *edges], [*edges, batch.num_rows], strict=True):
            yield batch.slice(int(a), int(b - a))


def value_offsets(values: pa.Array) -> np.ndarray:
    """Offsets of a string or binary array's values in its data buffer."""
    wide = pa.types.is_large_string(values.type) or pa.types.is_large_binary(values.type)
    width = np.dtype(np.int64 if wide else np.int32)
    return np.frombuffer(values.buffers()[1], width)[values.offset : values.offset + len(values) + 1].astype(np.int64)


def value_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array's values in one array, and each value's offsets in it."""
    offsets = value_offsets(values)
    data = values.buffers()[2]
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared scratch folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
