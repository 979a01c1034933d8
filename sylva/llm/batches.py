"""Running Python over the texts of a table in Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

SLICE_BYTES = 4 << 20
LOWER_ASCII = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

Columns = Callable[[list[bytes]], list[pa.Array]]


def release_memory() -> None:
    """Give memory that is free again back to the system: Arrow's and, with glibc, that of Python and NumPy."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts take about `size` bytes; one row at least.

    At the end, unused memory goes back to the system, as worker processes outlive their tasks.
    """
    batch = None
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            yield batch.slice(a, b - a)
    del batch
    release_memory()


def text_bytes(batch: pa.RecordBatch, text: str) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    column = batch.column(text)
    return [t or b"" for t in column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()).to_pylist()]


def add_text_columns(df: DataFrame, start: Callable[[], Columns], types: dict[str, DataType],
                     text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Return the `keep` columns of `df` (default: all) with new columns computed from its texts.

    `start` runs once per task and returns the function that maps a list of UTF-8 texts to the
    new columns. An input column with the name of a new one is replaced.
    """
    new = {n.lower() for n in types}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    schema = StructType([df.schema[c] for c in kept] + [StructField(n, t) for n, t in types.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for part in text_slices(batches, "text_"):
            columns = [part.column(k) for k in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, *compute(text_bytes(part, "text_"))], names=schema.names)

    return df.select(*(df[c].alias(f"c{k}") for k, c in enumerate(kept)), df[text].alias("text_")).mapInArrow(run, schema)


def remainder(key: Column, parts: int) -> Column:
    """CRC-32 of the key as text, modulo `parts`; a null key counts as an empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % parts
