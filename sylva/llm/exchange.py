"""Questions that blocks of documents put to the whole corpus.

Documents are dealt to blocks of bounded size. A block sends the distinct keys it wants to know
about, packed into arrays, to the shards that own them. Each shard merges what all blocks say
about its keys and answers every block. A key that many documents share is thus sent once per
block, and nothing but keys and answers travels between blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASK = "shard long, block long, keys binary, counts binary"
BLOCK_BYTES = 8 << 20


def text_volume(df: DataFrame, text: str = "text") -> int:
    """The bytes of all texts together."""
    return df.agg(F.sum(F.octet_length(text))).first()[0] or 0


def in_blocks(df: DataFrame, volume: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns `block`, `text_` and the `keep` columns (default: all) as `c0`, `c1` ...

    A row's block follows from its contents, so it is the same whenever the rows are read again.
    """
    columns = [df[c].alias(f"c{k}") for k, c in enumerate(df.columns if keep is None else keep)]
    place = F.xxhash64(*(df[c] for c in df.columns if df.schema[c].dataType.typeName() in ("long", "string", "integer")))
    return df.select(F.pmod(place, F.lit(volume // BLOCK_BYTES + 1)).alias("block"), df[text].alias("text_"), *columns)


def per_block(blocks: DataFrame, run: Callable[..., pa.Table], schema, answered: DataFrame | None = None) -> DataFrame:
    """Apply `run(block, rows)` to each block, or `run(block, rows, answers)` if there are answers to it."""
    if answered is None:
        return blocks.groupBy("block").applyInArrow(lambda key, rows: run(key[0].as_py(), rows), schema)
    return (blocks.groupBy("block").cogroup(answered.groupBy("block"))
            .applyInArrow(lambda key, rows, found: run(key[0].as_py(), rows, found), schema))


def questions(block: int, shard: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """One row per shard with the keys meant for it and what this block knows of them."""
    order = np.argsort(shard, kind="stable")
    shard, keys, counts = shard[order], keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]])[:len(shard)])
    bounds = list(zip(first.tolist(), [*first[1:].tolist(), len(shard)]))
    return pa.table({"shard": pa.array(shard[first], pa.int64()), "block": pa.array([block] * len(first), pa.int64()),
                     "keys": pa.array([keys[a:b].tobytes() for a, b in bounds], pa.binary()),
                     "counts": pa.array([counts[a:b].tobytes() for a, b in bounds], pa.binary())})


def joined(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """All arrays of a binary column, end to end."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def answers(asked: DataFrame, merge: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
            dtype=np.uint64, width: int = 1) -> DataFrame:
    """For each block, the keys that `merge` says to report, with their merged values (32-bit).

    `merge` gets all keys (rows of `width` numbers if over 1) and counts that reached a shard and
    returns a mask of those to report, and a value for each.
    """
    def answer(table):
        keys, counts = joined(table["keys"], dtype), joined(table["counts"], np.uint32)
        keys = keys.reshape(-1, width) if width > 1 else keys
        report, values = merge(keys, counts)
        ends = np.cumsum([len(k) // (np.dtype(dtype).itemsize * width) for k in table["keys"].to_pylist()])
        parts = [(slice(a, b), report[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        return pa.table({"shard": table["shard"], "block": table["block"],
                         "keys": pa.array([keys[s][r].tobytes() for s, r in parts], pa.binary()),
                         "counts": pa.array([values[s][r].astype(np.uint32).tobytes() for s, r in parts], pa.binary())})

    return asked.groupBy("shard").applyInArrow(answer, ASK).where(F.length("keys") > 0)


def parts_of(table: pa.Table, size: int = 1 << 20) -> Iterator[tuple[pa.Table, list[bytes]]]:
    """A block's rows in runs of about `size` bytes of text, with the texts."""
    texts = [t or b"" for t in table["text_"].cast(pa.binary()).to_pylist()]
    part = np.cumsum([len(t) for t in texts]) // size
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(starts, starts[1:]):
        yield table.slice(a, b - a), texts[a:b]
