"""Corpus-wide counts of words, kept in shards of packed arrays and looked up by blocks of documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sylva.llm.exchange import ASK, joined, per_block, questions
from sylva.session import write_back

Keys = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys >> np.uint64(20)).astype(np.int64) % shards


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first, dtype=np.uint32) if len(first) else counts


def count_keys(df: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray], shards: int) -> DataFrame:
    """Count the 64-bit keys that `keys_of` finds in each batch of `df`: one row a shard, sorted by key."""
    def count(batches):
        for batch in batches:
            keys, counts = np.unique(keys_of(batch), return_counts=True)
            yield from questions(0, shard_of(keys, shards), keys, counts.astype(np.uint32)).to_batches()

    def merge(table):
        keys, counts = merged(joined(table["keys"], np.uint64), joined(table["counts"], np.uint32))
        return pa.table({"shard": table["shard"][:1], "block": pa.array([0], pa.int64()),
                         "keys": pa.array([keys.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary())})

    return write_back(df.mapInArrow(count, ASK).groupBy("shard").applyInArrow(merge, ASK), "vocabulary")


def look_up(blocks: DataFrame, keys_of: Callable[[pa.Table], np.ndarray], vocabulary: DataFrame, shards: int) -> DataFrame:
    """The counts of each block's keys, as rows to give back to the blocks; unknown keys are left out."""
    def ask(block: int, table: pa.Table) -> pa.Table:
        keys = np.unique(keys_of(table))
        return questions(block, shard_of(keys, shards), keys, np.zeros(len(keys), np.uint8))

    def answer(_, asked, known):
        keys, counts = joined(known["keys"], np.uint64), joined(known["counts"], np.uint32)
        out = []
        for wanted in asked["keys"].to_pylist() if len(keys) else ():
            wanted = np.frombuffer(wanted, np.uint64)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            found = keys[at] == wanted
            out.append((wanted[found].tobytes(), counts[at[found]].tobytes()))
        rows = asked.slice(0, len(out))
        return pa.table({"shard": rows["shard"], "block": rows["block"], "keys": pa.array([k for k, _ in out], pa.binary()),
                         "counts": pa.array([c for _, c in out], pa.binary())})

    return (per_block(blocks, ask, ASK).groupBy("shard").cogroup(vocabulary.groupBy("shard"))
            .applyInArrow(answer, ASK))


class Counts:
    """The looked-up counts of one block."""

    def __init__(self, found: pa.Table):
        keys, counts = joined(found["keys"], np.uint64), joined(found["counts"], np.uint32)
        order = np.argsort(keys)
        self.keys, self.counts = np.append(keys[order], np.uint64((1 << 64) - 1)), np.append(counts[order], np.uint32(0))

    def of(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.counts[at], 0)
