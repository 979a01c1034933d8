"""Removing long passages that occur more than once in a corpus.

Every window of words has an anchor: of the short word runs inside it, the one with the smallest
hash. Equal windows have equal anchors. Each block of documents counts its anchors in a count-min
sketch; the merged sketch never counts too few, so a window whose anchor it counts once is
unique. Only the others are compared exactly, by 127-bit hashes of all their words.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from sylva.llm.exchange import ASK, answers, in_blocks, joined, parts_of, per_block, questions, text_volume
from sylva.sources.tables import table_path

RUN = 8  # words of an anchor
ROWS = 2  # of the sketch
SLICE_CELLS = 1 << 22  # cells of one shard of the sketch
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd multipliers of the rolling hashes


class Powers:
    """Powers of an odd base and of its inverse, modulo 2**64."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(2 * n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


POWERS = tuple(map(Powers, BASES))


def run_hashes(words: np.ndarray, size: int, powers: Powers = POWERS[0]) -> np.ndarray:
    """A hash of every run of `size` consecutive word hashes."""
    up, down = powers.upto(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1], dtype=np.uint64)])
    mixed = (sums[size:] - sums[:-size]) * down[:len(words) + 1 - size]
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a document's anchors, and which of them each window has."""
    run = min(RUN, window)
    hashes = run_hashes(words, run)
    place = np.lib.stride_tricks.sliding_window_view(hashes, window - run + 1).argmin(axis=1)
    place += np.arange(len(place))
    new = np.concatenate([[True], place[1:] != place[:-1]])
    return hashes[place[new]], np.cumsum(new) - 1


def cells(anchor: np.ndarray, width: int) -> np.ndarray:
    """The cells of each anchor, one in each row of the sketch."""
    second = (anchor ^ anchor >> np.uint64(29)) * np.uint64(BASES[1])
    return np.stack([anchor % np.uint64(width), second % np.uint64(width) + np.uint64(width)])


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(keys, return_counts=True)
    return keys, np.minimum(counts, 2).astype(np.uint32)


def _sketch(window: int, width: int, block: int, table: pa.Table) -> pa.Table:
    """A block's part of the sketch: its cells with counts up to 2."""
    found = [np.zeros(0, np.uint64)]
    for _, texts in parts_of(table):
        split = (t.split() for t in texts)
        found += [anchors(word_hashes(w), window)[0] for w in split if len(w) >= window]
    keys, counts = _counted(cells(np.concatenate(found), width).ravel())
    return questions(block, (keys // np.uint64(SLICE_CELLS)).astype(np.int64), keys, counts)


def _sum_cells(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cell = (keys % np.uint64(SLICE_CELLS)).astype(np.int64)
    total = np.bincount(cell, counts)[cell]
    return total > 1, total


def _window_keys(words: np.ndarray, window: int) -> np.ndarray:
    return np.stack([run_hashes(words, window, p) for p in POWERS], axis=1)


def _suspects(window: int, width: int, shards: int, block: int, table: pa.Table, sketch: pa.Table) -> pa.Table:
    """Exact hashes of a block's windows whose anchors the sketch counts more than once."""
    often = np.sort(joined(sketch["keys"], np.uint64))
    found = [np.zeros((0, 2), np.uint64)]
    for _, texts in parts_of(table) if len(often) else ():
        for text in texts:
            split = text.split()
            if len(split) < window:
                continue
            words = word_hashes(split)
            anchor, of_window = anchors(words, window)
            cell = cells(anchor, width)
            repeated = (often[np.minimum(np.searchsorted(often, cell), len(often) - 1)] == cell).all(axis=0)
            if repeated.any():
                found.append(_window_keys(words, window)[repeated[of_window]])
    keys = np.concatenate(found)
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])[:len(keys)])
    counts = np.minimum(np.diff(first, append=len(keys)), 2).astype(np.uint32)
    keys = keys[first]
    return questions(block, (keys[:, 0] % np.uint64(shards)).astype(np.int64), keys, counts)


def _count_windows(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    new = np.concatenate([[True], (keys[order[1:]] != keys[order[:-1]]).any(axis=1)])[:len(keys)]
    group = np.empty(len(keys), np.int64)
    group[order] = np.cumsum(new) - 1
    total = np.bincount(group, counts)[group]
    return total > 1, total


def _remove(window: int, names: list[str], block: int, table: pa.Table, repeated: pa.Table) -> pa.Table:
    """Drop the words inside repeated windows from a block's texts."""
    known = joined(repeated["keys"], np.uint64).reshape(-1, 2)
    known = known[np.argsort(known[:, 0])]
    out = []
    for part, texts in parts_of(table):
        total, removed, kept = [], [], []
        for text in texts:
            split = text.split()
            gone = 0
            if len(known) and len(split) >= window:
                keys = _window_keys(word_hashes(split), window)
                hit = (known[np.minimum(np.searchsorted(known[:, 0], keys[:, 0]), len(known) - 1)] == keys).all(axis=1)
                if hit.any():
                    edges = np.zeros(len(split) + 1, np.int64)
                    edges[:len(hit)] += hit
                    edges[window:] -= hit
                    stays = np.cumsum(edges[:-1]) == 0
                    total.append(len(split))
                    split = [split[k] for k in np.flatnonzero(stays).tolist()]
                    gone = total.pop() - len(split)
            total.append(len(split) + gone)
            removed.append(gone)
            kept.append(b" ".join(split))
        columns = [part.column(k) for k in range(2, part.num_columns)]
        out.append(pa.table([*columns, pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                             pa.array(kept, pa.binary()).cast(pa.string())], names=names))
    return pa.concat_tables(out)


def remove_repeats(df: DataFrame, window: int = 35, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Remove every word inside a window of `window` words that also starts elsewhere in `df`.

    Words part at ASCII white space. Adds `n_words`, `n_removed` and `kept_text`, the words that
    stay joined by single spaces. Windows are judged on the input, so no copy of a repeated passage
    stays; those that overlap themselves count too. Null and short texts lose nothing. Columns named
    like a new one are replaced.
    """
    new = {"n_words": T.LongType(), "n_removed": T.LongType(), "kept_text": T.StringType()}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField(n, t) for n, t in new.items()])
    volume = text_volume(df, text)
    width = max(1 << 16, volume // 10)  # cells in a row: several for each anchor
    shards = volume // (32 << 20) + 1
    blocks = in_blocks(df, volume, text, kept)
    sketch = answers(per_block(blocks, partial(_sketch, window, width), ASK), _sum_cells)
    suspects = per_block(blocks, partial(_suspects, window, width, shards), ASK, sketch)
    repeated = answers(suspects, _count_windows, width=2)
    return per_block(blocks, partial(_remove, window, schema.names), schema, repeated)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur twice."""
    found = remove_repeats(spark.read.parquet(table_path(folder, "documents")), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
