"""Near-duplicate groups by SimHash fingerprints and pivot distance tables.

Fingerprints at a small Hamming distance agree on some whole blocks of bits, so only those that
share such blocks meet. Within a meeting, each fingerprint's distances to many reference
fingerprints are tabulated once. Two fingerprints can't be nearer to each other than the
difference of their distances to any reference, so that discards most pairs; the rest are verified.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from sylva.llm.batches import LOWER_ASCII, add_text_columns
from sylva.session import write_back
from sylva.sources.tables import table_path

SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(0, 1 << 64, 16, np.uint64)


def fingerprint(text: bytes, length: int = 4) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of the shingle hashes set it.

    Words part at ASCII white space, A-Z count as a-z. A text of fewer words is one shingle; a text
    without words has fingerprint 0.
    """
    split = text.translate(LOWER_ASCII).split()
    if not split:
        return 0
    joined = b" ".join(split)
    ends = list(accumulate(map(len, split), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:max(0, len(ends) - length)])]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[length - 1:] or ends[-1:])], "<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(length: int):
    return lambda texts: [pa.array(np.array([fingerprint(t, length) for t in texts], np.uint64).view(np.int64))]


def add_fingerprint(df: DataFrame, length: int = 4, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the 64-bit SimHash of each text as the signed long `simhash`; null texts count as empty."""
    return add_text_columns(df, partial(_fingerprints, length), {"simhash": T.LongType()}, text, keep)


def block_masks(bits: int, distance: int, blocks: int, free: int = (1 << 64) - 1) -> list[int]:
    """Masks of which two values within `distance` must agree on at least one.

    The free bits are cut into `blocks` blocks; each mask joins all but `distance` of them.
    """
    places = [k for k in range(bits) if free >> k & 1]
    parts = [sum(1 << k for k in places[i::blocks]) for i in range(blocks)]
    return [sum(c) for c in combinations(parts, blocks - distance)]


def roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member reachable from each node, given those reached so far and more links a-b."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return root


def _linked(values: np.ndarray, group: np.ndarray, distance: int) -> np.ndarray:
    """Each value's smallest linked index in its group, by comparing all pairs not linked yet."""
    table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    root = np.arange(len(values))
    for step in range(1, len(values)):
        left = np.flatnonzero(group[step:] == group[:-step])
        if not len(left):
            break
        left = left[root[left] != root[left + step]]
        for pivot in range(table.shape[1]):
            left = left[np.abs(table[left, pivot] - table[left + step, pivot]) <= distance]
        left = left[np.bitwise_count(values[left] ^ values[left + step]) <= distance]
        if len(left):
            root = roots(root, left, left + step)
    return root


def links_within(values: np.ndarray, group: np.ndarray, shared: np.ndarray, distance: int,
                 direct: int = 8192) -> np.ndarray:
    """Each value's smallest linked index; `shared` holds the mask on which its group agrees.

    Groups are runs of equal numbers. One of over `direct` values is regrouped on bits it does not
    share yet. Once at most `distance` bits are left, all of the group are near one another.
    """
    if not len(values):
        return np.zeros(0, np.int64)
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(starts, append=len(group))
    root = np.arange(len(values))
    small = np.flatnonzero(np.repeat(sizes <= 64, sizes))
    root[small] = small[_linked(values[small], group[small], distance)] if len(small) else small
    for start, size in zip(starts[sizes > 64].tolist(), sizes[sizes > 64].tolist()):
        members = slice(start, start + size)
        free = ~int(shared[start]) & (1 << 64) - 1
        if free.bit_count() <= distance:
            root[members] = start
        elif size <= direct:
            root[members] = start + _linked(values[members], group[members], distance)
        else:
            linked = np.arange(size)
            for more in block_masks(64, distance, min(distance + 2, free.bit_count()), free):
                keys = values[members] & np.uint64(more)
                order = np.argsort(keys, kind="stable")
                inner = links_within(values[members][order], keys[order], np.full(size, ~free & (1 << 64) - 1 | more, np.uint64),
                                     distance, direct)
                linked = roots(linked, order, order[inner])
            root[members] = start + linked
    return root


def _link_batches(distance: int, batches):
    """Links inside groups of equal keys; rows come sorted by mask and key."""
    def links(rows: pa.Table) -> pa.RecordBatch:
        value, key, mask = (rows.column(c).to_numpy().view(np.uint64) for c in ("value", "key", "mask"))
        group = np.cumsum(np.concatenate([[0], (key[1:] != key[:-1]) | (mask[1:] != mask[:-1])]))
        root = links_within(value, group, mask, distance)
        apart = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(value[apart].view(np.int64)), pa.array(value[root[apart]].view(np.int64))],
                                          names=["a", "b"])

    waiting = []
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        key, mask = (batch.column(c).to_numpy() for c in ("key", "mask"))
        changes = np.flatnonzero((key[1:] != key[:-1]) | (mask[1:] != mask[:-1]))
        if len(changes):  # the last group may go on in the next batch
            cut = int(changes[-1]) + 1
            yield links(pa.Table.from_batches([*waiting[:-1], batch.slice(0, cut)]))
            waiting = [batch.slice(cut)]
    if waiting:
        yield links(pa.Table.from_batches(waiting))


def near_links(values: DataFrame, distance: int) -> DataFrame:
    """Links `a`, `b` that join all fingerprints of column `value` at most `distance` bits apart.

    Only enough links to keep each group together are returned. The number of blocks follows from
    the number of distinct fingerprints, so that groups of equal blocks stay small at any size.
    """
    values = values.distinct()
    count = values.count()
    blocks = next((k for k in range(distance + 1, distance + 5) if 64 * (k - distance) // k >= np.log2(max(count, 2)) - 3),
                  distance + 4)
    masks = [F.lit(m - (1 << 64) if m >> 63 else m) for m in block_masks(64, distance, blocks)]
    keyed = (values.select("value", F.explode(F.array(*masks)).alias("mask"))
             .withColumn("key", F.col("value").bitwiseAND(F.col("mask"))))
    return (keyed.repartition("mask", "key").sortWithinPartitions("mask", "key", "value")
            .mapInArrow(partial(_link_batches, distance), "a long, b long").distinct())


def connect(links: DataFrame) -> DataFrame:
    """The smallest member `root` of each linked node's component, for nodes that are not their own root.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. No step needs all links of a node in one place.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    def state(pairs: DataFrame):
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = write_back(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                       "links")
    before = state(pairs)
    while before[0]:
        both = pairs.union(pairs.select("b", "a"))
        large = (both.where("b > a").join(smallest(both), "a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = smallest(large)
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = write_back(small.union(low).where("a != b").distinct(), "links")
        after = state(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("a").alias("value"), F.col("b").alias("root"))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 4, distance: int = 4) -> DataFrame:
    """Group the rows of `df` whose SimHash fingerprints are linked by at most `distance` differing bits.

    Returns `key`, `simhash` and `component_id`, the smallest key reachable over links (a row
    without links: its own). Null, empty and wordless texts share fingerprint 0 and so a group.
    Repeated rows stay. Null keys are grouped like others but never name a group with other keys.
    """
    marked = write_back(add_fingerprint(df, length, text, [key]), "fingerprints")
    found = connect(near_links(marked.select(F.col("simhash").alias("value")), distance))
    rooted = (marked.join(found, F.col("simhash") == F.col("value"), "left")
              .select(key, "simhash", F.coalesce("root", "simhash").alias("root")))
    return rooted.join(rooted.groupBy("root").agg(F.min(key).alias("component_id")), "root").select(key, "simhash", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    groups = near_duplicates(spark.read.parquet(table_path(folder, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
