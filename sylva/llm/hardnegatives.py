"""Hard negatives: for an anchor and one of its closest rows, close rows of other labels that are not closer.

Rows are searched in buckets of similar length. To reach a score with an anchor, the direction of a
row must lie within some angle of the anchor's, so each coordinate has a range of feasible values. A
bucket keeps its coordinates in sorted lists; the ranges of the anchor's largest coordinates are
intersected, and only rows in all of them are multiplied out. All scores are exact whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.session import write_back

PART_ROWS = 32_768      # rows that one task searches at a time
BLOCK_ANCHORS = 16_384  # anchors that it searches them for
BUCKET_ROWS = 2_048
SLICE_ANCHORS = 1_024
FOCUS = 4               # coordinates whose ranges are intersected
FOUND = "anchor_id long, slot int, id long, score long"


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors of a column as rows; shorter ones end in zeros."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _width(column: pa.ChunkedArray) -> int:
    return max((len(v) for v in column), default=0)


class Bucket:
    """Rows of similar length with a sorted list for each coordinate of their directions."""

    def __init__(self, rows: np.ndarray, lengths: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.rows, self.ids, self.labels, self.longest = rows, ids, labels, lengths.max()
        directions = rows / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.lists = np.take_along_axis(directions, self.order, axis=0)
        self.place = np.argsort(self.order, axis=0)

    def ranges(self, directions: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per anchor its largest coordinates and where the feasible values begin and end in their lists."""
        focus = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS]
        away = np.arccos(np.clip(np.take_along_axis(directions, focus, axis=1), -1, 1))
        reach = np.arccos(np.clip(cosine, -1, 1))[:, None]
        low = np.cos(np.minimum(away + reach, np.pi)) - 1e-9
        high = np.cos(np.maximum(away - reach, 0)) + 1e-9
        begin, end = np.empty(focus.shape, int), np.empty(focus.shape, int)
        for f in np.unique(focus):
            here = focus == f
            begin[here] = np.searchsorted(self.lists[:, f], low[here], "left")
            end[here] = np.searchsorted(self.lists[:, f], high[here], "right")
        return focus, begin, end

    def candidates(self, anchors: np.ndarray, lengths: np.ndarray, least: np.ndarray):
        """`(anchor, row, score)` arrays of all pairs that score `least` or more."""
        reach = lengths * self.longest
        cosine = np.where(least > 0, least / np.where(reach > 0, reach, 1), -1)
        cosine[(least > 0) & (reach == 0)] = 2
        live = np.flatnonzero(cosine <= 1 + 1e-9)
        if not len(live):
            return np.empty(0, int), np.empty(0, int), np.empty(0)
        directions = anchors[live] / np.where(lengths[live] > 0, lengths[live], 1)[:, None]
        focus, begin, end = self.ranges(directions, cosine[live])
        narrow = (end - begin).min(axis=1) * 4 < len(self.rows)
        found = []
        wide = live[~narrow]
        if len(wide):  # the ranges leave most rows, so multiplying all out at once is quicker
            scores = anchors[wide] @ self.rows.T
            a, r = np.nonzero(scores >= least[wide, None])
            found.append((wide[a], r, scores[a, r]))
        for n in np.flatnonzero(narrow):
            spans = sorted(zip((end - begin)[n], focus[n], begin[n], end[n]))
            _, f, first, last = spans[0]
            rows = self.order[first:last, f]
            for _, f, first, last in spans[1:]:
                place = self.place[rows, f]
                rows = rows[(place >= first) & (place < last)]
            scores = self.rows[rows] @ anchors[live[n]]
            good = scores >= least[live[n]]
            found.append((np.full(good.sum(), live[n]), rows[good], scores[good]))
        return tuple(np.concatenate(c) for c in zip(*found))


def _best(slot: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k first rows of each slot by score, ties by id, in this order."""
    order = np.lexsort((ids, -score, slot))
    slot = slot[order]
    first = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]])[:len(slot)])
    rank = np.arange(len(slot)) - np.repeat(first, np.diff([*first, len(slot)]))
    return order[rank < k]


def _buckets(order: np.ndarray) -> Iterator[np.ndarray]:
    """Runs of rows; the first ones are short, so that good limits are known early."""
    a, size = 0, BUCKET_ROWS // 16
    while a < len(order):
        yield order[a:a + size]
        a, size = a + size, min(2 * size, BUCKET_ROWS)


def search_part(rows: pa.Table, wanted: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The k best rows of a part for every slot of every anchor.

    `wanted` has a row per anchor with its slots: ranges `low` to `high` that scores must lie in.
    """
    width = max(_width(rows["vector"]), _width(wanted["vector"]))
    vectors, anchors = _matrix(rows["vector"], width), _matrix(wanted["vector"], width)
    lengths, reach = np.linalg.norm(vectors, axis=1), np.linalg.norm(anchors, axis=1)
    ids, anchor_ids = rows["id"].to_numpy(), wanted["id"].to_numpy()
    # labels are only compared, so they go by number
    names = pa.concat_arrays([*rows["label"].chunks, *wanted["label"].chunks]).dictionary_encode().indices.to_numpy()
    labels, own = names[:len(ids)], names[len(ids):]
    slots = wanted["slots"].combine_chunks()
    per_anchor = np.diff(slots.offsets.to_numpy())
    ranges = slots.flatten()
    low, high = (ranges.field(f).to_numpy().astype(float) for f in ("low", "high"))
    number = ranges.field("slot").to_numpy()
    owner = np.repeat(np.arange(len(anchors)), per_anchor)
    begins = np.cumsum(per_anchor) - per_anchor
    order = np.argsort(-lengths, kind="stable")
    best = [np.empty(0, int), np.empty(0), np.empty(0, int)]  # slot, score, row id
    for part in _buckets(order):
        bucket = Bucket(vectors[part], lengths[part], ids[part], labels[part])
        least = np.minimum.reduceat(low, begins)
        for b in range(0, len(anchors), SLICE_ANCHORS):
            some = slice(b, b + SLICE_ANCHORS)
            anchor, row, score = bucket.candidates(anchors[some], reach[some], least[some])
            anchor = anchor + b
            fits = ((bucket.labels[row] == own[anchor]) == same_label) & (bucket.ids[row] != anchor_ids[anchor])
            anchor, row, score = anchor[fits], row[fits], score[fits]
            # every pair is tried in each slot of its anchor
            times = per_anchor[anchor]
            slot = np.repeat(begins[anchor] - np.cumsum(times) + times, times) + np.arange(times.sum())
            row, score = np.repeat(row, times), np.repeat(score, times)
            inside = (score >= low[slot]) & (score <= high[slot])
            new = slot[inside], score[inside], bucket.ids[row[inside]]
            best = [np.concatenate(pair) for pair in zip(best, new)]
        keep = _best(*best, k)
        best = [column[keep] for column in best]
        # a slot that has k rows needs no worse ones
        full = np.flatnonzero(np.bincount(best[0], minlength=len(low)) == k)
        if len(full):
            last = np.searchsorted(best[0], full, "right") - 1
            low[full] = np.maximum(low[full], best[1][last])
    slot, score, found = best
    return pa.table({"anchor_id": anchor_ids[owner[slot]], "slot": pa.array(number[slot], pa.int32()), "id": found,
                     "score": score.astype(np.int64)})


def _search(rows: DataFrame, wanted: DataFrame, keys: list[str], k: int, same_label: bool) -> DataFrame:
    """Search each group of rows for the anchors of the same keys, then merge what the groups found."""
    def run(group: pa.Table, anchors: pa.Table) -> pa.Table:
        if not group.num_rows or not anchors.num_rows:
            return pa.table({n: pa.array([], t) for n, t in zip(("anchor_id", "slot", "id", "score"),
                                                                (pa.int64(), pa.int32(), pa.int64(), pa.int64()))})
        return search_part(group, anchors, k, same_label)

    found = rows.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInArrow(run, FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(df: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80,
                        high_percent: int = 100, scale: int = 256) -> DataFrame:
    """For each anchor and each of its first `positives` rows of the same label, the first `negatives` rows of
    other labels that score `low_percent` to `high_percent` of what the positive scores.

    `df` has `vec_id` (long), `embedding` and `label`. A score is the inner product of two vectors whose
    components were multiplied by `scale` and rounded down; higher ones come first, ties by smaller id.
    Scores are exact up to 2^53. Rows with a null id, label or component, or one that isn't finite, take no
    part; of rows that share an id the least counts. Shorter vectors count as if they ended in zeros.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
    rows = write_back(
        df.where(known).groupBy(F.col("vec_id").alias("id"))
        .agg(F.min(F.struct("label", whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))).alias("r"))
        .select("id", "r.*"), "vectors")
    total, anchors = rows.agg(F.count("id"), F.count_if("is_anchor")).first()
    parts, blocks = total // PART_ROWS + 1, anchors // BLOCK_ANCHORS + 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def one_of(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    searched = rows.select("id", "label", "vector", one_of(parts).alias("part"), every(blocks).alias("block"))
    # columns get new identities, as both sides of the search come from the same table
    asked = rows.where("is_anchor").select(*(F.col(c).alias(c) for c in ("id", "label", "vector")),
                                           one_of(blocks).alias("block"), every(parts).alias("part"))
    anything = F.array(F.struct(F.lit(0).alias("slot"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    best = write_back(_search(searched, asked.withColumn("slots", anything), ["label", "part", "block"], positives, True)
                      .select("anchor_id", F.col("rank").alias("slot"), F.col("id").alias("positive_id"),
                              F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    slot = F.struct("slot", F.ceil(score * low_percent / 100).cast("double").alias("low"),
                    F.floor(score * high_percent / 100).cast("double").alias("high"))
    slots = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(slot).alias("slots"))
    found = _search(searched, asked.join(slots, "id"), ["part", "block"], negatives, False)
    return best.join(found, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
