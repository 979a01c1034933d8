"""Finding and removing benchmark text in documents with a generalised suffix automaton.

The automaton holds the word sequences of all test items. A document's words are streamed
through it; at each word it knows the longest run of words that ends there and occurs in an
item. Only runs of words that all occur in some item can match, so all others are skipped.
"""

from __future__ import annotations

import re
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.batches import LOWER_ASCII, add_text_columns
from sylva.session import cut_lineage
from sylva.sources.tables import table_path

SPAN = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))
SPAN_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
# ASCII letters become lower case; every other ASCII character but a digit parts words.
WORD_BYTES = bytes(b if b > 127 or 48 <= b < 58 or 97 <= b < 123 else 32 for b in LOWER_ASCII)


def words(text: bytes) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton over the words of many items; finds windows of `window` words.

    An item of fewer words is one window as a whole.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        holders: list[set[str]] = [set()]
        whole: dict[int, dict[int, set[str]]] = {}
        for name, item in items:
            state, path = 0, []
            for word in item:
                state = self._extend(state, self.vocabulary.setdefault(word, len(self.vocabulary)))
                path.append(state)
            holders += [set() for _ in range(len(self.next) - len(holders))]
            if len(item) >= window:
                for state in path:
                    holders[state].add(name)
        for name, item in items:
            if 0 < len(item) < window:
                state = 0
                for word in item:
                    state = self.next[state][self.vocabulary[word]]
                whole.setdefault(state, {}).setdefault(len(item), set()).add(name)
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        # Only states of long matches tell windows apart; shorter ones would gather every item.
        for state in reversed(order):
            if self.length[self.link[state]] >= window:
                holders[self.link[state]] |= holders[state]
        self.holders, self.whole = holders, whole
        self.short_above = [0] * len(self.next)  # nearest state on the suffix path with short items
        for state in order:
            self.short_above[state] = state if state in whole else self.short_above[self.link[state]]
        self.shortest = min((min(len(i), window) for _, i in items if i), default=0)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._clone(last, word, known)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._clone(at, word, known)
        return new

    def _clone(self, at: int, word: int, known: int) -> int:
        copy = len(self.next)
        self.next.append(dict(self.next[known]))
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[known])
        self.link[known] = copy
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def find(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of the words inside item windows, and the items found."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        if not self.shortest or len(text) < self.shortest:
            return spans, found
        ids = np.fromiter(map(self.vocabulary.get, text, repeat(-1)), np.int64, len(text))
        breaks = np.concatenate([[-1], np.flatnonzero(ids < 0), [len(ids)]])
        for k in np.flatnonzero(np.diff(breaks) > self.shortest).tolist():
            self._stream(ids[breaks[k] + 1:breaks[k + 1]].tolist(), int(breaks[k]) + 1, spans, found)
        return spans, found

    def _stream(self, ids: list[int], offset: int, spans: list[tuple[int, int]], found: set[str]) -> None:
        state = matched = 0
        for at, word in enumerate(ids, offset + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            hit, top = 0, state
            if matched >= self.window:
                while self.length[self.link[top]] >= self.window:
                    top = self.link[top]
                found |= self.holders[top]
                hit = self.window
            short = self.short_above[state]
            while short:
                for length, names in self.whole[short].items():
                    if length <= matched:
                        found |= names
                        hit = max(hit, length)
                short = self.short_above[self.link[short]]
            if hit:
                start = at - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))


def _item_blocks(items: DataFrame, item_id: str, text: str, max_words: int):
    """Items in blocks of at most `max_words` words (one item at least), read one partition at a time."""
    block, size = [], 0
    for name, content in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        item = words((content or "").encode())
        if block and size + len(item) > max_words:
            yield block
            block, size = [], 0
        block.append((name or "", item))
        size += len(item)
    yield block


def find_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 13, text: str = "text",
                        item_id: str = "item_id", item_text: str = "text", keep: list[str] | None = None,
                        max_words: int = 200_000) -> DataFrame:
    """Add `n_words`, `spans` (words inside item windows, merged) and `items` (sorted ids found) to `docs`.

    A window is `window` consecutive words of an item; a shorter item is one window. Null and
    empty texts have no words and match nothing, as do empty items; a null item id counts as an
    empty one. Repeated items and documents each count. A column named like a new one is replaced.

    The items go to the executors as automata of at most `max_words` words each (and one item
    at least). Larger sets take one pass over the documents per block.
    """
    types = {"n_words": T.LongType(), "spans": SPAN, "items": T.ArrayType(T.StringType())}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in types]
    blocks = _item_blocks(items, item_id, item_text, max_words)
    found, earlier, block = docs, [], next(blocks)
    while block is not None:
        later = next(blocks, None)
        carried = [*kept, *earlier, *([text] if later and text not in kept else [])]
        automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window))
        found = add_text_columns(found, partial(_search, automaton), types, text, carried)
        if earlier:
            found = found.withColumns({"spans": merged_spans(F.concat("_spans", "spans")),
                                       "items": F.array_sort(F.array_union("_items", "items"))})
        if later:
            found = cut_lineage(found.drop(*earlier)).withColumnsRenamed({"spans": "_spans", "items": "_items"})
            earlier = ["_spans", "_items"]
        block = later
    return found.select(*kept, *types)


def _search(automaton):
    def compute(texts: list[bytes]) -> list[pa.Array]:
        split = list(map(words, texts))
        hits = list(map(automaton.value.find, split))
        return [pa.array(list(map(len, split)), pa.int64()),
                pa.array([[{"start": a, "stop": b} for a, b in spans] for spans, _ in hits], SPAN_ARROW),
                pa.array([sorted(names) for _, names in hits], pa.list_(pa.string()))]

    return compute


def merged_spans(spans: Column) -> Column:
    """Join spans that overlap or touch."""
    def add(done, span):
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        return (F.when(F.size(done) == 0, F.array(span))
                .when(last["stop"] >= span["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))
                .otherwise(F.concat(done, F.array(span))))

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def hit_words(spans: str = "spans") -> Column:
    """The number of words inside the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def with_contamination(found: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Add `n_hit` and `contaminated`: whether spans hold at least `min_share` of a document's words."""
    return found.withColumn("n_hit", hit_words()).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * (1 / min_share) >= F.col("n_words")))


def _cut(text: str, spans: list) -> str:
    data = text.encode()
    starts = [m.start() for m in re.finditer(rb"[^ \t-\r]+", data.translate(WORD_BYTES))] + [len(data)]
    kept, at = [], 0
    for span in spans:
        kept.append(data[at:starts[span["start"]]])
        at = starts[span["stop"]]
    return b"".join([*kept, data[at:]]).decode("utf-8", "replace")


def without_spans(text: str = "text", spans: str = "spans") -> Column:
    """The text without the words inside its spans and what follows each of them up to the next word.

    Only texts that have spans are sent to Python.
    """
    hit = F.size(spans) > 0
    cut = F.pandas_udf(lambda texts, found: texts.combine(found, lambda t, s: None if t is None else _cut(t, s)), "string")
    return F.when(hit, cut(F.when(hit, F.col(text)), F.when(hit, F.col(spans)))).otherwise(F.col(text))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 13-word windows of benchmark items, and of which items.

    The found items are counted and given as the SHA-256 of their comma-joined sorted ids.
    """
    found = find_benchmark_text(spark.read.parquet(table_path(folder, "documents")),
                                spark.read.parquet(table_path(folder, "benchmark")), keep=["doc_id"])
    return with_contamination(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
