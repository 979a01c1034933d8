"""Packing documents into training sequences next to their lexical neighbours.

Each document gets two signs: words of its own, drawn by a hash that favours words that are rare in
the corpus. Two documents have the same signs the more often, the more weight their common words
have. Documents are sorted by sign and cut into shards of bounded size, so that related ones meet
wherever they were in the input. Each shard has an inverted index with BM25 weights, which follow
from counts over the whole corpus. The document at the end of a window asks it for its best unused neighbours, which fill
the window; the one that crosses the window's end starts the next. No token is padding, and only
a task's last few sequences are shorter than the window, at powers of two.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.batches import text_bytes, text_slices
from sylva.llm.wordhash import word_hashes
from sylva.llm.wordids import load_word_ids
from sylva.session import write_back
from sylva.sources.tables import table_path

K1, B = 1.2, 0.75
TASK_BYTES = 16 << 20  # of text that one task packs
FIRST = 32  # neighbours that are sorted before all others
BUCKETS = 1 << 21  # for words by hash, so that the table of their rarity has the same size for every corpus


def _text_frequencies(batches):
    """The number of texts that have a word of each bucket."""
    found = np.zeros(BUCKETS, np.int64)
    for part in text_slices(batches, "text_"):
        hashes, lengths = word_hashes(text_bytes(part, "text_"), crc=True)
        for of_text in np.split((hashes & np.uint64(BUCKETS - 1)).astype(np.int64), np.cumsum(lengths)[:-1]):
            found[of_text] += 1  # once for all equal buckets
    buckets = np.flatnonzero(found)
    for a in range(0, len(buckets), 1 << 16):
        some = buckets[a:a + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], names=["bucket", "texts"])


def word_rarity(texts: DataFrame, total: int) -> np.ndarray:
    """The inverse document frequency of each bucket of words; 0 if only one text has such a word."""
    counted = texts.mapInArrow(_text_frequencies, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("df"))
    rarity = F.log1p((total - F.col("df") + 0.5) / (F.col("df") + 0.5)).cast("float")
    found = counted.where("df > 1").select(F.col("bucket").cast("int"), rarity.alias("rarity")).toArrow()
    table = np.zeros(BUCKETS, np.float32)
    table[found["bucket"].to_numpy()] = found["rarity"].to_numpy()
    return table


def signs(words: np.ndarray, weight: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int]]:
    """Two words of each text, drawn with a chance in proportion to their weight; equal words draw alike.

    `words` has those of all texts one after the other, `lengths` their numbers.
    """
    ends = np.cumsum(np.bincount(np.repeat(np.arange(len(lengths)), lengths)[weight > 0], minlength=len(lengths)))
    words, weight = words[weight > 0], weight[weight > 0]
    mixed = words * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    wait = -np.log(((mixed >> np.uint64(11)).astype(np.float64) + 1) / (2 ** 53 + 1)) / weight
    drawn = []
    for of_text, waits in zip(np.split(words, ends[:-1]), np.split(wait, ends[:-1])):
        if not len(waits):
            drawn.append((0, 0))
            continue
        first = of_text[waits.argmin()]
        others = np.where(of_text == first, np.inf, waits)
        second = others.argmin()
        drawn.append((int(first), int(of_text[second])))
    return drawn


def _with_signs(shared, names: list[str], batches):
    """Each document with what it is sorted by, its number of words and its size."""
    rarity = shared.value
    chance = np.random.default_rng(TaskContext.get().partitionId())
    for part in text_slices(batches, "text_"):
        texts = text_bytes(part, "text_")
        hashes, lengths = word_hashes(texts, crc=True)
        drawn = signs(hashes, rarity[(hashes & np.uint64(BUCKETS - 1)).astype(np.int64)], lengths)
        rows = [(*s, n, len(text)) for s, n, text in zip(drawn, lengths.tolist(), texts)]
        yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(c, pa.int64()) for c in zip(*rows)),
                                          pa.array(chance.integers(0, 1 << 62, len(rows)))], names=names)


class ShardIndex:
    """Inverted index over one shard's documents.

    `terms` has the distinct words of all documents, `distinct` of each, one after the other, with
    their `counts` and inverse document frequencies (`rarity`); `lengths` are the documents' words.
    """

    def __init__(self, terms: np.ndarray, counts: np.ndarray, rarity: np.ndarray, distinct: np.ndarray,
                 lengths: np.ndarray, mean_length: float):
        owner = np.repeat(np.arange(len(distinct)), distinct)
        norm = K1 * (1 - B + B * lengths / mean_length)
        weight = rarity * counts * (K1 + 1) / (counts + norm[owner])
        order = np.argsort(terms, kind="stable")
        ordered = terms[order]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)]
        self.doc, self.weight = owner[order], weight[order]
        self.first = np.flatnonzero(new)
        self.df = np.diff(self.first, append=len(ordered))
        term = np.empty(len(terms), np.int64)
        term[order] = np.cumsum(new) - 1
        # Each document asks for all of its words that other documents have too.
        shared = self.df[term] > 1
        term, owner = term[shared], owner[shared]
        bounds = np.searchsorted(owner, np.arange(len(distinct) + 1))
        self.terms = [term[a:b] for a, b in zip(bounds, bounds[1:])]

    def neighbours(self, doc: int, used: np.ndarray) -> Iterator[int]:
        """Unused documents that share a query word with `doc`, best first; ties in shard order."""
        terms = self.terms[doc]
        if not len(terms):
            return
        df = self.df[terms]
        at = np.arange(df.sum()) + np.repeat(self.first[terms] - np.cumsum(df) + df, df)
        score = np.bincount(self.doc[at], self.weight[at], len(used))
        score[used] = 0
        found = np.flatnonzero(score)
        score = score[found]
        if len(found) > FIRST:  # mostly enough to fill a window, so that the others need no sorting
            best = score >= np.partition(score, -FIRST)[-FIRST]
            yield from found[best][np.argsort(-score[best], kind="stable")].tolist()
            found, score = found[~best], score[~best]
        yield from found[np.argsort(-score, kind="stable")].tolist()


def index_texts(texts: list[bytes], rarity: np.ndarray, mean_length: float) -> ShardIndex:
    """The index of one shard's texts; `rarity` has the inverse document frequency of each bucket of words."""
    hashes, lengths = word_hashes(texts, crc=True)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), lengths)
    found, counts = np.unique(owner << np.uint64(32) | hashes, return_counts=True)
    terms, distinct = found.astype(np.uint32), np.bincount((found >> np.uint64(32)).astype(np.int64), minlength=len(texts))
    return ShardIndex(terms, counts, rarity[terms % BUCKETS], distinct, lengths, mean_length)


def reading_order(index: ShardIndex, tokens: list[int], window: int, filled: int) -> list[int]:
    """All documents of a shard in the order in which they fill windows; `filled`: tokens in the open one."""
    used, order, waiting = np.zeros(len(tokens), bool), [], iter(range(len(tokens)))
    seed = None
    while len(order) < len(tokens):
        near = index.neighbours(seed, used) if seed is not None else ()
        before = len(order)
        for doc in near:
            used[doc] = True
            order.append(doc)
            filled += tokens[doc]
            if filled >= window:
                break
        if len(order) == before or filled < window:
            doc = next((d for d in waiting if not used[d]), None)
            if doc is None:
                break
            used[doc] = True
            order.append(doc)
            filled += tokens[doc]
        filled %= window
        seed = order[-1]
    return order


def _pack(path: str, end_id: int, window: int, mean_length: float, shard_bytes: int, shared, with_ids: bool,
          names: list[str], batches):
    ids_of, rarity = load_word_ids(path), shared.value
    sequence, filled = TaskContext.get().partitionId() << 40, 0
    pieces: list[tuple] = []  # of the open sequence

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done))
        out = [pa.concat_arrays(columns[0]), *(pa.array(c, pa.int64()) for c in columns[2:])]
        if with_ids:
            out.append(pa.array([np.frombuffer(i, "<i4") for i in columns[1]], pa.list_(pa.int32())))
        return pa.RecordBatch.from_arrays(out, names=names)

    for part in text_slices(batches, "text_", shard_bytes):
        texts = text_bytes(part, "text_")
        ids, sizes = ids_of.encode_texts(texts, [end_id])
        ids, first = ids.astype("<u4", copy=False).tobytes(), (np.cumsum(sizes) - sizes).tolist()
        tokens, done = sizes.tolist(), []
        index = index_texts(texts, rarity, mean_length)
        for doc in reading_order(index, tokens, window, filled):
            key, start = part.column(0).slice(doc, 1), 0
            while start < tokens[doc]:
                length = min(tokens[doc] - start, window - filled)
                piece = ids[4 * (first[doc] + start):4 * (first[doc] + start + length)]
                pieces.append((key, piece, start, length, crc32(piece), tokens[doc], sequence, filled))
                start, filled = start + length, filled + length
                if filled == window:
                    done += pieces
                    pieces, sequence, filled = [], sequence + 1, 0
        if done:
            yield rows(done)
    if pieces:
        yield rows(_cut_to_powers(pieces, filled))


def _cut_to_powers(pieces: list[tuple], size: int) -> list[tuple]:
    """Cut the last, partly filled sequence into sequences whose lengths are powers of two."""
    done, sequence, room, filled = [], pieces[0][6], 1 << size.bit_length() - 1, 0
    for key, ids, start, length, _, total, _, _ in pieces:
        while length:
            part = min(length, room - filled)
            done.append((key, ids[:4 * part], start, part, crc32(ids[:4 * part]), total, sequence, filled))
            ids, start, length, filled = ids[4 * part:], start + part, length - part, filled + part
            if filled == room:
                size -= room
                sequence, room, filled = sequence + 1, 1 << max(size.bit_length() - 1, 0), 0
    return done


def pack_documents(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 2,
                   window: int = 4096, shard_bytes: int = 4 << 20, with_ids: bool = True) -> DataFrame:
    """Pack texts into sequences of `window` tokens, each document near its lexical neighbours.

    Returns one row per piece of a document: `key`, `start` and `length` in the document's ids,
    `ids_crc32`, `doc_tokens`, `sequence_id`, `offset` in the sequence and, if asked for, the `ids`.
    Every document ends with `end_id`; a null or empty text has that token only. Repeated rows and
    keys are packed each. An index covers about `shard_bytes` of text. The tokenizer file must lie at
    the same path on every executor.
    """
    fields = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([df.schema[key], *(T.StructField(n, T.LongType()) for n in fields)])
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))
    texts = df.select(df[key].alias("key_"), df[text].alias("text_"))
    rarity = df.sparkSession.sparkContext.broadcast(word_rarity(texts.select("text_"), df.count()))
    signed = T.StructType([T.StructField("key_", df.schema[key].dataType), T.StructField("text_", df.schema[text].dataType),
                           *(T.StructField(n, T.LongType()) for n in ("sign", "second", "words", "size", "chance"))])
    # Stored, as partitioning by range reads its input twice.
    docs = write_back(texts.mapInArrow(partial(_with_signs, rarity, signed.names), signed), "signed")
    mean_length, volume = docs.agg(F.avg("words"), F.sum("size")).first()
    pack = partial(_pack, tokenizer, end_id, window, max(mean_length or 0, 1.0), shard_bytes, rarity, with_ids, schema.names)
    # Documents of very common signs, such as copies of one text, are split among tasks by chance.
    place = ["sign", "second", "chance"]
    return (docs.select("key_", "text_", *place).repartitionByRange((volume or 0) // TASK_BYTES + 1, *place)
            .sortWithinPartitions(*place).mapInArrow(pack, schema))


def document_packing(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of every document goes when they are packed for training."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(table_path(folder, "documents")), tokenizer, with_ids=False)
