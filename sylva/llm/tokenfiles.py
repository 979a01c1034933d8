"""Token ids of a corpus in compressed files that answer questions without being unpacked.

Each file holds a run of documents as a wavelet matrix: one plane of bits per binary digit of the ids.
A plane is ordered by the digits of the planes before it, zeros first. With running counts of its ones
it leads from a position to the token there, to the number of equal tokens before it, and back from an
occurrence to its position. A file takes about as many bits per token as the largest id has.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sylva.llm.batches import text_bytes, text_slices
from sylva.llm.bytetokens import load_byte_tokens
from sylva.session import scratch_path, write_back
from sylva.sources.tables import table_path

MAGIC = b"WMTOKENS"
STEP = 64  # bytes of a plane between running counts
FILE_TOKENS = 4_000_000


class WaveletMatrix:
    """A sequence of ids as bit planes with rank and select."""

    def __init__(self, length: int, planes: np.ndarray, counts: np.ndarray):
        self.length, self.planes, self.counts = length, planes, counts
        self.zeros = [length - int(c[-1]) for c in counts]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = int(ids.max()).bit_length() if len(ids) else 0
        size = -(-len(ids) // (8 * STEP)) * STEP
        planes, counts = np.zeros((width, size), np.uint8), np.zeros((width, size // STEP + 1), np.uint64)
        length, ids = len(ids), ids.astype(np.uint16 if width <= 16 else np.uint32)
        for k in range(width):
            ones = (ids >> (width - 1 - k)) & 1 == 1
            planes[k, :-(-len(ids) // 8)] = np.packbits(ones)
            counts[k, 1:] = np.cumsum(np.bitwise_count(planes[k]).reshape(-1, STEP).sum(axis=1))
            ids = np.concatenate([ids[np.flatnonzero(~ones)], ids[np.flatnonzero(ones)]])
        return cls(length, planes, counts)

    def _ones(self, k: int, end: int) -> int:
        """How many of the first `end` bits of plane k are set."""
        block, (byte, bit) = end // (8 * STEP), divmod(end, 8)
        part = int(np.bitwise_count(self.planes[k, block * STEP:byte]).sum())
        return int(self.counts[k, block]) + part + ((int(self.planes[k, byte]) >> (8 - bit)).bit_count() if bit else 0)

    def _place(self, k: int, one: bool, nth: int) -> int:
        """Where the n-th (from 0) set or unset bit of plane k stands."""
        ones = self.counts[k].astype(np.int64)
        before = ones if one else np.arange(len(ones)) * 8 * STEP - ones
        block = int(np.searchsorted(before, nth, "right")) - 1
        bits = np.unpackbits(self.planes[k, block * STEP:(block + 1) * STEP]) == one
        return block * 8 * STEP + int(np.flatnonzero(bits)[nth - before[block]])

    def access(self, position: int) -> int:
        """The id at a position."""
        found = 0
        for k in range(len(self.planes)):
            ones = self._ones(k, position)
            one = self._ones(k, position + 1) > ones
            found = 2 * found + one
            position = self.zeros[k] + ones if one else position - ones
        return found

    def _descend(self, token: int, begin: int, end: int) -> tuple[int, int]:
        """Where the copies of `token` between two positions stand after the last plane."""
        if token >> len(self.planes):
            return 0, 0
        for k in range(len(self.planes)):
            a, b = self._ones(k, begin), self._ones(k, end)
            if token >> (len(self.planes) - 1 - k) & 1:
                begin, end = self.zeros[k] + a, self.zeros[k] + b
            else:
                begin, end = begin - a, end - b
        return begin, end

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """How often an id occurs from `begin` up to `end`."""
        a, b = self._descend(token, begin, self.length if end is None else end)
        return max(b - a, 0)

    def position(self, token: int, nth: int) -> int:
        """Where an id occurs for the n-th time, counted from 0."""
        first, end = self._descend(token, 0, self.length)
        if not 0 <= nth < end - first:
            raise IndexError(f"id {token} has {end - first} occurrences")
        place = first + nth
        for k in reversed(range(len(self.planes))):
            one = place >= self.zeros[k]
            place = self._place(k, one, place - self.zeros[k] if one else place)
        return place

    def decode(self) -> np.ndarray:
        """All ids, in order."""
        ids = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[k], count=self.length).view(bool)
            before = np.empty_like(ids)
            before[np.flatnonzero(~ones)], before[np.flatnonzero(ones)] = ids[:self.zeros[k]], ids[self.zeros[k]:]
            ids = before | (ones.astype(ids.dtype) << (len(self.planes) - 1 - k))
        return ids.astype(np.uint32)

    def dump(self, documents: list[tuple]) -> bytes:
        """The file: a header with each document's id and number of tokens, then counts and planes."""
        header = json.dumps([self.length, len(self.planes), documents]).encode()
        return b"".join([MAGIC, len(header).to_bytes(8, "little"), header, self.counts.astype("<u8").tobytes(),
                         self.planes.tobytes()])

    @classmethod
    def load(cls, data: bytes) -> tuple[WaveletMatrix, list[tuple]]:
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        start = 16 + int.from_bytes(data[8:16], "little")
        length, width, documents = json.loads(data[16:start])
        size = -(-length // (8 * STEP)) * STEP
        blocks = size // STEP + 1
        counts = np.frombuffer(data, "<u8", width * blocks, start).reshape(width, blocks)
        planes = np.frombuffer(data, np.uint8, width * size, start + counts.nbytes).reshape(width, size)
        return cls(length, planes, counts), documents


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark's tasks share, and the path in it."""
    if path.startswith("file:"):
        path = path[5:] if not path.startswith("file://") else path[7:]
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


FILES = "part int, number int, file string, n_documents long, n_tokens long"


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> DataFrame:
    """Write the ids of all texts in ascending order of `doc_id`, `end_id` after each document.

    Returns the list of files in order: `file`, `n_documents`, `n_tokens` and `start`, the tokens in files
    before it. Only listed files count; one that a lost task left behind has a name of its own and is not
    listed. Documents without an id come first; those that share one are ordered by a hash of the text. A
    null text is empty. A document is never split between files, so a task needs memory for its longest text.
    """
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text_")).withColumn("tie", F.xxhash64("text_"))
            .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
            .select(F.spark_partition_id().alias("part"), "doc_id", "text_"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_byte_tokens(tokenizer)
        storage, root = _storage(folder)
        storage.create_dir(root, recursive=True)
        part, number, ids, documents = 0, 0, bytearray(), []

        def store() -> pa.RecordBatch:
            name = f"{part:05d}-{number:05d}-{uuid.uuid4().hex}.tokens"
            matrix = WaveletMatrix.build(np.frombuffer(bytes(ids), np.uint32))
            with storage.open_output_stream(f"{root}/{name}") as out:
                out.write(matrix.dump(documents))
            return pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()), "file": [name],
                 "n_documents": [len(documents)], "n_tokens": [matrix.length]})

        for batch in text_slices(batches, "text_"):
            part = batch.column(0)[0].as_py()
            found, sizes = tokens.encode_texts(text_bytes(batch, "text_"), [end_id])
            ends = np.cumsum(sizes).tolist()
            for doc_id, size, end in zip(batch.column(1).to_pylist(), sizes.tolist(), ends):
                ids += found[end - size:end].data
                documents.append((doc_id, size))
                if len(ids) >= 4 * FILE_TOKENS:
                    yield store()
                    number, ids, documents = number + 1, bytearray(), []
        if documents:
            yield store()

    files = write_back(rows.mapInArrow(run, FILES), "token-files")
    # one row for some million tokens, so their running sum is small work
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str, id_type: T.DataType) -> DataFrame:
    """The documents of listed files: `doc_id`, `start` (ids of all documents before it), `n_tokens` and
    `ids` (32-bit, little-endian)."""
    schema = T.StructType([T.StructField("doc_id", id_type), *T.StructType.fromDDL("start long, n_tokens long, ids binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        storage, root = _storage(folder)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                with storage.open_input_stream(f"{root}/{name}") as source:
                    matrix, documents = WaveletMatrix.load(source.read())
                ids, (names, sizes) = matrix.decode().astype("<u4"), zip(*documents)
                ends = np.cumsum(sizes)
                for a in range(0, len(names), 1000):
                    cuts = list(zip((ends - sizes)[a:a + 1000].tolist(), ends[a:a + 1000].tolist()))
                    columns = (names[a:a + 1000], [start + i for i, _ in cuts], sizes[a:a + 1000],
                               [ids[i:j].tobytes() for i, j in cuts])
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    slots = files.sparkSession.sparkContext.defaultParallelism
    return files.select("file", "start").repartition(4 * slots, "file").mapInArrow(run, schema)


def find_tokens(files: DataFrame, folder: str, tokens: list[int]) -> DataFrame:
    """How often each of some ids occurs in every listed file, and where first: `file`, `token`, `n`, `first`
    (counted over the whole corpus). No file is unpacked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = _storage(folder)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                with storage.open_input_stream(f"{root}/{name}") as source:
                    matrix, _ = WaveletMatrix.load(source.read())
                found = {t: n for t in tokens if (n := matrix.count(t))}
                yield pa.RecordBatch.from_pydict(
                    {"file": [name] * len(found), "token": pa.array(found, pa.int64()), "n": pa.array(found.values(), pa.int64()),
                     "first": pa.array([start + matrix.position(t, 0) for t in found], pa.int64())})

    slots = files.sparkSession.sparkContext.defaultParallelism
    return (files.select("file", "start").repartition(4 * slots, "file")
            .mapInArrow(run, "file string, token long, n long, first long"))


def document_token_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the ids of all documents under `output`, read them back and return the place and checksum of each."""
    output = output or scratch_path(spark, "tokens")
    docs = spark.read.parquet(table_path(folder, "documents"))
    files = write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), output)
    return (read_token_files(files, output, docs.schema["doc_id"].dataType)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
