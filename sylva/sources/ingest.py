"""Loading a corpus of Turtle files into the quad table.

Turtle is not splittable (prefixes apply to the whole file), so each file is
parsed by one task, inside ``mapInArrow``. Set semantics apply per file: a
repeated triple gives one row, while equal triples of two files give two rows.
A file that does not parse contributes no quads and one reject row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.session import scratch_path
from sylva.sources import turtle
from sylva.sources.turtle import parse_turtle

PARSED_SCHEMA = ("doc_id STRING, s STRING, p STRING, o STRING, o_kind STRING, o_datatype STRING, "
                 "o_lang STRING, status STRING, detail STRING")
QUAD_COLUMNS = ["doc_id", "s", "p", "o", "o_kind", "o_datatype", "o_lang"]
_FLUSH_ROWS = 50_000
# Whatever a file holds, it may only make that file a reject.
UNREADABLE = (ValueError, LookupError, RecursionError)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = QUAD_COLUMNS + ["status", "detail"]
    out: dict[str, list] = {n: [] for n in names}

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(out, schema=pa.schema([(n, pa.string()) for n in names]))
        for n in names:
            out[n] = []
        return batch

    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        contents = batch.column("content").to_pylist()
        for doc_id, content in zip(ids, contents):
            try:
                triples = parse_turtle(content or "")
            except UNREADABLE as exc:
                for n, v in zip(names, (doc_id, None, None, None, None, None, None, "parse_error",
                                        str(exc))):
                    out[n].append(v)
                continue
            for t in triples:
                out["doc_id"].append(doc_id)
                for n, v in zip(QUAD_COLUMNS[1:], t):
                    out[n].append(v)
                out["status"].append("ok")
                out["detail"].append(None)
            # one marker per parsed file, so a file with an empty graph is still known as loaded
            for n, v in zip(names, (doc_id, None, None, None, None, None, None, "parsed", content)):
                out[n].append(v)
            if len(out["doc_id"]) >= _FLUSH_ROWS:
                yield flush()
    if out["doc_id"]:
        yield flush()


def parse_files(files: DataFrame) -> DataFrame:
    """Parse ``(doc_id, content)`` rows; quads have status ``ok``, each parsed file
    one ``parsed`` marker row with its content as detail, and each failed file one
    ``parse_error`` row with a detail message."""
    return spread(files.select("doc_id", "content")).mapInArrow(_parse_batches, PARSED_SCHEMA)


def spread(files: DataFrame) -> DataFrame:
    """Deal files out evenly over at least as many tasks as there are slots, since parsing is
    CPU-bound and one large row group would keep a single task busy."""
    spark = files.sparkSession
    return files.repartition(max(spark.sparkContext.defaultParallelism,
                                 int(spark.conf.get("spark.sql.shuffle.partitions"))))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(quads, rejects)`` of a parsed table."""
    quads = parsed.filter(F.col("status") == "ok").select(*QUAD_COLUMNS)
    rejects = (parsed.filter(F.col("status") == "parse_error")
               .select("doc_id", F.col("status").alias("reason"), "detail"))
    return quads, rejects


# Small filters for few documents, at most a megabyte for many.
BLOOM_FILTER = {"parquet.bloom.filter.enabled#doc_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def write_quads(quads: DataFrame, path: str, bloom_filter: bool = True, **options: str) -> None:
    """Write quads so that scans skip what they don't need.

    Each document is in one file, and files are sorted by predicate. A filter on ``p`` reads the row
    groups of that predicate only, by their statistics; one on ``doc_id`` reads only files whose Bloom
    filter may hold it.
    """
    (quads.hint("rebalance", "doc_id").sortWithinPartitions("p", "doc_id").write.mode("errorifexists")
     .options(**(BLOOM_FILTER if bloom_filter else {}), **options).parquet(path))


def store_corpus(parsed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store parsed rows once, partitioned by status, so later stages read quads,
    markers or rejects without parsing again. Files are laid out as by :func:`write_quads`."""
    detail = F.when(F.col("status") != "parsed", F.col("detail"))
    (parsed.withColumn("detail", detail).sortWithinPartitions("status", "p", "doc_id")
     .write.mode(mode).options(**BLOOM_FILTER).partitionBy("status").parquet(path))


def read_corpus(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return split_parsed(spark.read.schema(PARSED_SCHEMA).parquet(path))


def read_rdf_corpus(files: DataFrame, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse a table of Turtle files, store the result and return ``(quads, rejects)``.

    ``path`` defaults to a fresh folder under the shared checkpoint folder.
    """
    spark = files.sparkSession
    path = path or scratch_path(spark, "corpus")
    store_corpus(parse_files(files), path)
    return read_corpus(spark, path)


def read_turtle_folder(spark: SparkSession, folder: str, manifest: DataFrame | None = None,
                       glob: str = "*.ttl") -> DataFrame:
    """Turtle files under ``folder`` (recursively) as ``(doc_id, path, content)``.

    The document ID is the file name without ``.ttl``; a manifest (``doc_id``)
    restricts the load to listed documents.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", glob).load(folder)
             .select("path", F.decode("content", "UTF-8").alias("content"))
             .withColumn("doc_id", F.regexp_extract("path", r"([^/]+)\.ttl$", 1)))
    if manifest is not None:
        files = files.join(manifest.select("doc_id"), "doc_id", "left_semi")
    return files.select("doc_id", "path", "content")


def _status_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, status, detail = [], [], []
        for doc_id, content in zip(batch.column("doc_id").to_pylist(), batch.column("content").to_pylist()):
            ids.append(doc_id)
            try:
                parse_turtle(content or "")
                status.append("ok")
                detail.append(None)
            except UNREADABLE as exc:
                status.append("parse_error")
                detail.append(str(exc))
        yield pa.RecordBatch.from_pydict({"doc_id": ids, "status": status, "detail": detail})


def file_status(files: DataFrame) -> DataFrame:
    """``(doc_id, status, detail)`` per file: ``ok`` or ``parse_error``, without
    materialising the triples."""
    return spread(files.select("doc_id", "content")).mapInArrow(
        _status_batches, "doc_id STRING, status STRING, detail STRING")


# The task-side functions travel with the job (pickled by value), so executors
# need nothing installed beyond PySpark and PyArrow.
cloudpickle.register_pickle_by_value(turtle)
cloudpickle.register_pickle_by_value(sys.modules[__name__])
