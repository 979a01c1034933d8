"""Structured Streaming versions of the incremental jobs.

Each job reads an input table as a stream of files, keeps its state in a
checkpoint folder on shared storage, and writes updated rows through a
``foreachBatch`` sink (:mod:`sylva.streaming.sinks`). Restarting a job with the
same ``checkpoint`` and ``output`` folders resumes at the first unprocessed file
without losing or repeating rows. ``run_until_caught_up`` processes what is
available and stops, which is how a scheduled job or a test drives a stream.

None of the jobs sets a watermark: a listing or fetch that arrives late must
still change the result, so every key stays in state. State is one small row
per key (the aggregation buffers), never a list of the key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sylva.functions.text import page_title_label
from sylva.functions.times import parse_ymd
from sylva.schemas import INPUTS
from sylva.sources.catalog_json import DEFAULT_FIELDS, response_schema, unnest_responses
from sylva.sources.ingest import PARSED_SCHEMA, QUAD_COLUMNS, parse_files
from sylva.streaming.sinks import batch_writer, latest_per_key, read_log
from sylva.vocab import DEFAULT, Vocab

FIRST_SEEN_SCHEMA = ("doc_id STRING, first_indexed_at TIMESTAMP, n_listings BIGINT, "
                     "first_pub_date STRING, late BOOLEAN")
LATEST_PAGE_SCHEMA = "url STRING, latest_fetched_at TIMESTAMP, label STRING"
INGESTED_SCHEMA = PARSED_SCHEMA + ", fetched_at TIMESTAMP, digest STRING"
REJECTED_SCHEMA = "doc_id STRING, reason STRING, detail STRING, fetched_at TIMESTAMP"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_stream(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder of files, or a single file) as a stream of its
    files, oldest file first. New files added to the folder are picked up by
    later triggers."""
    reader = spark.readStream.schema(INPUTS[table]).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_until_caught_up(query_writer, checkpoint: str) -> None:
    """Start a ``DataStreamWriter`` on everything available now and wait for it."""
    q: StreamingQuery = (query_writer.option("checkpointLocation", checkpoint)
                         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# -- newly listed treatments ---------------------------------------------------

def first_seen(listings: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per treatment ID: first listing time, number of listings, the publication
    date of the earliest listing (ties: smallest non-null date), and whether the
    first listing came more than ``late_after_days`` after that date.

    Every aggregate is order-insensitive, so files arriving out of order or late
    give the same final rows as one batch over the whole table.
    """
    agg = listings.groupBy("doc_id").agg(
        F.min("indexed_at").alias("first_indexed_at"),
        F.count(F.lit(1)).alias("n_listings"),
        F.min_by("pub_date", F.struct(F.col("indexed_at"), F.col("pub_date").isNull(),
                                      F.col("pub_date"))).alias("first_pub_date"))
    parsed = parse_ymd("first_pub_date")
    return agg.withColumn(
        "late", F.when(parsed.isNotNull(),
                       F.col("first_indexed_at")
                       > F.timestamp_add("DAY", F.lit(late_after_days), F.to_timestamp(parsed))))


def catalog_first_seen(spark: SparkSession, catalog_path: str, output: str, checkpoint: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Track first listings of treatments from the catalogue stream; return the current table."""
    stream = first_seen(read_stream(spark, catalog_path, "treatment_catalog", files_per_trigger))
    run_until_caught_up(stream.writeStream.outputMode("update").foreachBatch(batch_writer(output)),
                        checkpoint)
    return latest_per_key(read_log(spark, output, FIRST_SEEN_SCHEMA), ["doc_id"])


# -- catalogue responses ---------------------------------------------------------

CATALOG_KEY = list(DEFAULT_FIELDS.values())
LISTED_SCHEMA = ("doc_id STRING, pub_date STRING, year INT, taxon_name STRING, kingdom STRING, family STRING, "
                 "status STRING, listed_on DATE")


def catalog_responses(spark: SparkSession, responses: str, output: str, checkpoint: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Turn catalogue responses into the catalogue table as they arrive; return the current table.

    Each response is a JSON file in a folder named after the day it was retrieved, ``listed_on=<date>``. A batch
    stores its distinct rows with their earliest day, and a reader takes the earliest over all batches, so
    neither the order of files nor repeated ones change the table.
    """
    schema = f"{response_schema(DEFAULT_FIELDS)}, listed_on DATE"
    reader = spark.readStream.schema(schema).option("multiLine", True)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*CATALOG_KEY).agg(F.min("listed_on").alias("listed_on"))

    rows = unnest_responses(reader.json(responses), DEFAULT_FIELDS, "listed_on")
    run_until_caught_up(rows.writeStream.outputMode("append").foreachBatch(
        batch_writer(output, lambda batch, _: earliest(batch))), checkpoint)
    return earliest(read_log(spark, output, LISTED_SCHEMA))


# -- latest landing page per treatment ----------------------------------------

def latest_page_labels(fetches: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Per URL: latest fetch time, and the label of the latest fetch with HTML.

    Among fetches with HTML the latest wins, ties going to the smallest HTML.
    The label depends only on the HTML up to the first ``</title>``, so ordering
    ties by that prefix picks a page with the same label as ordering by the
    whole HTML, while the state keeps a prefix instead of a page body.
    """
    html = F.col("html")
    end = F.instr(html, "</title>")
    head = F.when(end > 0, F.substring(html, F.lit(1), end + F.lit(7))).otherwise(html)
    labelled = fetches.select("url", "fetched_at",
                              page_title_label(html, vocab.page_suffix).alias("label"),
                              F.when(html.isNotNull(), F.struct((-F.unix_micros("fetched_at")).alias("t"),
                                                                head.alias("h"))).alias("order"))
    return labelled.groupBy("url").agg(
        F.max("fetched_at").alias("latest_fetched_at"),
        F.min_by("label", F.col("order")).alias("label"))


def landing_page_latest(spark: SparkSession, pages_path: str, output: str, checkpoint: str,
                        vocab: Vocab = DEFAULT, files_per_trigger: int | None = None) -> DataFrame:
    """Upsert the label table by URL from the landing-page fetch stream."""
    stream = latest_page_labels(read_stream(spark, pages_path, "landing_pages", files_per_trigger), vocab)
    run_until_caught_up(stream.writeStream.outputMode("update").foreachBatch(batch_writer(output)),
                        checkpoint)
    return latest_per_key(read_log(spark, output, LATEST_PAGE_SCHEMA), ["url"])


# -- Turtle ingestion ------------------------------------------------------------

def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Parse every fetch (``doc_id, fetched_at, content``). Which one counts is decided when the
    log is read, so a malformed fetch never hides a good one that came with it."""
    fetch = F.to_json(F.struct("doc_id", F.unix_micros("fetched_at").alias("t"), F.sha2("content", 256).alias("h")))
    parsed = parse_files(fetches.select("doc_id", "fetched_at", "content").distinct()
                         .select(fetch.alias("doc_id"), "content"))
    key = F.from_json("doc_id", "doc_id STRING, t LONG, h STRING")
    return (parsed.withColumn("fetched_at", F.timestamp_micros(key["t"])).withColumn("digest", key["h"])
            .withColumn("doc_id", key["doc_id"]))


def latest_fetches(log: DataFrame) -> DataFrame:
    """The latest valid fetch of each document; of several at one time the greatest content counts."""
    latest = F.max(F.struct("fetched_at", F.col("detail").alias("content"), "digest", "batch_id"))
    return (log.filter(F.col("status") == "parsed").groupBy("doc_id").agg(latest.alias("v"))
            .select("doc_id", "v.fetched_at", "v.digest", "v.batch_id"))


def current_corpus(log: DataFrame) -> DataFrame:
    """The quads of an ingestion log: for each document the graph of its latest valid fetch.

    An empty file leaves an empty graph; a malformed fetch leaves the earlier graph in place.
    """
    return (log.filter(F.col("status") == "ok")
            .join(latest_fetches(log), ["doc_id", "fetched_at", "digest", "batch_id"], "left_semi")
            .select(*QUAD_COLUMNS))


def turtle_ingest(spark: SparkSession, files_paths: Sequence[str], output: str, checkpoint: str,
                  files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Append the parsed fetches of one or more tables to the log under ``output/fetches`` and
    malformed ones to ``output/rejects``; return the current ``(quads, rejects)``."""
    fetches, rejects = f"{output}/fetches", f"{output}/rejects"
    streams = [read_stream(spark, path, "turtle_files", files_per_trigger).select("doc_id", "fetched_at", "content")
               for path in files_paths]

    def store(batch: DataFrame, batch_id: int) -> None:
        batch_writer(fetches, lambda b, _: parse_fetches(b))(batch, batch_id)
        stored = batch.sparkSession.read.schema(INGESTED_SCHEMA).parquet(f"{fetches}/batch_id={batch_id}")
        batch_writer(rejects)(stored.filter(F.col("status") == "parse_error").select(
            "doc_id", F.col("status").alias("reason"), "detail", "fetched_at"), batch_id)

    run_until_caught_up(reduce(DataFrame.union, streams).writeStream.outputMode("append").foreachBatch(store),
                        checkpoint)
    return (current_corpus(read_log(spark, fetches, INGESTED_SCHEMA)),
            read_log(spark, rejects, REJECTED_SCHEMA).drop("batch_id"))
