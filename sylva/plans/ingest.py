"""Loading fetched Turtle files into the quad store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.session import scratch_path
from sylva.sources.ingest import file_status, parse_files, read_corpus, store_corpus
from sylva.sources.tables import Tables


def ingest_turtle_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse every fetched file, store quads and rejects (partitioned by status),
    and return the stored quads."""
    output = output or scratch_path(spark, "ingest")
    store_corpus(parse_files(Tables(spark, folder).turtle_files), output)
    quads, _ = read_corpus(spark, output)
    return quads


def load_rejects(catalog: DataFrame, files: DataFrame, quads: DataFrame) -> DataFrame:
    """Listed documents with no usable graph, and fetched files that fail to parse.

    ``missing_document``: listed, no file and no loaded quads. ``parse_error``: a
    file that does not parse (listed or not).
    """
    status = file_status(files).groupBy("doc_id").agg(
        F.max(F.col("status") == "parse_error").alias("bad"))
    bad = status.filter("bad").select("doc_id", F.lit("parse_error").alias("reason"))
    listed = catalog.select("doc_id").distinct()
    missing = (listed.join(files.select("doc_id"), "doc_id", "left_anti")
               .join(quads.select("doc_id").distinct(), "doc_id", "left_anti")
               .select("doc_id", F.lit("missing_document").alias("reason")))
    return bad.unionByName(missing)


def turtle_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return load_rejects(t.treatment_catalog, t.turtle_files, t.quads)
