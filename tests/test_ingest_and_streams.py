"""Turtle ingestion in batch and as a stream, and the streamed catalogue and
landing-page tables: results equal the batch jobs, and a restarted stream
neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sylva.operators.catalog import first_listings
from sylva.operators.pages import extract_page_labels
from sylva.session import scratch_path
from sylva.sources.ingest import parse_files, read_rdf_corpus, split_parsed
from sylva.streaming import jobs

GOOD = '@prefix ex: <http://ex.org/> . ex:s ex:p "a", "b" ; ex:q [ ex:r ex:o ] . ex:s ex:p "a" .'
GOOD2 = '<http://ex.org/s> <http://ex.org/p> "c" .'
BAD = '@prefix ex: <http://ex.org/> . ex:s ex:p "open'

FILES = "doc_id STRING, path STRING, fetched_at TIMESTAMP, content STRING"


def files_df(spark, rows):
    return spark.createDataFrame(rows, FILES)


def t(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 12, 0, 0)


def test_parse_keeps_set_semantics_per_file(spark):
    files = files_df(spark, [("D1", "p1", t(1), GOOD), ("D2", "p2", t(1), GOOD), ("D3", "p3", t(1), BAD),
                             ("D4", "p4", t(1), "")])
    quads, rejects = split_parsed(parse_files(files))
    per_doc = {r["doc_id"]: r["n"] for r in quads.groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert per_doc == {"D1": 4, "D2": 4}
    assert [r["doc_id"] for r in rejects.collect()] == ["D3"]
    bnodes = quads.filter((F.col("doc_id") == "D1") & (F.col("o_kind") == "bnode")).collect()
    assert len(bnodes) == 1 and bnodes[0]["o"].startswith("_:")


def test_stored_corpus_round_trip(spark):
    files = files_df(spark, [("D1", "p1", t(1), GOOD), ("D3", "p3", t(1), BAD)])
    quads, rejects = read_rdf_corpus(files)
    assert quads.count() == 4
    assert rejects.select("doc_id", "reason").collect()[0].asDict() == {"doc_id": "D3", "reason": "parse_error"}


def test_turtle_stream_resumes_and_replaces_refetched_documents(spark):
    inbox = scratch_path(spark, "test-inbox")
    out, ckpt = scratch_path(spark, "test-out"), scratch_path(spark, "test-ckpt")
    files_df(spark, [("D1", "p1", t(1), GOOD), ("D3", "p3", t(1), BAD)]).write.parquet(f"{inbox}/a")
    quads, rejects = jobs.turtle_ingest(spark, [f"{inbox}/*"], out, ckpt)
    assert quads.count() == 4 and rejects.count() == 1
    # a restart sees only the new file: D1 fetched again with another graph
    files_df(spark, [("D1", "p1", t(2), GOOD2)]).write.parquet(f"{inbox}/b")
    quads, rejects = jobs.turtle_ingest(spark, [f"{inbox}/*"], out, ckpt)
    assert [r["o"] for r in quads.collect()] == ["c"]
    assert rejects.count() == 1
    # running again with nothing new changes nothing
    quads, _ = jobs.turtle_ingest(spark, [f"{inbox}/*"], out, ckpt)
    assert quads.count() == 1


CATALOG = ("doc_id STRING, pub_date STRING, year INT, taxon_name STRING, kingdom STRING, family STRING, "
           "status STRING, indexed_at TIMESTAMP")


def test_first_seen_stream_equals_batch_after_late_rows(spark):
    inbox = scratch_path(spark, "test-catalog")
    out, ckpt = scratch_path(spark, "test-fs"), scratch_path(spark, "test-fs-ckpt")
    first = [("A", "2024-01-01", 2024, "Aus bus", "K", "F", "sp. nov.", dt.datetime(2024, 3, 1)),
             ("B", None, 2024, None, None, None, "sp. nov.", dt.datetime(2024, 1, 5)),
             ("B", "2024-01-02", 2024, None, None, None, "sp. nov.", dt.datetime(2024, 1, 5))]
    late = [("A", "2023-12-31", 2024, "Aus bus", "K", "F", "sp. nov.", dt.datetime(2024, 1, 10)),
            ("A", "2023-12-31", 2024, "Aus bus", "K", "F", "sp. nov.", dt.datetime(2024, 1, 10)),
            ("C", "2024-02-30", 2024, None, None, None, None, dt.datetime(2024, 5, 1))]
    spark.createDataFrame(first, CATALOG).write.parquet(f"{inbox}/1")
    jobs.catalog_first_seen(spark, f"{inbox}/*", out, ckpt)
    spark.createDataFrame(late, CATALOG).write.parquet(f"{inbox}/2")
    streamed = jobs.catalog_first_seen(spark, f"{inbox}/*", out, ckpt)
    batch = first_listings(spark.createDataFrame(first + late, CATALOG))
    got = sorted(tuple(r) for r in streamed.select(*batch.columns).collect())
    assert got == sorted(tuple(r) for r in batch.collect())
    rows = {r["doc_id"]: r for r in streamed.collect()}
    assert rows["A"]["n_listings"] == 3 and rows["A"]["first_pub_date"] == "2023-12-31"
    assert rows["A"]["late"] is False
    assert rows["B"]["first_pub_date"] == "2024-01-02"
    assert rows["C"]["late"] is None


PAGES = "url STRING, fetched_at TIMESTAMP, status_code INT, html STRING"


def test_landing_page_stream_applies_late_fetches(spark):
    inbox = scratch_path(spark, "test-pages")
    out, ckpt = scratch_path(spark, "test-pl"), scratch_path(spark, "test-pl-ckpt")
    a = [("u1", t(5), 200, "<title>New, x</title>"), ("u2", t(1), 404, None)]
    b = [("u1", t(1), 200, "<title>Old</title>"), ("u1", t(6), 503, None),
         ("u2", t(2), 200, "<title>Only - Treatment Archive</title>")]
    spark.createDataFrame(a, PAGES).write.parquet(f"{inbox}/a")
    jobs.landing_page_latest(spark, f"{inbox}/*", out, ckpt)
    spark.createDataFrame(b, PAGES).write.parquet(f"{inbox}/b")
    got = {r["url"]: (r["latest_fetched_at"], r["label"])
           for r in jobs.landing_page_latest(spark, f"{inbox}/*", out, ckpt).collect()}
    assert got == {"u1": (t(6), "New"), "u2": (t(2), "Only")}
    labels = {r["url"]: r["label"] for r in extract_page_labels(spark.createDataFrame(a + b, PAGES)).collect()}
    assert labels == {u: v[1] for u, v in got.items()}
