"""Stored quads are laid out so that scans skip them, and patterns on one subject read them once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sylva.operators.graph import match_patterns, treatment_links
from sylva.session import scratch_path
from sylva.sources.ingest import write_quads

QUADS = "doc_id STRING, s STRING, p STRING, o STRING, o_kind STRING, o_datatype STRING, o_lang STRING"


def rows_scanned(df) -> int:
    """Rows that the Parquet scan of a query without a shuffle hands on."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


@pytest.fixture
def many_files(spark):
    """Small shuffle partitions, so that a small table has as many files as a large one."""
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10kb"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_scans_for_a_predicate_or_a_few_documents_skip_row_groups(spark, many_files):
    n, path = 200_000, scratch_path(spark, "test-quads")
    quads = spark.range(n).selectExpr(
        "sha2(cast(id div 20 as string), 256) AS doc_id", "concat('s', id) AS s", "concat('p', id % 20) AS p",
        "sha2(cast(id as string), 256) AS o", "'iri' AS o_kind", "cast(null AS string) AS o_datatype",
        "cast(null AS string) AS o_lang").repartition(4)
    write_quads(quads, path, **{"parquet.block.size": str(16 << 10), "parquet.page.size.row.check.min": "100"})
    stored = spark.read.schema(QUADS).parquet(path)
    assert stored.count() == n
    one = stored.filter(F.col("p") == "p7").select("s", "o")
    assert one.count() == n // 20 and rows_scanned(one) < n // 4
    ids = [r.doc_id for r in stored.select("doc_id").distinct().orderBy("doc_id").limit(10).collect()]
    ten = stored.filter(F.col("doc_id").isin(ids)).select("p", "o")
    assert ten.count() == 200 and rows_scanned(ten) < n // 4


def quads_of(spark, *triples):
    return spark.createDataFrame([(*t, "iri", None, None) for t in triples], QUADS)


def test_patterns_on_one_subject_use_one_scan(spark):
    quads = quads_of(spark, ("D", "a", "type", "T"), ("D", "a", "link", "x"), ("D", "a", "link", "y"), ("D", "a", "also", "x"),
                     ("D", "b", "link", "x"), ("D", "x", "name", "n"), ("E", "a", "link", "z"), ("D", "c", "type", "c"))
    found = match_patterns(quads, [("?t", "type", "T"), ("?t", ["link", "also"], "?c"), ("?c", "name", "?n")])
    assert sorted(map(tuple, found.select("doc_id", "t", "c", "n").collect())) == [("D", "a", "x", "n")] * 2
    same = match_patterns(quads, [("?t", "link", "?c"), ("?t", "also", "?c")])
    assert [tuple(r) for r in same.select("t", "c").collect()] == [("a", "x")]
    assert [r.t for r in match_patterns(quads, [("?t", "type", "?t")]).collect()] == ["c"]
    assert {(r.p, r.o) for r in match_patterns(quads, [("b", "?p", "?o")]).collect()} == {("link", "x")}


def test_treatment_links_read_the_quads_once(spark, data_dir):
    plan = treatment_links(spark.read.schema(QUADS).parquet(f"{data_dir}/sf0.001/quads.parquet"))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Relation [") == 1 and "Join" not in text
