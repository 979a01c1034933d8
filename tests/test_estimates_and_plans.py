"""Approximate jobs stay within their error bounds, and plans avoid cartesian
products and row-at-a-time Python outside Turtle parsing."""

from __future__ import annotations

import os

import duckdb
import pytest

from sylva.plans import catalog, graph, reconcile, stats, validate


def exact(folder: str, sql: str) -> dict:
    con = duckdb.connect()
    for t in ("treatment_catalog", "quads"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return {r[0]: r[1] for r in con.execute(sql).fetchall()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_names_per_month_within_bounds(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    truth = exact(folder, f"SELECT {catalog._MONTH} AS m, count(DISTINCT taxon_name) FROM treatment_catalog "
                          "GROUP BY m")
    got = {r["month"]: r["est_names"] for r in catalog.approx_distinct_names_per_month(spark, folder).collect()}
    assert set(got) == set(truth)
    for month, n in truth.items():
        if n < 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_genera_recall(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    truth = {r["genus"]: r["n_documents"] for r in stats.genus_treatment_counts(spark, folder).collect()}
    total = sum(truth.values())
    got = {r["genus"]: r["est_documents"] for r in stats.approx_top_genera(spark, folder).collect()}
    for genus, n in truth.items():
        if n >= 0.01 * total:
            assert genus in got
    for genus, est in got.items():
        assert truth[genus] >= 0.005 * total
        assert abs(est - truth[genus]) <= 0.001 * total


def test_triples_per_document_quantiles(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    counts = sorted(r[0] for r in con.execute(
        f"SELECT count(*) FROM (SELECT DISTINCT doc_id, s, p, o, o_kind, o_datatype, o_lang "
        f"FROM read_parquet('{folder}/quads.parquet')) GROUP BY doc_id").fetchall())
    got = {r["q"]: r["value"] for r in stats.triples_per_document_quantiles(spark, folder).collect()}
    assert got[1.0] == counts[-1]
    n = len(counts)
    for q in (0.5, 0.9, 0.99):
        lo = sum(1 for c in counts if c < got[q])
        hi = sum(1 for c in counts if c <= got[q])
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    graph.treatment_links, graph.taxon_lineage, graph.article_records, reconcile.resolve_publications,
    reconcile.kb_taxon_homonyms, stats.publication_fanout, validate.shape_cardinality_violations,
])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, data_dir, job):
    plan = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    plan = plan_text(graph.select_link_triples(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [In(p," in plan
    plan = plan_text(graph.normalize_dois(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<doc_id:string,p:string,o:string,o_kind:string>" in plan


def test_results_ignore_partitioning_and_row_order(spark, data_dir):
    from pyspark.sql import functions as F

    from sylva.operators import articles, graph as g
    from sylva.sources.tables import Tables

    quads = Tables(spark, os.path.join(data_dir, "odd")).quads
    shuffled = quads.repartition(7).orderBy(F.rand(seed=3))
    for job in (g.treatment_links, g.taxon_lineage, g.primary_taxa, articles.article_records):
        a = sorted(map(str, job(quads).collect()))
        b = sorted(map(str, job(shuffled).collect()))
        assert a == b


def test_documents_do_not_leak_facts(spark, data_dir):
    """Moving one document's quads under another ID changes nothing for the rest."""
    from pyspark.sql import functions as F

    from sylva.operators import graph as g
    from sylva.sources.tables import Tables

    quads = Tables(spark, os.path.join(data_dir, "sf0.001")).quads
    victim = quads.select(F.min("doc_id")).first()[0]
    renamed = quads.withColumn("doc_id", F.when(F.col("doc_id") == victim, F.lit("ZZ-ELSEWHERE"))
                               .otherwise(F.col("doc_id")))
    before = {str(r) for r in g.treatment_links(quads).filter(F.col("doc_id") != victim).collect()}
    after = {str(r) for r in g.treatment_links(renamed).filter(F.col("doc_id") != "ZZ-ELSEWHERE").collect()}
    assert before == after
