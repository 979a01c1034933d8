"""The statement merge rule, and properties of the whole monthly job: every
selected document is mapped or rejected, and a rerun on the next snapshot
mints nothing again."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.operators.merge import merge_statements, merged_snapshot
from sylva.operators.idmap import sssom_mappings
from sylva.plans import sync
from sylva.sources.kbstore import open_kb
from sylva.sources.tables import Tables

STMT = ("qid STRING, property STRING, value_type STRING, value STRING, lang STRING, "
        "qualifiers ARRAY<STRUCT<property: STRING, value: STRING>>, "
        "refs ARRAY<ARRAY<STRUCT<property: STRING, value: STRING>>>")

SRC = [{"property": "P248", "value": "Q1"}]
OTHER = [{"property": "P143", "value": "Q2"}]


def stmts(spark, rows):
    return spark.createDataFrame(rows, STMT)


def actions(df: DataFrame) -> dict:
    return {(r["qid"], r["property"], r["value"]): r["action"] for r in df.collect()}


def test_merge_rule(spark):
    kb = stmts(spark, [
        ("Q5", "P105", "item", "Q7", None, [], [SRC]),       # proposed again with nothing new
        ("Q5", "P105", "item", "Q8", None, [], [OTHER]),     # stale, badly sourced
        ("Q5", "P105", "item", "Q9", None, [], [SRC]),       # stale, well sourced
        ("Q5", "P31", "item", "Q16521", None, [], [OTHER]),  # proposed with a new block
        ("Q6", "P105", "item", "Q8", None, [], []),          # nothing proposed for Q6
    ])
    proposed = stmts(spark, [
        ("Q5", "P105", "item", "Q7", None, [], [SRC]),
        ("Q5", "P31", "item", "Q16521", None, [], [SRC]),
        ("Q5", "P225", "string", "Aus bus", None, [{"property": "P574", "value": "+1900-01-01T00:00:00Z"}], [SRC]),
        ("Q5", "P225", "string", "Aus bus", None, [{"property": "P574", "value": "+1900-01-01T00:00:00Z"}],
         [OTHER]),
    ])
    merged = merge_statements(kb, proposed)
    assert actions(merged) == {
        ("Q5", "P105", "Q7"): "keep", ("Q5", "P105", "Q8"): "remove", ("Q5", "P105", "Q9"): "keep",
        ("Q5", "P31", "Q16521"): "update", ("Q5", "P225", "Aus bus"): "add", ("Q6", "P105", "Q8"): "keep"}
    added = merged.filter(F.col("property") == "P225").first()
    assert len(added["refs"]) == 2
    # merging the same proposals into the merged snapshot changes nothing
    again = merge_statements(merged_snapshot(merged), proposed)
    assert set(actions(again).values()) == {"keep"}


class SnapshotTables(Tables):
    """The input tables with the knowledge base replaced by a given snapshot."""

    def __init__(self, spark, folder, statements, entities):
        super().__init__(spark, folder)
        self._kb = {"kb_statements": statements, "kb_entities": entities}

    def __getattr__(self, name):
        if name in ("_kb",):
            raise AttributeError(name)
        if name in self._kb:
            return self._kb[name]
        return super().__getattr__(name)


def test_monthly_job_maps_or_rejects_every_document_and_reruns_cleanly(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    run = sync.monthly_run(spark, folder)
    docs = {r["doc_id"] for r in run.docs.collect()}
    rejected = {r["doc_id"] for r in run.rejects.collect()}
    mapped = {r["doc_id"] for r in run.mapped.select("doc_id").collect()}
    assert rejected.isdisjoint(mapped)
    assert docs == rejected | mapped
    id_map = run.id_map
    assert id_map.count() == id_map.select("treatment_uri").distinct().count()
    assert sssom_mappings(id_map, "orcid:0").count() == 3 * id_map.dropna().count()
    assert run.rejects.filter(F.col("reason").isNull()).count() == 0
    # every mapped document's primary taxon gets statements, other complete taxa too
    primary = {(r["doc_id"], r["taxon"]) for r in run.mapped.select("doc_id", "taxon").collect()}
    with_statements = {(r["doc_id"], r["taxon"]) for r in run.mapped_taxa.select("doc_id", "taxon").collect()}
    assert primary <= with_statements
    assert {d for d, _ in with_statements} == mapped

    statements, entities = run.next_kb
    rerun = sync.SyncRun(SnapshotTables(spark, folder, statements.select(*STMT_COLUMNS), entities),
                         run.docs, sync.MONTHLY)
    # nothing is minted twice; the only new statements link taxa to parents that
    # the first run created, since parents are matched against the input snapshot
    assert rerun.new_entities.count() == 0
    added = {r["property"] for r in rerun.merged.filter(F.col("action") == "add").collect()}
    assert added <= {"P171"}
    assert {r["doc_id"] for r in rerun.rejects.collect()} == rejected


STMT_COLUMNS = ["qid", "property", "value_type", "value", "lang", "qualifiers", "refs"]


def test_quarantine_keeps_the_first_reason_by_precedence(spark):
    docs = spark.createDataFrame([("D1",), ("D2",), ("D3",)], "doc_id STRING")
    schema = "doc_id STRING, reason STRING, detail STRING"
    failures = [spark.createDataFrame([("D1", "no_name", None), ("D2", "unknown_rank", "Genus")], schema),
                spark.createDataFrame([("D1", "shape_violation", "x")], schema)]
    accepted, rejects = sync.quarantine(docs, failures)
    assert [r["doc_id"] for r in accepted.collect()] == ["D3"]
    assert {r["doc_id"]: (r["reason"], r["detail"]) for r in rejects.collect()} == {
        "D1": ("shape_violation", "x"), "D2": ("unknown_rank", "Genus")}


def test_run_outputs_replace_only_their_period(spark, data_dir):
    from sylva.session import scratch_path

    folder = os.path.join(data_dir, "sf0.001")
    out = scratch_path(spark, "test-run-outputs")
    run = sync.backfill_run(spark, folder)
    run.write_outputs(out, "2024-01")
    run.write_outputs(out, "2024-02")
    run.write_outputs(out, "2024-01")
    id_map = spark.read.parquet(f"{out}/id_map")
    per_period = {r["period"]: r["count"] for r in id_map.groupBy("period").count().collect()}
    n = run.id_map.count()
    assert per_period == {"2024-01": n, "2024-02": n}
    assert open_kb(spark, f"{out}/kb", "2024-01").read("kb_statements").count() > 0
