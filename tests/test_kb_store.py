"""The knowledge base in parts: what a run rewrites, what it leaves alone, and what later runs remember."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sylva.plans import runs, sync
from sylva.schemas import INPUTS
from sylva.session import scratch_path
from sylva.sources.kbstore import advance_kb, open_kb, store_kb
from sylva.sources.tables import Tables

from .compare import spark_rows


def statement(qid, value):
    return (qid, "P1", "string", value, None, [], [])


def test_only_parts_of_changed_items_are_written_anew(spark):
    root = scratch_path(spark, "test-kb")
    items = [f"Q{n}" for n in range(40)]
    statements = spark.createDataFrame([statement(q, "old") for q in items], INPUTS["kb_statements"])
    entities = spark.createDataFrame([(q, "en", q, None) for q in items], INPUTS["kb_entities"])
    first = store_kb(root, "2024-01", statements, entities, n_parts=8)
    part = {r.qid: r.part for r in statements.select("qid", first.part().alias("part")).collect()}

    touched = spark.createDataFrame([("Q3",), ("new:1",)], "qid STRING")
    now = spark.createDataFrame([statement("Q3", "new"), statement("new:1", "added")], INPUTS["kb_statements"])
    labels = spark.createDataFrame([("new:1", "en", "one", None)], INPUTS["kb_entities"])
    second = advance_kb(first, "2024-02", touched, now, labels)

    kept = {f for f in first.folders if f in second.folders}
    assert {f for f in first.folders if f not in kept} == {f for f in first.folders
                                                          if f[0] == "kb_statements" and f[1] == part["Q3"]}
    values = {r.qid: r.value for r in open_kb(spark, root, "2024-02").read("kb_statements").collect()}
    assert values == {q: "old" for q in items} | {"Q3": "new", "new:1": "added"}
    assert second.read("kb_entities").count() == 41
    # the earlier version stays as it was
    assert {r.value for r in open_kb(spark, root, "2024-01").read("kb_statements").collect()} == {"old"}


def test_empty_knowledge_base(spark):
    root = scratch_path(spark, "test-kb")
    none = [spark.createDataFrame([], INPUTS[t]) for t in ("kb_statements", "kb_entities")]
    store_kb(root, "v", *none)
    assert open_kb(spark, root, "v").read("kb_statements").count() == 0


def test_next_period_continues_from_the_stored_one(spark, data_dir):
    folder, out = os.path.join(data_dir, "sf0.001"), scratch_path(spark, "test-periods")
    sync.monthly_run(spark, folder, "2021", 2021).write_outputs(out, "2021")
    tables = sync.tables_after(spark, folder, out, "2021")
    # publications created by the first run are found in the cache at once
    run = sync.monthly_run(spark, folder, "2021", 2021, tables=tables)
    assert {r.route for r in run.mapped.select("route").distinct().collect()} == {"known"}
    assert run.new_cache_entries.isEmpty()
    version = run.store_next_kb(f"{out}/kb", "2021-again")
    expected = run.next_kb[0]
    assert spark_rows(version.read("kb_statements")) == spark_rows(expected.select(*version.read("kb_statements").columns))
    assert run.new_labels.isEmpty()


def test_second_run_adds_nothing_to_the_publication_cache(spark, data_dir):
    folder, out = os.path.join(data_dir, "sf0.001"), scratch_path(spark, "test-cache")
    first = {r.doi_key: r.qid for r in runs.extend_publication_cache(spark, folder, out).collect()}
    known = Tables(spark, folder).known_publications
    stored = spark.read.parquet(f"{out}/known_publications").select(*known.columns)
    assert {r.doi for r in stored.collect()} == set(first) - {r.d for r in known.select(F.upper("doi").alias("d")).collect()}
    again = sync.SyncRun(Tables(spark, folder, known_publications=known.unionByName(stored)), None, sync.CORPUS)
    assert again.new_cache_entries.isEmpty()
    assert {r.doi_key: r.publication_qid for r in again.mapped.select("doi_key", "publication_qid").distinct().collect()
            }.items() <= first.items()
