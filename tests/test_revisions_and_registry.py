"""Expected rows for merged items, registry articles, refetched files and repeated statements."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from sylva.operators.items import duplicate_redirects, redirect_items
from sylva.operators.merge import merge_statements
from sylva.operators.statements import registry_article_statements
from sylva.plans import runs
from sylva.plans.sync import SyncRun, monthly_run
from sylva.sources.tables import Tables
from sylva.streaming.jobs import current_corpus, parse_fetches

STMT = ("qid STRING, property STRING, value_type STRING, value STRING, lang STRING, "
        "qualifiers ARRAY<STRUCT<property: STRING, value: STRING>>, "
        "refs ARRAY<ARRAY<STRUCT<property: STRING, value: STRING>>>")


def test_items_that_share_a_treatment_through_a_chain_become_one(spark):
    kb = spark.createDataFrame([
        ("Q10", "P2888", "url", "a", None, [], []), ("Q9", "P2888", "url", "a", None, [], []),
        ("Q10", "P2888", "url", "b", None, [], []), ("Q100", "P2888", "url", "b", None, [], [[("P248", "Q100")]]),
        ("Q5", "P921", "item", "Q100", None, [], []), ("Q5", "P921", "item", "Q9", None, [], [[("P248", "Q1")]]),
        ("Q6", "P1476", "string", "Q100", None, [("P1", "Q10")], []),
        ("Q7", "P2888", "url", None, None, [], []), ("Q8", "P2888", "url", None, None, [], []),
    ], STMT)
    redirects = duplicate_redirects(kb)
    assert {tuple(r) for r in redirects.collect()} == {("Q10", "Q9"), ("Q100", "Q9")}
    merged = redirect_items(kb, redirects)
    got = {(r.qid, r.property, r.value, tuple(map(tuple, r.qualifiers)), tuple(tuple(map(tuple, b)) for b in r.refs))
           for r in merged.collect()}
    assert got == {
        ("Q9", "P2888", "a", (), ()), ("Q9", "P2888", "b", (), ((("P248", "Q9"),),)),
        ("Q5", "P921", "Q9", (), ((("P248", "Q1"),),)),
        ("Q6", "P1476", "Q100", (("P1", "Q9"),), ()),  # a text that looks like an item stays
        ("Q7", "P2888", None, (), ()), ("Q8", "P2888", None, (), ())}
    assert duplicate_redirects(merged).isEmpty()


def test_registry_articles_number_only_named_authors(spark):
    records = spark.createDataFrame(
        [("new:article:1", "0123456789ABCDEF0123456789ABCDEF", "10.1/X", "", "2020", ["B. One", None, " ", "A. Two", "B. One"])],
        "publication_qid STRING, doc_id STRING, doi_key STRING, title STRING, pub_date STRING, authors ARRAY<STRING>")
    rows = registry_article_statements(records).collect()
    assert [(r.property, r.value, [q.value for q in r.qualifiers]) for r in rows] == [
        ("P31", "Q732577", []), ("P356", "10.1/X", []),
        ("P2093", "B. One", ["1"]), ("P2093", "A. Two", ["2"]), ("P2093", "B. One", ["3"])]


def test_latest_valid_fetch_counts_and_ties_go_to_the_greater_content(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    # made-up files; "broken" ones are deliberately not Turtle
    fetches = spark.createDataFrame([
        ("D1", early, "<urn:a> <urn:p> <urn:1> ."), ("D1", early, "<urn:a> <urn:p> <urn:2> ."), ("D1", late, "<broken"),
        ("D2", early, "<urn:a> <urn:p> <urn:1> ."), ("D2", late, ""),
        ("D3", late, "<urn:a> <urn:p> <urn:3> ."), ("D3", late, "<urn:a> <urn:p> <urn:3> ."),
    ], "doc_id STRING, fetched_at TIMESTAMP, content STRING")
    log = parse_fetches(fetches).withColumn("batch_id", F.lit(0).cast("long"))
    assert sorted((r.doc_id, r.o) for r in current_corpus(log).collect()) == [("D1", "urn:2"), ("D3", "urn:3")]


def test_repeated_statements_are_one_with_the_references_of_all(spark):
    one, two = [("P1992", "x"), ("P248", "Q1")], [("P248", "Q2")]
    kb = spark.createDataFrame([("Q1", "P31", "item", "Q5", None, [], [one]), ("Q1", "P31", "item", "Q5", None, [], [two])],
                               STMT)
    proposed = spark.createDataFrame([("Q1", "P31", "item", "Q5", None, [], [one[::-1]])], STMT)
    row, = merge_statements(kb, proposed).collect()
    assert row.action == "keep" and len(row.refs) == 2


def test_every_listed_treatment_has_either_items_or_a_reason(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = runs.sync_catalog_history(spark, folder).collect()
    assert len({r.doc_id for r in rows}) == len(rows) > 0
    for r in rows:
        items = [r.treatment_qid, r.taxon_qid, r.publication_qid]
        assert all(i is None for i in items) if r.reason else all(items)


def test_second_run_on_the_next_snapshot_creates_nothing(spark, data_dir):
    edits = runs.next_snapshot_rerun(spark, os.path.join(data_dir, "sf0.001"))
    assert edits.filter(F.col("kind") == "create").isEmpty()


def test_second_run_takes_over_what_documents_hold(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    first = monthly_run(spark, folder, status="sp. nov.")
    tables = Tables(spark, folder, first.store_next_kb(str(tmp_path / "kb"), "first"))
    second, separate = first.again(tables), SyncRun(tables, first.docs)
    assert second.quads is first.quads and second.validation is first.validation and second.named_taxa is first.named_taxa
    assert second.edit_rows.exceptAll(separate.edit_rows).isEmpty() and separate.edit_rows.exceptAll(second.edit_rows).isEmpty()
    assert second.outcomes.exceptAll(separate.outcomes).isEmpty() and separate.outcomes.exceptAll(second.outcomes).isEmpty()
