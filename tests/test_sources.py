"""Readers and writers round-trip: catalogue responses, graph-query results, ID
maps (with per-period replacement), SSSOM files with their sidecar, and edits."""

from __future__ import annotations

import datetime as dt
import json
import os

from sylva.operators.idmap import sssom_mappings
from sylva.session import scratch_path
from sylva.sources.bindings import read_bindings
from sylva.sources.catalog_json import read_catalog
from sylva.sources.edits import edit_records, write_edits
from sylva.sources.idmap_io import read_id_map, read_id_map_json, write_id_map
from sylva.sources.sssom import write_sssom


def write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_read_catalog_unnests_responses(spark, tmp_path):
    rows = [{"DocUuid": "A1", "DocPubDate": "2024-04-01", "DocYear": "2024", "TaxonName": "Aus bus",
             "TaxonKingdom": "K", "TaxonFamily": "F", "TaxonStatus": "sp. nov."},
            {"DocUuid": "A2", "DocYear": "n/a"}]
    write_text(str(tmp_path / "c" / "page1.json"), json.dumps({"data": rows}, indent=2))
    write_text(str(tmp_path / "c" / "page2.json"), json.dumps({"data": []}))
    got = {r["doc_id"]: r for r in read_catalog(spark, str(tmp_path / "c")).collect()}
    assert got["A1"]["year"] == 2024 and got["A1"]["status"] == "sp. nov."
    assert got["A2"]["year"] is None and got["A2"]["pub_date"] is None


def test_read_bindings_reduces_entities(spark, tmp_path):
    doc = {"results": {"bindings": [
        {"item": {"type": "uri", "value": "http://www.wikidata.org/entity/Q5"},
         "label": {"type": "literal", "value": "species"}},
        {"item": {"type": "uri", "value": "http://www.wikidata.org/entity/Q7"}}]}}
    write_text(str(tmp_path / "b" / "r.json"), json.dumps(doc))
    got = sorted(tuple(r) for r in read_bindings(spark, str(tmp_path / "b"), ["item", "label"]).collect())
    assert got == [("Q5", "species"), ("Q7", None)]


ID_MAP = "treatment_uri STRING, treatment_qid STRING, taxon_qid STRING, publication_qid STRING, period STRING"


def test_id_map_rewrites_only_the_periods_of_a_run(spark):
    path = scratch_path(spark, "test-idmap")
    write_id_map(spark.createDataFrame([("u1", "Q1", "Q2", "Q3", "2024-01"), ("u2", "Q4", None, "Q6", "2024-02")],
                                       ID_MAP), path)
    write_id_map(spark.createDataFrame([("u3", "Q7", "Q8", "Q9", "2024-02")], ID_MAP), path)
    got = sorted((r["period"], r["treatment_uri"]) for r in read_id_map(spark, path).collect())
    assert got == [("2024-01", "u1"), ("2024-02", "u3")]


def test_id_map_json_with_file_date(spark, tmp_path):
    write_text(str(tmp_path / "m" / "map.json"),
               json.dumps({"http://t/1": {"treatment_qid": "Q1", "taxon_qid": "Q2", "publication_qid": "Q3"}}))
    row = read_id_map_json(spark, str(tmp_path / "m")).first()
    assert (row["treatment_uri"], row["publication_qid"]) == ("http://t/1", "Q3")
    assert isinstance(row["file_date"], dt.date)


def test_sssom_file_keeps_empty_comment_and_writes_sidecar(spark):
    entries = spark.createDataFrame([("http://t/1", "Q1", "Q2", "Q3", "p"), ("http://t/2", "Q4", None, "Q6", "p")],
                                    ID_MAP)
    rows = sssom_mappings(entries, "orcid:0000-0000-0000-0001")
    path = scratch_path(spark, "test-sssom")
    sidecar = write_sssom(rows, path, "https://example.org/set", "orcid:0000-0000-0000-0001",
                          date=dt.date(2024, 1, 2))
    lines = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".csv"):
            with open(os.path.join(path, name), encoding="utf-8") as f:
                lines += f.read().splitlines()
    header = [ln for ln in lines if ln.startswith("subject_id")]
    body = [ln for ln in lines if not ln.startswith("subject_id")]
    assert header and len(body) == 3
    assert all(ln.endswith("\t0.9\t") for ln in body)
    with open(sidecar, encoding="utf-8") as f:
        meta = f.read()
    assert 'mapping_date: "2024-01-02"' in meta and "curie_map:" in meta


def test_edit_records_round_trip(spark):
    entities = spark.createDataFrame([("new:taxon:1", True, "Aus bus", "taxon")],
                                     "qid STRING, is_new BOOLEAN, label STRING, description STRING")
    merged = spark.createDataFrame(
        [("new:taxon:1", "P31", "item", "Q16521", None, [], [], "add"),
         ("Q5", "P105", "item", "Q7", None, [], [], "remove"),
         ("Q6", "P105", "item", "Q7", None, [], [], "keep")],
        "qid STRING, property STRING, value_type STRING, value STRING, lang STRING, "
        "qualifiers ARRAY<STRUCT<property: STRING, value: STRING>>, "
        "refs ARRAY<ARRAY<STRUCT<property: STRING, value: STRING>>>, action STRING")
    edits = edit_records(entities, merged)
    path = scratch_path(spark, "test-edits")
    write_edits(edits, path)
    back = {r["qid"]: r for r in spark.read.schema(edits.schema).json(path).collect()}
    assert set(back) == {"new:taxon:1", "Q5"}
    assert back["new:taxon:1"]["is_new"] and back["Q5"]["statements"][0]["action"] == "remove"
    assert back["new:taxon:1"]["label"] == "Aus bus"


def test_a_heavily_edited_entity_has_one_record(spark):
    merged = spark.range(2000).selectExpr(
        "'Q1' AS qid", "'P921' AS property", "'item' AS value_type", "concat('Q', id + 100) AS value",
        "CAST(NULL AS STRING) AS lang", "CAST(array() AS ARRAY<STRUCT<property: STRING, value: STRING>>) AS qualifiers",
        "CAST(array() AS ARRAY<ARRAY<STRUCT<property: STRING, value: STRING>>>) AS refs", "'add' AS action")
    entities = spark.createDataFrame([("Q1", True, "Aus", "taxon")], "qid STRING, is_new BOOLEAN, label STRING, description STRING")
    edits = edit_records(entities, merged).collect()
    assert [(r["qid"], r["is_new"], r["label"]) for r in edits] == [("Q1", True, "Aus")]
    assert [s["value"] for s in edits[0]["statements"]] == sorted(f"Q{k + 100}" for k in range(2000))


def test_periods_that_look_like_dates_stay_strings(spark, tmp_path):
    path = str(tmp_path / "map")
    write_id_map(spark.createDataFrame([("u1", "Q1", "Q2", "Q3", "2024-04-23")], ID_MAP), path)
    assert [r["period"] for r in read_id_map(spark, path).collect()] == ["2024-04-23"]


def test_turtle_folder_with_manifest(spark, tmp_path):
    from sylva.sources.ingest import read_rdf_corpus, read_turtle_folder

    write_text(str(tmp_path / "ttl" / "AB" / "CD" / "EF" / "ABCDEF01.ttl"),
               '<http://ex.org/s> <http://ex.org/p> "one" .\n')
    write_text(str(tmp_path / "ttl" / "12" / "34" / "56" / "12345601.ttl"),
               '<http://ex.org/s> <http://ex.org/p> "two" .\n')
    write_text(str(tmp_path / "ttl" / "notes.txt"), "not a graph")
    manifest = spark.createDataFrame([("ABCDEF01",), ("MISSING0",)], "doc_id STRING")
    files = read_turtle_folder(spark, str(tmp_path / "ttl"), manifest)
    assert [(r["doc_id"], r["content"].strip()) for r in files.collect()] == \
        [("ABCDEF01", '<http://ex.org/s> <http://ex.org/p> "one" .')]
    quads, rejects = read_rdf_corpus(files.select("doc_id", "content"))
    assert [r["o"] for r in quads.collect()] == ["one"] and rejects.count() == 0
