"""Loading outside files again, in another order or in pieces changes nothing. The files are made up for these tests."""

from __future__ import annotations

import json
import os

from sylva.session import scratch_path
from sylva.sources.bindings import STATEMENT_VARIABLES, fold_statements, read_bindings
from sylva.sources.idmap_io import import_id_maps
from sylva.streaming.jobs import catalog_responses


def put(folder, name: str, value: dict) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        json.dump(value, f, indent=1)


def test_responses_in_any_order_and_after_restarts(spark, tmp_path):
    old, new = {"DocUuid": "A", "DocYear": 2024, "TaxonStatus": ""}, {"DocUuid": "B", "DocPubDate": "2024-4-1 "}
    responses, out, progress = str(tmp_path / "r"), scratch_path(spark, "test-catalog"), scratch_path(spark, "test-progress")

    def table(**options):
        return sorted(tuple(r) for r in catalog_responses(spark, responses, out, progress, **options).collect())

    put(f"{responses}/listed_on=2024-05-02", "1.json", {"data": [old, new, old]})
    assert [(r[0], str(r[-1])) for r in table()] == [("A", "2024-05-02"), ("B", "2024-05-02")]
    # an earlier day arrives late, together with a copy of the first response
    put(f"{responses}/listed_on=2024-05-01", "2.json", {"data": [old]})
    put(f"{responses}/listed_on=2024-05-02", "3.json", {"data": [old, new]})
    rows = table(files_per_trigger=1)
    assert [(*r[:-1], str(r[-1])) for r in rows] == [
        ("A", None, 2024, None, None, None, "", "2024-05-01"), ("B", "2024-4-1 ", None, None, None, None, None, "2024-05-02")]
    assert table() == rows


def test_importing_id_maps_again_adds_nothing(spark, tmp_path):
    items = {"treatment_qid": "Q1", "publication_qid": "Q\"3"}
    put(str(tmp_path / "m" / "period=2024-01" / "written_at=2024-02-01 10%3A00%3A00"), "map.json", {"http://t/1?a=b c": items})
    log = scratch_path(spark, "test-log")
    first = import_id_maps(spark, str(tmp_path / "m"), log).collect()
    assert [(r.treatment_uri, r.period, str(r.written_at), r.treatment_qid, r.taxon_qid, r.publication_qid) for r in first] == [
        ("http://t/1?a=b c", "2024-01", "2024-02-01 10:00:00", "Q1", None, "Q\"3")]
    assert import_id_maps(spark, str(tmp_path / "m"), log).collect() == first


def test_flat_rows_fold_into_nested_statements(spark, tmp_path):
    prefix = "http://www.wikidata.org/entity/"

    def row(**bound):
        return {k: {"type": "uri" if str(v).startswith("<") else "literal", "value": v.strip("<>")} for k, v in bound.items()}

    main = {"statement": "s1", "item": f"<{prefix}Q1>", "property": "P1", "valueType": "string", "value": f"{prefix}Q9"}
    pair = {"referenceProperty": "P248", "referenceValue": f"<{prefix}Q5>"}
    put(str(tmp_path / "b"), "1.json", {"results": {"bindings": [
        row(**main, reference="b", **pair), row(**main, qualifierProperty="P7", qualifierValue=""),
        row(**main | {"statement": "s2"})]}})
    put(str(tmp_path / "b"), "2.json", {"results": {"bindings": [
        row(**main, reference="c", **pair), row(**main, qualifierProperty="P2", qualifierValue="x"),
        row(**main, reference="b", referenceProperty="P1")]}})
    got = fold_statements(read_bindings(spark, str(tmp_path / "b"), STATEMENT_VARIABLES)).collect()
    rows = sorted(((r.qid, r.value, [tuple(q) for q in r.qualifiers], [[tuple(p) for p in b] for b in r.refs]) for r in got), key=str)
    assert rows == [
        ("Q1", f"{prefix}Q9", [("P2", "x"), ("P7", "")], [[("P1", None), ("P248", "Q5")], [("P248", "Q5")]]),
        ("Q1", f"{prefix}Q9", [], [])]
