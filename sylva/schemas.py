"""Fixed schemas of the input tables and of the shared output layouts."""

from __future__ import annotations

from pyspark.sql import types as T

PAIR = T.StructType([T.StructField("property", T.StringType()), T.StructField("value", T.StringType())])
QUALIFIERS = T.ArrayType(PAIR)
REFS = T.ArrayType(T.ArrayType(PAIR))

INPUTS: dict[str, str] = {
    "treatment_catalog": "doc_id STRING, pub_date STRING, year INT, taxon_name STRING, kingdom STRING, "
                         "family STRING, status STRING, indexed_at TIMESTAMP",
    "quads": "doc_id STRING, s STRING, p STRING, o STRING, o_kind STRING, o_datatype STRING, o_lang STRING",
    "turtle_files": "doc_id STRING, path STRING, fetched_at TIMESTAMP, content STRING",
    "turtle_refetches": "doc_id STRING, path STRING, fetched_at TIMESTAMP, content STRING",
    "landing_pages": "url STRING, fetched_at TIMESTAMP, status_code INT, html STRING",
    "kb_entities": "qid STRING, lang STRING, label STRING, description STRING",
    "kb_statements": "qid STRING, property STRING, value_type STRING, value STRING, lang STRING, "
                     "qualifiers ARRAY<STRUCT<property: STRING, value: STRING>>, "
                     "refs ARRAY<ARRAY<STRUCT<property: STRING, value: STRING>>>",
    "doi_registry": "doi STRING, title STRING, pub_date STRING, authors ARRAY<STRING>",
    "known_publications": "doi STRING, qid STRING, cached_at TIMESTAMP",
    "idmap_log": "treatment_uri STRING, period STRING, written_at TIMESTAMP, treatment_qid STRING, "
                 "taxon_qid STRING, publication_qid STRING",
    "shape_rules": "shape STRING, predicate STRING, min_count INT, max_count INT, allowed ARRAY<STRING>, "
                   "datatype STRING, ref_shape STRING",
}

QUADS = "doc_id STRING, s STRING, p STRING, o STRING, o_kind STRING, o_datatype STRING, o_lang STRING"

STATEMENTS = ("subject STRING, property STRING, value_type STRING, value STRING, lang STRING, "
              "qualifiers ARRAY<STRUCT<property: STRING, value: STRING>>, "
              "refs ARRAY<ARRAY<STRUCT<property: STRING, value: STRING>>>")

VIOLATIONS = "doc_id STRING, node STRING, shape STRING, predicate STRING, kind STRING"

REJECTS = "doc_id STRING, reason STRING, detail STRING"

ISSUES = "kind STRING, subject STRING, title STRING, body STRING"

ID_MAP = "treatment_uri STRING, treatment_qid STRING, taxon_qid STRING, publication_qid STRING"
