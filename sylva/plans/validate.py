"""Shape validation jobs over the loaded corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators.merge import document_issues
from sylva.operators.validate import ShapeValidation, violation_summary
from sylva.session import scratch_path
from sylva.sources.tables import Tables
from sylva.vocab import DEFAULT, Vocab


def _validation(spark: SparkSession, folder: str, vocab: Vocab) -> ShapeValidation:
    t = Tables(spark, folder)
    return ShapeValidation(t.quads, t.shape_rules, vocab)


def shape_cardinality_violations(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return _validation(spark, folder, vocab).violations("cardinality")


def shape_value_set_violations(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return _validation(spark, folder, vocab).violations("value")


def shape_datatype_violations(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return _validation(spark, folder, vocab).violations("datatype")


def shape_reference_violations(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return _validation(spark, folder, vocab).reference_violations()


def recursive_shape_conformance(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return _validation(spark, folder, vocab).conformance()


def validate_documents(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT, output: str | None = None) -> DataFrame:
    """Verdict and reasons of every loaded document, stored for later stages.

    The table goes to ``<output>/validation`` and a curator report of each failing document to
    ``<output>/issues``; neither may exist yet.
    """
    output = (output or scratch_path(spark, "validated")).rstrip("/")
    verdicts = _validation(spark, folder, vocab).documents()
    verdicts.write.parquet(f"{output}/validation")
    stored = spark.read.schema(verdicts.schema).parquet(f"{output}/validation")
    failing = stored.filter(~F.col("conforms")).select(
        "doc_id", F.lit("shape_violation").alias("reason"), F.array_join("reasons", "; ").alias("detail"))
    document_issues(failing).write.parquet(f"{output}/issues")
    return stored


def shape_violation_summary(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return violation_summary(_validation(spark, folder, vocab).violations())


# DuckDB statements of what the jobs above return, over views named like the
# input tables. Tests compare each job with its statement. Shape targets are a
# recursive query: the treatment IRI of each document, then the objects of
# every rule that refers to another shape, until no new target appears.

_VALIDATION = f"""
WITH RECURSIVE
rules AS (SELECT DISTINCT ON (shape, predicate) * FROM shape_rules),
triples AS (SELECT DISTINCT doc_id, s, p, o, o_kind, o_datatype, o_lang FROM quads),
targets(doc_id, node, shape) AS (
  SELECT DISTINCT doc_id, s, 'treatment' FROM quads WHERE s = '{DEFAULT.treatment_base}' || doc_id
  UNION
  SELECT q.doc_id, q.o, r.ref_shape
  FROM targets t
  JOIN rules r ON r.shape = t.shape AND r.ref_shape IS NOT NULL
  JOIN triples q ON q.doc_id = t.doc_id AND q.s = t.node AND q.p = r.predicate),
checks AS (
  SELECT t.doc_id, t.node, t.shape, r.predicate, any_value(r.min_count) AS min_count,
         any_value(r.max_count) AS max_count, count(q.p) AS n,
         coalesce(bool_or(q.p IS NOT NULL AND r.allowed IS NOT NULL
                          AND (q.o_kind <> 'iri' OR NOT list_contains(r.allowed, q.o))), false) AS bad_value,
         coalesce(bool_or(q.p IS NOT NULL AND r.datatype IS NOT NULL
                          AND (q.o_kind <> 'literal' OR q.o_datatype IS DISTINCT FROM r.datatype)), false)
           AS bad_type,
         coalesce(bool_or(r.ref_shape IS NOT NULL AND q.o_kind = 'literal'), false) AS bad_ref
  FROM targets t JOIN rules r ON r.shape = t.shape
  LEFT JOIN triples q ON q.doc_id = t.doc_id AND q.s = t.node AND q.p = r.predicate
  GROUP BY t.doc_id, t.node, t.shape, r.predicate),
own AS (
  SELECT doc_id, node, shape, predicate, 'cardinality' AS kind FROM checks WHERE n < min_count OR n > max_count
  UNION ALL SELECT doc_id, node, shape, predicate, 'value' FROM checks WHERE bad_value
  UNION ALL SELECT doc_id, node, shape, predicate, 'datatype' FROM checks WHERE bad_type
  UNION ALL SELECT doc_id, node, shape, predicate, 'reference' FROM checks WHERE bad_ref),
links AS (
  SELECT DISTINCT t.doc_id, t.node, t.shape, q.o AS to_node, r.ref_shape AS to_shape, q.o_kind AS to_kind,
         r.predicate
  FROM targets t
  JOIN rules r ON r.shape = t.shape AND r.ref_shape IS NOT NULL
  JOIN triples q ON q.doc_id = t.doc_id AND q.s = t.node AND q.p = r.predicate)
"""

CARDINALITY_VIOLATIONS_SQL = _VALIDATION + "SELECT * FROM own WHERE kind = 'cardinality'"
VALUE_SET_VIOLATIONS_SQL = _VALIDATION + "SELECT * FROM own WHERE kind = 'value'"
DATATYPE_VIOLATIONS_SQL = _VALIDATION + "SELECT * FROM own WHERE kind = 'datatype'"

REFERENCE_VIOLATIONS_SQL = _VALIDATION + """
SELECT DISTINCT l.doc_id, l.node, l.shape, l.predicate, 'reference' AS kind
FROM links l
WHERE l.to_kind = 'literal'
   OR EXISTS (SELECT 1 FROM own o WHERE o.doc_id = l.doc_id AND o.node = l.to_node AND o.shape = l.to_shape
              AND o.kind IN ('cardinality', 'value', 'datatype'))
"""

CONFORMANCE_SQL = _VALIDATION.replace("WITH RECURSIVE", "WITH RECURSIVE", 1) + """,
reach(doc_id, node, shape, r_node, r_shape) AS (
  SELECT doc_id, node, shape, node, shape FROM targets
  UNION
  SELECT r.doc_id, r.node, r.shape, l.to_node, l.to_shape
  FROM reach r JOIN links l ON l.doc_id = r.doc_id AND l.node = r.r_node AND l.shape = r.r_shape),
failed AS (SELECT DISTINCT doc_id, node, shape FROM own)
SELECT t.doc_id, t.node, t.shape, coalesce(c.n, 0) = 0 AS conforms, coalesce(c.n, 0) AS n_failed_reachable
FROM targets t
LEFT JOIN (SELECT r.doc_id, r.node, r.shape, count(*) AS n
           FROM reach r JOIN failed f ON f.doc_id = r.doc_id AND f.node = r.r_node AND f.shape = r.r_shape
           GROUP BY ALL) c
  ON c.doc_id = t.doc_id AND c.node = t.node AND c.shape = t.shape
"""

DOCUMENT_VALIDATION_SQL = _VALIDATION + f"""
SELECT d.doc_id,
       CASE WHEN f.doc_id IS NULL THEN false ELSE v.reasons IS NULL END AS conforms,
       CASE WHEN f.doc_id IS NULL THEN ['missing_focus'] ELSE coalesce(v.reasons, []) END AS reasons
FROM (SELECT DISTINCT doc_id FROM quads) d
LEFT JOIN (SELECT DISTINCT doc_id FROM quads WHERE s = '{DEFAULT.treatment_base}' || doc_id) f USING (doc_id)
LEFT JOIN (SELECT doc_id, list_sort(list(DISTINCT shape || ' ' || predicate || ' ' || kind)) AS reasons
           FROM own GROUP BY doc_id) v USING (doc_id)
"""

VIOLATION_SUMMARY_SQL = _VALIDATION + """
SELECT shape, predicate, kind, count(DISTINCT (doc_id, node)) AS n_targets, count(DISTINCT doc_id) AS n_documents
FROM own GROUP BY shape, predicate, kind
"""
