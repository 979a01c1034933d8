"""Curation reports over the loaded corpus and the knowledge base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import curation as cur
from sylva.operators import graph as g
from sylva.plans import graph as graph_sql
from sylva.plans import idmap as idmap_sql
from sylva.plans import reconcile as reconcile_sql
from sylva.plans.sync import corpus_run
from sylva.sources.tables import Tables
from sylva.vocab import DEFAULT, P_TAXON_NAME


def check_published_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the items of each published mapping still stand for its treatment."""
    t = Tables(spark, folder)
    return cur.check_mappings(t.idmap_log, t.kb_statements, t.kb_entities)


def conflated_taxa(spark: SparkSession, folder: str) -> DataFrame:
    """Taxon items on which a run would unite separately described taxa."""
    t = Tables(spark, folder)
    return cur.conflated_taxa(t.quads, t.kb_statements)


def near_taxon_names(spark: SparkSession, folder: str, max_distance: int = 2) -> DataFrame:
    """Taxa that a run would create although nearly the same name is known."""
    t = Tables(spark, folder)
    return cur.near_taxon_names(t.quads, t.kb_statements, max_distance)


def missing_parent_names(spark: SparkSession, folder: str) -> DataFrame:
    """Parent names that no known taxon carries, and whether this run gives one to a taxon (``pending``)."""
    run = corpus_run(spark, folder)
    known = run.t.kb_statements.filter(F.col("property") == P_TAXON_NAME).select(F.col("value").alias("parent_name"))
    given = (run.taxon_statements.filter(F.col("property") == P_TAXON_NAME)
             .select(F.col("value").alias("parent_name"), F.lit(True).alias("given")).distinct())
    return (g.taxon_lineage(run.t.quads).join(known, "parent_name", "left_anti").groupBy("parent_name", "parent_rank")
            .agg(F.count_distinct("taxon").alias("n_taxa"), F.count_distinct("doc_id").alias("n_documents"))
            .join(given, "parent_name", "left")
            .select("parent_name", "parent_rank", "n_taxa", "n_documents", F.col("given").isNotNull().alias("pending")))


# DuckDB statements of what the jobs above return, over views named like the input tables. The one for missing
# parent names leaves out `pending`, which depends on the statements of a whole run.

PUBLISHED_MAPPINGS_SQL = f"""
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY treatment_uri
                                              ORDER BY written_at DESC, period DESC, {idmap_sql._ITEM_ORDER}) AS rn
                 FROM idmap_log) WHERE rn = 1),
held AS (SELECT DISTINCT value, qid FROM kb_statements WHERE property = 'P2888'),
low AS (SELECT value, arg_min(qid, (length(qid), qid)) AS qid FROM held GROUP BY value)
SELECT c.treatment_uri, c.treatment_qid,
       CASE WHEN h.qid IS NOT NULL THEN 'confirmed' WHEN l.qid IS NOT NULL THEN 'moved' ELSE 'lost' END AS status,
       coalesce(h.qid, l.qid) AS kb_qid,
       CASE WHEN c.taxon_qid IS NOT NULL THEN c.taxon_qid IN (SELECT qid FROM kb_entities) END AS taxon_exists,
       CASE WHEN c.publication_qid IS NOT NULL THEN c.publication_qid IN (SELECT qid FROM kb_entities) END
         AS publication_exists
FROM cur c
LEFT JOIN held h ON h.value = c.treatment_uri AND h.qid = c.treatment_qid
LEFT JOIN low l ON l.value = c.treatment_uri
"""

CONFLATED_TAXA_SQL = f"""
SELECT coalesce(m.qid, 'new:taxon:' || md5(m.asserted_name)) AS taxon_qid, count(DISTINCT m.taxon) AS n_concepts,
       count(DISTINCT m.doc_id) AS n_documents, list_sort(list(DISTINCT m.asserted_name)) AS names,
       coalesce(list_sort(list(DISTINCT a.genus) FILTER (WHERE a.genus IS NOT NULL)), []) AS genera
FROM ({reconcile_sql._TAXON_MATCHES}) m
LEFT JOIN ({graph_sql.TAXON_ATTRIBUTES_SQL}) a ON a.doc_id = m.doc_id AND a.taxon = m.taxon
WHERE m.asserted_name IS NOT NULL
  AND EXISTS (SELECT 1 FROM quads q WHERE q.doc_id = m.doc_id AND q.s = '{DEFAULT.treatment_base}' || m.doc_id
              AND q.p = '{DEFAULT.defines}' AND q.o = m.taxon)
GROUP BY 1 HAVING count(DISTINCT m.taxon) >= 2
"""

NEAR_TAXON_NAMES_SQL = f"""
WITH new AS (SELECT asserted_name AS name, count(DISTINCT doc_id) AS n_documents FROM ({reconcile_sql._TAXON_MATCHES})
             WHERE status = 'new' AND asserted_name IS NOT NULL GROUP BY 1),
known AS ({reconcile_sql._TAXON_CANDIDATES})
SELECT n.name, k.name AS kb_name, levenshtein(n.name, k.name) AS distance,
       k.candidates AS items, n.n_documents
FROM new n, known k WHERE abs(length(n.name) - length(k.name)) <= 2 AND levenshtein(n.name, k.name) <= 2
"""

MISSING_PARENT_NAMES_SQL = f"""
SELECT parent_name, parent_rank, count(DISTINCT taxon) AS n_taxa, count(DISTINCT doc_id) AS n_documents
FROM ({graph_sql.TAXON_LINEAGE_SQL}) l
WHERE NOT EXISTS (SELECT 1 FROM kb_statements k WHERE k.property = 'P225' AND k.value = l.parent_name)
GROUP BY ALL
"""
