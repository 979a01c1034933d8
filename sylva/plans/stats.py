"""Corpus statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylva.operators import articles as art
from sylva.operators import graph as g
from sylva.operators import reconcile as rc
from sylva.operators import stats as st
from sylva.sources.tables import Tables
from sylva.plans import graph as graph_sql
from sylva.plans import reconcile as reconcile_sql
from sylva.vocab import DC, DEFAULT, DWC, RDF_TYPE, Vocab


def publication_fanout(spark: SparkSession, folder: str, k: int = 100, vocab: Vocab = DEFAULT) -> DataFrame:
    return st.publication_fanout(Tables(spark, folder).quads, vocab, k)


def name_ancestry(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return st.name_ancestry(Tables(spark, folder).quads, vocab)


def duplicate_triples_report(spark: SparkSession, folder: str) -> DataFrame:
    return st.duplicate_triples_report(Tables(spark, folder).quads)


def treatment_title_languages(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return st.treatment_title_languages(Tables(spark, folder).quads, vocab)


def triples_per_document_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return st.triples_per_document_quantiles(Tables(spark, folder).quads)


def genus_treatment_counts(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    q = Tables(spark, folder).quads
    return st.genus_treatment_counts(q, g.primary_taxa(q, vocab))


def approx_top_genera(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    q = Tables(spark, folder).quads
    return st.approx_top_genera(q, g.primary_taxa(q, vocab))


def journal_article_counts(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return st.journal_article_counts(art.article_records(Tables(spark, folder).quads, vocab))


def author_productivity(spark: SparkSession, folder: str, k: int = 50, vocab: Vocab = DEFAULT) -> DataFrame:
    records = art.article_records(Tables(spark, folder).quads, vocab)
    return st.author_productivity(art.number_authors(records), k)


def rank_distribution(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    t = Tables(spark, folder)
    attrs = g.taxon_attributes(t.quads, vocab)
    return st.rank_distribution(attrs, rc.lookup_ranks(attrs, t.kb_statements, t.kb_entities))


# DuckDB statements of what the jobs above return with their default
# parameters, over views named like the input tables. Tests compare each job
# with its statement; the approximate jobs are checked against exact counts.

_TRT = DEFAULT.trt

PUBLICATION_FANOUT_SQL = f"""
WITH pubs AS (
  SELECT DISTINCT p.doc_id, p.o AS publication
  FROM quads p JOIN quads t ON t.doc_id = p.doc_id AND t.s = p.s
  WHERE p.p = '{_TRT}publishedIn' AND t.p = '{RDF_TYPE}' AND t.o = '{_TRT}Treatment'),
top AS (SELECT publication, count(*) AS n_documents FROM pubs GROUP BY publication
        ORDER BY n_documents DESC, publication LIMIT 100)
SELECT top.publication, top.n_documents,
       (SELECT count(*) FROM quads WHERE s = top.publication) AS n_quads,
       (SELECT count(*) FROM quads WHERE s = top.publication) / (SELECT count(*) FROM quads) AS share
FROM top
"""

NAME_ANCESTRY_SQL = f"""
WITH RECURSIVE
edges AS (SELECT DISTINCT doc_id, s AS name, o AS parent FROM quads
          WHERE p = '{_TRT}hasParentName' AND o_kind <> 'literal'),
depths(doc_id, name, ancestor, depth) USING KEY (doc_id, name, ancestor) AS (
  SELECT doc_id, name, parent, 1 FROM edges
  UNION
  SELECT d.doc_id, d.name, e.parent, d.depth + 1
  FROM depths d JOIN edges e ON e.doc_id = d.doc_id AND e.name = d.ancestor
  WHERE NOT EXISTS (SELECT 1 FROM recurring.depths r
                    WHERE r.doc_id = d.doc_id AND r.name = d.name AND r.ancestor = e.parent))
SELECT doc_id, name, ancestor, CAST(min(depth) AS INTEGER) AS depth FROM depths GROUP BY ALL
"""

DUPLICATE_TRIPLES_SQL = """
SELECT doc_id, sum(n) AS n_rows, count(*) AS n_distinct, count(*) FILTER (WHERE n > 1) AS n_repeated_triples
FROM (SELECT doc_id, s, p, o, o_kind, o_datatype, o_lang, count(*) AS n FROM quads GROUP BY ALL)
GROUP BY doc_id HAVING count(*) FILTER (WHERE n > 1) > 0
"""

TITLE_LANGUAGES_SQL = f"""
SELECT q.o_lang, q.o_datatype, count(*) AS n_rows, count(DISTINCT q.doc_id) AS n_documents
FROM quads q
WHERE q.p = '{DC}title'
  AND EXISTS (SELECT 1 FROM quads t WHERE t.doc_id = q.doc_id AND t.s = q.s AND t.p = '{RDF_TYPE}'
              AND t.o = '{_TRT}Treatment')
GROUP BY q.o_lang, q.o_datatype
"""

_PRIMARY_GENERA = f"""
SELECT p.doc_id, p.primary_taxon AS taxon, min(g.o) AS genus
FROM ({graph_sql.PRIMARY_TAXA_SQL}) p
JOIN quads g ON g.doc_id = p.doc_id AND g.s = p.primary_taxon AND g.p = '{DWC}genus' AND g.o_kind = 'literal'
GROUP BY p.doc_id, p.primary_taxon
"""

GENUS_COUNTS_SQL = f"""
SELECT pg.genus, count(DISTINCT pg.doc_id) AS n_documents, count(DISTINCT s.o) AS n_species
FROM ({_PRIMARY_GENERA}) pg
LEFT JOIN quads s ON s.doc_id = pg.doc_id AND s.s = pg.taxon AND s.p = '{DWC}species' AND s.o_kind = 'literal'
GROUP BY pg.genus
"""

JOURNAL_COUNTS_SQL = f"""
SELECT journal, count(DISTINCT doc_id) AS n_documents, count(DISTINCT node) AS n_articles
FROM ({graph_sql.ARTICLE_RECORDS_SQL}) WHERE journal IS NOT NULL GROUP BY journal
"""

AUTHOR_PRODUCTIVITY_SQL = f"""
SELECT author, count(DISTINCT node) AS n_articles, count(DISTINCT doc_id) AS n_documents
FROM ({graph_sql.ARTICLE_AUTHORS_SQL}) GROUP BY author
ORDER BY n_articles DESC, author LIMIT 50
"""

RANK_DISTRIBUTION_SQL = f"""
SELECT rank, count(DISTINCT doc_id) AS n_documents, coalesce(bool_or(rank_qid IS NOT NULL), false) AS known
FROM ({reconcile_sql.RANK_LOOKUP_SQL}) GROUP BY rank
"""
