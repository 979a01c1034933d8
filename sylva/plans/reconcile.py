"""Reconciliation jobs: matching extracted entities to the knowledge-base snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import articles as art
from sylva.operators import graph as g
from sylva.operators import reconcile as rc
from sylva.sources.tables import Tables
from sylva.plans import graph as graph_sql
from sylva.vocab import DEFAULT, P_EXACT_MATCH, P_TAXON_NAME, RDF_TYPE, Vocab


def match_treatments(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    t = Tables(spark, folder)
    return rc.match_treatments(t.quads, t.kb_statements, vocab)


def match_taxa(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    t = Tables(spark, folder)
    names = g.compose_taxon_names(t.quads, vocab)
    return rc.match_taxa(names, t.kb_statements).drop("lookup_name", "asserted_name", "names_differ")


def link_parent_taxa(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    t = Tables(spark, folder)
    return rc.link_parent_taxa(g.taxon_lineage(t.quads, vocab), t.kb_statements)


def lookup_ranks(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    t = Tables(spark, folder)
    return rc.lookup_ranks(g.taxon_attributes(t.quads, vocab), t.kb_statements, t.kb_entities)


def match_publications_by_doi(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    t = Tables(spark, folder)
    return rc.match_publications_by_doi(rc.distinct_publications(t.quads, vocab), t.kb_statements,
                                        t.doi_registry)


def match_articles_by_title(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    t = Tables(spark, folder)
    return rc.match_articles_by_title(art.article_records(t.quads, vocab), t.kb_entities)


def match_journals(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    t = Tables(spark, folder)
    return rc.match_journals(art.article_records(t.quads, vocab), t.kb_entities, t.kb_statements)


def resolve_publications(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    t = Tables(spark, folder)
    return rc.resolve_publications(g.document_publications(t.quads, vocab), art.article_records(t.quads, vocab),
                                   t.known_publications, t.kb_statements, t.kb_entities, t.doi_registry) \
        .select("doc_id", "doi_key", "publication_qid", "route")


def add_missing_names(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    t = Tables(spark, folder)
    taxa = rc.match_taxa(g.compose_taxon_names(t.quads, vocab), t.kb_statements)
    pubs = rc.resolve_publications(g.document_publications(t.quads, vocab), art.article_records(t.quads, vocab),
                                   t.known_publications, t.kb_statements, t.kb_entities, t.doi_registry)
    return rc.add_missing_names(taxa, pubs, t.kb_statements)


def known_publication_hits(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    t = Tables(spark, folder)
    return rc.known_publication_hits(rc.distinct_publications(t.quads, vocab), t.known_publications,
                                     t.kb_entities)


def kb_duplicate_treatment_items(spark: SparkSession, folder: str) -> DataFrame:
    """Treatment IRIs claimed by several KB items."""
    return rc.kb_duplicate_values(Tables(spark, folder).kb_statements, P_EXACT_MATCH, "value")


def kb_taxon_homonyms(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    """Names carried by several KB taxa, with the number of documents that would hit them."""
    t = Tables(spark, folder)
    homonyms = rc.kb_duplicate_values(t.kb_statements, P_TAXON_NAME, "name")
    names = g.compose_taxon_names(t.quads, vocab)
    doc_names = (names.select("doc_id", F.col("lookup_name").alias("name"))
                 .union(names.select("doc_id", F.col("asserted_name").alias("name")))
                 .filter(F.col("name").isNotNull()).distinct())
    hits = (doc_names.join(homonyms.select("name"), "name", "left_semi")
            .groupBy("name").agg(F.count(F.lit(1)).alias("n_documents")))
    return (homonyms.join(hits, "name", "left")
            .select("name", "n_items", "items",
                    F.coalesce(F.col("n_documents"), F.lit(0)).cast("bigint").alias("n_documents")))


def doi_registry_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return rc.doi_registry_dedup(Tables(spark, folder).doi_registry)


def publication_route_counts(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    """Documents per publication resolution route, with the distinct items reached.

    Shows how much of a corpus resolves through the cache and DOIs and how much
    falls back to titles or new items, which is where curators spend their time.
    """
    routes = resolve_publications(spark, folder, vocab)
    return routes.groupBy("route").agg(F.count(F.lit(1)).alias("n_documents"),
                                       F.count_distinct("publication_qid").alias("n_items"))


def taxon_match_outcomes(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    """Primary taxa per match outcome (status and the name that matched), with how
    many of them picked the lowest of several homonym items."""
    taxa = match_taxa(spark, folder, vocab)
    return taxa.groupBy("status", "matched_by").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count(F.when(F.col("n_candidates") > 1, 1)).alias("n_homonym_picks"))


# DuckDB statements of what the jobs above return, over views named like the
# input tables. Tests compare each job with its statement.

_LOWEST = "arg_min(qid, (length(qid), qid))"
_SORTED = "list(qid ORDER BY length(qid), qid)"


def _candidates(pairs: str, key: str) -> str:
    """Per key: number of distinct items, the lowest numeric one and the sorted list."""
    return (f"SELECT {key}, count(*) AS n_candidates, {_LOWEST} AS qid, {_SORTED} AS candidates "
            f"FROM (SELECT DISTINCT {key}, qid FROM ({pairs}) WHERE {key} IS NOT NULL) GROUP BY {key}")


_P225 = "SELECT value AS name, qid FROM kb_statements WHERE property = 'P225' AND value IS NOT NULL"
_TAXON_CANDIDATES = _candidates(_P225, "name")

TREATMENT_MATCHES_SQL = f"""
SELECT t.treatment_uri, c.qid, CASE WHEN c.qid IS NULL THEN 'new' ELSE 'matched' END AS status,
       coalesce(c.n_candidates, 0) AS n_candidates
FROM (SELECT DISTINCT s AS treatment_uri FROM quads
      WHERE p = '{RDF_TYPE}' AND o = '{DEFAULT.treatment_class}') t
LEFT JOIN ({_candidates("SELECT value AS treatment_uri, qid FROM kb_statements WHERE property = 'P2888'",
                        "treatment_uri")}) c USING (treatment_uri)
"""

_TAXON_MATCHES = f"""
SELECT n.doc_id, n.taxon, n.lookup_name, n.asserted_name,
       coalesce(l.qid, a.qid) AS qid,
       CASE WHEN coalesce(l.qid, a.qid) IS NULL THEN 'new' ELSE 'matched' END AS status,
       CASE WHEN l.qid IS NOT NULL THEN 'lookup' WHEN a.qid IS NOT NULL THEN 'asserted' END AS matched_by,
       coalesce(CASE WHEN l.qid IS NOT NULL THEN l.n_candidates END, a.n_candidates, 0) AS n_candidates
FROM ({graph_sql.TAXON_NAMES_SQL}) n
LEFT JOIN ({_TAXON_CANDIDATES}) l ON l.name = n.lookup_name
LEFT JOIN ({_TAXON_CANDIDATES}) a ON a.name = n.asserted_name
"""
TAXON_MATCHES_SQL = f"SELECT doc_id, taxon, qid, status, matched_by, n_candidates FROM ({_TAXON_MATCHES})"

PARENT_TAXON_LINKS_SQL = f"""
SELECT r.doc_id, r.taxon, r.parent_name, c.qid AS parent_qid, c.n_candidates
FROM (SELECT DISTINCT doc_id, taxon, parent_name FROM ({graph_sql.TAXON_LINEAGE_SQL})) r
JOIN ({_TAXON_CANDIDATES}) c ON c.name = r.parent_name
"""

_RANK_ITEMS = """
SELECT label AS rank_label, arg_min(qid, (length(qid), qid)) AS rank_qid
FROM kb_entities
WHERE lang = 'en' AND qid IN (SELECT qid FROM kb_statements
                              WHERE property = 'P31' AND value_type = 'item' AND value = 'Q427626')
GROUP BY label
"""
_RANK_LOOKUP = f"""
SELECT r.doc_id, r.taxon, r.rank, i.rank_qid
FROM (SELECT DISTINCT doc_id, taxon, rank FROM ({graph_sql.TAXON_ATTRIBUTES_SQL})) r
LEFT JOIN ({_RANK_ITEMS}) i ON i.rank_label = lower(r.rank)
"""
RANK_LOOKUP_SQL = _RANK_LOOKUP

_DOI_MATCHES = f"""
SELECT k.doi_key, c.qid,
       CASE WHEN c.qid IS NOT NULL THEN 'doi'
            WHEN k.doi_key IN (SELECT upper(doi) FROM doi_registry) THEN 'registry'
            ELSE 'unresolved' END AS status,
       coalesce(c.n_candidates, 0) AS n_candidates
FROM (SELECT DISTINCT doi_key FROM ({graph_sql.DISTINCT_PUBLICATIONS_SQL})) k
LEFT JOIN ({_candidates("SELECT upper(value) AS doi_key, qid FROM kb_statements "
                        "WHERE property = 'P356' AND value IS NOT NULL", "doi_key")}) c USING (doi_key)
"""
DOI_MATCHES_SQL = _DOI_MATCHES


def _classified(keys: str, key: str, pairs: str) -> str:
    return f"""
SELECT k.*, CASE WHEN coalesce(c.n_candidates, 0) = 1 THEN c.qid END AS qid,
       CASE coalesce(c.n_candidates, 0) WHEN 0 THEN 'new' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status,
       coalesce(c.candidates, []) AS candidates
FROM ({keys}) k LEFT JOIN ({_candidates(pairs, key)}) c USING ({key})
"""


_EN_LABELS = "SELECT label AS {key}, qid FROM kb_entities WHERE lang = 'en'"
_TITLE_MATCHES = _classified(
    f"SELECT doc_id, title FROM ({graph_sql.ARTICLE_RECORDS_SQL}) WHERE title IS NOT NULL", "title",
    _EN_LABELS.format(key="title"))
TITLE_MATCHES_SQL = f"SELECT doc_id, title, qid, status, candidates FROM ({_TITLE_MATCHES})"

_JOURNAL_MATCHES = _classified(
    f"SELECT DISTINCT journal FROM ({graph_sql.ARTICLE_RECORDS_SQL}) WHERE journal IS NOT NULL", "journal",
    _EN_LABELS.format(key="journal")
    + " AND qid IN (SELECT qid FROM kb_statements WHERE property = 'P31' AND value = 'Q5633421')")
JOURNAL_MATCHES_SQL = f"SELECT journal, qid, status, candidates FROM ({_JOURNAL_MATCHES})"

_KNOWN = """
SELECT upper(doi) AS doi_key, arg_min(qid, (length(qid), qid)) AS known_qid, count(*) AS n_cache_rows
FROM known_publications GROUP BY upper(doi)
"""
_RESOLVED = f"""
SELECT d.doc_id, d.doi_key, t.title, t.status AS title_status, t.qid AS title_qid,
  CASE WHEN k.known_qid IS NOT NULL THEN 'known'
       WHEN m.status = 'doi' THEN 'doi'
       WHEN m.status = 'registry' THEN 'registry'
       WHEN t.status = 'matched' THEN 'title'
       WHEN t.status = 'ambiguous' THEN 'ambiguous'
       WHEN t.title IS NOT NULL THEN 'created'
       ELSE 'no_article' END AS route,
  k.known_qid, m.qid AS doi_qid
FROM (SELECT doc_id, doi_key FROM ({graph_sql._DOCUMENT_DOIS})) d
LEFT JOIN ({_KNOWN}) k USING (doi_key)
LEFT JOIN ({_DOI_MATCHES}) m USING (doi_key)
LEFT JOIN ({_TITLE_MATCHES}) t USING (doc_id)
"""
_PUBLICATIONS = f"""
SELECT doc_id, doi_key,
  CASE route WHEN 'known' THEN known_qid WHEN 'doi' THEN doi_qid
             WHEN 'registry' THEN 'new:article:' || md5(doi_key)
             WHEN 'title' THEN title_qid WHEN 'created' THEN 'new:article:' || md5(title) END AS publication_qid,
  route
FROM ({_RESOLVED})
"""
PUBLICATIONS_SQL = _PUBLICATIONS

MISSING_NAMES_SQL = f"""
SELECT qid, name, arg_min(publication_qid, doc_id) AS reference_qid
FROM (SELECT t.doc_id, t.qid, t.asserted_name AS name, p.publication_qid
      FROM ({_TAXON_MATCHES}) t JOIN ({_PUBLICATIONS}) p USING (doc_id)
      WHERE t.status = 'matched' AND t.asserted_name IS NOT NULL AND p.publication_qid IS NOT NULL) r
WHERE NOT EXISTS (SELECT 1 FROM kb_statements s WHERE s.qid = r.qid AND s.property = 'P225' AND s.value = r.name)
GROUP BY qid, name
"""

KNOWN_PUBLICATION_HITS_SQL = f"""
SELECT k.doi_key, k.known_qid AS qid, k.n_cache_rows,
       k.known_qid IN (SELECT qid FROM kb_entities) AS qid_exists
FROM ({_KNOWN}) k
WHERE k.doi_key IN (SELECT doi_key FROM ({graph_sql.DISTINCT_PUBLICATIONS_SQL}))
"""

DUPLICATE_TREATMENT_ITEMS_SQL = f"""
SELECT value, n_candidates AS n_items, candidates AS items
FROM ({_candidates("SELECT value, qid FROM kb_statements WHERE property = 'P2888'", "value")})
WHERE n_candidates >= 2
"""

TAXON_HOMONYMS_SQL = f"""
WITH h AS (SELECT name, n_candidates AS n_items, candidates AS items FROM ({_TAXON_CANDIDATES})
           WHERE n_candidates >= 2),
     names AS (SELECT doc_id, lookup_name AS name FROM ({graph_sql.TAXON_NAMES_SQL})
               UNION SELECT doc_id, asserted_name FROM ({graph_sql.TAXON_NAMES_SQL}))
SELECT h.name, h.n_items, h.items,
       (SELECT count(DISTINCT doc_id) FROM names WHERE names.name = h.name) AS n_documents
FROM h
"""

REGISTRY_RECORDS_SQL = """
SELECT doi_key, r.doi, r.title, r.pub_date, r.authors, n_rows
FROM (SELECT upper(doi) AS doi_key, count(*) AS n_rows,
        arg_min({'doi': doi, 'title': title, 'pub_date': pub_date, 'authors': authors},
                (-((title IS NOT NULL)::INT + (pub_date IS NOT NULL)::INT + (authors IS NOT NULL)::INT),
                 doi, title IS NULL, coalesce(title, ''), pub_date IS NULL, coalesce(pub_date, ''))) AS r
      FROM doi_registry GROUP BY upper(doi))
"""

PUBLICATION_ROUTE_COUNTS_SQL = f"""
SELECT route, count(*) AS n_documents, count(DISTINCT publication_qid) AS n_items
FROM ({_PUBLICATIONS}) GROUP BY route
"""

TAXON_MATCH_OUTCOMES_SQL = f"""
SELECT status, matched_by, count(*) AS n_documents, count(*) FILTER (WHERE n_candidates > 1) AS n_homonym_picks
FROM ({TAXON_MATCHES_SQL}) GROUP BY status, matched_by
"""
