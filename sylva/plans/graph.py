"""Graph extraction jobs over the loaded quad table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.text import clean_doi, dashed_uuid, strip_base
from sylva.functions.times import year_time
from sylva.operators import articles as art
from sylva.operators import graph as g
from sylva.sources.tables import Tables
from sylva.vocab import BIBO, DC, DEFAULT, DWC, RDF_TYPE, Vocab


def select_link_triples(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    """All quads whose predicate links a treatment to a taxon, multiplicity kept."""
    return g.select_triples(Tables(spark, folder).quads, predicates=vocab.link_predicates)


def treatment_links(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return g.treatment_links(Tables(spark, folder).quads, vocab)


def normalize_dois(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    """Publication IRIs with resolver prefixes stripped, and the upper-case match key."""
    q = Tables(spark, folder).quads
    pubs = (q.filter((F.col("p") == vocab.published_in) & (F.col("o_kind") == "iri"))
            .select("doc_id", F.col("o").alias("publication_iri")).distinct())
    return (pubs.withColumn("doi", clean_doi("publication_iri"))
            .withColumn("doi_key", F.upper("doi")))


def normalize_treatment_ids(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    """Bare and dashed IDs of every typed treatment IRI."""
    t = g.typed_treatments(Tables(spark, folder).quads, vocab).select(
        F.col("treatment").alias("treatment_uri")).distinct()
    return (t.withColumn("uuid", strip_base("treatment_uri", vocab.treatment_base))
            .withColumn("dashed_uuid", dashed_uuid("uuid")))


def find_article_nodes(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return g.find_article_nodes(Tables(spark, folder).quads, vocab)


def article_records(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return art.article_records(Tables(spark, folder).quads, vocab)


def split_article_authors(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return art.number_authors(article_records(spark, folder, vocab))


def format_pub_times(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return art.format_pub_times(article_records(spark, folder, vocab))


def format_page_ranges(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return art.format_page_ranges(article_records(spark, folder, vocab))


def authority_year_times(spark: SparkSession, folder: str) -> DataFrame:
    """Authority years of concepts as year-qualifier time values."""
    q = Tables(spark, folder).quads
    years = g.edges(q, DWC + "authorityYear", "concept", "year", literal=True)
    return years.withColumn("year_time", year_time("year"))


def names_at_own_rank(spark: SparkSession, folder: str) -> DataFrame:
    return g.names_at_own_rank(Tables(spark, folder).quads)


def taxon_lineage(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return g.taxon_lineage(Tables(spark, folder).quads, vocab)


def taxon_attributes(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return g.taxon_attributes(Tables(spark, folder).quads, vocab)


def primary_taxa(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return g.primary_taxa(Tables(spark, folder).quads, vocab)


def compose_taxon_names(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return g.compose_taxon_names(Tables(spark, folder).quads, vocab)


def distinct_publications(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    from sylva.operators.reconcile import distinct_publications as dp

    return dp(Tables(spark, folder).quads, vocab)


# DuckDB statements of what the jobs above return, over views named like the
# input tables. Tests compare each job with its statement.

TRT = DEFAULT.trt
TREATMENT_BASE = DEFAULT.treatment_base
_LINKS = f"('{TRT}definesTaxonConcept', '{TRT}augmentsTaxonConcept', '{TRT}treatsTaxonName')"
_PUBLISHED_IN = f"'{TRT}publishedIn'"
_FOCUS = f"'{TREATMENT_BASE}' || doc_id"
_DOI_CLEAN = ("replace(replace(replace(replace(replace(replace({c}, 'https://dx.doi.org/', ''), "
              "'http://dx.doi.org/', ''), 'http://doi.org/', ''), 'https://doi.org/', ''), "
              "'HTTP://DOI.ORG/', ''), 'HTTP://DX.DOI.ORG/', '')")
# Unicode white space, as Java's (?U)\s: tab to carriage return, NEL and separators.
_WS = r"[\t\n\x0b\f\r\x{85}\p{Z}]"

LINK_TRIPLES_SQL = f"SELECT * FROM quads WHERE p IN {_LINKS}"

TREATMENT_LINKS_SQL = f"""
SELECT DISTINCT t.doc_id, t.s AS treatment, l.o AS taxon, pb.o AS publication
FROM quads t
JOIN quads l ON l.doc_id = t.doc_id AND l.s = t.s AND l.p IN {_LINKS}
JOIN quads pb ON pb.doc_id = t.doc_id AND pb.s = t.s AND pb.p = {_PUBLISHED_IN}
WHERE t.p = '{RDF_TYPE}' AND t.o = '{TRT}Treatment'
"""

PUBLICATION_DOIS_SQL = f"""
SELECT doc_id, publication_iri, doi, upper(doi) AS doi_key
FROM (SELECT DISTINCT doc_id, o AS publication_iri, {_DOI_CLEAN.format(c="o")} AS doi
      FROM quads WHERE p = {_PUBLISHED_IN} AND o_kind = 'iri')
"""

TREATMENT_IDS_SQL = f"""
SELECT treatment_uri, uuid,
       substr(uuid, 1, 8) || '-' || substr(uuid, 9, 4) || '-' || substr(uuid, 13, 4) || '-'
         || substr(uuid, 17, 4) || '-' || substr(uuid, 21) AS dashed_uuid
FROM (SELECT DISTINCT s AS treatment_uri, replace(s, '{TREATMENT_BASE}', '') AS uuid
      FROM quads WHERE p = '{RDF_TYPE}' AND o = '{TRT}Treatment')
"""

_ARTICLE_NODES = f"""
SELECT c.doc_id, coalesce(min(c.node) FILTER (WHERE t.node IS NOT NULL), min(c.node)) AS node
FROM (SELECT DISTINCT doc_id, s AS node FROM quads
      WHERE o = 'http://purl.org/spar/fabio/JournalArticle' AND o_kind = 'iri') c
LEFT JOIN (SELECT DISTINCT doc_id, o AS node FROM quads WHERE p = {_PUBLISHED_IN}) t
  ON t.doc_id = c.doc_id AND t.node = c.node
GROUP BY c.doc_id
"""
ARTICLE_NODES_SQL = _ARTICLE_NODES

_FIELD = "min(q.o) FILTER (WHERE q.p = '{p}') AS {name}"
_ARTICLE_RECORDS = f"""
SELECT n.doc_id, n.node,
  coalesce(list_filter(flatten(list_transform(
      list_sort(list(DISTINCT q.o) FILTER (WHERE q.p = '{DC}creator')),
      lambda c: list_transform(string_split(c, ';'), lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')))),
    lambda x: x <> ''), []) AS authors,
  {_FIELD.format(p=DC + "date", name="date")},
  {_FIELD.format(p=DC + "title", name="title")},
  {_FIELD.format(p=BIBO + "startPage", name="start_page")},
  {_FIELD.format(p=BIBO + "endPage", name="end_page")},
  {_FIELD.format(p=BIBO + "issue", name="issue")},
  {_FIELD.format(p=BIBO + "journal", name="journal")},
  {_FIELD.format(p=BIBO + "pubDate", name="pub_date")}
FROM ({_ARTICLE_NODES}) n
LEFT JOIN quads q ON q.doc_id = n.doc_id AND q.s = n.node AND q.o_kind = 'literal'
GROUP BY n.doc_id, n.node
"""
ARTICLE_RECORDS_SQL = _ARTICLE_RECORDS

ARTICLE_AUTHORS_SQL = f"""
SELECT doc_id, node, CAST(i AS INTEGER) AS ordinal, authors[i] AS author
FROM ({_ARTICLE_RECORDS}) r, range(1, len(r.authors) + 1) AS t(i)
"""

_PUB_TIME = ("CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
             "THEN '+' || strftime(try_strptime({c}, '%Y-%m-%d'), '%Y-%m-%d') || 'T00:00:00Z' END")
PUB_TIMES_SQL = f"""
SELECT doc_id, node, pub_date, {_PUB_TIME.format(c="pub_date")} AS pub_time FROM ({_ARTICLE_RECORDS})
"""

PAGE_RANGES_SQL = f"""
SELECT doc_id, node, nullif(concat_ws(' - ', nullif(start_page, ''), nullif(end_page, '')), '') AS pages
FROM ({_ARTICLE_RECORDS})
"""

AUTHORITY_YEAR_TIMES_SQL = f"""
SELECT doc_id, concept, year,
       CASE WHEN regexp_full_match(year, '[0-9]{{4}}') THEN '+' || year || '-01-01T00:00:00Z' END AS year_time
FROM (SELECT DISTINCT doc_id, s AS concept, o AS year FROM quads
      WHERE p = '{DWC}authorityYear' AND o_kind = 'literal')
"""

NAMES_AT_OWN_RANK_SQL = f"""
SELECT DISTINCT r.doc_id, r.node, r.rank, q.o AS name
FROM (SELECT DISTINCT doc_id, s AS node, o AS rank FROM quads WHERE p = '{DWC}rank' AND o_kind = 'literal') r
LEFT JOIN quads q ON q.doc_id = r.doc_id AND q.s = r.node AND q.p = '{DWC}' || r.rank
"""

_CONCEPTS = f"SELECT DISTINCT doc_id, o AS taxon FROM quads WHERE p IN {_LINKS} AND s = {_FOCUS}"


def _edge(p: str, s: str, o: str) -> str:
    return f"SELECT DISTINCT doc_id, s AS {s}, o AS {o} FROM quads WHERE p = '{p}'"


_TAXON_LINEAGE = f"""
SELECT DISTINCT c.doc_id, c.taxon, r.rank, e.o AS epithet, pr.parent_rank, pe.o AS parent_name, y.year,
  CASE WHEN r.rank = 'species' THEN pe.o || ' ' || e.o ELSE e.o END AS lookup_name
FROM ({_CONCEPTS}) c
JOIN ({_edge(TRT + "hasTaxonName", "taxon", "name")}) hn ON hn.doc_id = c.doc_id AND hn.taxon = c.taxon
JOIN ({_edge(DWC + "rank", "name", "rank")}) r ON r.doc_id = c.doc_id AND r.name = hn.name
JOIN ({_edge(TRT + "hasParentName", "name", "parent")}) pa ON pa.doc_id = c.doc_id AND pa.name = hn.name
JOIN ({_edge(DWC + "rank", "parent", "parent_rank")}) pr ON pr.doc_id = c.doc_id AND pr.parent = pa.parent
JOIN quads e ON e.doc_id = c.doc_id AND e.s = hn.name AND e.p = '{DWC}' || r.rank
JOIN quads pe ON pe.doc_id = c.doc_id AND pe.s = pa.parent AND pe.p = '{DWC}' || pr.parent_rank
LEFT JOIN ({_edge(DWC + "authorityYear", "taxon", "year")}) y ON y.doc_id = c.doc_id AND y.taxon = c.taxon
"""
TAXON_LINEAGE_SQL = _TAXON_LINEAGE

_TAXON_ATTRIBUTES = f"""
SELECT *, CASE WHEN rank = 'species' THEN genus || ' ' || species ELSE own_name END AS asserted_name
FROM (
  SELECT DISTINCT c.doc_id, c.taxon, r.rank, g.genus, sp.species, own.o AS own_name, y.year
  FROM ({_CONCEPTS}) c
  JOIN ({_edge(DWC + "rank", "taxon", "rank")}) r ON r.doc_id = c.doc_id AND r.taxon = c.taxon
  LEFT JOIN ({_edge(DWC + "genus", "taxon", "genus")}) g ON g.doc_id = c.doc_id AND g.taxon = c.taxon
  LEFT JOIN ({_edge(DWC + "species", "taxon", "species")}) sp ON sp.doc_id = c.doc_id AND sp.taxon = c.taxon
  LEFT JOIN ({_edge(DWC + "authorityYear", "taxon", "year")}) y ON y.doc_id = c.doc_id AND y.taxon = c.taxon
  LEFT JOIN quads own ON own.doc_id = c.doc_id AND own.s = c.taxon AND own.p = '{DWC}' || r.rank)
"""
TAXON_ATTRIBUTES_SQL = _TAXON_ATTRIBUTES

_PRIMARY_TAXA = f"""
SELECT doc_id, coalesce(min(o) FILTER (WHERE p = '{TRT}definesTaxonConcept'), min(o)) AS primary_taxon,
       count(DISTINCT o) AS n_taxa
FROM quads WHERE p IN {_LINKS} AND s = {_FOCUS}
GROUP BY doc_id
"""
PRIMARY_TAXA_SQL = _PRIMARY_TAXA

_TAXON_NAMES = f"""
SELECT p.doc_id, p.primary_taxon AS taxon, l.lookup_name, a.asserted_name,
       CASE WHEN l.lookup_name IS NOT NULL AND a.asserted_name IS NOT NULL
            THEN l.lookup_name <> a.asserted_name END AS names_differ
FROM ({_PRIMARY_TAXA}) p
LEFT JOIN (SELECT doc_id, taxon, min(lookup_name) AS lookup_name FROM ({_TAXON_LINEAGE}) GROUP BY ALL) l
  ON l.doc_id = p.doc_id AND l.taxon = p.primary_taxon
LEFT JOIN (SELECT doc_id, taxon, min(asserted_name) AS asserted_name FROM ({_TAXON_ATTRIBUTES}) GROUP BY ALL) a
  ON a.doc_id = p.doc_id AND a.taxon = p.primary_taxon
"""
TAXON_NAMES_SQL = _TAXON_NAMES

_DOCUMENT_DOIS = f"""
SELECT doc_id, publication, {_DOI_CLEAN.format(c="publication")} AS doi,
       upper({_DOI_CLEAN.format(c="publication")}) AS doi_key
FROM (SELECT doc_id, min(o) AS publication FROM quads
      WHERE p = {_PUBLISHED_IN} AND s = {_FOCUS} GROUP BY doc_id)
"""
_DISTINCT_PUBLICATIONS = f"""
SELECT doi_key, arg_min(doi, doc_id) AS doi, min(doc_id) AS doc_id, count(DISTINCT doc_id) AS n_documents
FROM ({_DOCUMENT_DOIS}) GROUP BY doi_key
"""
DISTINCT_PUBLICATIONS_SQL = _DISTINCT_PUBLICATIONS
