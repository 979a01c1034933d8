"""Reconciliation of extracted entities with a knowledge-base snapshot.

Remote per-document lookups become joins: the KB side is first restricted to
the keys the documents need (a semi-join on distinct keys), then reduced to one
row per key with its candidate count, the lowest numeric item ID and the sorted
candidate list. Only that one-row-per-key table meets the document side, so a
popular label or name never multiplies document rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.qids import lowest_qid, sorted_qids
from sylva.functions.text import clean_doi, md5_id
from sylva.operators.graph import document_publications, typed_treatments
from sylva.vocab import (DEFAULT, P_DOI, P_EXACT_MATCH, P_INSTANCE_OF, P_TAXON_NAME, Q_JOURNAL,
                         Q_RANK, Vocab)


def candidates_by_key(pairs: DataFrame, key: str, needed: DataFrame | None = None) -> DataFrame:
    """``(key, qid)`` pairs reduced to one row per key.

    Returns ``key, n_candidates, qid`` (lowest numeric) and ``candidates`` (sorted).
    ``needed`` (one column named ``key``) restricts the work to keys in use.
    """
    pairs = pairs.select(key, "qid").filter(F.col(key).isNotNull()).distinct()
    if needed is not None:
        pairs = pairs.join(needed.select(key).distinct(), key, "left_semi")
    return pairs.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_candidates"),
        lowest_qid("qid").alias("qid"),
        sorted_qids(F.collect_set("qid")).alias("candidates"))


def classify_candidates(keys: DataFrame, key: str, cands: DataFrame) -> DataFrame:
    """Label each key ``new`` (no candidate), ``matched`` (one) or ``ambiguous`` (more)."""
    out = keys.join(cands, key, "left")
    n = F.coalesce(F.col("n_candidates"), F.lit(0))
    return (out.withColumn("status", F.when(n == 0, "new").when(n == 1, "matched").otherwise("ambiguous"))
            .withColumn("qid", F.when(n == 1, F.col("qid")))
            .withColumn("candidates", F.coalesce(F.col("candidates"), F.array().cast("array<string>")))
            .withColumn("n_candidates", n.cast("bigint")))


def statement_pairs(kb_statements: DataFrame, prop: str, value: Column | None = None,
                    key: str = "key") -> DataFrame:
    """``(key, qid)`` of KB statements with property ``prop`` (key = value, or an expression)."""
    v = value if value is not None else F.col("value")
    return (kb_statements.filter((F.col("property") == prop) & F.col("value").isNotNull())
            .select(v.alias(key), "qid"))


def match_treatments(quads: DataFrame, kb_statements: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Each typed treatment IRI with its exact-match item, or ``new``."""
    t = typed_treatments(quads, vocab).select(F.col("treatment").alias("treatment_uri")).distinct()
    cands = candidates_by_key(statement_pairs(kb_statements, P_EXACT_MATCH, key="treatment_uri"),
                              "treatment_uri", t)
    out = t.join(cands, "treatment_uri", "left")
    n = F.coalesce(F.col("n_candidates"), F.lit(0)).cast("bigint")
    return out.select("treatment_uri", "qid",
                      F.when(n > 0, "matched").otherwise("new").alias("status"),
                      n.alias("n_candidates"))


def taxon_name_candidates(kb_statements: DataFrame, needed: DataFrame | None = None) -> DataFrame:
    return candidates_by_key(statement_pairs(kb_statements, P_TAXON_NAME, key="name"), "name", needed)


def match_taxa(names: DataFrame, kb_statements: DataFrame) -> DataFrame:
    """Primary taxa matched by lookup name first, asserted name second, else ``new``."""
    needed = (names.select(F.col("lookup_name").alias("name"))
              .union(names.select(F.col("asserted_name").alias("name"))))
    cands = taxon_name_candidates(kb_statements, needed).select("name", "qid", "n_candidates")
    by_lookup = cands.select(F.col("name").alias("lookup_name"), F.col("qid").alias("l_qid"),
                             F.col("n_candidates").alias("l_n"))
    by_asserted = cands.select(F.col("name").alias("asserted_name"), F.col("qid").alias("a_qid"),
                               F.col("n_candidates").alias("a_n"))
    out = names.join(by_lookup, "lookup_name", "left").join(by_asserted, "asserted_name", "left")
    matched_by = F.when(F.col("l_qid").isNotNull(), "lookup").when(F.col("a_qid").isNotNull(), "asserted")
    return out.select(
        "doc_id", "taxon",
        F.coalesce("l_qid", "a_qid").alias("qid"),
        F.when(matched_by.isNotNull(), "matched").otherwise("new").alias("status"),
        matched_by.alias("matched_by"),
        F.coalesce(F.when(F.col("l_qid").isNotNull(), F.col("l_n")), F.col("a_n"), F.lit(0))
        .cast("bigint").alias("n_candidates"),
        *[c for c in names.columns if c not in ("doc_id", "taxon")])


def link_parent_taxa(lineage: DataFrame, kb_statements: DataFrame) -> DataFrame:
    """Parent names with at least one KB item; the lowest numeric one wins."""
    rows = lineage.select("doc_id", "taxon", "parent_name").distinct()
    cands = taxon_name_candidates(kb_statements, rows.select(F.col("parent_name").alias("name")))
    return (rows.join(cands.withColumnRenamed("name", "parent_name"), "parent_name", "inner")
            .select("doc_id", "taxon", "parent_name", F.col("qid").alias("parent_qid"), "n_candidates"))


def rank_items(kb_statements: DataFrame, kb_entities: DataFrame) -> DataFrame:
    """English label of each rank item -> the lowest numeric item with that label."""
    ranks = (kb_statements.filter((F.col("property") == P_INSTANCE_OF) & (F.col("value_type") == "item")
                                  & (F.col("value") == Q_RANK))
             .select("qid").distinct())
    labels = kb_entities.filter(F.col("lang") == "en").select("qid", F.col("label").alias("rank_label"))
    return (labels.join(ranks, "qid", "left_semi").groupBy("rank_label")
            .agg(lowest_qid("qid").alias("rank_qid")))


def lookup_ranks(attributes: DataFrame, kb_statements: DataFrame, kb_entities: DataFrame) -> DataFrame:
    """Each concept rank mapped to the rank item labelled with its lower-cased text."""
    rows = attributes.select("doc_id", "taxon", "rank").distinct()
    items = rank_items(kb_statements, kb_entities)
    return (rows.join(items, F.lower(rows["rank"]) == items["rank_label"], "left")
            .select("doc_id", "taxon", "rank", "rank_qid"))


def distinct_publications(quads: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """One representative document per upper-cased cleaned DOI."""
    pubs = (document_publications(quads, vocab)
            .withColumn("doi", clean_doi("publication"))
            .withColumn("doi_key", F.upper("doi")))
    return pubs.groupBy("doi_key").agg(
        F.min_by("doi", F.col("doc_id")).alias("doi"),
        F.min("doc_id").alias("doc_id"),
        F.count(F.lit(1)).alias("n_documents"))


def doi_candidates(kb_statements: DataFrame, needed: DataFrame) -> DataFrame:
    return candidates_by_key(statement_pairs(kb_statements, P_DOI, F.upper("value"), key="doi_key"),
                             "doi_key", needed)


def match_publications_by_doi(pubs: DataFrame, kb_statements: DataFrame,
                              registry: DataFrame) -> DataFrame:
    """Resolve DOIs to a KB article (``doi``), else a registry record (``registry``),
    else ``unresolved``."""
    keys = pubs.select("doi_key").distinct()
    cands = doi_candidates(kb_statements, keys)
    reg = registry.select(F.upper("doi").alias("doi_key")).distinct().withColumn("in_registry", F.lit(True))
    out = keys.join(cands, "doi_key", "left").join(reg, "doi_key", "left")
    n = F.coalesce(F.col("n_candidates"), F.lit(0)).cast("bigint")
    return out.select(
        "doi_key", "qid",
        F.when(n > 0, "doi").when(F.col("in_registry"), "registry").otherwise("unresolved").alias("status"),
        n.alias("n_candidates"))


def english_label_pairs(kb_entities: DataFrame, key: str) -> DataFrame:
    return kb_entities.filter(F.col("lang") == "en").select(F.col("label").alias(key), "qid")


def match_articles_by_title(records: DataFrame, kb_entities: DataFrame) -> DataFrame:
    """Article titles matched to English labels of items of any type."""
    docs = records.filter(F.col("title").isNotNull()).select("doc_id", "title")
    cands = candidates_by_key(english_label_pairs(kb_entities, "title"), "title", docs)
    return classify_candidates(docs, "title", cands).select(
        "doc_id", "title", "qid", "status", "candidates")


def match_journals(records: DataFrame, kb_entities: DataFrame, kb_statements: DataFrame) -> DataFrame:
    """Journal titles matched to English labels of items typed as journals."""
    titles = records.filter(F.col("journal").isNotNull()).select("journal").distinct()
    typed = (kb_statements.filter((F.col("property") == P_INSTANCE_OF) & (F.col("value") == Q_JOURNAL))
             .select("qid").distinct())
    pairs = english_label_pairs(kb_entities, "journal").join(typed, "qid", "left_semi")
    cands = candidates_by_key(pairs, "journal", titles)
    return classify_candidates(titles, "journal", cands).select("journal", "qid", "status", "candidates")


def known_dois(known: DataFrame) -> DataFrame:
    """Cache rows per upper-cased DOI with the lowest numeric cached item."""
    return (known.withColumn("doi_key", F.upper("doi")).groupBy("doi_key")
            .agg(lowest_qid("qid").alias("known_qid"), F.count(F.lit(1)).alias("n_cache_rows")))


def resolve_publications(pubs: DataFrame, records: DataFrame, known: DataFrame,
                         kb_statements: DataFrame, kb_entities: DataFrame, registry: DataFrame,
                         use_known: bool = True, use_title: bool = True) -> DataFrame:
    """Each document's publication item and the route that found it.

    ``pubs`` has ``doc_id, publication``. Routes in order: ``known`` (cache),
    ``doi`` (KB DOI statement), ``registry`` (a registry record, minted as
    ``new:article:md5(doi_key)``), ``title`` (one KB label match), ``ambiguous``
    (several), ``created`` (minted from the title as ``new:article:md5(title)``)
    or ``no_article`` (no title to create from). Without the title routes an
    unmatched DOI is ``unresolved``.
    """
    pubs = pubs.withColumn("doi_key", F.upper(clean_doi("publication")))
    by_doi = match_publications_by_doi(pubs, kb_statements, registry).select(
        "doi_key", F.col("qid").alias("doi_qid"), F.col("status").alias("doi_status"))
    out = pubs.join(by_doi, "doi_key", "left")
    if use_known:
        out = out.join(known_dois(known).select("doi_key", "known_qid"), "doi_key", "left")
    else:
        out = out.withColumn("known_qid", F.lit(None).cast("string"))
    if use_title:
        # only what neither the cache nor the DOI resolves is looked up by title
        unresolved = out.filter(F.col("known_qid").isNull() & ~F.coalesce("doi_status", F.lit("")).isin("doi", "registry")).select("doc_id")
        titles = match_articles_by_title(records.join(unresolved, "doc_id", "left_semi"), kb_entities).select(
            "doc_id", "title", F.col("qid").alias("title_qid"), F.col("status").alias("title_status"))
        out = out.join(titles, "doc_id", "left")
    else:
        out = (out.withColumn("title", F.lit(None).cast("string"))
               .withColumn("title_qid", F.lit(None).cast("string"))
               .withColumn("title_status", F.lit(None).cast("string")))
    route = (F.when(F.col("known_qid").isNotNull(), "known")
             .when(F.col("doi_status") == "doi", "doi")
             .when(F.col("doi_status") == "registry", "registry"))
    if use_title:
        route = (route.when(F.col("title_status") == "matched", "title")
                 .when(F.col("title_status") == "ambiguous", "ambiguous")
                 .when(F.col("title").isNotNull(), "created")
                 .otherwise("no_article"))
    else:
        route = route.otherwise("unresolved")
    qid = (F.when(F.col("route") == "known", F.col("known_qid"))
           .when(F.col("route") == "doi", F.col("doi_qid"))
           .when(F.col("route") == "registry", md5_id("new:article:", "doi_key"))
           .when(F.col("route") == "title", F.col("title_qid"))
           .when(F.col("route") == "created", md5_id("new:article:", "title")))
    return (out.withColumn("route", route).withColumn("publication_qid", qid)
            .select("doc_id", "publication", "doi_key", "publication_qid", "route", "title"))


def known_publication_hits(pubs: DataFrame, known: DataFrame, kb_entities: DataFrame) -> DataFrame:
    """Cached DOI hits among current publications and whether the cached item exists."""
    hits = pubs.select("doi_key").distinct().join(known_dois(known), "doi_key", "inner")
    items = kb_entities.select(F.col("qid").alias("known_qid")).distinct().withColumn("exists", F.lit(True))
    return (hits.join(items, "known_qid", "left")
            .select("doi_key", F.col("known_qid").alias("qid"), "n_cache_rows",
                    F.coalesce(F.col("exists"), F.lit(False)).alias("qid_exists")))


def add_missing_names(taxa: DataFrame, pubs: DataFrame, kb_statements: DataFrame) -> DataFrame:
    """``P225`` proposals for matched items that lack that exact name.

    ``taxa`` has ``doc_id, qid, status, asserted_name``; ``pubs`` has
    ``doc_id, publication_qid``. The source cited is the publication of the smallest
    document proposing the name.
    """
    rows = (taxa.filter((F.col("status") == "matched") & F.col("asserted_name").isNotNull())
            .select("doc_id", "qid", F.col("asserted_name").alias("name"))
            .join(pubs.filter(F.col("publication_qid").isNotNull())
                  .select("doc_id", "publication_qid"), "doc_id"))
    existing = kb_statements.filter(F.col("property") == P_TAXON_NAME).select(
        "qid", F.col("value").alias("name"))
    return (rows.join(existing, ["qid", "name"], "left_anti")
            .groupBy("qid", "name")
            .agg(F.min_by("publication_qid", F.col("doc_id")).alias("reference_qid")))


def kb_duplicate_values(kb_statements: DataFrame, prop: str, key: str) -> DataFrame:
    """Statement values held by two or more distinct items.

    Values are counted first (a partial aggregation); item lists are built
    only for the values held more than once, not for every value of the KB.
    """
    pairs = statement_pairs(kb_statements, prop, key=key).distinct()
    shared = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2).select(key)
    return (candidates_by_key(pairs, key, shared)
            .select(key, F.col("n_candidates").alias("n_items"), F.col("candidates").alias("items")))


def doi_registry_dedup(registry: DataFrame) -> DataFrame:
    """One registry record per case-insensitive DOI, preferring complete metadata."""
    filled = (F.col("title").isNotNull().cast("int") + F.col("pub_date").isNotNull().cast("int")
              + F.col("authors").isNotNull().cast("int"))
    order = F.struct((-filled).alias("f"), F.col("doi"), F.col("title").isNull().alias("tn"),
                     F.col("title"), F.col("pub_date").isNull().alias("dn"), F.col("pub_date"), F.col("authors"))
    row = F.struct("doi", "title", "pub_date", "authors")
    best = (registry.withColumn("doi_key", F.upper("doi")).groupBy("doi_key")
            .agg(F.min_by(row, order).alias("r"), F.count(F.lit(1)).alias("n_rows")))
    return best.select("doi_key", "r.doi", "r.title", "r.pub_date", "r.authors", "n_rows")
