"""Corpus statistics used for planning, skew awareness and load-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.operators.closure import fixed_point
from sylva.operators.graph import TRIPLE, edges, name_edges, typed_treatments
from sylva.vocab import DC, DEFAULT, DWC, Vocab


def publication_fanout(quads: DataFrame, vocab: Vocab = DEFAULT, k: int = 100) -> DataFrame:
    """Top ``k`` publications by citing documents, with their share of all quad rows.

    The top list is bounded by ``k``, so counting quads per publication is a
    broadcast semi-join of at most ``k`` keys.
    """
    typed = typed_treatments(quads, vocab)
    pubs = edges(quads, vocab.published_in, "treatment", "publication").join(typed, ["doc_id", "treatment"])
    top = (pubs.select("doc_id", "publication").distinct().groupBy("publication")
           .agg(F.count(F.lit(1)).alias("n_documents"))
           .orderBy(F.col("n_documents").desc(), F.col("publication").asc()).limit(k))
    subj = (quads.join(F.broadcast(top.select(F.col("publication").alias("s"))), "s", "left_semi")
            .groupBy(F.col("s").alias("publication")).agg(F.count(F.lit(1)).alias("n_quads")))
    total = quads.agg(F.count(F.lit(1))).scalar()
    return (top.join(subj, "publication", "left")
            .select("publication", "n_documents",
                    F.coalesce(F.col("n_quads"), F.lit(0)).cast("bigint").alias("n_quads"),
                    (F.coalesce(F.col("n_quads"), F.lit(0)) / total).alias("share")))


def name_ancestry(quads: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Every ancestor of every name along parent links, with the shortest depth.

    Breadth-first: round ``d`` extends the pairs found at depth ``d - 1`` by one
    edge and keeps only pairs not seen before, so cycles stop and each pair keeps
    its first (shortest) depth.
    """
    e = name_edges(quads, vocab)
    seed = e.select("doc_id", "name", F.col("parent").alias("ancestor"), F.lit(1).alias("depth"))

    def step(frontier: DataFrame) -> DataFrame:
        return (frontier.join(e.withColumnRenamed("name", "ancestor"), ["doc_id", "ancestor"])
                .select("doc_id", "name", F.col("parent").alias("ancestor"),
                        (F.col("depth") + 1).alias("depth")))

    return fixed_point(seed, step, ["doc_id", "name", "ancestor"]).select(
        "doc_id", "name", "ancestor", F.col("depth").cast("int"))


def duplicate_triples_report(quads: DataFrame) -> DataFrame:
    """Documents stating some triple more than once."""
    per_triple = quads.groupBy("doc_id", *TRIPLE).agg(F.count(F.lit(1)).alias("n"))
    return (per_triple.groupBy("doc_id")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
                 F.count(F.when(F.col("n") > 1, 1)).alias("n_repeated_triples"))
            .filter(F.col("n_repeated_triples") > 0)
            .select("doc_id", F.col("n_rows").cast("bigint"), "n_distinct", "n_repeated_triples"))


def treatment_title_languages(quads: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Treatment title literals per language tag and datatype."""
    titles = quads.filter(F.col("p") == DC + "title").select("doc_id", F.col("s").alias("treatment"),
                                                            "o_lang", "o_datatype")
    rows = titles.join(typed_treatments(quads, vocab), ["doc_id", "treatment"], "left_semi")
    return rows.groupBy("o_lang", "o_datatype").agg(F.count(F.lit(1)).alias("n_rows"),
                                                    F.count_distinct("doc_id").alias("n_documents"))


def triples_per_document_quantiles(quads: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Percentiles 0.5, 0.9 and 0.99 of distinct triples per document (rank error
    at most ``1 / accuracy``), and the exact maximum."""
    per_doc = quads.select("doc_id", *TRIPLE).distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    qs = [0.5, 0.9, 0.99]
    agg = per_doc.agg(F.percentile_approx("n", qs, accuracy).alias("v"), F.max("n").alias("mx"))
    rows = F.array(*[F.struct(F.lit(q).alias("q"), F.col("v")[i].alias("value")) for i, q in enumerate(qs)],
                   F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("value")))
    return agg.select(F.inline(rows)).select(F.col("q").cast("double"), F.col("value").cast("bigint"))


def primary_genera(quads: DataFrame, primary: DataFrame) -> DataFrame:
    """``(doc_id, taxon, genus)`` with the smallest genus literal of each primary concept."""
    genus = edges(quads, DWC + "genus", "taxon", "genus", literal=True)
    p = primary.select("doc_id", F.col("primary_taxon").alias("taxon"))
    return p.join(genus, ["doc_id", "taxon"]).groupBy("doc_id", "taxon").agg(F.min("genus").alias("genus"))


def genus_treatment_counts(quads: DataFrame, primary: DataFrame) -> DataFrame:
    """Documents and distinct species literals per genus of the primary concepts."""
    pg = primary_genera(quads, primary)
    species = edges(quads, DWC + "species", "taxon", "species", literal=True)
    docs = pg.groupBy("genus").agg(F.count(F.lit(1)).alias("n_documents"))
    spc = (pg.join(species, ["doc_id", "taxon"]).select("genus", "species").distinct()
           .groupBy("genus").agg(F.count(F.lit(1)).alias("n_species")))
    return (docs.join(spc, "genus", "left")
            .select("genus", "n_documents", F.coalesce(F.col("n_species"), F.lit(0)).alias("n_species")))


def approx_top_genera(quads: DataFrame, primary: DataFrame, support: float = 0.0075) -> DataFrame:
    """Heavy genera: every genus holding at least ``support`` of documents with a
    primary genus. Counts come from a partial (map-side) aggregation, so the
    shuffle carries one row per genus and partition whatever the skew."""
    pg = primary_genera(quads, primary)
    counts = pg.groupBy("genus").agg(F.count(F.lit(1)).alias("est_documents"))
    total = pg.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("est_documents") >= total * F.lit(support)).select("genus", "est_documents")


def journal_article_counts(records: DataFrame) -> DataFrame:
    return (records.filter(F.col("journal").isNotNull()).groupBy("journal")
            .agg(F.count_distinct("doc_id").alias("n_documents"), F.count_distinct("node").alias("n_articles")))


def author_productivity(authors: DataFrame, k: int = 50) -> DataFrame:
    """Top ``k`` authors by distinct articles (ties by name)."""
    per = (authors.groupBy("author")
           .agg(F.count_distinct("node").alias("n_articles"), F.count_distinct("doc_id").alias("n_documents")))
    return per.orderBy(F.col("n_articles").desc(), F.col("author").asc()).limit(k)


def rank_distribution(attributes: DataFrame, ranks: DataFrame) -> DataFrame:
    """Documents per concept rank text, and whether the rank resolves to an item."""
    docs = attributes.select("rank", "doc_id").distinct().groupBy("rank").agg(
        F.count(F.lit(1)).alias("n_documents"))
    known = ranks.groupBy("rank").agg(F.max(F.col("rank_qid").isNotNull()).alias("known"))
    return docs.join(known, "rank", "left").select(
        "rank", "n_documents", F.coalesce(F.col("known"), F.lit(False)).alias("known"))
