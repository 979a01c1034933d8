"""Reports for curators: published mappings that no longer hold, taxa that would be united, names close to known ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.text import md5_id
from sylva.operators import graph as g
from sylva.operators.idmap import current_entries
from sylva.operators.reconcile import candidates_by_key, match_taxa, statement_pairs
from sylva.vocab import DEFAULT, P_EXACT_MATCH, P_TAXON_NAME, Vocab


def check_mappings(log: DataFrame, kb_statements: DataFrame, kb_entities: DataFrame) -> DataFrame:
    """The current ID map entry of each treatment against the knowledge base.

    ``confirmed``: the item still claims the treatment; ``moved``: only others do (``kb_qid`` is the
    lowest); ``lost``: none does. The other two items are looked up by their labels.
    """
    entries = current_entries(log).select("treatment_uri", "treatment_qid", "taxon_qid", "publication_qid")
    holders = candidates_by_key(statement_pairs(kb_statements, P_EXACT_MATCH, key="treatment_uri"), "treatment_uri", entries)
    items = kb_entities.select("qid").distinct()
    out = entries.join(holders, "treatment_uri", "left")
    for name in ("taxon", "publication"):
        found = items.select(F.col("qid").alias(f"{name}_qid"), F.lit(True).alias(f"{name}_found"))
        out = (out.join(found, f"{name}_qid", "left")
               .withColumn(f"{name}_exists", F.when(F.col(f"{name}_qid").isNotNull(), F.col(f"{name}_found").isNotNull())))
    kept = F.coalesce(F.array_contains("candidates", F.col("treatment_qid")), F.lit(False))
    status = F.when(kept, "confirmed").when(F.col("qid").isNotNull(), "moved").otherwise("lost")
    return out.select("treatment_uri", "treatment_qid", status.alias("status"),
                      F.when(kept, F.col("treatment_qid")).otherwise(F.col("qid")).alias("kb_qid"),
                      "taxon_exists", "publication_exists")


def conflated_taxa(quads: DataFrame, kb_statements: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Taxon items to which a run maps several separately described concepts, with their names and genera."""
    defined = (g.focus_links(quads, vocab).filter(F.col("link") == vocab.defines)
               .groupBy("doc_id").agg(F.min("taxon").alias("taxon")))  # the smallest one is the document's primary taxon
    genera = g.taxon_attributes(quads, vocab).select("doc_id", "taxon", "genus").distinct()
    matched = match_taxa(g.compose_taxon_names(quads, vocab).filter(F.col("asserted_name").isNotNull()), kb_statements)
    rows = (matched.join(defined, ["doc_id", "taxon"], "left_semi").join(genera, ["doc_id", "taxon"], "left")
            .withColumn("taxon_qid", F.coalesce("qid", md5_id("new:taxon:", "asserted_name"))))
    return (rows.groupBy("taxon_qid").agg(
        F.count_distinct("taxon").alias("n_concepts"), F.count_distinct("doc_id").alias("n_documents"),
        F.sort_array(F.collect_set("asserted_name")).alias("names"), F.sort_array(F.collect_set("genus")).alias("genera"))
        .filter(F.col("n_concepts") >= 2))


def _segments(length: Column, parts: int) -> Column:
    """Where a text of some length is cut into nearly equal segments: ``(number, start, size)``, starts from 1."""
    def segment(k: Column) -> Column:
        start, end = F.floor(k * length / parts), F.floor((k + 1) * length / parts)
        return F.struct(k.alias("number"), (start + 1).cast("int").alias("start"), (end - start).cast("int").alias("size"))
    return F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), segment)


def near_names(names: DataFrame, known: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of ``name`` and ``kb_name`` at most ``max_distance`` single-character edits apart.

    A known name is cut into one segment more than edits are allowed, so one of them is untouched and stands in
    the other name, moved by no more places than there are edits. Names meet on such segments only, and
    the pairs found are then measured, so none is missed and no two whole lists are compared.
    """
    parts, far = max_distance + 1, F.lit(max_distance)
    size = F.length("kb_name")
    kept = known.select("kb_name", size.alias("size"), F.explode(_segments(size, parts)).alias("g")).select(
        "kb_name", "size", F.col("g.number").alias("number"), F.expr("substring(kb_name, g.start, g.size)").alias("piece"))
    sizes = F.explode(F.sequence(F.greatest(F.length("name") - far, F.lit(0)), F.length("name") + far))
    places = F.explode(F.sequence(F.greatest(F.col("g.start") - far, F.lit(1)), F.greatest(F.col("g.start") + far, F.lit(1))))
    looked = (names.select("name", sizes.alias("size")).withColumn("g", F.explode(_segments(F.col("size"), parts)))
              .withColumn("place", places)
              .select("name", "size", F.col("g.number").alias("number"), F.expr("substring(name, place, g.size)").alias("piece"))
              .distinct())
    pairs = looked.join(kept, ["size", "number", "piece"]).select("name", "kb_name").distinct()
    return pairs.withColumn("distance", F.levenshtein("name", "kb_name")).filter(F.col("distance") <= max_distance)


def near_taxon_names(quads: DataFrame, kb_statements: DataFrame, max_distance: int = 2, vocab: Vocab = DEFAULT) -> DataFrame:
    """Names of taxa that a run would create, with known names that differ by a few characters."""
    new = (match_taxa(g.compose_taxon_names(quads, vocab), kb_statements)
           .filter((F.col("status") == "new") & F.col("asserted_name").isNotNull())
           .groupBy(F.col("asserted_name").alias("name")).agg(F.count_distinct("doc_id").alias("n_documents")))
    known = candidates_by_key(statement_pairs(kb_statements, P_TAXON_NAME, key="kb_name"), "kb_name")
    return (near_names(new, known, max_distance).join(new, "name").join(known, "kb_name")
            .select("name", "kb_name", "distance", F.col("candidates").alias("items"), "n_documents"))
