"""Jobs that follow changes: refetched treatments and merged knowledge-base items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.text import clean_doi
from sylva.operators import graph as g
from sylva.operators.items import duplicate_redirects, redirect_items
from sylva.operators.validate import ShapeValidation
from sylva.session import scratch_path, write_back
from sylva.sources.tables import Tables
from sylva.streaming.jobs import current_corpus, latest_fetches, parse_fetches
from sylva.vocab import DEFAULT, Vocab

FACTS = ["asserted_name", "conforms", "doi_key", "lookup_name"]


def treatment_facts(quads: DataFrame, shape_rules: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """What a sync takes from each document's graph: its verdict, taxon names and DOI."""
    verdicts = ShapeValidation(quads, shape_rules, vocab).documents().select("doc_id", "conforms")
    names = g.compose_taxon_names(quads, vocab).select("doc_id", "lookup_name", "asserted_name")
    dois = g.document_publications(quads, vocab).select("doc_id", F.upper(clean_doi("publication")).alias("doi_key"))
    return verdicts.join(names, "doc_id", "left").join(dois, "doc_id", "left")


def revised_treatments(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    """Loaded treatments whose latest valid fetch changes a fact that a sync relies on."""
    t = Tables(spark, folder)
    loaded = t.quads.join(t.turtle_refetches.select("doc_id").distinct(), "doc_id", "left_semi")
    refetched = t.turtle_refetches.join(t.quads.select("doc_id").distinct(), "doc_id", "left_semi")
    log = write_back(parse_fetches(refetched).withColumn("batch_id", F.lit(0).cast("long")), "refetched")
    new = treatment_facts(write_back(current_corpus(log), "refetched-quads"), t.shape_rules, vocab)
    old = treatment_facts(write_back(loaded, "loaded-quads"), t.shape_rules, vocab).select(
        "doc_id", *[F.col(c).alias(f"old_{c}") for c in FACTS])
    both = (latest_fetches(log).select("doc_id", "fetched_at").join(old, "doc_id").join(new, "doc_id", "left")
            .withColumn("conforms", F.coalesce("conforms", F.lit(False))))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in FACTS]))
    return (both.withColumn("changed", changed).filter(F.size("changed") > 0)
            .select("doc_id", "fetched_at", "changed", "conforms", "lookup_name", "asserted_name", "doi_key"))


def merge_duplicate_treatment_items(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The knowledge base with one item per treatment; the redirects are stored under ``output``."""
    kb = Tables(spark, folder).kb_statements
    path = f"{output or scratch_path(spark, 'merged-items')}/redirects"
    duplicate_redirects(kb).write.mode("overwrite").parquet(path)
    return redirect_items(kb, spark.read.schema("qid STRING, survivor STRING").parquet(path))
