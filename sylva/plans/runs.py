"""Jobs that run the monthly sync or the backfill and return one of its results row by row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.qids import lowest_qid
from sylva.operators import idmap as im
from sylva.operators import reconcile as rc
from sylva.operators import statements as stm
from sylva.plans.reconcile import resolve_publications
from sylva.plans.sync import BACKFILL, SyncRun, corpus_run, monthly_run
from sylva.session import scratch_path, write_back
from sylva.sources.sssom import write_sssom
from sylva.sources.tables import Tables
from sylva.vocab import P_PARENT_TAXON, P_TAXON_NAME

NEW_SPECIES = "sp. nov."


def sync_catalog_history(spark: SparkSession, folder: str, status: str = NEW_SPECIES) -> DataFrame:
    """Every treatment ever listed as a new species: its three items, or why it has none."""
    return monthly_run(spark, folder, status=status).outcomes


def sync_period_outputs(spark: SparkSession, folder: str, date_prefix: str = "2021-03", year: int = 2021,
                        status: str = NEW_SPECIES, output: str | None = None) -> DataFrame:
    """Rejects, curation issues and edits of one period as rows of one table.

    The run stores each of them as a table of its own under ``output`` as well.
    """
    run = monthly_run(spark, folder, date_prefix, year, status)
    run.write_outputs(output or scratch_path(spark, "period-outputs"), date_prefix)
    rejects = run.rejects.select(F.lit("reject").alias("output"), F.col("doc_id").alias("subject"),
                                 F.col("reason").alias("kind"))
    candidates = F.when(F.startswith("kind", F.lit("ambiguous")), F.col("body"))
    issues = run.issues.select(F.lit("issue").alias("output"), "subject", "kind", candidates.alias("value"))
    edits = run.edit_rows.select(F.lit("edit").alias("output"), "*")
    return (edits.unionByName(rejects, allowMissingColumns=True).unionByName(issues, allowMissingColumns=True)
            .select("output", "subject", "kind", "property", "value_type", "value", "lang", "qualifiers").distinct())


def next_snapshot_rerun(spark: SparkSession, folder: str, status: str = NEW_SPECIES,
                        output: str | None = None) -> DataFrame:
    """Edits that a second run over the whole catalogue makes on the snapshot that the first one left.

    Nothing is created twice; what remains follows from taxon names that the first run added or removed.
    """
    output = output or scratch_path(spark, "snapshots")
    first = monthly_run(spark, folder, status=status)
    second = first.again(Tables(spark, folder, first.store_next_kb(f"{output}/kb", "first")))
    second.store_next_kb(f"{output}/kb", "second")
    return second.edit_rows


def publish_period_mappings(spark: SparkSession, folder: str, author_id: str = "orcid:0000-0000-0000-0000",
                            date_prefix: str = "2021-03", year: int = 2021, status: str = NEW_SPECIES,
                            output: str | None = None,
                            mapping_set_id: str = "https://example.org/treatment-mappings") -> DataFrame:
    """Run one period, add its ID map to the log and publish the current mappings of the whole log.

    The run's entries go to ``<output>/idmap_log`` (the period stays text), the
    mapping set to ``<output>/mappings`` with its metadata beside it.
    """
    output = output or scratch_path(spark, "published")
    log = Tables(spark, folder).idmap_log
    latest = log.agg(F.max("written_at").alias("t")).select(
        F.greatest(F.current_timestamp(), F.timestamp_add("SECOND", F.lit(1), F.col("t")))).first()[0]
    entries = (monthly_run(spark, folder, date_prefix, year, status).id_map
               .withColumn("period", F.lit(date_prefix)).withColumn("written_at", F.lit(latest)))
    entries.select(*log.columns).write.mode("append").parquet(f"{output}/idmap_log")
    extended = log.unionByName(spark.read.schema(log.schema).parquet(f"{output}/idmap_log"))
    rows = im.sssom_mappings(im.current_entries(extended), author_id)
    write_sssom(rows, f"{output}/mappings", mapping_set_id, author_id)
    return rows


def backfill_rejects(spark: SparkSession, folder: str, doc_ids: Iterable[str] | None = None) -> DataFrame:
    """Why listed documents (by default all stored and fetched ones) cannot be backfilled."""
    t = Tables(spark, folder)
    if doc_ids is None:
        docs = t.quads.select("doc_id").union(t.turtle_files.select("doc_id"))
    else:
        docs = spark.createDataFrame([(d,) for d in doc_ids], "doc_id STRING")
    return SyncRun(t, docs, BACKFILL).rejects.select("doc_id", "reason")


def backfill_file_paths(spark: SparkSession, folder: str, paths: Iterable[str] | None = None) -> DataFrame:
    """The items of each Turtle file of a list (by default all fetched ones), or why it has none.

    A file is named after its document; its folders do not matter.
    """
    t = Tables(spark, folder)
    listed = (t.turtle_files.select("path") if paths is None
              else spark.createDataFrame([(p,) for p in paths], "path STRING")).distinct()
    files = listed.withColumn("doc_id", F.regexp_replace(F.substring_index("path", "/", -1), r"\.ttl\z", ""))
    outcomes = SyncRun(t, files, BACKFILL).outcomes
    return files.join(outcomes, "doc_id").select("path", "doc_id", "reason", *im.ITEMS)


def new_article_journals(spark: SparkSession, folder: str) -> DataFrame:
    """The journal of each article that is created from a document's own metadata."""
    return corpus_run(spark, folder).article_journals


def registry_article_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed statements of articles known only from the DOI registry, whatever else the citing documents lack."""
    cited = (resolve_publications(spark, folder).filter(F.col("route") == "registry")
             .groupBy("doi_key", "publication_qid").agg(F.min("doc_id").alias("doc_id")))
    return stm.registry_article_statements(
        cited.join(rc.doi_registry_dedup(Tables(spark, folder).doi_registry), "doi_key"))


def extend_publication_cache(spark: SparkSession, folder: str, output: str | None = None,
                             period: str = "corpus") -> DataFrame:
    """The publication cache after a run over every loaded document: known entries stay, resolved ones join them.

    The new entries are added, with their time, to those of ``period`` in the cache stored under ``output``,
    which later runs read beside the known ones.
    """
    run = corpus_run(spark, folder)
    path = f"{(output or scratch_path(spark, 'publication-cache')).rstrip('/')}/known_publications/period={period}"
    added = write_back(run.new_cache_entries, "cache-entries")
    added.select(F.col("doi_key").alias("doi"), "qid", F.current_timestamp().alias("cached_at")).write.mode("append").parquet(path)
    known = rc.known_dois(run.t.known_publications).select("doi_key", F.col("known_qid").alias("qid"), F.lit("known").alias("route"))
    return known.unionByName(added)


def parent_taxon_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Parent links that only a later run can add, as an earlier run gave the parent its item or name."""
    run = corpus_run(spark, folder)
    parents = (run.taxon_statements.filter(F.col("property") == P_TAXON_NAME)
               .groupBy(F.col("value").alias("parent_name")).agg(lowest_qid("subject").alias("value")))
    block = stm.src_block("dashed_uuid")
    return (run.mapped_taxa.filter(F.col("parent_qid").isNull()).join(parents, "parent_name")
            .groupBy(F.col("taxon_qid").alias("subject"), "value").agg(F.array_sort(F.collect_set(block)).alias("refs"))
            .select("subject", F.lit(P_PARENT_TAXON).alias("property"), F.lit("item").alias("value_type"), "value",
                    F.lit(None).cast("string").alias("lang"), stm.empty_pairs().alias("qualifiers"), "refs"))
