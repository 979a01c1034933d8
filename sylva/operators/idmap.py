"""Treatment ID maps: per-period snapshots, change audits and SSSOM mapping rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ITEMS = ["treatment_qid", "taxon_qid", "publication_qid"]


def _items_order() -> list:
    return [F.col(c).asc_nulls_last() for c in ITEMS]


def period_snapshot(log: DataFrame) -> DataFrame:
    """The latest written entry per ``(period, treatment_uri)``."""
    from sylva.functions.ranking import pick_one

    return pick_one(log, ["period", "treatment_uri"],
                    [F.col("written_at").desc(), *_items_order()]).select(
        "period", "treatment_uri", "written_at", *ITEMS)


def current_entries(log: DataFrame) -> DataFrame:
    """The current entry per treatment: latest ``written_at``, then larger period."""
    from sylva.functions.ranking import pick_one

    return pick_one(log, ["treatment_uri"],
                    [F.col("written_at").desc(), F.col("period").desc(), *_items_order()])


def idmap_changes(log: DataFrame) -> DataFrame:
    """Consecutive runs of a treatment whose mapped items differ (null-safe)."""
    w = Window.partitionBy("treatment_uri").orderBy("written_at", "period")
    prev = log.select("treatment_uri", "written_at", *ITEMS,
                      F.lag("written_at").over(w).alias("before_at"),
                      *[F.lag(c).over(w).alias(f"prev_{c}") for c in ITEMS],
                      F.lag(F.lit(1)).over(w).alias("has_prev"))
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c))
                                 for c in sorted(ITEMS)]), lambda x: x.isNotNull())
    return (prev.filter(F.col("has_prev").isNotNull())
            .select("treatment_uri", "before_at", F.col("written_at").alias("after_at"),
                    changed.alias("changed"))
            .filter(F.size("changed") > 0))


def build_id_map(treatments: DataFrame, taxa: DataFrame, publications: DataFrame) -> DataFrame:
    """One row per treatment IRI with its treatment, taxon and publication items.

    Inputs are keyed by ``doc_id``: ``treatments(doc_id, treatment_uri,
    treatment_qid)``, ``taxa(doc_id, taxon_qid)``, ``publications(doc_id,
    publication_qid)``. Several documents of one IRI resolve to the smallest one.
    """
    rows = treatments.join(taxa, "doc_id").join(publications, "doc_id")
    return (rows.groupBy("treatment_uri")
            .agg(F.min_by(F.struct(*ITEMS), F.col("doc_id")).alias("m"))
            .select("treatment_uri", *[F.col(f"m.{c}").alias(c) for c in ITEMS]))


SSSOM_COLUMNS = ["subject_id", "subject_label", "predicate_id", "object_id", "object_label",
                 "mapping_justification", "author_id", "confidence", "comment"]


def sssom_mappings(entries: DataFrame, author_id: str, confidence: float = 0.9,
                   justification: str = "semapv:ManualMappingCuration") -> DataFrame:
    """Three mapping rows per complete entry: the treatment matches its item, is
    evidence for its taxon, and is cited by its publication. Items get ``wd:``."""
    full = entries.filter(F.col("treatment_qid").isNotNull() & F.col("taxon_qid").isNotNull()
                          & F.col("publication_qid").isNotNull())
    u = F.col("treatment_uri")

    def row(s, sl, pred, o, ol):
        return F.struct(s.alias("subject_id"), F.lit(sl).alias("subject_label"),
                        F.lit(pred).alias("predicate_id"), o.alias("object_id"),
                        F.lit(ol).alias("object_label"))

    def wd(c):
        return F.concat(F.lit("wd:"), F.col(c))

    rows = F.array(
        row(u, "treatment", "skos:exactMatch", wd("treatment_qid"), "treatment_qid"),
        row(u, "treatment", "cito:isEvidenceFor", wd("taxon_qid"), "taxon_qid"),
        row(wd("publication_qid"), "publication", "cito:cites", u, "treatment"),
    )
    return (full.select(F.inline(rows))
            .withColumn("mapping_justification", F.lit(justification))
            .withColumn("author_id", F.lit(author_id))
            .withColumn("confidence", F.lit(confidence).cast("double"))
            .withColumn("comment", F.lit(""))
            .select(*SSSOM_COLUMNS))
