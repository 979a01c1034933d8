"""Merging proposed statements into a knowledge-base snapshot, and curator reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.session import bounded_broadcast
from sylva.vocab import P_STATED_IN

IDENTITY = ["qid", "property", "value_type", "value", "lang", "qualifiers"]


def has_stated_in(block: Column) -> Column:
    """Default test of a good reference block: it contains ``P248`` (stated in)."""
    return F.exists(block, lambda p: p["property"] == F.lit(P_STATED_IN))


def _normalise(df: DataFrame) -> DataFrame:
    """Identity columns and references in one order: qualifiers, the pairs of each block, and blocks sorted."""
    empty_refs = F.array().cast("array<array<struct<property:string,value:string>>>")
    return df.select(
        *IDENTITY[:-1],
        F.array_sort(F.coalesce("qualifiers", F.array().cast("array<struct<property:string,value:string>>")))
        .alias("qualifiers"),
        F.array_sort(F.transform(F.coalesce("refs", empty_refs), lambda block: F.array_sort(block))).alias("refs"))


def _united(refs: Column) -> Column:
    """Aggregate: the distinct reference blocks of a group, sorted. Equal lists fall together
    before the shuffle, so a widely repeated statement gathers few of them."""
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set(refs))))


def unite_statements(statements: DataFrame) -> DataFrame:
    """Statements equal in all but their references become one that has the blocks of all."""
    return _normalise(statements).groupBy(*IDENTITY).agg(_united(F.col("refs")).alias("refs"))


# Proposals of one run touch few items compared with the snapshot. Up to this
# many items, their IDs are broadcast (some 20 MB) so that the snapshot is split without a shuffle.
MAX_BROADCAST_ITEMS = 500_000


def split_by_items(kb: DataFrame, proposed: DataFrame,
                   max_broadcast_items: int = MAX_BROADCAST_ITEMS) -> tuple[DataFrame, DataFrame]:
    """``(touched, untouched)``: the statements of items that have a proposal, and all others."""
    ids = proposed.select("qid").distinct()
    small = bounded_broadcast(ids, max_broadcast_items)
    items = ids if small is None else small
    return kb.join(items, "qid", "left_semi"), kb.join(items, "qid", "left_anti")


def merge_statements(kb: DataFrame, proposed: DataFrame,
                     good_ref: Callable[[Column], Column] = has_stated_in) -> DataFrame:
    """Upsert ``proposed`` statements (``qid`` + statement columns) into ``kb``.

    Identity is ``(qid, property, value_type, value, lang, qualifiers)``, null-safe,
    with qualifiers sorted; statements of one identity become one, with the
    distinct reference blocks of all. Actions: ``add`` (proposed only), ``update``
    (both, and the proposal brings a new block), ``keep`` (both with nothing new,
    or existing only with no proposal for its property, or with a good
    reference), ``remove`` (existing only, something else proposed for its
    property, no good reference).
    """
    rows = _normalise(kb).withColumn("old", F.lit(True)).unionByName(
        _normalise(proposed).withColumn("old", F.lit(False)))
    both = rows.groupBy(*IDENTITY).agg(
        F.bool_or("old").alias("in_kb"), F.bool_or(~F.col("old")).alias("in_prop"),
        _united(F.when(F.col("old"), F.col("refs"))).alias("k_refs"), _united(F.col("refs")).alias("refs"))
    # one (item, property) can hold many statements, e.g. main subjects of a
    # monograph, so the small side is broadcast when its size allows
    touched = proposed.select("qid", "property").distinct().withColumn("touched", F.lit(True))
    small = bounded_broadcast(touched, MAX_BROADCAST_ITEMS)
    both = both.join(small if small is not None else touched, ["qid", "property"], "left")
    action = (F.when(~F.col("in_kb"), "add")
              .when(F.col("in_prop"), F.when(F.size("refs") > F.size("k_refs"), "update").otherwise("keep"))
              .when(F.col("touched").isNull() | F.exists("k_refs", good_ref), "keep").otherwise("remove"))
    return both.select(*IDENTITY, "refs", action.alias("action"))


def merged_snapshot(merged: DataFrame) -> DataFrame:
    """The statements of the next snapshot (every action but ``remove``)."""
    return merged.filter(F.col("action") != "remove").drop("action")


def document_issues(rejects: DataFrame) -> DataFrame:
    """Curator reports of documents rejected for their shape or because no publication was found."""
    return (rejects.filter(F.col("reason").isin("shape_violation", "no_publication"))
            .select(F.col("reason").alias("kind"), F.col("doc_id").alias("subject"),
                    F.concat(F.replace("reason", F.lit("_"), F.lit(" ")), F.lit(" in "), "doc_id").alias("title"),
                    F.col("detail").alias("body")))


def curation_issues(rejects: DataFrame, titles: DataFrame, journals: DataFrame) -> DataFrame:
    """Curator reports, one row per ``(kind, subject)``.

    ``shape_violation`` and ``no_publication`` per document rejected for that
    reason, ``ambiguous_article`` per ambiguous title and ``ambiguous_journal``
    per ambiguous journal, whose body lists the candidates.
    """
    def ambiguous(matches: DataFrame, key: str, kind: str) -> DataFrame:
        return (matches.filter(F.col("status") == "ambiguous")
                .select(F.lit(kind).alias("kind"), F.col(key).alias("subject"),
                        F.concat(F.lit(f"Ambiguous {key}: "), F.col(key)).alias("title"),
                        F.array_join("candidates", " ").alias("body")).distinct())

    return (document_issues(rejects).unionByName(ambiguous(titles, "title", "ambiguous_article"))
            .unionByName(ambiguous(journals, "journal", "ambiguous_journal")))
