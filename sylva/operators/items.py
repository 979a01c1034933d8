"""Merging knowledge-base items that stand for the same thing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.operators.merge import IDENTITY, unite_statements
from sylva.session import bounded_broadcast, write_back
from sylva.vocab import P_EXACT_MATCH

# Redirects are two item IDs each, some 100 bytes; up to this many are broadcast.
MAX_BROADCAST_REDIRECTS = 500_000


def _ranked(qid: str) -> Column:
    """The item ID behind its padded length, so that text order is numeric order."""
    return F.concat(F.lpad(F.length(qid).cast("string"), 10, "0"), F.col(qid))


def _rewire(edges: DataFrame) -> DataFrame:
    """One round over ``(high, low)`` links: every item's links move to its lowest neighbour,
    first for the neighbours above it, then for those below. Components stay as they are."""
    both = edges.union(edges.select("low", "high")).toDF("node", "next")
    lowest = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("low"))
    above = both.join(lowest, "node").filter(F.col("next") > F.col("node")).select(F.col("next").alias("high"), "low")
    below = above.distinct()
    root = below.groupBy("high").agg(F.min("low").alias("root"))
    moved = below.join(root, "high").filter(F.col("low") != F.col("root")).select(F.col("low").alias("high"), "root")
    return root.union(moved).toDF("high", "low").distinct()


def duplicate_redirects(kb_statements: DataFrame, prop: str = P_EXACT_MATCH) -> DataFrame:
    """``(qid, survivor)`` of every item that shares a value of ``prop`` with a lower item,
    directly or through a chain of others."""
    claims = (kb_statements.filter((F.col("property") == prop) & F.col("value").isNotNull())
              .select(_ranked("qid").alias("high"), "value").distinct())
    lowest = claims.groupBy("value").agg(F.min("high").alias("low"))
    edges = write_back(claims.join(lowest, "value").filter(F.col("high") != F.col("low")).select("high", "low")
                       .distinct(), "item-links")
    while True:
        moved = write_back(_rewire(edges), "item-links")
        if moved.exceptAll(edges).isEmpty() and edges.exceptAll(moved).isEmpty():
            return edges.select(F.substring("high", 11, 1 << 30).alias("qid"),
                                F.substring("low", 11, 1 << 30).alias("survivor"))
        edges = moved


def redirect_items(kb_statements: DataFrame, redirects: DataFrame) -> DataFrame:
    """The statements with every redirected item replaced, as subject, value, in qualifiers and in
    references; those that become equal are united."""
    small = bounded_broadcast(redirects, MAX_BROADCAST_REDIRECTS)
    to = redirects if small is None else small
    rows = (unite_statements(kb_statements)
            .withColumn("key", F.sha2(F.to_json(F.struct(*IDENTITY), {"ignoreNullFields": "false"}), 256)))
    # only statements that mention a redirected item inside get a table of replacements
    named = F.array_distinct(F.transform(F.concat("qualifiers", F.flatten("refs")), lambda p: p["value"]))
    hits = (rows.select("key", F.explode(named).alias("qid")).join(to, "qid").groupBy("key")
            .agg(F.map_from_entries(F.collect_list(F.struct("qid", "survivor"))).alias("new")))
    few = bounded_broadcast(hits, MAX_BROADCAST_REDIRECTS // 10)

    def replaced(pairs: Column) -> Column:
        return F.transform(pairs, lambda p: F.struct(
            p["property"].alias("property"),
            F.coalesce(F.try_element_at("new", p["value"]), p["value"]).alias("value")))

    value = F.when(F.col("value_type") == "item", F.col("value"))
    out = (rows.join(hits if few is None else few, "key", "left")
           .join(to.withColumnRenamed("survivor", "subject"), "qid", "left")
           .withColumn("item", value).join(to.select(F.col("qid").alias("item"), F.col("survivor").alias("target")),
                                           "item", "left"))
    return unite_statements(out.select(
        F.coalesce("subject", "qid").alias("qid"), "property", "value_type", F.coalesce("target", "value").alias("value"),
        "lang", replaced(F.col("qualifiers")).alias("qualifiers"), F.transform("refs", replaced).alias("refs")))
