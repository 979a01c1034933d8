"""Bibliographic records of the article each document is published in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.functions.text import page_range, split_creators
from sylva.functions.times import pub_time
from sylva.operators.graph import find_article_nodes
from sylva.vocab import BIBO, DC, DEFAULT, Vocab

# Record field -> predicate of the article node.
ARTICLE_FIELDS = {
    "date": DC + "date",
    "title": DC + "title",
    "start_page": BIBO + "startPage",
    "end_page": BIBO + "endPage",
    "issue": BIBO + "issue",
    "journal": BIBO + "journal",
    "pub_date": BIBO + "pubDate",
}
CREATOR = DC + "creator"


def article_records(quads: DataFrame, vocab: Vocab = DEFAULT,
                    nodes: DataFrame | None = None) -> DataFrame:
    """Pivot each document's article node into one record.

    Each field is the smallest literal value; ``authors`` are the distinct creator
    literals in string order, split on ``;``, stripped and flattened.
    """
    nodes = nodes if nodes is not None else find_article_nodes(quads, vocab)
    wanted = list(ARTICLE_FIELDS.values()) + [CREATOR]
    lits = (quads.filter(F.col("p").isin(wanted) & (F.col("o_kind") == "literal"))
            .select("doc_id", F.col("s").alias("node"), "p", "o"))
    aggs = [F.min(F.when(F.col("p") == pred, F.col("o"))).alias(name)
            for name, pred in ARTICLE_FIELDS.items()]
    aggs.append(F.array_sort(F.collect_set(F.when(F.col("p") == CREATOR, F.col("o")))).alias("creators"))
    fields = lits.join(nodes, ["doc_id", "node"], "left_semi").groupBy("doc_id", "node").agg(*aggs)
    rec = nodes.join(fields, ["doc_id", "node"], "left")
    return rec.select(
        "doc_id", "node",
        split_creators(F.coalesce(F.col("creators"), F.array().cast("array<string>"))).alias("authors"),
        *ARTICLE_FIELDS.keys())


def number_authors(records: DataFrame) -> DataFrame:
    """One row per author with its 1-based ordinal; repeated names keep their own."""
    return records.select("doc_id", "node", F.posexplode("authors").alias("pos", "author")) \
        .select("doc_id", "node", (F.col("pos") + 1).cast("int").alias("ordinal"), "author")


def format_pub_times(records: DataFrame) -> DataFrame:
    return records.select("doc_id", "node", "pub_date", pub_time("pub_date").alias("pub_time"))


def format_page_ranges(records: DataFrame) -> DataFrame:
    return records.select("doc_id", "node", page_range("start_page", "end_page").alias("pages"))
