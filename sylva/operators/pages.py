"""Landing pages fetched behind treatment IRIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.text import page_title_label
from sylva.vocab import DEFAULT, Vocab


def _latest(pages: DataFrame, order: list[str], value: Column) -> DataFrame:
    """``value`` of the first page of each URL in the given order; of equal ones the page with the smallest HTML.

    ``value`` is worked out where a page is read, so pages themselves don't travel. Only pages that tie and
    give different values are compared as a whole.
    """
    found = pages.select("url", *order, value.alias("value"))
    places = found.groupBy("url", *order).agg(
        F.min("value").alias("value"), F.max("value").alias("other"), F.count(F.lit(1)).alias("n"),
        F.count("value").alias("n_values"))
    first = (places.groupBy("url").agg(F.min_by(F.struct(*order, "value", "other", "n", "n_values"), F.struct(*order)).alias("r"),
                                       F.sum("n").alias("n_fetches"))
             .select("url", "r.*", "n_fetches"))
    same = (F.col("value") == F.col("other")) & (F.col("n") == F.col("n_values")) | (F.col("n_values") == 0)
    ties = first.filter(~same).select("url", F.struct(*order).alias("place"))
    settled = (pages.withColumn("place", F.struct(*order)).join(ties.withColumnsRenamed({"url": "u", "place": "p"}),
                                                                (F.col("url") == F.col("u")) & F.col("place").eqNullSafe(F.col("p")))
               .groupBy("url").agg(F.min_by(F.struct(value.alias("value")), F.struct("html")).alias("s")))
    return (first.drop("other", "n", "n_values").join(settled, "url", "left")
            .withColumn("value", F.when(F.col("s").isNull(), F.col("value")).otherwise(F.col("s.value"))).drop("s"))


def _by_recency(pages: DataFrame) -> DataFrame:
    return pages.withColumn("age", -F.unix_micros("fetched_at"))


def extract_page_labels(pages: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Label per URL from its latest page with HTML (ties: smallest HTML)."""
    latest = _latest(_by_recency(pages.filter(F.col("html").isNotNull())), ["age"], page_title_label("html", vocab.page_suffix))
    return latest.select("url", F.col("value").alias("label"))


def latest_landing_pages(pages: DataFrame) -> DataFrame:
    """Latest fetch per URL, flagged for refetching when failed or without a title."""
    fetched = _by_recency(pages).withColumn("no_html", F.col("html").isNull())
    titled = F.coalesce(F.contains("html", F.lit("<title>")), F.lit(False))
    latest = _latest(fetched, ["age", "status_code", "no_html"], titled)
    refetch = F.col("no_html") | (F.col("status_code") != 200) | ~F.col("value")
    return latest.select("url", F.timestamp_micros(-F.col("age")).alias("fetched_at"), "status_code",
                         refetch.alias("needs_refetch"), "n_fetches")
