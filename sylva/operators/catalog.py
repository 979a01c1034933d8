"""Catalogue selection, counting and listing-latency jobs.

The catalogue lists treatments with their publication date, year, name,
kingdom, family and nomenclatural status. Rows can repeat and one ID can be
listed with different fields, so selections work on distinct seven-field groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.functions.ranking import pick_one
from sylva.functions.times import month_of, parse_ymd

CATALOG_FIELDS = ("doc_id", "pub_date", "year", "taxon_name", "kingdom", "family", "status")


def filter_catalog(catalog: DataFrame, date_prefix: str, year: int, status: str) -> DataFrame:
    """Rows whose ``pub_date`` starts with ``date_prefix`` (literal text), with that
    ``year`` and exactly that ``status``; nulls never match. Projects the seven fields."""
    return (catalog
            .filter(F.startswith(F.col("pub_date"), F.lit(date_prefix))
                    & (F.col("year") == F.lit(year))
                    & (F.col("status") == F.lit(status)))
            .select(*CATALOG_FIELDS))


def group_catalog(catalog: DataFrame, fields=CATALOG_FIELDS) -> DataFrame:
    """One row per distinct combination of ``fields`` (nulls compare equal)."""
    return catalog.select(*fields).distinct()


def count_treatments(groups: DataFrame) -> DataFrame:
    """``n_rows`` selected groups and ``n_documents`` distinct IDs among them (one row)."""
    return groups.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count_distinct("doc_id").alias("n_documents"))


def treatment_ids(groups: DataFrame) -> DataFrame:
    """Distinct IDs with the number of selected seven-field groups of each."""
    return groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_listings"))


def with_month(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("month", month_of("pub_date"))


def new_species_by_family(catalog: DataFrame, status: str = "sp. nov.") -> DataFrame:
    """Distinct treatments and names per publication month, kingdom and family."""
    return (with_month(catalog.filter(F.col("status") == F.lit(status)))
            .groupBy("month", "kingdom", "family")
            .agg(F.count_distinct("doc_id").alias("n_treatments"),
                 F.count_distinct("taxon_name").alias("n_names")))


def corpus_coverage(catalog: DataFrame, quads: DataFrame, files: DataFrame) -> DataFrame:
    """Per month: listed IDs that are loaded, fetched but not loaded, or missing."""
    listed = with_month(catalog).select("month", "doc_id").distinct()
    loaded = quads.select("doc_id").distinct().withColumn("loaded", F.lit(True))
    fetched = files.select("doc_id").distinct().withColumn("fetched", F.lit(True))
    state = (listed.join(loaded, "doc_id", "left").join(fetched, "doc_id", "left")
             .withColumn("where", F.when(F.col("loaded"), "loaded")
                         .when(F.col("fetched"), "fetched").otherwise("missing")))
    return (state.groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_listed"),
                 F.count(F.when(F.col("where") == "loaded", 1)).alias("n_loaded"),
                 F.count(F.when(F.col("where") == "fetched", 1)).alias("n_fetched"),
                 F.count(F.when(F.col("where") == "missing", 1)).alias("n_missing")))


def first_listings(catalog: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per ID: first listing time, listing count, date of the earliest row and lateness.

    The earliest row is the one with the smallest ``indexed_at``; ties go to the
    smallest non-null ``pub_date``. ``late`` is null when that date does not parse.
    """
    per_doc = catalog.groupBy("doc_id").agg(
        F.min("indexed_at").alias("first_indexed_at"),
        F.count(F.lit(1)).alias("n_listings"),
        F.min_by("pub_date", F.struct(F.col("indexed_at"), F.col("pub_date").isNull(),
                                      F.col("pub_date"))).alias("first_pub_date"),
    )
    parsed = parse_ymd("first_pub_date")
    return per_doc.withColumn(
        "late",
        F.when(parsed.isNotNull(),
               F.col("first_indexed_at") > F.timestamp_add("DAY", F.lit(late_after_days),
                                                           F.to_timestamp(parsed))))


def late_listing_report(catalog: DataFrame) -> DataFrame:
    """Per month of the first listing's date: documents, late ones and the worst lag."""
    first = first_listings(catalog)
    lag_seconds = (F.unix_timestamp("first_indexed_at")
                   - F.unix_timestamp(F.to_timestamp(parse_ymd("first_pub_date"))))
    lag_days = F.when(lag_seconds >= 0, F.floor(lag_seconds / 86400)) \
        .otherwise(F.ceil(lag_seconds / 86400)).cast("int")
    return (first.withColumn("month", month_of("first_pub_date"))
            .withColumn("lag_days", lag_days)
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_documents"),
                 F.count(F.when(F.col("lag_days") > 30, 1)).alias("n_late"),
                 F.max("lag_days").alias("max_lag_days")))


def periods_to_rerun(catalog: DataFrame, last_run: str = "2025-01-01 00:00:00") -> DataFrame:
    """Months whose listing gained rows after ``last_run``, with the IDs new to the month."""
    cut = F.to_timestamp(F.lit(last_run))
    rows = with_month(catalog).filter(F.col("month").isNotNull())
    per_doc = (rows.groupBy("month", "doc_id")
               .agg(F.count(F.when(F.col("indexed_at") > cut, 1)).alias("n_new"),
                    F.count(F.when(F.col("indexed_at") <= cut, 1)).alias("n_old")))
    return (per_doc.filter(F.col("n_new") > 0)
            .groupBy("month")
            .agg(F.sum("n_new").alias("n_new_rows"),
                 F.count(F.when(F.col("n_old") == 0, 1)).alias("n_new_documents")))


def approx_distinct_names_per_month(catalog: DataFrame, rsd: float = 0.01,
                                    exact_below: int = 1000) -> DataFrame:
    """Distinct taxon names per month from a HyperLogLog++ sketch.

    Months whose estimate is under ``exact_below`` are counted exactly in a second
    pass restricted to those months, so small counts are never approximated.
    """
    rows = with_month(catalog).select("month", "taxon_name")
    est = rows.groupBy("month").agg(F.approx_count_distinct("taxon_name", rsd).alias("est"))
    small = est.filter(F.col("est") < exact_below).select("month")
    exact = (rows.join(small, rows["month"].eqNullSafe(small["month"]), "left_semi")
             .groupBy("month").agg(F.count_distinct("taxon_name").alias("exact")))
    return (est.join(exact, est["month"].eqNullSafe(exact["month"]), "left")
            .select(est["month"], F.coalesce(exact["exact"], est["est"]).cast("bigint").alias("est_names")))


def locate_documents(catalog: DataFrame, quads: DataFrame, files: DataFrame) -> DataFrame:
    """Manifest of listed IDs with the file path of each graph and where it is found."""
    from sylva.functions.text import document_path

    ids = catalog.select("doc_id").distinct()
    loaded = quads.select("doc_id").distinct().withColumn("loaded", F.lit(True))
    fetched = files.select("doc_id").distinct().withColumn("fetched", F.lit(True))
    return (ids.join(loaded, "doc_id", "left").join(fetched, "doc_id", "left")
            .select("doc_id", document_path("doc_id").alias("path"),
                    F.when(F.col("loaded"), "loaded").when(F.col("fetched"), "fetched")
                    .otherwise("missing").alias("source")))


def earliest_row(catalog: DataFrame) -> DataFrame:
    """The first listing row of each ID (smallest ``indexed_at``, then ``pub_date``)."""
    return pick_one(catalog, ["doc_id"], [F.col("indexed_at"), F.col("pub_date").asc_nulls_last()])
