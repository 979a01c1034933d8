"""Catalogue jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylva.operators import catalog as cat
from sylva.sources.tables import Tables


def select_period_treatments(spark: SparkSession, folder: str, date_prefix: str = "2021-03",
                             year: int = 2021, status: str = "sp. nov.") -> DataFrame:
    """Distinct seven-field catalogue groups of one period's new species."""
    return cat.group_catalog(cat.filter_catalog(Tables(spark, folder).treatment_catalog,
                                                date_prefix, year, status))


def count_period_treatments(spark: SparkSession, folder: str, date_prefix: str = "2021-03",
                            year: int = 2021, status: str = "sp. nov.") -> DataFrame:
    """Number of selected groups and of distinct documents, reported before a monthly run."""
    return cat.count_treatments(select_period_treatments(spark, folder, date_prefix, year, status))


def daily_treatment_ids(spark: SparkSession, folder: str, day: str = "2024-04-01",
                        year: int = 2024, status: str = "sp. nov.") -> DataFrame:
    """Distinct treatment IDs of one day's new species with their group counts."""
    return cat.treatment_ids(select_period_treatments(spark, folder, day, year, status))


def monthly_new_species_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """New-species treatments and names per month, kingdom and family."""
    return cat.new_species_by_family(Tables(spark, folder).treatment_catalog)


def catalog_corpus_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Listed documents per month that are loaded, fetched only, or missing."""
    t = Tables(spark, folder)
    return cat.corpus_coverage(t.treatment_catalog, t.quads, t.turtle_files)


def late_listing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Listing delay after publication per month, to size the rerun window."""
    return cat.late_listing_report(Tables(spark, folder).treatment_catalog)


def periods_to_rerun(spark: SparkSession, folder: str,
                     last_run: str = "2025-01-01 00:00:00") -> DataFrame:
    """Months that gained listings after the last run."""
    return cat.periods_to_rerun(Tables(spark, folder).treatment_catalog, last_run)


def approx_distinct_names_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct taxon names per month (small counts exact)."""
    return cat.approx_distinct_names_per_month(Tables(spark, folder).treatment_catalog)


def locate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """File manifest of listed documents and where their graphs are."""
    t = Tables(spark, folder)
    return cat.locate_documents(t.treatment_catalog, t.quads, t.turtle_files)


# DuckDB statements of what the jobs above return with their default
# parameters, over views named like the input tables. Tests compare each job
# with its statement.

_MONTH = "CASE WHEN regexp_matches(pub_date, '^[0-9]{4}-[0-9]{2}') THEN substr(pub_date, 1, 7) END"
_PERIOD_GROUPS = """
SELECT DISTINCT doc_id, pub_date, year, taxon_name, kingdom, family, status
FROM treatment_catalog
WHERE starts_with(pub_date, '{prefix}') AND year = {year} AND status = 'sp. nov.'
"""

PERIOD_TREATMENT_GROUPS_SQL = _PERIOD_GROUPS.format(prefix="2021-03", year=2021)

PERIOD_TREATMENT_COUNTS_SQL = f"""
SELECT count(*) AS n_rows, count(DISTINCT doc_id) AS n_documents
FROM ({_PERIOD_GROUPS.format(prefix="2021-03", year=2021)})
"""

DAILY_TREATMENT_IDS_SQL = f"""
SELECT doc_id, count(*) AS n_listings
FROM ({_PERIOD_GROUPS.format(prefix="2024-04-01", year=2024)})
GROUP BY doc_id
"""

NEW_SPECIES_BY_FAMILY_SQL = f"""
SELECT month, kingdom, family, count(DISTINCT doc_id) AS n_treatments,
       count(DISTINCT taxon_name) AS n_names
FROM (SELECT *, {_MONTH} AS month FROM treatment_catalog WHERE status = 'sp. nov.')
GROUP BY month, kingdom, family
"""

CORPUS_COVERAGE_SQL = f"""
WITH listed AS (SELECT DISTINCT {_MONTH} AS month, doc_id FROM treatment_catalog),
     loaded AS (SELECT DISTINCT doc_id FROM quads),
     fetched AS (SELECT DISTINCT doc_id FROM turtle_files)
SELECT month, count(*) AS n_listed,
       count(*) FILTER (WHERE l.doc_id IS NOT NULL) AS n_loaded,
       count(*) FILTER (WHERE l.doc_id IS NULL AND f.doc_id IS NOT NULL) AS n_fetched,
       count(*) FILTER (WHERE l.doc_id IS NULL AND f.doc_id IS NULL) AS n_missing
FROM listed LEFT JOIN loaded l ON l.doc_id = listed.doc_id
LEFT JOIN fetched f ON f.doc_id = listed.doc_id
GROUP BY month
"""

_FIRST_LISTINGS = """
SELECT doc_id, min(indexed_at) AS first_indexed_at, count(*) AS n_listings,
       arg_min_null(pub_date, (indexed_at, pub_date IS NULL, coalesce(pub_date, ''))) AS first_pub_date
FROM treatment_catalog GROUP BY doc_id
"""
_PARSED = ("CASE WHEN regexp_matches(first_pub_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') "
           "THEN try_strptime(first_pub_date, '%Y-%m-%d') END")

FIRST_LISTINGS_SQL = f"""
SELECT doc_id, first_indexed_at, n_listings, first_pub_date,
       CASE WHEN d IS NOT NULL THEN first_indexed_at > d + INTERVAL 30 DAY END AS late
FROM (SELECT *, {_PARSED} AS d FROM ({_FIRST_LISTINGS}))
"""

LATE_LISTINGS_SQL = f"""
WITH f AS (SELECT *, {_PARSED} AS d FROM ({_FIRST_LISTINGS})),
     lag AS (SELECT *, {_MONTH.replace("pub_date", "first_pub_date")} AS month,
                    CAST(trunc(date_diff('second', d, first_indexed_at) / 86400.0) AS INTEGER) AS lag_days
             FROM f)
SELECT month, count(*) AS n_documents, count(*) FILTER (WHERE lag_days > 30) AS n_late,
       max(lag_days) AS max_lag_days
FROM lag GROUP BY month
"""

PERIODS_TO_RERUN_SQL = f"""
WITH per AS (
  SELECT month, doc_id,
         count(*) FILTER (WHERE indexed_at > TIMESTAMP '2025-01-01 00:00:00') AS n_new,
         count(*) FILTER (WHERE indexed_at <= TIMESTAMP '2025-01-01 00:00:00') AS n_old
  FROM (SELECT *, {_MONTH} AS month FROM treatment_catalog)
  WHERE month IS NOT NULL GROUP BY month, doc_id)
SELECT month, CAST(sum(n_new) AS BIGINT) AS n_new_rows,
       count(*) FILTER (WHERE n_old = 0) AS n_new_documents
FROM per WHERE n_new > 0 GROUP BY month
"""

DOCUMENT_MANIFEST_SQL = """
SELECT c.doc_id,
       substr(c.doc_id, 1, 2) || '/' || substr(c.doc_id, 3, 2) || '/' || substr(c.doc_id, 5, 2)
         || '/' || c.doc_id || '.ttl' AS path,
       CASE WHEN c.doc_id IN (SELECT doc_id FROM quads) THEN 'loaded'
            WHEN c.doc_id IN (SELECT doc_id FROM turtle_files) THEN 'fetched'
            ELSE 'missing' END AS source
FROM (SELECT DISTINCT doc_id FROM treatment_catalog) c
"""
