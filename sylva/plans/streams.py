"""Streaming jobs over a folder of tables, each run until it has caught up.

``output`` and ``checkpoint`` default to fresh folders under the shared
checkpoint folder; pass the same folders again to resume a stopped job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylva.session import scratch_path
from sylva.sources.tables import table_path
from sylva.streaming import jobs


def catalog_first_seen_stream(spark: SparkSession, folder: str, output: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """First listing of every treatment, maintained from the catalogue stream."""
    return jobs.catalog_first_seen(spark, table_path(folder, "treatment_catalog"),
                                   output or scratch_path(spark, "first-seen"),
                                   checkpoint or scratch_path(spark, "first-seen-state"))


def landing_page_latest_stream(spark: SparkSession, folder: str, output: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Latest fetch time and label per treatment landing page, from the fetch stream."""
    return jobs.landing_page_latest(spark, table_path(folder, "landing_pages"),
                                    output or scratch_path(spark, "page-labels"),
                                    checkpoint or scratch_path(spark, "page-labels-state"))


def turtle_ingest_stream(spark: SparkSession, folder: str, output: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Quads of fetched Turtle files, ingested continuously in fetch order."""
    quads, _ = jobs.turtle_ingest(spark, [table_path(folder, "turtle_files"), table_path(folder, "turtle_refetches")],
                                  output or scratch_path(spark, "corpus-log"),
                                  checkpoint or scratch_path(spark, "corpus-log-state"))
    return quads
