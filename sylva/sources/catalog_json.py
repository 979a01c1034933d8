"""Catalogue listings stored as JSON responses ``{"data": [...]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Response key -> catalogue column.
DEFAULT_FIELDS = {
    "DocUuid": "doc_id",
    "DocPubDate": "pub_date",
    "DocYear": "year",
    "TaxonName": "taxon_name",
    "TaxonKingdom": "kingdom",
    "TaxonFamily": "family",
    "TaxonStatus": "status",
}


def response_schema(fields: dict[str, str]) -> str:
    item = ", ".join(f"`{k}`: STRING" for k in fields)
    return f"data ARRAY<STRUCT<{item}>>"


def unnest_responses(raw: DataFrame, fields: dict[str, str], *keep: str) -> DataFrame:
    """The catalogue rows of responses, each with the ``keep`` columns of its response."""
    rows = raw.select(*keep, F.inline("data"))
    out = rows.select(*[F.col(f"`{k}`").alias(v) for k, v in fields.items()], *keep)
    if "year" in out.columns:
        out = out.withColumn("year", F.col("year").try_cast("int"))
    return out


def read_catalog(spark: SparkSession, path: str, fields: dict[str, str] | None = None) -> DataFrame:
    """Unnest the ``data`` array of every response file into catalogue rows."""
    fields = fields or DEFAULT_FIELDS
    return unnest_responses(spark.read.schema(response_schema(fields)).json(path, multiLine=True), fields)
