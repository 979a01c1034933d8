"""Edit records: JSON objects with the changes of one created or changed entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def edit_records(entities: DataFrame, merged: DataFrame) -> DataFrame:
    """One edit record per created or changed entity.

    ``entities``: ``qid, is_new, label, description``; ``merged``: merge output
    with ``action``. An entity gets a record when it is new or any of its
    statements is added, updated or removed; those statements are sorted.
    """
    changed = merged.filter(F.col("action").isin("add", "update", "remove"))
    stmt = F.struct("property", "value_type", "value", "lang", "qualifiers", "refs", "action")
    stmts = changed.groupBy("qid").agg(F.sort_array(F.collect_list(stmt)).alias("statements"))
    empty = F.array().cast(stmts.schema["statements"].dataType)
    out = entities.select("qid", "is_new", "label", "description").join(stmts, "qid", "full_outer")
    return (out.filter(F.coalesce(F.col("is_new"), F.lit(False)) | F.col("statements").isNotNull())
            .select("qid", F.coalesce(F.col("is_new"), F.lit(False)).alias("is_new"), "label", "description",
                    F.coalesce(F.col("statements"), empty).alias("statements")))


def write_edits(edits: DataFrame, path: str) -> None:
    """Write edit records as JSON lines."""
    edits.write.mode("overwrite").json(path)
