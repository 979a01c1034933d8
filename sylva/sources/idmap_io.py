"""Storing and reading treatment ID maps."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sylva.schemas import INPUTS

ID_MAP_JSON = "MAP<STRING, STRUCT<treatment_qid: STRING, taxon_qid: STRING, publication_qid: STRING>>"


def write_id_map(id_map: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write an ID map partitioned by ``period``, replacing only the periods present.

    Dynamic partition overwrite leaves every other period's files untouched, so
    rerunning one month replaces that month alone.
    """
    spark = id_map.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        id_map.write.mode("overwrite").partitionBy("period").format(fmt).save(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_id_map(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an ID map written by :func:`write_id_map`; periods are strings, also those that look like dates."""
    schema = StructType([StructField(f.name, StringType() if f.name == "period" else f.dataType)
                         for f in spark.read.format(fmt).load(path).schema])
    return spark.read.format(fmt).schema(schema).load(path)


def read_id_map_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON objects keyed by treatment IRI, with each file's modification date.

    Each file holds ``{iri: {treatment_qid, taxon_qid, publication_qid}, ...}``.
    """
    raw = spark.read.text(path, wholetext=True).select(
        "value", F.col("_metadata.file_modification_time").alias("modified_at"))
    parsed = raw.select(F.explode(F.from_json("value", ID_MAP_JSON)).alias("treatment_uri", "m"),
                        "modified_at")
    return parsed.select("treatment_uri", "m.treatment_qid", "m.taxon_qid", "m.publication_qid",
                         F.to_date("modified_at").alias("file_date"))


def import_id_maps(spark: SparkSession, files: str, log: str) -> DataFrame:
    """Add the entries of ID map files to the log under ``log`` and return the whole log.

    Each file lies in a folder that names its period and time, ``period=<text>/written_at=<time>``. An entry that
    the log has already, with the same time, is not added again.
    """
    raw = (spark.read.schema("value STRING, period STRING, written_at TIMESTAMP").option("wholetext", True)
           .format("text").load(files))
    entries = (raw.select("period", "written_at", F.explode(F.from_json("value", ID_MAP_JSON)).alias("treatment_uri", "m"))
               .select("treatment_uri", "period", "written_at", "m.treatment_qid", "m.taxon_qid", "m.publication_qid"))
    known = read_id_map_log(spark, log)
    new = entries.join(known, ["period", "treatment_uri", "written_at"], "left_anti")
    new.select(*known.columns).write.mode("append").parquet(log)
    return read_id_map_log(spark, log)


def read_id_map_log(spark: SparkSession, log: str) -> DataFrame:
    """The stored ID map log, empty if nothing was written yet."""
    try:
        return spark.read.schema(INPUTS["idmap_log"]).parquet(log)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], INPUTS["idmap_log"])
