"""Reading the input tables of a deployment folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sylva.schemas import INPUTS
from sylva.sources.kbstore import KB_TABLES, KbVersion


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder`` (a Parquet file or folder)."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema (never inferred)."""
    return spark.read.schema(INPUTS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the input tables under one folder; ``replaced`` tables stand in for stored ones.

    With ``kb``, a stored version of the knowledge base takes the place of the folder's.
    """

    def __init__(self, spark: SparkSession, folder: str, kb: KbVersion | None = None, **replaced: DataFrame):
        self.spark = spark
        self.folder = folder
        self.kb = kb
        if kb is not None:
            replaced = {name: kb.read(name) for name in KB_TABLES} | replaced
        self.__dict__.update(replaced)

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUTS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
