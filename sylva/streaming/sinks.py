"""An upsert table written by a streaming query, one folder per micro-batch.

Each micro-batch of updated rows is written under ``<path>/batch_id=<n>``,
replacing that folder if the batch is replayed after a restart, so a batch is
stored exactly once. Readers see the current table: for every key the row of
the latest batch. No batch rewrites earlier ones, so a batch costs what it
carries, not what the table holds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch_id"


def batch_writer(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function that stores each batch under its own folder.

    ``transform`` may reshape the batch first (for example parse files). The
    write is idempotent per batch ID: a replay overwrites the same folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform is not None else batch
        out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")

    return write


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every stored batch, with its ``batch_id`` column (empty if none yet)."""
    try:
        return spark.read.schema(f"{schema}, {BATCH} BIGINT").parquet(path)
    except Exception as exc:  # no batch written yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], f"{schema}, {BATCH} BIGINT")
        raise


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch per key (an upsert log read as a table)."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return log.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn", BATCH)
