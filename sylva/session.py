"""Session helpers: a tuned builder and checkpoint handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC for timestamp arithmetic, adaptive execution
# for runtime broadcast conversion, partition coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, conf: dict[str, str] | None = None,
                  app_name: str = "sylva") -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there, so it must be on storage every
    executor can reach; a cluster names it. When the session names none, the
    folder ``_checkpoints`` under the session's warehouse folder (where the
    session keeps its managed tables) is used and recorded in a local session;
    on a cluster that is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", path)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a short plan.

    A reliable checkpoint survives the loss of the executors that computed it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame | None:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else None.

    The check reads at most ``max_rows + 1`` rows, so it is cheap whatever the
    size; callers take another plan (a shuffle join) when it returns None.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A unique folder under the checkpoint folder for tables a job writes and reads back."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/sylva-{name}-{uuid.uuid4().hex[:12]}"


def write_back(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Like :func:`cut_lineage` this survives executor loss and shortens the plan,
    and the result carries no derived constraints from earlier rounds, which
    keeps unions of many rounds cheap to analyse.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
