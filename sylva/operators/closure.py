"""Fixed-point loops over pair tables, run as a sequence of Spark jobs.

Each round joins the newest rows with an edge table, removes rows already
known, and stops when a round adds nothing. The new rows of every round are
written to the shared checkpoint folder, so the plan stays short and a lost
executor only recomputes the current round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sylva.session import scratch_path


def fixed_point(seed: DataFrame, step: Callable[[DataFrame], DataFrame], keys: list[str]) -> DataFrame:
    """Least fixed point of ``seed ∪ step(new rows)``, de-duplicated on ``keys``.

    ``step`` maps the rows added in the last round to candidate rows with the
    same columns. Each round writes only its new rows, as one more folder of a
    table read back as a whole, so no round rewrites what earlier rounds found.
    The loop ends because the rows that ``step`` can find are finite.
    """
    spark = seed.sparkSession
    base = scratch_path(spark, "fixpoint")
    schema = seed.schema
    paths: list[str] = []

    def add(rows: DataFrame) -> DataFrame:
        path = f"{base}/round={len(paths)}"
        rows.write.mode("errorifexists").parquet(path)
        paths.append(path)
        return spark.read.schema(schema).parquet(path)

    def known() -> DataFrame:
        return spark.read.schema(schema).parquet(*paths)

    frontier = add(seed.dropDuplicates(keys))
    while True:
        fresh = step(frontier).dropDuplicates(keys).join(known().select(*keys), keys, "left_anti")
        frontier = add(fresh.select(*schema.fieldNames()))
        if frontier.isEmpty():
            return known()
