"""The knowledge base as a store in parts, so that a run rewrites only what it touches.

Statements and labels are dealt to parts by a hash of the item ID. A version of the knowledge base is
a list of folders, some per part. The next version writes new folders for the parts in which items
changed, adds folders for new items, and takes over all other folders as they are. The lists are kept in
a log that only grows: the last one logged under a name counts, and no file is ever replaced.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.schemas import INPUTS

LOG = "version STRING, entry STRING, logged_at TIMESTAMP, n_parts INT, table STRING, part INT, path STRING"
KB_TABLES = ("kb_statements", "kb_entities")
DEFAULT_PARTS = 64


@dataclass(frozen=True)
class KbVersion:
    """One stored state of the knowledge base: the folders of each table and part.

    The list has a row per part and later addition, so the driver can hold it.
    """

    spark: SparkSession
    root: str
    n_parts: int
    folders: tuple[tuple[str, int, str], ...]

    def read(self, table: str, parts: set[int] | None = None) -> DataFrame:
        """A table of this version, or only some of its parts."""
        paths = [f"{self.root}/{path}" for name, part, path in self.folders
                 if name == table and (parts is None or part in parts)]
        if not paths:
            return self.spark.createDataFrame([], INPUTS[table])
        return self.spark.read.schema(INPUTS[table]).parquet(*paths)

    def part(self, qid: str = "qid") -> Column:
        return part_of(qid, self.n_parts)


def part_of(qid: str, n_parts: int) -> Column:
    """The part that an item belongs to."""
    return F.pmod(F.xxhash64(qid), F.lit(n_parts)).cast("int")


def _write(root: str, table: str, rows: DataFrame, n_parts: int) -> list[tuple[str, int, str]]:
    """Write rows to new folders, one per part that has rows, and return these."""
    spark, folder = rows.sparkSession, f"{table}/{uuid.uuid4().hex}"
    (rows.withColumn("part", part_of("qid", n_parts)).repartition("part").write.partitionBy("part")
     .parquet(f"{root}/{folder}"))
    found = spark.read.schema(f"{INPUTS[table]}, part INT").parquet(f"{root}/{folder}").select("part").distinct()
    return [(table, row.part, f"{folder}/part={row.part}") for row in found.collect()]


def _log(spark: SparkSession, root: str, name: str, n_parts: int, folders: list[tuple[str, int, str]]) -> KbVersion:
    entry = uuid.uuid4().hex
    # a version without folders is logged too, as a row that names none
    (spark.createDataFrame(folders or [(None, None, None)], "table STRING, part INT, path STRING")
     .select(F.lit(name).alias("version"), F.lit(entry).alias("entry"), F.current_timestamp().alias("logged_at"),
             F.lit(n_parts).alias("n_parts"), "*")
     .coalesce(1).write.mode("append").parquet(f"{root}/versions"))
    return KbVersion(spark, root, n_parts, tuple(folders))


def store_kb(root: str, name: str, statements: DataFrame, entities: DataFrame, n_parts: int = DEFAULT_PARTS) -> KbVersion:
    """Store a whole knowledge base as version `name`."""
    folders = [*_write(root, "kb_statements", statements, n_parts), *_write(root, "kb_entities", entities, n_parts)]
    return _log(statements.sparkSession, root, name, n_parts, folders)


def open_kb(spark: SparkSession, root: str, name: str) -> KbVersion:
    """The version stored last under `name`."""
    log = spark.read.schema(LOG).parquet(f"{root}/versions").filter(F.col("version") == name)
    last = log.agg(F.max_by("entry", F.struct("logged_at", "entry"))).first()[0]
    if last is None:
        raise ValueError(f"the knowledge base in {root} has no version {name!r}")
    rows = log.filter(F.col("entry") == last).select("n_parts", "table", "part", "path").collect()
    return KbVersion(spark, root, rows[0].n_parts, tuple((r.table, r.part, r.path) for r in rows if r.path))


def advance_kb(base: KbVersion, name: str, touched: DataFrame, statements: DataFrame, entities: DataFrame) -> KbVersion:
    """Store the version that follows from `base` when items change.

    `touched` (one `qid` column) lists the changed and new items, `statements` all that these items now
    state, and `entities` the labels to add. Only parts that hold statements of a touched item are written anew.
    """
    stored = base.read("kb_statements")
    changed = {row.part for row in stored.select("qid").join(touched, "qid", "left_semi")
               .select(base.part().alias("part")).distinct().collect()}
    others = base.read("kb_statements", changed).join(touched, "qid", "left_anti")
    columns = stored.columns
    folders = [f for f in base.folders if f[0] != "kb_statements" or f[1] not in changed]
    folders += _write(base.root, "kb_statements", statements.select(*columns).unionByName(others), base.n_parts)
    folders += _write(base.root, "kb_entities", entities, base.n_parts)
    return _log(base.spark, base.root, name, base.n_parts, folders)
