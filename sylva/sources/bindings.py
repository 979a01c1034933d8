"""Graph-query results (``results.bindings``) stored as JSON files, and the knowledge base built from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.schemas import INPUTS
from sylva.sources.kbstore import DEFAULT_PARTS, KbVersion, store_kb

BINDINGS_SCHEMA = "results STRUCT<bindings: ARRAY<MAP<STRING, STRUCT<type: STRING, value: STRING>>>>"
ENTITY_PREFIX = "http://www.wikidata.org/entity/"

# Variables of a query for statements, which has a result row for each qualifier and each pair of a reference
# block, and of one for labels.
STATEMENT_VARIABLES = ["statement", "item", "property", "valueType", "value", "lang", "qualifierProperty",
                       "qualifierValue", "reference", "referenceProperty", "referenceValue"]
LABEL_VARIABLES = ["item", "lang", "label", "description"]


def read_bindings(spark: SparkSession, path: str, variables: Sequence[str],
                  entity_prefix: str = ENTITY_PREFIX) -> DataFrame:
    """One row per solution with one column per variable (null when unbound).

    IRIs under ``entity_prefix`` are reduced to their item IDs; a literal that begins like one stays whole.
    """
    raw = spark.read.schema(BINDINGS_SCHEMA).json(path, multiLine=True)
    sol = raw.select(F.explode("results.bindings").alias("b"))

    def value(variable: str) -> Column:
        bound = F.try_element_at(F.col("b"), F.lit(variable))
        is_item = (bound["type"] == "uri") & F.startswith(bound["value"], F.lit(entity_prefix))
        return F.when(is_item, F.substring(bound["value"], len(entity_prefix) + 1, 1 << 30)).otherwise(bound["value"])

    return sol.select(*(value(v).alias(v) for v in variables))


def _pairs(prop: str, value: str) -> Column:
    """Aggregate: the distinct pairs of two columns in order; those of two nulls don't count."""
    pair = F.struct(F.col(prop).alias("property"), F.col(value).alias("value"))
    return F.array_sort(F.collect_set(F.when(F.col(prop).isNotNull() | F.col(value).isNotNull(), pair)))


def fold_statements(rows: DataFrame) -> DataFrame:
    """Statements with nested qualifiers and references from flat rows of :data:`STATEMENT_VARIABLES`.

    First the rows of each reference block come together, then the blocks of each statement. Equal pairs and
    equal blocks count once; the order of rows doesn't matter.
    """
    statement = ["statement", "item", "property", "valueType", "value", "lang"]
    blocks = rows.groupBy(*statement, "reference").agg(
        _pairs("qualifierProperty", "qualifierValue").alias("qualifiers"),
        _pairs("referenceProperty", "referenceValue").alias("block"))
    return (blocks.groupBy(*statement).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("qualifiers")))).alias("qualifiers"),
        F.array_sort(F.collect_set(F.when(F.size("block") > 0, F.col("block")))).alias("refs"))
        .select(F.col("item").alias("qid"), "property", F.col("valueType").alias("value_type"), "value", "lang",
                "qualifiers", "refs"))


def load_kb(spark: SparkSession, statements_path: str, labels_path: str, root: str, name: str,
            entity_prefix: str = ENTITY_PREFIX, n_parts: int = DEFAULT_PARTS) -> KbVersion:
    """Store the knowledge base that two sets of query result files describe as version ``name`` under ``root``."""
    statements = fold_statements(read_bindings(spark, statements_path, STATEMENT_VARIABLES, entity_prefix))
    labels = read_bindings(spark, labels_path, LABEL_VARIABLES, entity_prefix).withColumnRenamed("item", "qid")
    return store_kb(root, name, statements, labels.select(*spark.createDataFrame([], INPUTS["kb_entities"]).columns), n_parts)
