"""Cleaning and packing a table of documents for training, stage by stage.

Each stage takes the documents that the one before it kept and returns those that it keeps, with
the same columns (`doc_id`, `text`, `lang`, `source`, `n_chars`); the last returns packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.batches import remainder
from sylva.llm.decontaminate import find_benchmark_text, with_contamination, without_spans
from sylva.llm.language import UNDETERMINED, identify_language, learn_profiles
from sylva.llm.packing import pack_documents
from sylva.llm.simhash import near_duplicates
from sylva.llm.substrings import remove_repeats
from sylva.session import write_back
from sylva.sources.tables import table_path


def _set_apart(docs: DataFrame) -> DataFrame:
    """The texts with all other columns in one, so that no column of an operator takes the place of a document's."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row_"), "text")


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Give documents a new text, and those whose text changes a new length."""
    changed = ~text.eqNullSafe(F.col("text"))
    return docs.withColumns({"text": text, "n_chars": F.when(changed, F.length(text).cast("long")).otherwise(F.col("n_chars"))})


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill in missing languages, and drop documents whose text has no letters, so that no language can be told.

    Texts with letters stay, also when no document names its language and there is nothing to compare them with.
    """
    profiles = learn_profiles(docs.where(remainder(F.col("doc_id"), 5) != 0))
    told = (F.col("lang_pred") != UNDETERMINED) | F.col("text").rlike(r"\p{L}")
    found = identify_language(_set_apart(docs), profiles).where(told).withColumn(
        "found_", F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred")))
    return (found.select("row_.*", "text", "found_").withColumn("lang", F.coalesce("lang", "found_"))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, rows without an id last.

    Ids may be repeated or missing, so rows are told apart by a number of their own.
    """
    # Numbers are given once and stored, as another reading could deal the rows out differently.
    numbered = write_back(docs.withColumn("row_", F.monotonically_increasing_id()), "numbered")
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row_")
    groups = near_duplicates(numbered.withColumn("place_", place), "place_")
    kept = groups.where(F.col("place_") == F.col("component_id")).select("place_.row_")
    return numbered.join(kept, "row_", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once; a document that was nothing else goes.

    Documents without such a passage keep their text as it is.
    """
    found = remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return (found.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
            .withColumn("text", text).withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
                                                 .otherwise(F.col("n_chars"))).select(*docs.columns))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more; cut the passages from the others."""
    found = find_benchmark_text(_set_apart(docs), spark.read.parquet(table_path(folder, "benchmark")))
    # Stored in between, so that a task needs the memory of one Python process at a time, not two.
    clean = write_back(with_contamination(found).where(~F.col("contaminated")), "clean").withColumn("cut_", without_spans())
    return _with_text(clean.select("row_.*", "text", "cut_"), F.col("cut_")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences of 4096 token ids next to their lexical neighbours."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of `folder` through all stages, storing the result of each."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = write_back(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
