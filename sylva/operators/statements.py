"""Proposed knowledge-base statements with their provenance blocks.

A statement row is ``(subject, property, value_type, value, lang, qualifiers,
refs)``. ``refs`` is a list of reference blocks; each block is a list of
``(property, value)`` pairs sorted by property. Statement sets are emitted with
``inline`` over arrays of structs, so every generator stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.text import col_, dashed_uuid, md5_id, page_range, strip_unicode
from sylva.functions.times import pub_time, year_time
from sylva.vocab import (DESCRIPTIONS, P_AUTHOR_NAME, P_DOI, P_EXACT_MATCH, P_INSTANCE_OF, P_ISSUE,
                         P_MAIN_SUBJECT, P_ORDINAL, P_PAGES, P_PARENT_TAXON, P_PUB_DATE,
                         P_PUBLISHED_IN, P_RANK, P_SOURCE_ID, P_STATED_IN, P_TAXON_NAME,
                         P_TAXON_YEAR, P_TITLE, P_TREATMENT, Q_ARTICLE, Q_JOURNAL, Q_TAXON,
                         Q_TREATMENT, Q_TREATMENT_DB)

def empty_pairs() -> Column:
    """An empty list of ``(property, value)`` pairs."""
    return F.array().cast("array<struct<property:string,value:string>>")


def pair(prop: str, value: Column | str) -> Column:
    v = F.lit(value) if isinstance(value, str) else value
    return F.struct(F.lit(prop).alias("property"), v.cast("string").alias("value"))


def src_block(dashed: Column | str) -> Column:
    """SRC provenance: stated in the treatment database, with the dashed treatment ID."""
    return F.array_sort(F.array(pair(P_STATED_IN, Q_TREATMENT_DB), pair(P_SOURCE_ID, col_(dashed))))


def pub_block(publication_qid: Column | str) -> Column:
    """PUB provenance: stated in the publication item."""
    return F.array(pair(P_STATED_IN, col_(publication_qid)))


def attach_provenance(statements: DataFrame, block: Column) -> DataFrame:
    """Add one reference block (for example :func:`src_block` or
    :func:`pub_block` of a column) to every statement's ``refs``."""
    return statements.withColumn("refs", F.array_union(
        F.coalesce(F.col("refs"), F.array().cast("array<array<struct<property:string,value:string>>>")),
        F.array(block)))


def stmt(prop: str, value_type: str, value: Column | str, refs: Column, lang: str | None = None,
         qualifiers: Column | None = None) -> Column:
    v = F.lit(value) if isinstance(value, str) else value
    return F.struct(
        F.lit(prop).alias("property"), F.lit(value_type).alias("value_type"),
        v.cast("string").alias("value"), F.lit(lang).cast("string").alias("lang"),
        (qualifiers if qualifiers is not None else empty_pairs()).alias("qualifiers"),
        refs.alias("refs"))


def emit(df: DataFrame, subject: Column | str, statements: list[Column]) -> DataFrame:
    """One output row per non-null statement struct (a null value drops the statement)."""
    arr = F.filter(F.array(*statements), lambda s: s["value"].isNotNull())
    return df.select(col_(subject).alias("subject"), F.inline(arr))


def treatment_statements(treatments: DataFrame) -> DataFrame:
    """Instance-of, exact-match and source-ID statements of each treatment.

    ``treatments`` has ``treatment_uri`` and ``dashed_uuid``.
    """
    refs = F.array(src_block("dashed_uuid"))
    return emit(treatments, "treatment_uri", [
        stmt(P_INSTANCE_OF, "item", Q_TREATMENT, refs),
        stmt(P_EXACT_MATCH, "url", F.col("treatment_uri"), refs),
        stmt(P_SOURCE_ID, "external_id", F.col("dashed_uuid"), refs),
    ])


def article_statements(records: DataFrame, journals: DataFrame, subject: Column | str = "doc_id") -> DataFrame:
    """Statements of a new article item from its record.

    ``records`` are article records with ``doc_id``; ``journals`` is the journal
    match table (``journal, qid, status``). Authors are numbered from 1.
    """
    jq = journals.filter(F.col("status") == "matched").select("journal", F.col("qid").alias("journal_qid"))
    df = records.join(jq, "journal", "left").withColumn("__refs", F.array(src_block(dashed_uuid("doc_id"))))
    refs = F.col("__refs")
    fixed = F.array(
        stmt(P_INSTANCE_OF, "item", Q_ARTICLE, refs),
        stmt(P_TITLE, "monolingual", F.col("title"), refs, lang="en"),
        stmt(P_PUB_DATE, "time", pub_time("pub_date"), refs),
        stmt(P_ISSUE, "string", F.nullif(F.col("issue"), F.lit("")), refs),
        stmt(P_PAGES, "string", page_range("start_page", "end_page"), refs),
    )
    authors = F.transform(F.col("authors"), lambda a, i: stmt(
        P_AUTHOR_NAME, "string", a, refs,
        qualifiers=F.array(pair(P_ORDINAL, (i + 1).cast("string")))))
    journal = F.array(stmt(P_PUBLISHED_IN, "item", F.col("journal_qid"), refs))
    arr = F.filter(F.concat(fixed, authors, journal), lambda s: s["value"].isNotNull())
    return df.select(col_(subject).alias("subject"), F.inline(arr))


def registry_article_statements(records: DataFrame) -> DataFrame:
    """Statements of an article item created from a DOI registry record.

    ``records`` has ``publication_qid, doi_key, title, pub_date, authors`` and the
    ``doc_id`` of the document cited as source. Null and blank author names are
    skipped; the others are numbered from 1 and copied as stored.
    """
    df = records.withColumn("__refs", F.array(src_block(dashed_uuid("doc_id"))))
    refs = F.col("__refs")
    fixed = F.array(
        stmt(P_INSTANCE_OF, "item", Q_ARTICLE, refs),
        stmt(P_DOI, "external_id", F.col("doi_key"), refs),
        stmt(P_TITLE, "monolingual", F.nullif("title", F.lit("")), refs, lang="en"),
        stmt(P_PUB_DATE, "time", pub_time("pub_date"), refs),
    )
    names = F.filter(F.coalesce("authors", F.array().cast("array<string>")), lambda a: strip_unicode(a) != "")
    authors = F.transform(names, lambda a, i: stmt(
        P_AUTHOR_NAME, "string", a, refs, qualifiers=F.array(pair(P_ORDINAL, (i + 1).cast("string")))))
    return df.select(F.col("publication_qid").alias("subject"), F.inline(
        F.filter(F.concat(fixed, authors), lambda s: s["value"].isNotNull())))


def journal_statements(journals: DataFrame, records: DataFrame) -> DataFrame:
    """Type and title of each journal no typed KB journal matches."""
    new = journals.filter(F.col("status") == "new").select("journal")
    first = (records.filter(F.col("journal").isNotNull()).groupBy("journal")
             .agg(F.min("doc_id").alias("doc_id")))
    df = new.join(first, "journal").withColumn("__refs", F.array(src_block(dashed_uuid("doc_id"))))
    return emit(df, "journal", [
        stmt(P_INSTANCE_OF, "item", Q_JOURNAL, F.col("__refs")),
        stmt(P_TITLE, "monolingual", F.col("journal"), F.col("__refs"), lang="en"),
    ])


def taxon_statements(taxa: DataFrame) -> DataFrame:
    """Statements of each taxon item.

    ``taxa`` columns: ``taxon_qid, name, year, rank_qid, parent_qid,
    treatment_qid, publication_qid, dashed_uuid``. Type and name are sourced to
    the publication, the rest to the treatment database. The year qualifier is
    attached only for four-digit years.
    """
    pub = F.array(pub_block("publication_qid"))
    src = F.array(src_block("dashed_uuid"))
    yt = year_time("year")
    quals = F.when(yt.isNotNull(), F.array(pair(P_TAXON_YEAR, yt))).otherwise(empty_pairs())
    return emit(taxa, "taxon_qid", [
        stmt(P_INSTANCE_OF, "item", Q_TAXON, pub),
        stmt(P_TAXON_NAME, "string", F.col("name"), pub, qualifiers=quals),
        stmt(P_RANK, "item", F.col("rank_qid"), src),
        stmt(P_PARENT_TAXON, "item", F.col("parent_qid"), src),
        stmt(P_TREATMENT, "item", F.col("treatment_qid"), src),
    ])


def main_subject_statements(links: DataFrame) -> DataFrame:
    """``P921`` from each publication item to each taxon item treated in it.

    ``links`` columns: ``publication_qid, taxon_qid, dashed_uuid``.
    """
    df = links.filter(F.col("publication_qid").isNotNull() & F.col("taxon_qid").isNotNull())
    return emit(df, "publication_qid", [
        stmt(P_MAIN_SUBJECT, "item", F.col("taxon_qid"), F.array(src_block("dashed_uuid")))]).distinct()


def mint_entities(keys: DataFrame, kind: str, key: str, label: Column | str) -> DataFrame:
    """One provisional entity per natural key: ``new:<kind>:md5(key)`` with an
    English label and the kind's description."""
    return keys.select(
        col_(key).alias("key"),
        md5_id(f"new:{kind}:", key).alias("qid"),
        F.lit("en").alias("lang"),
        col_(label).alias("label"),
        F.lit(DESCRIPTIONS[kind]).alias("description"))
