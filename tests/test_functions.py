"""Column expressions: identifier cleaning, page labels, times and creators."""

from __future__ import annotations

from pyspark.sql import functions as F

from sylva.functions.qids import lowest_qid, sorted_qids
from sylva.functions.text import clean_doi, dashed_uuid, page_range, page_title_label, split_creators
from sylva.functions.times import month_of, pub_time, year_time


def one(spark, expr, value, schema="v STRING"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_clean_doi_is_case_sensitive_and_strips_every_occurrence(spark):
    assert one(spark, clean_doi("v"), "https://doi.org/10.1/x") == "10.1/x"
    assert one(spark, clean_doi("v"), "HTTP://DX.DOI.ORG/10.1/x") == "10.1/x"
    assert one(spark, clean_doi("v"), "HTTPS://DOI.ORG/10.1/x") == "HTTPS://DOI.ORG/10.1/x"
    assert one(spark, clean_doi("v"), "doi:10.1/x") == "doi:10.1/x"


def test_dashed_uuid_keeps_case(spark):
    assert one(spark, dashed_uuid("v"), "0123456789abcdefABCDEF0123456789") == \
        "01234567-89ab-cdef-ABCD-EF0123456789"


def test_page_labels(spark):
    label = page_title_label("v", " - Treatment Archive")
    assert one(spark, label, "<html><title>Aus bus, 1900</title>") == "Aus bus"
    assert one(spark, label, "<title>Aus &amp; bus - Treatment Archive</title>") == "Aus & bus"
    assert one(spark, label, "<title>&quot;A&quot; &#39;b&#39; &lt;c&gt;</title>") == "\"A\" 'b' &lt;c&gt;"
    assert one(spark, label, "<title> padded </title><title>second</title>") == " padded "
    assert one(spark, label, "<html>no title</html>") is None


def test_page_range(spark):
    df = spark.createDataFrame([("1", "9"), ("1", ""), (None, "9"), ("", None)], "a STRING, b STRING")
    assert [r[0] for r in df.select(page_range("a", "b")).collect()] == ["1 - 9", "1", "9", None]


def test_time_values(spark):
    assert one(spark, pub_time("v"), "2024-4-1") == "+2024-04-01T00:00:00Z"
    assert one(spark, pub_time("v"), "2021-02-30") is None
    assert one(spark, pub_time("v"), "2021-02-03\n") is None
    assert one(spark, year_time("v"), "1899") == "+1899-01-01T00:00:00Z"
    assert one(spark, year_time("v"), "1899a") is None
    assert one(spark, year_time("v"), "189") is None
    assert one(spark, month_of("v"), "2021-3-1") is None
    assert one(spark, month_of("v"), "2021-03-01") == "2021-03"


def test_split_creators_strips_unicode_space(spark):
    # made-up creator literals with a no-break space, a tab and an empty part
    df = spark.createDataFrame([(["B, b.; C, c. ; ", "A, a.\t"],)], "c ARRAY<STRING>")
    out = df.select(split_creators(F.array_sort("c"))).first()[0]
    assert out == ["A, a.", "B, b.", "C, c."]


def test_qids_order_numerically(spark):
    df = spark.createDataFrame([("Q10",), ("Q9",), ("Q100",)], "q STRING")
    assert df.agg(lowest_qid("q")).first()[0] == "Q9"
    assert df.agg(sorted_qids(F.collect_set("q"))).first()[0] == ["Q9", "Q10", "Q100"]


def test_graph_patterns_stay_within_documents(spark):
    from sylva.operators.graph import match_optional, match_patterns

    quads = spark.createDataFrame(
        [("D1", "t", "p:link", "c"), ("D1", "c", "p:rank", "genus"), ("D2", "t", "p:link", "c2"),
         ("D2", "c", "p:rank", "family"), ("D1", "c", "p:year", "1900")],
        "doc_id STRING, s STRING, p STRING, o STRING")
    rows = match_patterns(quads, [("t", "p:link", "?c"), ("?c", "p:rank", "?r")])
    assert sorted(tuple(r) for r in rows.collect()) == [("D1", "c", "genus")]
    both = match_optional(match_patterns(quads, [("t", "p:link", "?c")]), quads, ("?c", "p:year", "?y"))
    assert sorted(tuple(r) for r in both.collect()) == [("D1", "c", "1900"), ("D2", "c2", None)]


def test_attach_provenance_adds_one_block(spark):
    from sylva.operators.statements import attach_provenance, pub_block, src_block

    df = spark.createDataFrame([("Q5", "ABCDEF01-2345-6789-ABCD-EF0123456789", "Q9")],
                               "qid STRING, dashed STRING, pub STRING") \
        .withColumn("refs", F.array(pub_block("pub")))
    row = attach_provenance(df, src_block("dashed")).first()
    assert [[tuple(p) for p in b] for b in row["refs"]] == [
        [("P248", "Q9")], [("P1992", "ABCDEF01-2345-6789-ABCD-EF0123456789"), ("P248", "Q54857867")]]
