"""Hand-built graphs for the decisions the jobs encode: shape failures, a
missing focus node, documents that share IRIs, names at their own rank, rank
lookup, missing names and mapping rows. All IRIs and names are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from sylva.operators import graph as g
from sylva.operators import idmap
from sylva.operators import reconcile as rc
from sylva.operators.validate import ShapeValidation
from sylva.vocab import DEFAULT, DWC, RDF_TYPE, XSD_STRING

TRT = DEFAULT.trt
BASE = DEFAULT.treatment_base
DWCFP = "http://filteredpush.org/ontologies/oa/dwcFP#"
FABIO = "http://purl.org/spar/fabio/JournalArticle"
QUADS = "doc_id STRING, s STRING, p STRING, o STRING, o_kind STRING, o_datatype STRING, o_lang STRING"
RULES = ("shape STRING, predicate STRING, min_count INT, max_count INT, allowed ARRAY<STRING>, "
         "datatype STRING, ref_shape STRING")
STMT = ("qid STRING, property STRING, value_type STRING, value STRING, lang STRING, "
        "qualifiers ARRAY<STRUCT<property: STRING, value: STRING>>, "
        "refs ARRAY<ARRAY<STRUCT<property: STRING, value: STRING>>>")


def iri(doc, s, p, o):
    return (doc, s, p, o, "iri", None, None)


def lit(doc, s, p, o):
    return (doc, s, p, o, "literal", XSD_STRING, None)


def treatment_doc(doc, concept, name, parent=None, rank="species", extra_type=False):
    t = BASE + doc
    rows = [iri(doc, t, RDF_TYPE, TRT + "Treatment"), iri(doc, t, TRT + "definesTaxonConcept", concept),
            iri(doc, t, TRT + "publishedIn", "http://pub.example.org/p1"),
            iri(doc, "http://pub.example.org/p1", RDF_TYPE, FABIO),
            iri(doc, concept, RDF_TYPE, DWCFP + "TaxonConcept"), lit(doc, concept, DWC + "rank", rank),
            lit(doc, concept, DWC + "genus", "Aus"), lit(doc, concept, DWC + "species", "bus"),
            iri(doc, concept, TRT + "hasTaxonName", name),
            iri(doc, name, RDF_TYPE, DWCFP + "TaxonName"), lit(doc, name, DWC + "rank", rank),
            lit(doc, name, DWC + rank, "bus")]
    if extra_type:
        rows.append(iri(doc, concept, RDF_TYPE, DWCFP + "TaxonName"))
    if parent:
        rows += [iri(doc, name, TRT + "hasParentName", parent),
                 iri(doc, parent, RDF_TYPE, DWCFP + "TaxonName"), lit(doc, parent, DWC + "rank", "subgenus"),
                 lit(doc, parent, DWC + "subgenus", "Cus")]
    return rows


def shape_rules(spark):
    rows = [
        ("treatment", RDF_TYPE, 1, 1, [TRT + "Treatment"], None, None),
        ("treatment", TRT + "definesTaxonConcept", 1, 1, None, None, "name"),
        ("treatment", TRT + "publishedIn", 1, 1, None, None, "publication"),
        ("name", RDF_TYPE, 1, 1, [DWCFP + "TaxonName", DWCFP + "TaxonConcept"], None, None),
        ("name", TRT + "hasParentName", 0, 1, None, None, "name"),
        ("name", DWC + "rank", 1, 1, None, XSD_STRING, None),
        ("publication", RDF_TYPE, 1, 1, [FABIO], None, None),
    ]
    return spark.createDataFrame(rows, RULES)


def test_shape_failures_and_missing_focus(spark):
    rows = (treatment_doc("D1", "http://c.example.org/1", "http://n.example.org/aus-bus", "http://n.example.org/cus")
            + treatment_doc("D2", "http://c.example.org/2", "http://n.example.org/aus-bus", extra_type=True)
            # a valid graph filed under another ID: its focus node is missing
            + [(("D3",) + r[1:]) for r in treatment_doc("D9", "http://c.example.org/9", "http://n.example.org/x")])
    quads = spark.createDataFrame(rows, QUADS)
    docs = {r["doc_id"]: (r["conforms"], r["reasons"])
            for r in ShapeValidation(quads, shape_rules(spark)).documents().collect()}
    assert docs["D1"] == (True, [])
    assert docs["D2"] == (False, [f"name {RDF_TYPE} cardinality"])
    assert docs["D3"] == (False, ["missing_focus"])


def test_documents_sharing_a_name_keep_their_own_lineage(spark):
    shared = "http://n.example.org/aus-bus"
    rows = (treatment_doc("D1", "http://c.example.org/1", shared, "http://n.example.org/cus")
            + treatment_doc("D2", "http://c.example.org/2", shared))
    quads = spark.createDataFrame(rows, QUADS)
    lineage = g.taxon_lineage(quads).collect()
    assert [r["doc_id"] for r in lineage] == ["D1"]
    names = {r["doc_id"]: (r["lookup_name"], r["asserted_name"]) for r in g.compose_taxon_names(quads).collect()}
    # parent is a subgenus, so the lookup and asserted names differ
    assert names == {"D1": ("Cus bus", "Aus bus"), "D2": (None, "Aus bus")}


def test_rank_lookup_lowers_the_rank_but_not_the_label(spark):
    rows = treatment_doc("D1", "http://c.example.org/1", "http://n.example.org/a", rank="Genus")
    quads = spark.createDataFrame(rows, QUADS)
    kb = spark.createDataFrame([("Q34740", "P31", "item", "Q427626", None, [], []),
                                ("Q99", "P31", "item", "Q427626", None, [], [])], STMT)
    ents = spark.createDataFrame([("Q34740", "en", "genus", None), ("Q99", "en", "Genus", None)],
                                 "qid STRING, lang STRING, label STRING, description STRING")
    got = rc.lookup_ranks(g.taxon_attributes(quads), kb, ents).collect()
    assert [(r["rank"], r["rank_qid"]) for r in got] == [("Genus", "Q34740")]


def test_missing_names_only_for_items_without_that_name(spark):
    taxa = spark.createDataFrame([("D1", "Q5", "matched", "Aus bus"), ("D2", "Q6", "matched", "Aus bus"),
                                  ("D3", "Q7", "new", "Dus eus")],
                                 "doc_id STRING, qid STRING, status STRING, asserted_name STRING")
    pubs = spark.createDataFrame([("D1", "Q100"), ("D2", "Q200"), ("D3", "Q300")],
                                 "doc_id STRING, publication_qid STRING")
    kb = spark.createDataFrame([("Q5", "P225", "string", "Aus bus", None, [], []),
                                ("Q6", "P225", "string", "Aus cus", None, [], [])], STMT)
    got = [tuple(r) for r in rc.add_missing_names(taxa, pubs, kb).collect()]
    assert got == [("Q6", "Aus bus", "Q200")]


def test_mapping_rows_of_one_entry(spark):
    entry = spark.createDataFrame([("U", "Q1", "Q2", "Q3")],
                                  "treatment_uri STRING, treatment_qid STRING, taxon_qid STRING, "
                                  "publication_qid STRING")
    rows = idmap.sssom_mappings(entry, "orcid:0000-0000-0000-0001").orderBy("predicate_id").collect()
    assert [tuple(r)[:5] for r in rows] == [
        ("wd:Q3", "publication", "cito:cites", "U", "treatment"),
        ("U", "treatment", "cito:isEvidenceFor", "wd:Q2", "taxon_qid"),
        ("U", "treatment", "skos:exactMatch", "wd:Q1", "treatment_qid")]
    assert {(r["mapping_justification"], r["confidence"], r["comment"]) for r in rows} == {
        ("semapv:ManualMappingCuration", 0.9, "")}


def test_primary_taxon_prefers_the_defined_concept(spark):
    t = BASE + "D1"
    quads = spark.createDataFrame([iri("D1", t, TRT + "augmentsTaxonConcept", "http://c.example.org/a"),
                                   iri("D1", t, TRT + "definesTaxonConcept", "http://c.example.org/z"),
                                   iri("D1", t, TRT + "treatsTaxonName", "http://c.example.org/b")], QUADS)
    row = g.primary_taxa(quads).first()
    assert (row["primary_taxon"], row["n_taxa"]) == ("http://c.example.org/z", 3)
    assert g.primary_taxa(quads.filter(F.col("p") != TRT + "definesTaxonConcept")).first()["primary_taxon"] == \
        "http://c.example.org/a"
