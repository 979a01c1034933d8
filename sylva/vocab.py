"""Vocabulary: RDF namespaces, knowledge-base property and item IDs.

Every job takes a :class:`Vocab`; the defaults describe the corpus layout this
library is deployed against and can be overridden per call.
"""

from __future__ import annotations

from dataclasses import dataclass

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD = "http://www.w3.org/2001/XMLSchema#"
DWC = "http://rs.tdwg.org/dwc/terms/"
DWCFP = "http://filteredpush.org/ontologies/oa/dwcFP#"
FABIO = "http://purl.org/spar/fabio/"
DC = "http://purl.org/dc/elements/1.1/"
BIBO = "http://purl.org/ontology/bibo/"

RDF_TYPE = RDF + "type"
RDF_LANGSTRING = RDF + "langString"
XSD_STRING = XSD + "string"

# Resolver prefixes stripped from publication IRIs to obtain a DOI, applied in
# this order, case-sensitive.
DOI_PREFIXES = (
    "https://dx.doi.org/",
    "http://dx.doi.org/",
    "http://doi.org/",
    "https://doi.org/",
    "HTTP://DOI.ORG/",
    "HTTP://DX.DOI.ORG/",
)

# Knowledge-base property IDs used in proposed statements.
P_INSTANCE_OF = "P31"
P_EXACT_MATCH = "P2888"
P_SOURCE_ID = "P1992"
P_STATED_IN = "P248"
P_TAXON_NAME = "P225"
P_TAXON_YEAR = "P574"
P_RANK = "P105"
P_PARENT_TAXON = "P171"
P_TREATMENT = "P10594"
P_TITLE = "P1476"
P_PUB_DATE = "P577"
P_ISSUE = "P433"
P_PAGES = "P304"
P_AUTHOR_NAME = "P2093"
P_ORDINAL = "P1545"
P_PUBLISHED_IN = "P1433"
P_MAIN_SUBJECT = "P921"
P_DOI = "P356"

# Knowledge-base item IDs used as statement values.
Q_TREATMENT_DB = "Q54857867"  # the treatment database, "stated in" target
Q_TREATMENT = "Q32945461"  # taxonomic treatment
Q_TAXON = "Q16521"  # taxon
Q_ARTICLE = "Q732577"  # scientific article
Q_JOURNAL = "Q5633421"  # scientific journal
Q_RANK = "Q427626"  # taxonomic rank

# English descriptions given to newly minted entities, by kind.
DESCRIPTIONS = {
    "treatment": "taxonomic treatment",
    "taxon": "taxon",
    "article": "scientific article",
    "journal": "scientific journal",
}


@dataclass(frozen=True)
class Vocab:
    """Namespaces of the treatment corpus."""

    trt: str = "http://tb.example.org/vocab/treatment#"
    treatment_base: str = "http://tb.example.org/id/"
    page_suffix: str = " - Treatment Archive"

    @property
    def treatment_class(self) -> str:
        return self.trt + "Treatment"

    @property
    def defines(self) -> str:
        return self.trt + "definesTaxonConcept"

    @property
    def augments(self) -> str:
        return self.trt + "augmentsTaxonConcept"

    @property
    def treats(self) -> str:
        return self.trt + "treatsTaxonName"

    @property
    def link_predicates(self) -> tuple[str, str, str]:
        return (self.defines, self.augments, self.treats)

    @property
    def published_in(self) -> str:
        return self.trt + "publishedIn"

    @property
    def has_taxon_name(self) -> str:
        return self.trt + "hasTaxonName"

    @property
    def has_parent_name(self) -> str:
        return self.trt + "hasParentName"


DEFAULT = Vocab()
