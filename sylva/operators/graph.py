"""Graph-pattern extraction over the quad table.

Every document is its own graph: each self-join carries ``doc_id`` so facts of
equal IRIs in different documents never meet. Each pattern first filters the
quad table on its predicate, which Spark pushes into the Parquet scan, so joins
only see the few predicates they need.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.vocab import DEFAULT, DWC, FABIO, RDF_TYPE, Vocab

Pattern = tuple[str, str | Sequence[str], str]
TRIPLE = ("s", "p", "o", "o_kind", "o_datatype", "o_lang")


def select_triples(quads: DataFrame, s: str | None = None, predicates: Iterable[str] | None = None,
                   o: str | None = None) -> DataFrame:
    """Quads with the given subject, one of the allowed predicates and the given object.

    Multiplicity is kept. The predicate list becomes an ``IN`` filter on the scan.
    """
    cond = F.lit(True)
    if s is not None:
        cond = cond & (F.col("s") == F.lit(s))
    if predicates is not None:
        cond = cond & F.col("p").isin(list(predicates))
    if o is not None:
        cond = cond & (F.col("o") == F.lit(o))
    return quads.filter(cond)


def edges(quads: DataFrame, predicate: str | Sequence[str], s_name: str, o_name: str,
          literal: bool | None = None) -> DataFrame:
    """Distinct ``(doc_id, s, o)`` pairs of one predicate (or a list), renamed.

    ``literal`` restricts the object to literals (True) or non-literals (False).
    """
    preds = [predicate] if isinstance(predicate, str) else list(predicate)
    df = quads.filter(F.col("p").isin(preds) if len(preds) > 1 else F.col("p") == F.lit(preds[0]))
    if literal is True:
        df = df.filter(F.col("o_kind") == "literal")
    elif literal is False:
        df = df.filter(F.col("o_kind") != "literal")
    return df.select("doc_id", F.col("s").alias(s_name), F.col("o").alias(o_name)).distinct()


def _match_star(quads: DataFrame, subject: str, star: Sequence[Pattern]) -> DataFrame:
    """Match patterns that share a subject: one scan, one grouped row per subject, one list per pattern."""
    conditions, lists, variables = [], [], []
    for _, predicate, obj in star:
        names: dict[str, str] = {}
        if isinstance(predicate, str) and predicate.startswith("?"):
            names[predicate[1:]] = "p"
            cond = F.lit(True)
        else:
            cond = F.col("p").isin([predicate] if isinstance(predicate, str) else list(predicate))
        if not obj.startswith("?"):
            cond = cond & (F.col("o") == F.lit(obj))
        elif obj == subject or obj[1:] in names:
            cond = cond & (F.col("o") == F.col("s" if obj == subject else names[obj[1:]]))
        else:
            names[obj[1:]] = "o"
        values = [F.col(column).alias(name) for name, column in names.items()]
        conditions.append(cond)
        lists.append(F.collect_list(F.when(cond, F.struct(*(values or [F.lit(True).alias("found")])))))
        variables.append(list(names))
    rows = quads.filter(reduce(Column.__or__, conditions))
    if not subject.startswith("?"):
        rows = rows.filter(F.col("s") == F.lit(subject))
    grouped = rows.groupBy("doc_id", "s").agg(*(found.alias(f"__{k}") for k, found in enumerate(lists)))
    out = grouped.filter(reduce(Column.__and__, (F.size(f"__{k}") > 0 for k in range(len(star)))))
    bound = {subject[1:]: F.col("s")} if subject.startswith("?") else {}
    for k, names in enumerate(variables):
        out = out.withColumn(f"__{k}", F.explode(f"__{k}"))
        for name in names:
            value = F.col(f"__{k}")[name]
            if name in bound:
                out = out.filter(value == bound[name])
            else:
                bound[name] = value
    return out.select("doc_id", *(value.alias(name) for name, value in bound.items()))


def match_patterns(quads: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Match a basic graph pattern in every document.

    ``patterns`` are ``(subject, predicate, object)`` triples where terms starting
    with ``?`` are variables and others are constants; several predicates mean any of
    them. Patterns on one subject are answered together from one scan of the quads, so
    there is one join per further subject, on ``doc_id`` plus the shared variables.
    Rows keep the multiplicity of the quads, as a graph query over a bag would.
    """
    stars: dict[str, list[Pattern]] = {}
    for pattern in patterns:
        stars.setdefault(pattern[0], []).append(pattern)
    matched = [_match_star(quads, subject, star) for subject, star in stars.items()]
    return reduce(lambda out, star: out.join(star, [c for c in star.columns if c in out.columns]), matched)


def match_optional(bindings: DataFrame, quads: DataFrame, pattern: tuple[str, str, str]) -> DataFrame:
    """Extend ``bindings`` with an optional pattern: its new variables are added
    when the pattern matches in the same document, and are null otherwise.
    Several matches multiply the row, as an optional graph pattern does."""
    matched = match_patterns(quads, [pattern])
    shared = ["doc_id"] + [c for c in matched.columns if c in bindings.columns and c != "doc_id"]
    return bindings.join(matched, shared, "left")


def lookup_by_predicate(rows: DataFrame, quads: DataFrame, node: str, name: str, out: str,
                        namespace: str = DWC, how: str = "left") -> DataFrame:
    """Read the property named by a data value: node ``n`` with rank ``r`` is read at
    ``namespace + r``. Case-sensitive, as written. Several values multiply rows,
    and so does a repeated triple: callers de-duplicate their final rows, which
    spares a shuffle of every property in the namespace here."""
    values = (quads.filter(F.startswith(F.col("p"), F.lit(namespace)))
              .select("doc_id", F.col("s").alias("__node"), F.col("p").alias("__p"),
                      F.col("o").alias(out)))
    keyed = rows.withColumn("__p", F.concat(F.lit(namespace), F.col(name)))
    joined = keyed.join(values, (keyed["doc_id"] == values["doc_id"])
                        & (keyed[node] == values["__node"]) & (keyed["__p"] == values["__p"]), how)
    return joined.select(keyed["*"], values[out]).drop("__p")


def treatment_iri(vocab: Vocab = DEFAULT) -> Column:
    """The treatment IRI a document is about: base + ``doc_id``."""
    return F.concat(F.lit(vocab.treatment_base), F.col("doc_id"))


def typed_treatments(quads: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Distinct ``(doc_id, treatment)`` typed ``trt:Treatment``."""
    return (quads.filter((F.col("p") == RDF_TYPE) & (F.col("o") == vocab.treatment_class))
            .select("doc_id", F.col("s").alias("treatment")).distinct())


def treatment_links(quads: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Distinct ``(doc_id, treatment, taxon, publication)`` per typed treatment."""
    return match_patterns(quads, [
        ("?treatment", RDF_TYPE, vocab.treatment_class), ("?treatment", vocab.link_predicates, "?taxon"),
        ("?treatment", vocab.published_in, "?publication"),
    ]).select("doc_id", "treatment", "taxon", "publication").distinct()


def _own_or(rows: DataFrame, focus: DataFrame | None, vocab: Vocab) -> DataFrame:
    """Rows whose subject is the treatment that its document is read from: the one that
    ``focus`` (``doc_id, treatment``) names, or without it the document's own IRI."""
    if focus is None:
        return rows.filter(F.col("s") == treatment_iri(vocab))
    return rows.join(focus.select("doc_id", F.col("treatment").alias("s")), ["doc_id", "s"], "left_semi")


def focus_links(quads: DataFrame, vocab: Vocab = DEFAULT, focus: DataFrame | None = None) -> DataFrame:
    """``(doc_id, taxon, link)`` for every link from the treatment a document is read from."""
    links = quads.filter(F.col("p").isin(list(vocab.link_predicates)))
    return _own_or(links, focus, vocab).select("doc_id", F.col("o").alias("taxon"), F.col("p").alias("link")).distinct()


def primary_taxa(quads: DataFrame, vocab: Vocab = DEFAULT, links: DataFrame | None = None) -> DataFrame:
    """One taxon per document: the smallest defined concept, else the smallest linked one."""
    links = links if links is not None else focus_links(quads, vocab)
    return (links.groupBy("doc_id")
            .agg(F.coalesce(F.min(F.when(F.col("link") == vocab.defines, F.col("taxon"))),
                            F.min("taxon")).alias("primary_taxon"),
                 F.count_distinct("taxon").alias("n_taxa")))


def name_nodes(quads: DataFrame, node: str, vocab: Vocab = DEFAULT) -> DataFrame:
    """The distinct naming facts of each node of a document, gathered into one row.

    One scan and one shuffle serve every predicate that a name derivation follows.
    """
    naming = F.col("p").isin(vocab.has_taxon_name, vocab.has_parent_name) | F.startswith(F.col("p"), F.lit(DWC))
    return (quads.filter(naming).groupBy("doc_id", "s").agg(F.collect_set(F.struct("p", "o")).alias("facts"))
            .withColumnRenamed("s", node))


def _values(predicate: Column | str) -> Column:
    """The objects that a node's ``facts`` hold for a predicate."""
    p = F.lit(predicate) if isinstance(predicate, str) else predicate
    return F.transform(F.filter("facts", lambda f: f["p"] == p), lambda f: f["o"])


def taxon_lineage(quads: DataFrame, vocab: Vocab = DEFAULT, links: DataFrame | None = None) -> DataFrame:
    """Concept → name → parent name, each name read at its own rank.

    ``lookup_name`` is parent name + space + epithet for rank ``species``, else the
    epithet. Rows without a parent or without the rank-named value are dropped.
    """
    links = links if links is not None else focus_links(quads, vocab)
    rows = (links.select("doc_id", "taxon").distinct()
            .join(name_nodes(quads, "taxon", vocab), ["doc_id", "taxon"])
            .withColumn("name", F.explode(_values(vocab.has_taxon_name)))
            .withColumn("year", F.explode_outer(_values(DWC + "authorityYear"))).drop("facts")
            .join(name_nodes(quads, "name", vocab), ["doc_id", "name"])
            .withColumn("parent", F.explode(_values(vocab.has_parent_name)))
            .withColumn("rank", F.explode(_values(DWC + "rank")))
            .withColumn("epithet", F.explode(_values(F.concat(F.lit(DWC), F.col("rank"))))).drop("facts")
            .join(name_nodes(quads, "parent", vocab), ["doc_id", "parent"])
            .withColumn("parent_rank", F.explode(_values(DWC + "rank")))
            .withColumn("parent_name", F.explode(_values(F.concat(F.lit(DWC), F.col("parent_rank"))))))
    return (rows.select("doc_id", "taxon", "rank", "epithet", "parent_rank", "parent_name", "year")
            .distinct()
            .withColumn("lookup_name",
                        F.when(F.col("rank") == "species",
                               F.concat(F.col("parent_name"), F.lit(" "), F.col("epithet")))
                        .otherwise(F.col("epithet"))))


def taxon_attributes(quads: DataFrame, vocab: Vocab = DEFAULT, links: DataFrame | None = None) -> DataFrame:
    """A linked concept's rank, genus, species, year and its name at a non-species rank.

    ``asserted_name`` is genus + space + species for rank ``species`` (both needed),
    otherwise the concept's own value at its rank.
    """
    links = links if links is not None else focus_links(quads, vocab)
    rows = (links.select("doc_id", "taxon").distinct()
            .join(name_nodes(quads, "taxon", vocab), ["doc_id", "taxon"])
            .withColumn("rank", F.explode(_values(DWC + "rank")))
            .withColumn("own_name", F.explode_outer(_values(F.concat(F.lit(DWC), F.col("rank"))))))
    for field, column in (("genus", "genus"), ("species", "species"), ("authorityYear", "year")):
        rows = rows.withColumn(column, F.explode_outer(_values(DWC + field)))
    return (rows.select("doc_id", "taxon", "rank", "genus", "species", "own_name", "year").distinct()
            .withColumn("asserted_name",
                        F.when(F.col("rank") == "species",
                               F.concat(F.col("genus"), F.lit(" "), F.col("species")))
                        .otherwise(F.col("own_name"))))


def names_at_own_rank(quads: DataFrame) -> DataFrame:
    """Every node with a literal rank, read at the property its rank names."""
    ranked = edges(quads, DWC + "rank", "node", "rank", literal=True)
    return lookup_by_predicate(ranked, quads, "node", "rank", "name").distinct()


def compose_taxon_names(quads: DataFrame, vocab: Vocab = DEFAULT, primary: DataFrame | None = None,
                        lineage: DataFrame | None = None,
                        attributes: DataFrame | None = None) -> DataFrame:
    """The primary taxon's lookup name (from its lineage) and asserted name (its own attributes)."""
    primary = primary if primary is not None else primary_taxa(quads, vocab)
    lineage = lineage if lineage is not None else taxon_lineage(quads, vocab)
    attributes = attributes if attributes is not None else taxon_attributes(quads, vocab)
    look = lineage.groupBy("doc_id", "taxon").agg(F.min("lookup_name").alias("lookup_name"))
    asserted = attributes.groupBy("doc_id", "taxon").agg(F.min("asserted_name").alias("asserted_name"))
    p = primary.select("doc_id", F.col("primary_taxon").alias("taxon"))
    out = p.join(look, ["doc_id", "taxon"], "left").join(asserted, ["doc_id", "taxon"], "left")
    return out.withColumn(
        "names_differ",
        F.when(F.col("lookup_name").isNotNull() & F.col("asserted_name").isNotNull(),
               F.col("lookup_name") != F.col("asserted_name")))


def find_article_nodes(quads: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """One article node per document: the ``publishedIn`` target among the subjects
    typed (under any predicate) as journal articles, else the smallest of them."""
    cands = (quads.filter((F.col("o") == FABIO + "JournalArticle") & (F.col("o_kind") == "iri"))
             .select("doc_id", F.col("s").alias("node")).distinct())
    targets = (quads.filter(F.col("p") == vocab.published_in)
               .select("doc_id", F.col("o").alias("node")).distinct()
               .withColumn("is_target", F.lit(True)))
    return (cands.join(targets, ["doc_id", "node"], "left")
            .groupBy("doc_id")
            .agg(F.coalesce(F.min(F.when(F.col("is_target"), F.col("node"))),
                            F.min("node")).alias("node")))


def name_edges(quads: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Parent-name links ``(doc_id, name, parent)`` between non-literal nodes."""
    return edges(quads, vocab.has_parent_name, "name", "parent", literal=False)


def document_publications(quads: DataFrame, vocab: Vocab = DEFAULT, focus: DataFrame | None = None) -> DataFrame:
    """Per document, the smallest ``publishedIn`` object of the treatment it is read from."""
    return (_own_or(quads.filter(F.col("p") == vocab.published_in), focus, vocab)
            .groupBy("doc_id").agg(F.min("o").alias("publication")))
