"""Shape validation of document graphs, driven by a ``shape_rules`` table.

A shape is a set of rules ``(predicate, min_count, max_count, allowed, datatype,
ref_shape)``. Validation starts at each document's treatment IRI and follows
rules with a ``ref_shape`` to the nodes they reach, to any depth. Predicates a
shape does not mention are ignored. The rule table is a small configuration,
broadcast after a check of its size; every other join is keyed on ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.operators.closure import fixed_point
from sylva.operators.graph import TRIPLE, treatment_iri
from sylva.session import bounded_broadcast, cut_lineage
from sylva.vocab import DEFAULT, Vocab

TARGET = ["doc_id", "node", "shape"]


# Shape tables are configuration: a few rules per shape. Above this many rules
# they are joined like any other table instead of being broadcast.
MAX_BROADCAST_RULES = 10_000


def _rules(rules: DataFrame) -> DataFrame:
    rules = rules.dropDuplicates(["shape", "predicate"])
    small = bounded_broadcast(rules, MAX_BROADCAST_RULES)
    return small if small is not None else rules


def focus_targets(quads: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """``(doc_id, F, 'treatment')`` where the treatment IRI F is a subject of its document."""
    return (quads.filter(F.col("s") == treatment_iri(vocab))
            .select("doc_id", F.col("s").alias("node")).distinct()
            .withColumn("shape", F.lit("treatment")))


def reference_edges(quads: DataFrame, rules: DataFrame) -> DataFrame:
    """Objects reached from a node through a rule that refers to another shape.

    ``(doc_id, node, shape, predicate, obj, obj_kind, ref_shape)`` for every shape
    whose rule mentions the predicate; the caller joins on ``(doc_id, node, shape)``.
    """
    refs = _rules(rules).filter(F.col("ref_shape").isNotNull()).select("shape", "predicate", "ref_shape")
    preds = refs.select(F.col("predicate").alias("p")).distinct()
    triples = quads.join(preds, "p", "left_semi").select("doc_id", F.col("s").alias("node"), F.col("p").alias("predicate"),
                             F.col("o").alias("obj"), F.col("o_kind").alias("obj_kind")).distinct()
    return triples.join(refs, "predicate")


def shape_targets(quads: DataFrame, rules: DataFrame, vocab: Vocab = DEFAULT,
                  ref_edges: DataFrame | None = None) -> DataFrame:
    """Every ``(doc_id, node, shape)`` reached from the focus targets through ref rules.

    Targets spread outward from each treatment, one link a round; a round goes on
    from the targets that the last one found, so nothing is visited twice and no
    node outside a treatment's reach is looked at.
    """
    edges = ref_edges if ref_edges is not None else cut_lineage(reference_edges(quads, rules))
    links = edges.select(*TARGET, "obj", "ref_shape")

    def outward(frontier: DataFrame) -> DataFrame:
        return frontier.join(links, TARGET).select(
            "doc_id", F.col("obj").alias("node"), F.col("ref_shape").alias("shape"))

    return fixed_point(focus_targets(quads, vocab), outward, TARGET)


def rule_checks(quads: DataFrame, rules: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target and rule of its shape: triple count and failure flags."""
    r = _rules(rules)
    preds = r.select(F.col("predicate").alias("p")).distinct()
    # dealt by what the join and the counts need, so that each triple is shuffled once
    triples = (quads.join(preds, "p", "left_semi")
               .select("doc_id", *TRIPLE).repartition("doc_id", "s", "p").distinct()
               .select("doc_id", F.col("s").alias("node"), F.col("p").alias("predicate"),
                       "o", "o_kind", "o_datatype", "o_lang", F.lit(True).alias("hit")))
    per_rule = targets.join(r, "shape")
    joined = per_rule.join(triples, ["doc_id", "node", "predicate"], "left")
    hit = F.col("hit").isNotNull()
    bad_value = hit & F.col("allowed").isNotNull() & (
        (F.col("o_kind") != "iri") | ~F.array_contains(F.col("allowed"), F.col("o")))
    bad_type = hit & F.col("datatype").isNotNull() & (
        (F.col("o_kind") != "literal") | ~F.col("o_datatype").eqNullSafe(F.col("datatype")))
    bad_ref = hit & F.col("ref_shape").isNotNull() & (F.col("o_kind") == "literal")
    return joined.groupBy("doc_id", "node", "shape", "predicate").agg(
        F.count(F.when(hit, 1)).alias("n"),
        F.first("min_count").alias("min_count"),
        F.first("max_count").alias("max_count"),
        F.max(bad_value).alias("bad_value"),
        F.max(bad_type).alias("bad_type"),
        F.max(bad_ref).alias("bad_ref"))


def own_violations(checks: DataFrame, include_literal_refs: bool = True) -> DataFrame:
    """Violation rows ``(doc_id, node, shape, predicate, kind)`` from :func:`rule_checks`."""
    kinds = [
        F.when((F.col("n") < F.col("min_count")) | (F.col("n") > F.col("max_count")), F.lit("cardinality")),
        F.when(F.col("bad_value"), F.lit("value")),
        F.when(F.col("bad_type"), F.lit("datatype")),
    ]
    if include_literal_refs:
        kinds.append(F.when(F.col("bad_ref"), F.lit("reference")))
    return (checks.select("doc_id", "node", "shape", "predicate", F.explode(F.array(*kinds)).alias("kind"))
            .filter(F.col("kind").isNotNull()))


def reference_violations(checks: DataFrame, targets: DataFrame, ref_edges: DataFrame) -> DataFrame:
    """Targets linking through a ref rule to a literal or to a target with own violations."""
    failing = (own_violations(checks, include_literal_refs=False).select(*TARGET).distinct()
               .select("doc_id", F.col("node").alias("obj"), F.col("shape").alias("ref_shape"),
                       F.lit(True).alias("obj_fails")))
    links = targets.join(ref_edges, TARGET)
    bad = links.join(failing, ["doc_id", "obj", "ref_shape"], "left").filter(
        (F.col("obj_kind") == "literal") | F.col("obj_fails").isNotNull())
    return bad.select("doc_id", "node", "shape", "predicate", F.lit("reference").alias("kind")).distinct()


def conformance(targets: DataFrame, ref_edges: DataFrame, violations: DataFrame) -> DataFrame:
    """Recursive conformance: a target conforms when nothing reachable from it
    (itself included) has an own violation; cycles of valid nodes conform.

    Failures walk backwards: each failing target is handed to the targets that link
    to it, round by round. Only pairs that end in a failure are ever built, so a
    corpus without violations costs one look at an empty table.
    """
    failed = violations.select(*TARGET).distinct()
    links = cut_lineage(ref_edges.join(targets, TARGET, "left_semi")
                        .select(*TARGET, "obj", "ref_shape").distinct())
    pair = [*TARGET, "failed_node", "failed_shape"]

    def backward(frontier: DataFrame) -> DataFrame:
        reached = frontier.select("doc_id", F.col("node").alias("obj"), F.col("shape").alias("ref_shape"),
                                  "failed_node", "failed_shape")
        return links.join(reached, ["doc_id", "obj", "ref_shape"]).select(*pair)

    seed = failed.select(*TARGET, F.col("node").alias("failed_node"), F.col("shape").alias("failed_shape"))
    counts = fixed_point(seed, backward, pair).groupBy(*TARGET).agg(F.count(F.lit(1)).alias("n_failed_reachable"))
    return (targets.join(counts, TARGET, "left")
            .select(*TARGET, F.coalesce(F.col("n_failed_reachable"), F.lit(0)).cast("bigint")
                    .alias("n_failed_reachable"))
            .withColumn("conforms", F.col("n_failed_reachable") == 0)
            .select(*TARGET, "conforms", "n_failed_reachable"))


def validate_documents(quads: DataFrame, violations: DataFrame, vocab: Vocab = DEFAULT) -> DataFrame:
    """Per document: verdict and sorted reasons ``shape predicate kind``.

    Every target of a document is reached from its focus, so the document's
    reasons are the own violations of all its targets. A document whose
    treatment IRI is not a subject fails with ``missing_focus``.
    """
    docs = quads.select("doc_id").distinct()
    focus = focus_targets(quads, vocab).select("doc_id", F.lit(True).alias("has_focus"))
    reasons = violations.groupBy("doc_id").agg(F.array_sort(F.collect_set(
        F.concat_ws(" ", "shape", "predicate", "kind"))).alias("found"))
    out = docs.join(focus, "doc_id", "left").join(reasons, "doc_id", "left")
    reasons_col = (F.when(F.col("has_focus").isNull(), F.array(F.lit("missing_focus")))
                   .otherwise(F.coalesce(F.col("found"), F.array().cast("array<string>"))))
    return out.select("doc_id", reasons_col.alias("reasons")).select(
        "doc_id", (F.size("reasons") == 0).alias("conforms"), "reasons")


def violation_summary(violations: DataFrame) -> DataFrame:
    """Own violations per shape, predicate and kind: targets and documents affected."""
    return violations.groupBy("shape", "predicate", "kind").agg(
        F.count_distinct("doc_id", "node").alias("n_targets"),
        F.count_distinct("doc_id").alias("n_documents"))


class ShapeValidation:
    """All validation outputs of one corpus, computed once and shared."""

    def __init__(self, quads: DataFrame, rules: DataFrame, vocab: Vocab = DEFAULT):
        self.quads = quads
        self.rules = rules
        self.vocab = vocab
        self.ref_edges = cut_lineage(reference_edges(quads, rules))
        self.targets = shape_targets(quads, rules, vocab, self.ref_edges)
        self.checks = cut_lineage(rule_checks(quads, rules, self.targets))

    def violations(self, kind: str | None = None) -> DataFrame:
        """Own violations; with ``kind`` one of ``cardinality``, ``value``, ``datatype``."""
        v = own_violations(self.checks)
        return v if kind is None else v.filter(F.col("kind") == kind)

    def reference_violations(self) -> DataFrame:
        return reference_violations(self.checks, self.targets, self.ref_edges)

    def conformance(self) -> DataFrame:
        return conformance(self.targets, self.ref_edges, self.violations())

    def documents(self) -> DataFrame:
        return validate_documents(self.quads, self.violations(), self.vocab)
