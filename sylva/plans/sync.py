"""End-to-end jobs: the monthly sync of newly listed treatments and the backfill
of an explicit document list.

A run takes the documents to process, loads their graphs (the quad store plus
newly fetched Turtle files), validates them (monthly job only), extracts the
treatment, publication and primary taxon of each, reconciles them with the KB
snapshot, mints provisional items for what is missing, proposes sourced
statements, merges them into the snapshot and emits:

- ``id_map``  one row per mapped treatment IRI with its three item IDs
- ``rejects`` one reason per document that cannot be mapped
- ``issues``  curator reports
- ``edits``   edit records of every created or changed entity
- ``next_kb`` the next snapshot (statements and entities)

Every document-level stage is keyed by ``doc_id``; reconciliation is keyed by
natural keys reduced to one row per key first. The run cuts lineage after
loading, extraction and reconciliation, so a lost executor recomputes one stage
and the plan of each stage stays small.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.qids import lowest_qid
from sylva.functions.text import dashed_uuid, md5_id, strip_base
from sylva.functions.times import pub_time
from sylva.operators import articles as art
from sylva.operators import catalog as cat
from sylva.operators import graph as g
from sylva.operators import merge as mg
from sylva.operators import pages as pg
from sylva.operators import reconcile as rc
from sylva.operators import statements as stm
from sylva.operators import idmap as im
from sylva.operators.validate import ShapeValidation
from sylva.schemas import ID_MAP, INPUTS
from sylva.session import bounded_broadcast, cut_lineage, scratch_path, write_back
from sylva.sources.edits import edit_records, write_edits
from sylva.sources.kbstore import KbVersion, advance_kb, open_kb, store_kb
from sylva.sources.ingest import parse_files, read_corpus, store_corpus, write_quads
from sylva.sources.tables import Tables
from sylva.vocab import DEFAULT, DESCRIPTIONS, Vocab

# Reject reasons, most important first; a document gets the first that applies.
REJECT_PRECEDENCE = ("missing_document", "parse_error", "shape_violation", "no_links", "no_article",
                     "bad_pub_date", "no_publication", "no_lineage", "no_name", "unknown_rank")

# Routes that rely on a document's own article record, so that its date must be valid.
TITLE_ROUTES = ("title", "ambiguous", "created")

STATEMENT_COLUMNS = ["qid", "property", "value_type", "value", "lang", "qualifiers", "refs"]


@dataclass(frozen=True)
class SyncOptions:
    """What sets the kinds of runs apart.

    ``validate``: documents that break the shape rules are rejected. ``doi_only``:
    publications match by DOI only, without cached items, titles or journals.
    ``any_treatment``: a document whose own treatment IRI links nothing is read from
    the smallest treatment that does. ``update_existing``: treatments that have an
    item get their statements proposed again.
    """

    validate: bool = True
    doi_only: bool = False
    any_treatment: bool = False
    update_existing: bool = False


MONTHLY = SyncOptions()
CORPUS = SyncOptions(validate=False)
BACKFILL = SyncOptions(validate=False, doi_only=True, any_treatment=True, update_existing=True)


# What a run reads from its documents alone; the same for any knowledge base.
FROM_DOCUMENTS = ("all_loaded", "parse_fetched", "docs", "_parsed", "quads", "validation", "records", "links", "named_taxa")


# A run's document list is broadcast to select its quads when it has at most
# this many IDs (a few tens of MB); a longer list is joined by a shuffle.
MAX_BROADCAST_DOCUMENTS = 1_000_000


class SyncRun:
    """One run over a set of documents; outputs are computed lazily and shared.

    ``docs`` (one ``doc_id`` column) selects the documents; ``None`` means every
    document of the quad store.
    """

    def __init__(self, tables: Tables, docs: DataFrame | None, options: SyncOptions = MONTHLY,
                 vocab: Vocab = DEFAULT, parse_fetched: bool = True):
        self.t = tables
        self.spark = tables.spark
        self.all_loaded = docs is None
        self.docs = (tables.quads if docs is None else docs).select("doc_id").distinct()
        self.options = options
        self.vocab = vocab
        self.parse_fetched = parse_fetched and docs is not None

    def again(self, tables: Tables) -> SyncRun:
        """A run over the same documents that starts from another state of the knowledge base.

        It matches, rejects, proposes and merges anew. The graphs, verdicts, records, links and names
        that this run has read from the documents are the same for both, and taken over as stored.
        """
        run = SyncRun(tables, self.docs, self.options, self.vocab)
        run.__dict__.update({name: self.__dict__[name] for name in FROM_DOCUMENTS if name in self.__dict__})
        return run

    # -- loading -----------------------------------------------------------
    @cached_property
    def _loaded(self) -> DataFrame:
        if self.all_loaded:
            return self.t.quads
        small = bounded_broadcast(self.docs, MAX_BROADCAST_DOCUMENTS)
        return self.t.quads.join(small if small is not None else self.docs, "doc_id", "left_semi")

    @cached_property
    def _parsed(self) -> tuple[DataFrame, DataFrame]:
        files = self.t.turtle_files.join(self.docs, "doc_id", "left_semi")
        # documents already in the store are not parsed again; only the IDs of
        # the run's files are looked up, by broadcast when they are few
        ids = files.select("doc_id").distinct()
        small = bounded_broadcast(ids, MAX_BROADCAST_DOCUMENTS)
        loaded_ids = self.t.quads.select("doc_id").join(small if small is not None else ids, "doc_id",
                                                        "left_semi").distinct()
        files = files.join(loaded_ids, "doc_id", "left_anti")
        path = scratch_path(self.spark, "sync-corpus")
        store_corpus(parse_files(files), path)
        return read_corpus(self.spark, path)

    @cached_property
    def quads(self) -> DataFrame:
        """Graphs of the run: the selected stored quads plus newly parsed files,
        written once as Parquet for the many stages that read them (each reads
        only the predicates and columns it needs). A run over the whole store
        reads the store itself unless it has fewer splits than task slots."""
        slots = self.spark.sparkContext.defaultParallelism
        if self.all_loaded and self._loaded.rdd.getNumPartitions() >= slots:
            # the whole store is already Parquet in enough splits: stages read it
            # directly, each with its own predicates and columns pushed down
            return self._loaded
        quads = self._loaded if not self.parse_fetched else self._loaded.unionByName(self._parsed[0])
        # files of a size that adaptive execution chooses, so every later stage scans in parallel and skips row groups
        path = scratch_path(self.spark, "run-quads")
        write_quads(quads, path, bloom_filter=False)  # no stage looks up single documents
        return self.spark.read.schema(quads.schema).parquet(path)

    @cached_property
    def load_rejects(self) -> DataFrame:
        files = self.t.turtle_files.select("doc_id")
        missing = (self.docs.join(self.t.quads.select("doc_id").distinct(), "doc_id", "left_anti")
                   .join(files, "doc_id", "left_anti")
                   .select("doc_id", F.lit("missing_document").alias("reason"), F.lit(None).cast("string").alias("detail")))
        if not self.parse_fetched:
            return missing
        return missing.unionByName(self._parsed[1])

    # -- validation --------------------------------------------------------
    @cached_property
    def validation(self) -> DataFrame:
        """Verdict and reasons per document, stored once for rejects and issues."""
        return write_back(ShapeValidation(self.quads, self.t.shape_rules, self.vocab).documents(),
                          "run-validation")

    # -- extraction --------------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        return cut_lineage(art.article_records(self.quads, self.vocab))

    @cached_property
    def links(self) -> DataFrame:
        """The treatment that each document is read from, with its smallest publication."""
        q, own = self.quads, g.treatment_iri(self.vocab)
        if self.options.validate:  # the shape rules say what a treatment must link
            out = g.document_publications(q, self.vocab).withColumn("treatment_uri", own)
        else:
            links = g.treatment_links(q, self.vocab).withColumn("other", F.col("treatment") != own)
            if not self.options.any_treatment:
                links = links.filter(~F.col("other"))
            first = F.min(F.struct("other", "treatment", "publication"))
            out = (links.groupBy("doc_id").agg(first.alias("l"))
                   .select("doc_id", F.col("l.treatment").alias("treatment_uri"), "l.publication"))
        return cut_lineage(out.withColumn(
            "dashed_uuid", dashed_uuid(strip_base("treatment_uri", self.vocab.treatment_base))))

    @cached_property
    def named_taxa(self) -> DataFrame:
        """Every taxon linked from a document's treatment, with its names, year,
        rank and parent (the smallest of each), and whether it is the document's primary taxon."""
        q, taxon = self.quads, ["doc_id", "taxon"]
        focus = (self.links.select("doc_id", F.col("treatment_uri").alias("treatment"))
                 if self.options.any_treatment else None)
        links = write_back(g.focus_links(q, self.vocab, focus), "run-taxon-links")
        lineage = g.taxon_lineage(q, self.vocab, links).groupBy(*taxon).agg(
            F.min("lookup_name").alias("lookup_name"), F.min("parent_name").alias("parent_name"),
            F.bool_or(F.lit(True)).alias("has_lineage"))
        attributes = g.taxon_attributes(q, self.vocab, links).groupBy(*taxon).agg(
            F.min("asserted_name").alias("asserted_name"), F.min("year").alias("year"), F.min("rank").alias("rank"))
        primary = g.primary_taxa(q, self.vocab, links).select("doc_id", F.col("primary_taxon").alias("taxon"),
                                                               F.lit(True).alias("is_primary"))
        # stored, because matching reads the names several times
        return write_back(links.select(*taxon).distinct().join(lineage, taxon, "left").join(attributes, taxon, "left")
                          .join(primary, taxon, "left"), "run-taxa")

    @cached_property
    def all_taxa(self) -> DataFrame:
        """The linked taxa with their items, those of their parents and of their ranks."""
        named = self.named_taxa
        parents = rc.taxon_name_candidates(self.t.kb_statements, named.select(F.col("parent_name").alias("name")))
        ranks = rc.rank_items(self.t.kb_statements, self.t.kb_entities)
        return cut_lineage(
            rc.match_taxa(named, self.t.kb_statements)
            .join(parents.select(F.col("name").alias("parent_name"), F.col("qid").alias("parent_qid")),
                  "parent_name", "left")
            .withColumn("rank_label", F.lower("rank")).join(ranks, "rank_label", "left")
            .withColumn("is_primary", F.coalesce("is_primary", F.lit(False)))
            .withColumn("taxon_qid", F.coalesce("qid", md5_id("new:taxon:", "asserted_name"))))

    @cached_property
    def taxa(self) -> DataFrame:
        """The primary taxon of each document, which decides rejection and the ID map."""
        return self.all_taxa.filter(F.col("is_primary"))

    # -- reconciliation ----------------------------------------------------
    @cached_property
    def publications(self) -> DataFrame:
        o = self.options
        pubs = self.links.select("doc_id", "publication")
        res = rc.resolve_publications(pubs, self.records, self.t.known_publications, self.t.kb_statements,
                                      self.t.kb_entities, self.t.doi_registry,
                                      use_known=not o.doi_only, use_title=not o.doi_only)
        dates = self.records.select("doc_id", pub_time("pub_date").alias("pub_time"))
        return cut_lineage(res.join(dates, "doc_id", "left"))

    @cached_property
    def journals(self) -> DataFrame:
        return rc.match_journals(self.records, self.t.kb_entities, self.t.kb_statements)

    @cached_property
    def treatments(self) -> DataFrame:
        m = rc.match_treatments(self.quads, self.t.kb_statements, self.vocab)
        out = self.links.select("doc_id", "treatment_uri", "dashed_uuid").join(m, "treatment_uri", "left")
        return out.withColumn("treatment_qid", F.coalesce(F.col("qid"), md5_id("new:treatment:", "treatment_uri"))) \
            .withColumn("is_new", F.col("qid").isNull())

    # -- rejects -----------------------------------------------------------
    @cached_property
    def rejects(self) -> DataFrame:
        """One reason per document, by :data:`REJECT_PRECEDENCE`."""
        def reason(df: DataFrame, name: str, detail=None) -> DataFrame:
            return df.select("doc_id", F.lit(name).alias("reason"),
                             (detail if detail is not None else F.lit(None)).cast("string").alias("detail"))

        parts = [self.load_rejects]
        p, tx = self.publications, self.taxa
        if self.options.validate:
            # a document without a verdict has an empty graph, which never conforms
            verdicts = self.docs.join(self.validation, "doc_id", "left").filter(~F.coalesce("conforms", F.lit(False)))
            parts.append(reason(verdicts, "shape_violation", F.array_join("reasons", "; ")))
            parts.append(reason(self.docs.join(self.links, "doc_id", "left_anti"), "no_article"))
        else:
            parts.append(reason(self.docs.join(self.links, "doc_id", "left_anti"), "no_links"))
        parts.append(reason(p.filter(F.col("route") == "no_article"), "no_article"))
        parts.append(reason(p.filter(F.col("route").isin(*TITLE_ROUTES) & F.col("pub_time").isNull()), "bad_pub_date"))
        parts.append(reason(p.filter(F.col("route").isin("ambiguous", "unresolved")), "no_publication",
                            F.col("route")))
        parts.append(reason(self.docs.join(tx.filter("has_lineage"), "doc_id", "left_anti"), "no_lineage"))
        parts.append(reason(tx.filter(F.col("asserted_name").isNull()), "no_name"))
        parts.append(reason(tx.filter(F.col("rank_qid").isNull()), "unknown_rank", F.col("rank")))
        return cut_lineage(quarantine(self.docs, parts)[1])

    @cached_property
    def accepted(self) -> DataFrame:
        return self.docs.join(self.rejects, "doc_id", "left_anti")

    @cached_property
    def mapped(self) -> DataFrame:
        """Accepted documents with their treatment, taxon and publication items."""
        tr = self.treatments.select("doc_id", "treatment_uri", "dashed_uuid", "treatment_qid",
                                    F.col("is_new").alias("treatment_is_new"))
        tx = self.taxa.select("doc_id", "taxon", "taxon_qid", F.col("status").alias("taxon_status"),
                              "asserted_name", "year", "rank_qid", "parent_qid")
        pb = self.publications.select("doc_id", "publication_qid", "route", "doi_key", "title")
        return cut_lineage(self.accepted.join(tr, "doc_id").join(tx, "doc_id").join(pb, "doc_id"))

    @cached_property
    def mapped_taxa(self) -> DataFrame:
        """Taxa of accepted documents that get statements: those with a lineage, a name and a known rank."""
        m = self.mapped.select("doc_id", "treatment_qid", "publication_qid", "dashed_uuid")
        complete = self.all_taxa.filter(F.col("has_lineage") & F.col("asserted_name").isNotNull()
                                        & F.col("rank_qid").isNotNull())
        return complete.select("doc_id", "taxon", "taxon_qid", F.col("status").alias("taxon_status"), "asserted_name",
                               "year", "rank_qid", "parent_name", "parent_qid").join(m, "doc_id")

    @cached_property
    def taxon_statements(self) -> DataFrame:
        return stm.taxon_statements(self.mapped_taxa.withColumnRenamed("asserted_name", "name")).distinct()

    @cached_property
    def outcomes(self) -> DataFrame:
        """Every selected document with its reject reason, or else its three items."""
        return (self.docs.join(self.rejects.select("doc_id", "reason"), "doc_id", "left")
                .join(self.mapped.select("doc_id", *im.ITEMS), "doc_id", "left")
                .select("doc_id", "reason", *im.ITEMS))

    @cached_property
    def new_cache_entries(self) -> DataFrame:
        """Publications resolved in this run that the cache lacks: ``doi_key``, ``qid`` and the ``route`` of the
        smallest document. Only mapped documents count, since articles of the others are never created."""
        first = self.mapped.groupBy("doi_key").agg(F.min_by(F.struct("publication_qid", "route"), "doc_id").alias("p"))
        known = rc.known_dois(self.t.known_publications).select("doi_key")
        return (first.join(known, "doi_key", "left_anti")
                .select("doi_key", F.col("p.publication_qid").alias("qid"), "p.route"))

    # -- outputs -----------------------------------------------------------
    @cached_property
    def id_map(self) -> DataFrame:
        m = self.mapped
        return im.build_id_map(m.select("doc_id", "treatment_uri", "treatment_qid"),
                            m.select("doc_id", "taxon_qid"), m.select("doc_id", "publication_qid"))

    def _with_qid(self, statements: DataFrame, mapping: DataFrame) -> DataFrame:
        """Replace ``subject`` by the item ID of ``mapping(subject, qid)``."""
        return statements.join(mapping, "subject").select(*STATEMENT_COLUMNS)

    @cached_property
    def proposed(self) -> DataFrame:
        """All proposed statements of accepted documents, keyed by item ID, stored."""
        m = self.mapped
        parts = []
        treat = m if self.options.update_existing else m.filter(F.col("treatment_is_new"))
        treat = treat.select("treatment_uri", "dashed_uuid", "treatment_qid").distinct()
        parts.append(self._with_qid(stm.treatment_statements(treat),
                                    treat.select(F.col("treatment_uri").alias("subject"),
                                                 F.col("treatment_qid").alias("qid"))))
        mt = self.mapped_taxa
        parts.append(self.taxon_statements.withColumnRenamed("subject", "qid").select(*STATEMENT_COLUMNS))
        parts.append(stm.main_subject_statements(mt.select("publication_qid", "taxon_qid", "dashed_uuid"))
                     .withColumnRenamed("subject", "qid").select(*STATEMENT_COLUMNS))
        parts.extend(self._article_parts())
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        # stored once: the merge sizes it, splits the snapshot by it and joins it
        return write_back(out, "run-proposed")

    @cached_property
    def created_articles(self) -> DataFrame:
        """The record that describes each article created from a document's own metadata."""
        first = (self.mapped.filter(F.col("route") == "created").groupBy("publication_qid")
                 .agg(F.min("doc_id").alias("doc_id")))
        return self.records.join(first, "doc_id")

    @cached_property
    def article_journals(self) -> DataFrame:
        """The journal item of each created article; none where the journal is unknown or ambiguous."""
        new = F.col("status") == "new"
        journals = self.journals.filter(F.col("status") != "ambiguous").select(
            "journal", F.when(new, md5_id("new:journal:", "journal")).otherwise(F.col("qid")).alias("journal_qid"),
            new.alias("is_new"))
        return (self.created_articles.select("publication_qid", "doc_id", "journal").join(journals, "journal")
                .select("publication_qid", "doc_id", "journal", "journal_qid", "is_new"))

    @cached_property
    def new_journals(self) -> DataFrame:
        """Journals of created articles that the KB lacks, with their provisional items."""
        return self.article_journals.filter("is_new").select("journal", F.col("journal_qid").alias("qid")).distinct()

    @cached_property
    def registry_articles(self) -> DataFrame:
        """The registry record of each article known only from there, with the smallest document citing it."""
        cited = (self.publications.filter(F.col("route") == "registry").groupBy("doi_key", "publication_qid")
                 .agg(F.min("doc_id").alias("doc_id")))
        return cited.join(rc.doi_registry_dedup(self.t.doi_registry), "doi_key")

    def _article_parts(self) -> list[DataFrame]:
        journals = self.article_journals.select("journal", F.col("journal_qid").alias("qid")).distinct()
        created = stm.article_statements(self.created_articles, journals.withColumn("status", F.lit("matched")),
                                         subject="publication_qid")
        titles = stm.journal_statements(self.new_journals.withColumn("status", F.lit("new")), self.records)
        used = self.mapped.select("publication_qid").distinct()
        registry = stm.registry_article_statements(self.registry_articles.join(used, "publication_qid", "left_semi"))
        return [created.withColumnRenamed("subject", "qid").select(*STATEMENT_COLUMNS),
                self._with_qid(titles, self.new_journals.withColumnRenamed("journal", "subject")),
                registry.withColumnRenamed("subject", "qid").select(*STATEMENT_COLUMNS)]

    @cached_property
    def _kb(self) -> tuple[DataFrame, DataFrame]:
        return mg.split_by_items(self.t.kb_statements, self.proposed)

    @cached_property
    def merged_items(self) -> DataFrame:
        """The statements of every item that has a proposal, each with its merge action."""
        return cut_lineage(mg.merge_statements(self._kb[0], self.proposed))

    @cached_property
    def merged(self) -> DataFrame:
        """All statements with their merge action; those of items without a proposal are kept."""
        return self.merged_items.unionByName(mg.unite_statements(self._kb[1]).withColumn("action", F.lit("keep")))

    @cached_property
    def new_entities(self) -> DataFrame:
        """Provisional entities minted in this run, one per natural key, stored for the edits and the next snapshot."""
        m = self.mapped
        treat = m.filter(F.col("treatment_is_new")).select("treatment_uri", "treatment_qid").distinct()
        needed = treat.select(F.col("treatment_uri").alias("url"))
        small = bounded_broadcast(needed, MAX_BROADCAST_DOCUMENTS)
        pages = self.t.landing_pages.join(small if small is not None else needed, "url", "left_semi")
        labels = pg.extract_page_labels(pages, self.vocab).withColumnRenamed("url", "treatment_uri")
        treat = (treat.join(labels, "treatment_uri", "left")
                 .select(F.col("treatment_qid").alias("qid"), "label",
                         F.lit(DESCRIPTIONS["treatment"]).alias("description")))
        taxa = (self.mapped_taxa.filter(F.col("taxon_status") == "new").groupBy("taxon_qid")
                .agg(F.min("asserted_name").alias("label"))
                .select(F.col("taxon_qid").alias("qid"), "label", F.lit(DESCRIPTIONS["taxon"]).alias("description")))
        arts = (m.filter(F.col("route") == "created").groupBy("publication_qid")
                .agg(F.min("title").alias("label"))
                .select(F.col("publication_qid").alias("qid"), "label",
                        F.lit(DESCRIPTIONS["article"]).alias("description")))
        reg = (self.registry_articles.join(m.select("publication_qid").distinct(), "publication_qid", "left_semi")
               .select(F.col("publication_qid").alias("qid"), F.col("title").alias("label"),
                       F.lit(DESCRIPTIONS["article"]).alias("description")))
        out = treat.unionByName(taxa).unionByName(arts).unionByName(reg)
        journals = self.new_journals.select("qid", F.col("journal").alias("label"),
                                            F.lit(DESCRIPTIONS["journal"]).alias("description"))
        out = out.unionByName(journals)
        return write_back(out.withColumn("lang", F.lit("en")).withColumn("is_new", F.lit(True)), "run-entities")

    @cached_property
    def edits(self) -> DataFrame:
        ents = self.new_entities.select("qid", "is_new", "label", "description")
        return edit_records(ents, self.merged_items)

    @cached_property
    def issues(self) -> DataFrame:
        """Curator reports; titles and journals count only for documents that got as far as needing them."""
        earlier = REJECT_PRECEDENCE[:REJECT_PRECEDENCE.index("no_publication")]
        needed = (self.publications.filter(F.col("route").isin(*TITLE_ROUTES))
                  .join(self.rejects.filter(F.col("reason").isin(*earlier)), "doc_id", "left_anti"))
        records = self.records.join(needed, "doc_id", "left_semi")
        return mg.curation_issues(self.rejects, rc.match_articles_by_title(records, self.t.kb_entities),
                                  rc.match_journals(records, self.t.kb_entities, self.t.kb_statements))

    @cached_property
    def edit_rows(self) -> DataFrame:
        """The run's edits, one row per changed statement and per created item."""
        changes = self.merged_items.filter(F.col("action") != "keep").select(
            F.col("qid").alias("subject"), F.col("action").alias("kind"), "property", "value_type", "value", "lang",
            "qualifiers")
        created = self.new_entities.select(F.col("qid").alias("subject"), F.lit("create").alias("kind"),
                                           F.col("label").alias("value"), "lang")
        return changes.unionByName(created, allowMissingColumns=True).distinct()

    @cached_property
    def next_kb(self) -> tuple[DataFrame, DataFrame]:
        """``(statements, entities)`` of the next snapshot. Statements of items without a
        proposal pass as they are, without a shuffle."""
        statements = mg.merged_snapshot(self.merged_items).unionByName(self._kb[1])
        return statements, self.t.kb_entities.unionByName(self.new_labels)

    @property
    def new_labels(self) -> DataFrame:
        return self.new_entities.filter(F.col("label").isNotNull()).select("qid", "lang", "label", "description")

    def store_next_kb(self, root: str, name: str) -> KbVersion:
        """Store the next snapshot under ``root`` as version ``name``.

        A run that started from a version of the same store writes only the parts it touches; all
        other parts keep their files. Any other run stores its knowledge base whole.
        """
        base = self.t.kb
        if base is None or base.root != root:
            return store_kb(root, name, *self.next_kb)
        return advance_kb(base, name, self.proposed.select("qid").distinct(), mg.merged_snapshot(self.merged_items),
                          self.new_labels)

    def write_outputs(self, folder: str, period: str) -> None:
        """Store the run's outputs under ``folder`` for one period.

        ``id_map``, ``rejects`` and ``issues`` are Parquet tables partitioned by
        ``period``, where a rerun replaces its own period only, and so are the
        publications to remember (``known_publications``). ``edits`` are JSON lines
        under ``edits/period=<period>``. The next snapshot is the version ``<period>``
        of the knowledge base under ``kb`` (see :meth:`store_next_kb`).
        """
        root = folder.rstrip("/")
        remembered = self.new_cache_entries.select(F.col("doi_key").alias("doi"), "qid",
                                                   F.current_timestamp().alias("cached_at"))
        # whole folders are replaced, so a rerun that has no rejects left leaves none behind
        for name, table in (("id_map", self.id_map), ("rejects", self.rejects), ("issues", self.issues),
                            ("known_publications", remembered)):
            table.write.mode("overwrite").parquet(f"{root}/{name}/period={period}")
        write_edits(self.edits, f"{root}/edits/period={period}")
        self.store_next_kb(f"{root}/kb", period)


def monthly_documents(catalog: DataFrame, date_prefix: str | None, year: int | None,
                      status: str | None) -> DataFrame:
    """Documents listed for a period; ``None`` parameters do not restrict."""
    cond = F.lit(True)
    if date_prefix is not None:
        cond = cond & F.startswith(F.col("pub_date"), F.lit(date_prefix))
    if year is not None:
        cond = cond & (F.col("year") == F.lit(year))
    if status is not None:
        cond = cond & (F.col("status") == F.lit(status))
    return cat.group_catalog(catalog.filter(cond)).select("doc_id").distinct()


def tables_after(spark: SparkSession, folder: str, output: str, period: str) -> Tables:
    """The input tables with the knowledge base that the run of ``period`` left under ``output``, and with
    every publication that the runs stored there have remembered."""
    known = Tables(spark, folder).known_publications
    remembered = spark.read.schema(INPUTS["known_publications"]).parquet(f"{output}/known_publications").select(*known.columns)
    return Tables(spark, folder, open_kb(spark, f"{output}/kb", period), known_publications=known.unionByName(remembered))


def monthly_run(spark: SparkSession, folder: str, date_prefix: str | None = None, year: int | None = None,
                status: str | None = None, vocab: Vocab = DEFAULT, tables: Tables | None = None) -> SyncRun:
    t = tables or Tables(spark, folder)
    return SyncRun(t, monthly_documents(t.treatment_catalog, date_prefix, year, status), MONTHLY, vocab)


def quarantine(docs: DataFrame, failures: list[DataFrame],
               precedence: tuple[str, ...] = REJECT_PRECEDENCE) -> tuple[DataFrame, DataFrame]:
    """Split documents into ``(accepted, rejects)``.

    ``failures`` are tables ``(doc_id, reason, detail)`` from the stages of a
    run. A document with any failure is rejected with exactly one reason, the
    first in ``precedence`` (its detail alongside); the rest go on.
    """
    allr = failures[0]
    for part in failures[1:]:
        allr = allr.unionByName(part)
    order = F.array_position(F.array(*[F.lit(r) for r in precedence]), F.col("reason"))
    rejects = (allr.groupBy("doc_id").agg(F.min_by(F.struct("reason", "detail"), order).alias("r"))
               .select("doc_id", "r.reason", "r.detail"))
    return docs.join(rejects, "doc_id", "left_anti"), rejects


def corpus_run(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> SyncRun:
    """Reconciliation and proposals for every document of the loaded quad store."""
    return SyncRun(Tables(spark, folder), None, CORPUS, vocab)


def backfill_run(spark: SparkSession, folder: str, manifest: DataFrame | None = None,
                 vocab: Vocab = DEFAULT) -> SyncRun:
    """Backfill of ``manifest`` (default: every fetched Turtle file)."""
    t = Tables(spark, folder)
    docs = manifest if manifest is not None else t.turtle_files.select("doc_id")
    return SyncRun(t, docs, BACKFILL, vocab)


def _stored_id_map(spark: SparkSession, output: str, period: str) -> DataFrame:
    """The ID map of one period as stored by :meth:`SyncRun.write_outputs`."""
    return (spark.read.schema(f"{ID_MAP}, period STRING").parquet(f"{output}/id_map")
            .filter(F.col("period") == period).drop("period"))


def sync_period(spark: SparkSession, folder: str, date_prefix: str = "2021-03", year: int = 2021,
                status: str = "sp. nov.", output: str | None = None, after: str | None = None) -> DataFrame:
    """Monthly job for one period: stores the ID map, rejects, issues, edits and
    next snapshot under ``output`` (see :meth:`SyncRun.write_outputs`) and
    returns the stored ID map of the period.

    ``after`` names an earlier period stored there. The run then starts from the
    knowledge base and publication cache that it left, and rewrites only the parts it touches."""
    output = (output or scratch_path(spark, "sync")).rstrip("/")
    tables = tables_after(spark, folder, output, after) if after else None
    monthly_run(spark, folder, date_prefix, year, status, tables=tables).write_outputs(output, date_prefix)
    return _stored_id_map(spark, output, date_prefix)


def backfill_documents(spark: SparkSession, folder: str, output: str | None = None,
                       period: str = "backfill") -> DataFrame:
    """Backfill of every fetched Turtle document with the monthly job's outputs,
    stored under ``output``; returns the stored ID map."""
    output = output or scratch_path(spark, "backfill")
    backfill_run(spark, folder).write_outputs(output, period)
    return _stored_id_map(spark, output, period)


def build_id_map(spark: SparkSession, folder: str) -> DataFrame:
    """ID map of every listed document whose graph is in the quad store."""
    t = Tables(spark, folder)
    return SyncRun(t, monthly_documents(t.treatment_catalog, None, None, None), MONTHLY,
                   parse_fetched=False).id_map


def document_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Reject reason of every listed document that cannot be mapped."""
    return monthly_run(spark, folder).rejects


def curation_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Curator reports for every loaded document."""
    return SyncRun(Tables(spark, folder), None, MONTHLY).issues


def taxon_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed statements of the taxa of every mapped loaded document: the
    primary taxon and each other complete linked taxon."""
    return corpus_run(spark, folder).taxon_statements


def main_subject_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Main-subject links from publication items to every taxon item treated in them."""
    mt = corpus_run(spark, folder).mapped_taxa
    return stm.main_subject_statements(mt.select("publication_qid", "taxon_qid", "dashed_uuid"))


def merge_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every KB and proposed statement with its merge action."""
    return corpus_run(spark, folder).merged


def kb_edit_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Edit records of every created or changed entity, written as JSON lines."""
    edits = corpus_run(spark, folder).edits
    output = output or scratch_path(spark, "edits")
    write_edits(edits, output)
    return spark.read.schema(edits.schema).json(output)
