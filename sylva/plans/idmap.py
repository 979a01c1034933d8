"""ID map jobs: period snapshots, change audits and the SSSOM export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylva.operators import idmap as im
from sylva.session import scratch_path
from sylva.sources.idmap_io import read_id_map, write_id_map
from sylva.sources.sssom import write_sssom
from sylva.sources.tables import Tables


def idmap_period_snapshot(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Current map per period, stored partitioned by period (only periods present
    in the run are replaced) and read back from storage."""
    output = output or scratch_path(spark, "idmap")
    write_id_map(im.period_snapshot(Tables(spark, folder).idmap_log), output)
    return read_id_map(spark, output).select(
        "period", "treatment_uri", "written_at", "treatment_qid", "taxon_qid", "publication_qid")


def idmap_changes(spark: SparkSession, folder: str) -> DataFrame:
    return im.idmap_changes(Tables(spark, folder).idmap_log)


def export_sssom_mappings(spark: SparkSession, folder: str, author_id: str = "orcid:0000-0000-0000-0000",
                          output: str | None = None,
                          mapping_set_id: str = "https://example.org/treatment-mappings") -> DataFrame:
    """Mapping rows of the current ID map, written as TSV with a metadata sidecar."""
    rows = im.sssom_mappings(im.current_entries(Tables(spark, folder).idmap_log), author_id)
    output = output or scratch_path(spark, "sssom")
    write_sssom(rows, output, mapping_set_id, author_id)
    return rows


# DuckDB statements of what the jobs above return with their default
# parameters, over views named like the input tables. Tests compare each job
# with its statement.

_ITEM_ORDER = ("treatment_qid IS NULL, coalesce(treatment_qid, ''), taxon_qid IS NULL, coalesce(taxon_qid, ''), "
               "publication_qid IS NULL, coalesce(publication_qid, '')")

PERIOD_SNAPSHOT_SQL = f"""
SELECT period, treatment_uri, written_at, treatment_qid, taxon_qid, publication_qid
FROM (SELECT *, row_number() OVER (PARTITION BY period, treatment_uri
                                   ORDER BY written_at DESC, {_ITEM_ORDER}) AS rn FROM idmap_log)
WHERE rn = 1
"""

IDMAP_CHANGES_SQL = """
SELECT treatment_uri, before_at, after_at,
       list_filter([CASE WHEN publication_qid IS DISTINCT FROM p_pub THEN 'publication_qid' END,
                    CASE WHEN taxon_qid IS DISTINCT FROM p_tax THEN 'taxon_qid' END,
                    CASE WHEN treatment_qid IS DISTINCT FROM p_tr THEN 'treatment_qid' END],
                   lambda x: x IS NOT NULL) AS changed
FROM (SELECT treatment_uri, written_at AS after_at, treatment_qid, taxon_qid, publication_qid,
             lag(written_at) OVER w AS before_at, lag(treatment_qid) OVER w AS p_tr,
             lag(taxon_qid) OVER w AS p_tax, lag(publication_qid) OVER w AS p_pub,
             row_number() OVER w AS rn
      FROM idmap_log WINDOW w AS (PARTITION BY treatment_uri ORDER BY written_at, period))
WHERE rn > 1 AND (treatment_qid IS DISTINCT FROM p_tr OR taxon_qid IS DISTINCT FROM p_tax
                  OR publication_qid IS DISTINCT FROM p_pub)
"""

SSSOM_MAPPINGS_SQL = f"""
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY treatment_uri
                                              ORDER BY written_at DESC, period DESC, {_ITEM_ORDER}) AS rn
                 FROM idmap_log) WHERE rn = 1
    AND treatment_qid IS NOT NULL AND taxon_qid IS NOT NULL AND publication_qid IS NOT NULL),
rows AS (
  SELECT treatment_uri AS subject_id, 'treatment' AS subject_label, 'skos:exactMatch' AS predicate_id,
         'wd:' || treatment_qid AS object_id, 'treatment_qid' AS object_label FROM cur
  UNION ALL
  SELECT treatment_uri, 'treatment', 'cito:isEvidenceFor', 'wd:' || taxon_qid, 'taxon_qid' FROM cur
  UNION ALL
  SELECT 'wd:' || publication_qid, 'publication', 'cito:cites', treatment_uri, 'treatment' FROM cur)
SELECT *, 'semapv:ManualMappingCuration' AS mapping_justification, 'orcid:0000-0000-0000-0000' AS author_id,
       0.9::DOUBLE AS confidence, '' AS comment
FROM rows
"""
