"""SSSOM export: a plain tab-separated mapping table plus a YAML metadata sidecar."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

# Metadata defaults of the mapping set; ``mapping_set_id`` and the creator are
# required arguments of :func:`write_sssom`.
DEFAULT_METADATA = {
    "mapping_set_title": "Treatment knowledge-base mappings",
    "mapping_set_description": "For each taxonomic treatment: its item, the taxon it describes and where it was published.",
    "mapping_provider": "https://example.org/treatments",
    "subject_source": "https://example.org/treatments",
    "object_source": "https://www.wikidata.org",
    "license": "https://creativecommons.org/publicdomain/zero/1.0/",
    "version": "1.0",
}

# CURIE prefixes used by the mapping rows.
CURIE_MAP = {
    "wd": "https://www.wikidata.org/entity/",
    "skos": "http://www.w3.org/2004/02/skos/core#",
    "cito": "http://purl.org/spar/cito/",
    "semapv": "http://purl.org/semapv/",
    "orcid": "https://orcid.org/",
    "dwc": "http://rs.tdwg.org/dwc/terms/",
    "prov": "http://www.w3.org/ns/prov#",
}


def sssom_metadata(mapping_set_id: str, creator: str, date: _dt.date | None = None,
                   **overrides: str) -> str:
    """YAML text of the mapping-set metadata (dates are UTC)."""
    meta = {**DEFAULT_METADATA, **overrides}
    day = (date or _dt.datetime.now(_dt.timezone.utc).date()).isoformat()

    def q(v: str) -> str:
        return '"' + str(v).replace("\\", "\\\\").replace('"', '\\"') + '"'

    lines = [f"mapping_set_id: {q(mapping_set_id)}",
             f"mapping_set_title: {q(meta['mapping_set_title'])}",
             f"mapping_set_description: {q(meta['mapping_set_description'])}",
             f"creator_id: [{q(creator)}]",
             *(f"{k}: {q(meta[k])}" for k in ("mapping_provider", "subject_source", "object_source")),
             "curie_map:"]
    lines += [f"  {k}: {q(v)}" for k, v in CURIE_MAP.items()]
    lines += [f"license: {q(meta['license'])}", f"mapping_set_version: {q(meta['version'])}",
              f"mapping_date: {q(day)}"]
    return "\n".join(lines) + "\n"


def write_sssom(mappings: DataFrame, path: str, mapping_set_id: str, creator: str,
                date: _dt.date | None = None, **overrides: str) -> str:
    """Write ``mappings`` as TSV part files with a header under ``path`` and the
    metadata as ``path.sssom.yml``. Empty strings stay empty fields; values are
    not trimmed. Returns the sidecar path."""
    (mappings.write.mode("overwrite")
     .option("sep", "\t").option("header", True)
     .option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("quoteAll", False).option("escape", '"')
     .csv(path))
    sidecar = path.rstrip("/") + ".sssom.yml"
    text = sssom_metadata(mapping_set_id, creator, date, **overrides)
    jvm = mappings.sparkSession._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(sidecar)
    fs = hadoop_path.getFileSystem(mappings.sparkSession._jsc.hadoopConfiguration())
    out = fs.create(hadoop_path, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return sidecar
