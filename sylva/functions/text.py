"""String cleaning expressions, all evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sylva.vocab import DOI_PREFIXES

# Leading or trailing Unicode white space (tabs and no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def clean_doi(iri: Column | str, prefixes: tuple[str, ...] = DOI_PREFIXES) -> Column:
    """Strip every occurrence of the resolver prefixes, in order, case-sensitively."""
    out = col_(iri)
    for prefix in prefixes:
        out = F.replace(out, F.lit(prefix), F.lit(""))
    return out


def strip_base(iri: Column | str, base: str) -> Column:
    """Remove every occurrence of ``base`` from an IRI (the bare treatment ID)."""
    return F.replace(col_(iri), F.lit(base), F.lit(""))


def dashed_uuid(uuid: Column | str) -> Column:
    """Insert dashes after characters 8, 12, 16 and 20, keeping case."""
    u = col_(uuid)
    return F.concat_ws(
        "-",
        F.substring(u, 1, 8), F.substring(u, 9, 4), F.substring(u, 13, 4), F.substring(u, 17, 4),
        F.substring(u, 21, 1 << 30),
    )


def document_path(doc_id: Column | str) -> Column:
    """File layout ``id[0:2]/id[2:4]/id[4:6]/id.ttl`` of a document."""
    d = col_(doc_id)
    return F.concat(F.substring(d, 1, 2), F.lit("/"), F.substring(d, 3, 2), F.lit("/"),
                    F.substring(d, 5, 2), F.lit("/"), d, F.lit(".ttl"))


def split_creators(creators: Column) -> Column:
    """Split sorted creator literals on ``;``, strip each part, drop empty parts, flatten."""
    parts = F.flatten(F.transform(creators, lambda c: F.split(c, ";")))
    stripped = F.transform(parts, lambda p: F.regexp_replace(p, _EDGE_SPACE, ""))
    return F.filter(stripped, lambda p: p != F.lit(""))


def page_title_label(html: Column | str, suffix: str) -> Column:
    """Label from the first ``<title>…</title>`` of a page.

    Cut at the first comma; without a comma drop a final ``suffix``. Then decode
    ``&quot;`` and ``&#39;``, and ``&amp;`` last; other entities stay. Null when
    the page has no title.
    """
    h = col_(html)
    start = F.instr(h, "<title>")
    after = F.when(start > 0, F.substring(h, start + F.lit(7), F.lit(1 << 30)))
    end = F.instr(after, "</title>")
    title = F.when(end > 0, F.substring(after, F.lit(1), end - F.lit(1)))
    comma = F.instr(title, ",")
    no_comma = F.when(
        F.endswith(title, F.lit(suffix)) if suffix else F.lit(False),
        F.substring(title, F.lit(1), F.length(title) - F.lit(len(suffix))),
    ).otherwise(title)
    cut = F.when(comma > 0, F.substring(title, F.lit(1), comma - F.lit(1))).otherwise(no_comma)
    decoded = F.replace(F.replace(F.replace(cut, F.lit("&quot;"), F.lit('"')),
                                  F.lit("&#39;"), F.lit("'")), F.lit("&amp;"), F.lit("&"))
    return decoded


def page_range(start: Column | str, end: Column | str) -> Column:
    """``start - end``, or whichever is present; empty strings count as missing."""
    a = F.nullif(col_(start), F.lit(""))
    b = F.nullif(col_(end), F.lit(""))
    return F.nullif(F.concat_ws(" - ", a, b), F.lit(""))


def md5_id(prefix: str, key: Column | str) -> Column:
    """Provisional item ID ``prefix`` + lower-case hex MD5 of ``key``."""
    return F.concat(F.lit(prefix), F.md5(col_(key)))
