"""Landing-page jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylva.operators import pages as pg
from sylva.sources.tables import Tables
from sylva.vocab import DEFAULT, Vocab


def extract_page_labels(spark: SparkSession, folder: str, vocab: Vocab = DEFAULT) -> DataFrame:
    return pg.extract_page_labels(Tables(spark, folder).landing_pages, vocab)


def latest_landing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pg.latest_landing_pages(Tables(spark, folder).landing_pages)


# DuckDB statements of what the jobs above return, over views named like the
# input tables. Tests compare each job with its statement.

_TITLE = """
CASE WHEN strpos(html, '<title>') > 0
      AND strpos(substr(html, strpos(html, '<title>') + 7), '</title>') > 0
     THEN substr(substr(html, strpos(html, '<title>') + 7), 1,
                 strpos(substr(html, strpos(html, '<title>') + 7), '</title>') - 1) END
"""
_LABEL = f"""
replace(replace(replace(
  CASE WHEN strpos(t, ',') > 0 THEN substr(t, 1, strpos(t, ',') - 1)
       WHEN ends_with(t, '{DEFAULT.page_suffix}') THEN substr(t, 1, length(t) - {len(DEFAULT.page_suffix)})
       ELSE t END, '&quot;', '"'), '&#39;', ''''), '&amp;', '&')
"""
_LATEST_HTML = """
SELECT url, arg_min(html, (-epoch_us(fetched_at), html)) AS html, max(fetched_at) AS fetched_at
FROM landing_pages WHERE html IS NOT NULL GROUP BY url
"""

PAGE_LABELS_SQL = f"""
SELECT url, {_LABEL} AS label FROM (SELECT url, {_TITLE} AS t FROM ({_LATEST_HTML}))
"""

LATEST_PAGES_SQL = """
SELECT url, r.fetched_at, r.status_code,
       r.html IS NULL OR r.status_code <> 200 OR strpos(r.html, '<title>') = 0 AS needs_refetch, n_fetches
FROM (SELECT url, count(*) AS n_fetches,
             arg_min({'fetched_at': fetched_at, 'status_code': status_code, 'html': html},
                     (-epoch_us(fetched_at), status_code, html IS NULL, coalesce(html, ''))) AS r
      FROM landing_pages GROUP BY url)
"""

LATEST_PAGE_LABELS_SQL = f"""
SELECT u.url, u.latest_fetched_at, l.label
FROM (SELECT url, max(fetched_at) AS latest_fetched_at FROM landing_pages GROUP BY url) u
LEFT JOIN ({PAGE_LABELS_SQL}) l USING (url)
"""
