"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import duckdb

TABLES = ("treatment_catalog", "quads", "turtle_files", "landing_pages", "kb_entities", "kb_statements",
          "doi_registry", "known_publications", "idmap_log", "shape_rules")


def normalise(value):
    """Plain, order-comparable Python values for Spark rows and DuckDB results."""
    if value is None:
        return None
    if isinstance(value, float):
        return round(value, 9)
    if hasattr(value, "asDict"):
        return normalise(value.asDict())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if hasattr(value, "isoformat"):
        return str(value)[:19]
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, sorted((tuple(normalise(r[c]) for c in cols) for r in df.collect()), key=_key)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(normalise(v) for v in r) for r in res.fetchall()), key=_key)


def assert_same(df, folder: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols
    if s_rows != d_rows:
        only_s = sorted(set(s_rows) - set(d_rows), key=_key)[:5]
        only_d = sorted(set(d_rows) - set(s_rows), key=_key)[:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; Spark only {only_s}; SQL only {only_d}")
