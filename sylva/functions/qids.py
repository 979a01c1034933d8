"""Ordering and picking of knowledge-base item IDs.

Item IDs are ``Q`` followed by digits, so text order puts ``Q10`` before ``Q9``.
The lowest numeric ID is found by ordering on ``(length(qid), qid)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def qid_order(qid: Column | str) -> Column:
    """Sort key that orders item IDs numerically."""
    c = F.col(qid) if isinstance(qid, str) else qid
    return F.struct(F.length(c).alias("n"), c.alias("q"))


def lowest_qid(qid: Column | str) -> Column:
    """Aggregate: the lowest numeric item ID of a group (nulls ignored)."""
    c = F.col(qid) if isinstance(qid, str) else qid
    return F.min_by(c, qid_order(c))


def sorted_qids(qids: Column) -> Column:
    """Sort an array of distinct item IDs numerically."""
    return F.transform(
        F.array_sort(F.transform(qids, lambda q: F.struct(F.length(q).alias("n"), q.alias("q")))),
        lambda s: s["q"],
    )
