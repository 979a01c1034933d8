"""Hard negatives against all pairs, on vectors where coordinate ranges prune and where they don't."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylva.llm import hardnegatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score int, slot string"


def brute_force(rows, every=5, positives=5, negatives=5):
    usable = [(i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int), label) for i, v, label, *_ in rows
              if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for i, anchor, label in usable:
        if i % every:
            continue
        scored = sorted((-int(anchor @ v), j, other) for j, v, other in usable if j != i)
        for score, j, _ in [s for s in scored if s[2] == label][:positives]:
            p = -score
            fit = [(k, -n) for n, k, other in scored if other != label and 80 * p <= -100 * n <= 100 * p][:negatives]
            out |= {(i, j, r, k, p, n) for r, (k, n) in enumerate(fit, 1)}
    return out


def vectors(kind: str) -> list[tuple]:
    rng = np.random.default_rng(3)
    data = rng.normal(size=(400, 6))
    if kind == "clustered":  # a few directions that one coordinate dominates
        data = np.eye(6)[rng.integers(0, 6, 400)] + 0.05 * data
    elif kind == "copies":
        data = np.round(data[rng.integers(0, 12, 400)])
    data *= rng.uniform(0.2, 2, (400, 1)) if kind != "copies" else 1
    return [(i, v.tolist(), int(rng.integers(0, 3)), 1, "x") for i, v in enumerate(data)]


@pytest.mark.parametrize("kind", ["spread", "clustered", "copies"])
def test_matches_all_pairs(spark, monkeypatch, kind):
    monkeypatch.setattr(hn, "PART_ROWS", 150)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 30)
    rows = vectors(kind)
    rows += [(400, None, 1, 1, "x"), (405, [1.0] * 6, None, 1, "x"), (410, [float("nan")] + [1.0] * 5, 1, 1, "x"),
             (415, [None] + [1.0] * 5, 1, 1, "x"), (420, [0.0] * 6, 1, 1, "x")]
    got = hn.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == brute_force(rows)


def test_ranges_prune_without_loss():
    rng = np.random.default_rng(5)
    rows = np.floor(256 * (np.eye(8)[rng.integers(0, 8, 500)] + 0.05 * rng.normal(size=(500, 8))))
    lengths = np.linalg.norm(rows, axis=1)
    bucket = hn.Bucket(rows, lengths, np.arange(500), np.zeros(500, int))
    least = np.full(20, 40_000.0)
    _, begin, end = bucket.ranges(rows[:20] / lengths[:20, None], least / lengths[:20] / lengths.max())
    assert (end - begin).min(axis=1).max() < 200
    anchor, row, score = bucket.candidates(rows[:20], lengths[:20], least)
    assert set(zip(anchor.tolist(), row.tolist())) == set(zip(*(a.tolist() for a in np.nonzero(rows[:20] @ rows.T >= 40_000))))


def test_empty_and_repeated_rows(spark):
    df = spark.createDataFrame([(0, [1.0], 0, 1, "x")] * 3 + [(1, [1.0], 0, 1, "x"), (2, [0.9, 0.1], 1, 1, "x")], SCHEMA)
    mined = hn.mine_hard_negatives(df, F.col("vec_id") == 0)
    assert [tuple(r) for r in mined.collect()] == [(0, 1, 1, 2, 65536, 256 * 230)]
    assert hn.mine_hard_negatives(df.limit(0), F.col("vec_id") == 0).count() == 0
