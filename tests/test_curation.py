"""Curation reports match their statements, and near names are found wherever they differ."""

from __future__ import annotations

import os
import random

import pytest

from sylva.operators.curation import near_names
from sylva.plans import curation

from .compare import assert_same

CASES = [(curation.check_published_mappings, curation.PUBLISHED_MAPPINGS_SQL),
         (curation.conflated_taxa, curation.CONFLATED_TAXA_SQL),
         (curation.near_taxon_names, curation.NEAR_TAXON_NAMES_SQL),
         (lambda *a: curation.missing_parent_names(*a).drop("pending"), curation.MISSING_PARENT_NAMES_SQL)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=["mappings", "conflated", "near", "parents"])
def test_report_matches_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), folder, sql)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_against_all_pairs(spark):
    rng = random.Random(4)
    names = {"".join(rng.choice("abé🎉") for _ in range(rng.randrange(7))) for _ in range(120)}
    known = {"".join(rng.choice("abé🎉") for _ in range(rng.randrange(7))) for _ in range(120)}
    found = near_names(spark.createDataFrame([(n,) for n in names], "name STRING"),
                       spark.createDataFrame([(n,) for n in known], "kb_name STRING")).collect()
    assert {tuple(r) for r in found} == {(a, b, d) for a in names for b in known if (d := edits(a, b)) <= 2}
    assert len(found) == len(set(found))
