"""The toxicity classifier tells held-out texts apart, also after many steps and from few texts."""

from __future__ import annotations

import os

import numpy as np
import pytest

from sylva.llm import toxicity


def test_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scored = toxicity.document_toxicity(spark, folder)
    rows = (scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
            .where("toxic IS NOT NULL").select("toxic", "predicted").collect())
    found = [r.predicted for r in rows if r.toxic]
    alarms = [r.predicted for r in rows if not r.toxic]
    assert np.mean(found) >= 0.6 and np.mean(alarms) <= 0.05
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def made_up(n: int, rng) -> tuple[list[np.ndarray], np.ndarray]:
    """Texts of common words; every fifth holds word 7 and counts as toxic."""
    return [np.unique(np.append(rng.integers(100, 400, 30), [7] * (k % 5 == 0))).astype(np.uint32) for k in range(n)], \
        np.arange(n) % 5 == 0


@pytest.mark.parametrize("steps", [200, 2000])
@pytest.mark.parametrize("size", [60, 3000])
def test_more_steps_do_not_turn_clean_texts_toxic(steps, size):
    rng = np.random.default_rng(1)
    texts, toxic = made_up(size, rng)
    model = toxicity.PUClassifier(0.2, steps=steps).fit(texts, toxic & (rng.random(size) < 0.5))
    new, truth = made_up(500, rng)
    scores = np.array([model.bias + sum(model.weights.get(int(f), 0) for f in t) for t in new])
    assert ((scores >= 0) == truth).mean() > 0.95
