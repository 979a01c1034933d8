"""Licences on one line, repeated query ids and long runs of one character. All texts are made up for these tests."""

from __future__ import annotations

import os
import random
import time

from pyspark.sql import functions as F

from sylva.llm import licenses
from sylva.llm.tokencount import load_transducer


def test_licence_on_one_line_with_a_copyright_notice(spark):
    mit = next(t for name, t in licenses.KNOWN_TEXTS if name == "MIT" and "hereby" in t)
    heading, body = mit.split("\n", 1)
    body = " ".join(body.split())
    data = [("MIT", f"Copyright (c) 2020 Some Company {body}"), ("MIT", f"{heading} Copyright (c) 2020 J. Doe, Acme Inc. {body}"),
            ("MIT", f"Copyright 2019-2021 The Authors. All rights reserved. {body}"),
            ("MIT", f"Copyright (c) {'A Very Long Company Name ' * 12}\n{body}"),
            (None, f"Copyright (c) 2020 Some Company {body} You must also pay."),
            (None, "Copyright (c) 2020 Some Company. Frogs live in ponds. They eat flies.")]
    found = licenses.find_licenses(spark.createDataFrame(data, "expected string, text string"), licenses.known_licenses(spark))
    found = found.withColumn("empty", F.col("digest") == F.sha2(F.lit(""), 256)).collect()
    assert [r["text"][:60] for r in found if r["license_id"] != r["expected"] or r["empty"]] == []


def test_long_runs_are_counted_like_the_library_and_fast():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, counter = sentencepiece.SentencePieceProcessor(model_file=path), load_transducer(path)
    rng = random.Random(5)
    texts = [unit * (size // len(unit)) for unit in ("=", "a", "-=", "abc", "aaaaaab", " ", "ha", "0") for size in (3000, 20_000)]
    texts += ["".join(rng.choice("a=") * rng.randrange(1, 3000) for _ in range(20)) for _ in range(5)]
    assert counter.count(texts).tolist() == [len(model.encode(t)) for t in texts]
    start = time.process_time()
    assert counter.count(["=" * 800_000])[0] > 0
    assert time.process_time() - start < 3
