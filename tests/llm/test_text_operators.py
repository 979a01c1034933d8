"""The text operators against brute force on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sylva.llm import decontaminate, language, licenses, maxent, packing, simhash, substrings, tokencount, toxicity

SCHEMA = "doc_id long, text string, lang string, n_tokens string, score string, block string"
DIGITS = "zero one two three four five six seven eight nine ten over under left right".split()


def made_up_texts() -> list[str | None]:
    """Random word lists with copies, near copies, shared passages, and odd texts."""
    rng = random.Random(3)
    texts = [" ".join(rng.choice(DIGITS) + str(rng.randrange(30)) for _ in range(rng.randrange(1, 160))) for _ in range(40)]
    shared = " ".join(f"p{k}" for k in range(50))
    texts += [f"{texts[0]} {shared}", f"{shared} {texts[1]}", texts[2], texts[2], texts[3] + " more", "again " * 60]
    return [*texts, None, "", " \t\n", "...", "x" * 50_000, "Größe état ñandú 日本 🎉 don't", "<|endoftext|> <s>"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    # The extra columns are named like results, and one id is missing.
    rows = [(None if k == 5 else k, t, "en" if k % 2 else None, "a", "b", "c") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(docs, texts):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    counted = rows(tokencount.count_tokens(docs, tokenizer("piece_bpe_32k.model")))
    assert len(counted) == len(texts)
    for k, text in texts.items():
        if k != 5:
            assert counted[k]["n_tokens"] == len(model.encode(text or "")), text
            assert counted[k]["score"] == "b"


def test_repeated_windows_are_removed_everywhere(docs, texts):
    split = {k: (t or "").encode().split() for k, t in texts.items()}
    window = 12
    seen = Counter(tuple(w[i:i + window]) for w in split.values() for i in range(len(w) - window + 1))
    found = rows(substrings.remove_repeats(docs, window))
    for k, words in split.items():
        gone = {j for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for j in range(i, i + window)}
        if k != 5:
            assert found[k]["kept_text"].encode() == b" ".join(w for j, w in enumerate(words) if j not in gone)
            assert (found[k]["n_words"], found[k]["n_removed"]) == (len(words), len(gone))


def test_near_duplicate_groups_equal_all_pairs(docs, texts):
    prints = {k: simhash.fingerprint((t or "").encode()) for k, t in texts.items() if k != 5}
    found = rows(simhash.near_duplicates(docs))
    group = {k: k for k in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    assert {k: found[k]["component_id"] for k in prints} == group
    assert found[42]["component_id"] == found[43]["component_id"] == 2


def test_large_groups_of_near_fingerprints_are_regrouped():
    rng = np.random.default_rng(5)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), False)) for _ in range(500)]
    values = np.unique(np.array([int(rng.integers(1 << 62)) * (k % 2) ^ f for k, f in enumerate(flips)], np.uint64))
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 4)
    same = np.zeros(len(values), np.uint64)
    assert (simhash.links_within(values, same, same, 4, direct=300) == simhash.roots(np.arange(len(values)), a, b)).all()


def test_benchmark_windows_and_short_items(spark, docs, texts):
    items = [("a", " ".join(f"P{k}" for k in range(10, 40))), ("b", "over under"), ("c", None), ("d", "..."),
             ("e", " ".join(f"p{k}!" for k in range(20, 36))), ("f", "again " * 14)]
    table = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for name, text in items:
        words = decontaminate.words((text or "").encode())
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(name)
    for max_words in (200_000, 20):  # in one pass, and in several
        found = rows(decontaminate.with_contamination(decontaminate.find_benchmark_text(docs, table, max_words=max_words)))
        for k, text in texts.items():
            words, hit, names = decontaminate.words((text or "").encode()), set(), set()
            for window, owners in windows.items():
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i:i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        names |= owners
            if k != 5:
                assert (found[k]["n_words"], found[k]["n_hit"], found[k]["items"]) == (len(words), len(hit), sorted(names))
                assert found[k]["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_packed_pieces_hold_every_token_once(docs, texts):
    ids = packing.load_word_ids(tokenizer("word_bpe_49k.json")).tokenizer
    pieces = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), window=256, shard_bytes=2000).collect()
    for k, text in texts.items():
        own = sorted((p for p in pieces if p["doc_id"] == (None if k == 5 else k)), key=lambda p: p["start"])
        assert [i for p in own for i in p["ids"]] == [*ids.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(p["ids_crc32"] == crc32(np.array(p["ids"], "<u4").tobytes()) for p in own)
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled[p["sequence_id"]]
        filled[p["sequence_id"]] += p["length"]
    assert all(n <= 256 and n & (n - 1) == 0 for n in filled.values())


def test_related_documents_are_packed_together_wherever_they_are(spark):
    # Made-up documents of 60 subjects; those of one subject are far apart in the input.
    rng = random.Random(4)
    data = [(k, " ".join(rng.sample([f"s{k % 60}w{j}" for j in range(30)], 26) + rng.choices(DIGITS, k=20))) for k in range(600)]
    df = spark.createDataFrame(data, "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(df, tokenizer("word_bpe_49k.json"), window=1024, shard_bytes=8000).collect()
    order = [p["doc_id"] for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])) if p["start"] == 0]
    assert sorted(order) == list(range(600))
    assert sum(a % 60 == b % 60 for a, b in zip(order, order[1:])) > 300


def test_word_probabilities(docs, texts):
    tokens = {k: (t or "").lower().encode().split() + [None] for k, t in texts.items() if k != 5 and "Größe" not in (t or "")}
    training = docs.where("doc_id % 2 = 0 and text is not null and not text like '%Größe%'")
    counts = Counter(w for k, words in tokens.items() if k % 2 == 0 and texts[k] is not None for w in words)
    total, distinct = sum(counts.values()), len(counts)
    found = rows(maxent.score_texts(docs, training))
    for k, words in tokens.items():
        assert (found[k]["n_tokens"], found[k]["train_tokens"]) == (len(words), total)
        assert found[k]["n_known"] == sum(counts[w] > 0 for w in words)
        assert found[k]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert found[k]["score"] < 0 or len(words) == 1


def test_languages(spark, docs):
    # Made-up training texts of two languages.
    known = spark.createDataFrame([("the cat and the dog that were there", "en"), ("der hund und die katze nicht auf dem dach", "de"),
                                   (None, "fr"), ("ignored", None)], "text string, lang string")
    asked = spark.createDataFrame([(1, "the other dog"), (2, "nicht der andere hund"), (3, None), (4, "12 !?"), (5, "")],
                                  "doc_id long, text string")
    profiles = language.learn_profiles(known)
    found = rows(language.identify_language(asked, profiles))
    assert [found[k]["lang_pred"] for k in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in language.identify_language(asked, profiles.limit(0)).collect()} == {"und"}


def test_toxicity_learns_from_positive_and_unlabelled_texts(spark):
    rng = random.Random(1)
    # Made-up texts: a toxic one holds the word "grumble"; a third of the toxic ones are confirmed.
    data = []
    for k in range(1200):
        toxic = k % 5 == 0
        words = rng.choices(DIGITS, k=30) + ["grumble"] * toxic
        rng.shuffle(words)
        data.append((k, " ".join(words), toxic and k % 15 == 0 or None, toxic))
    df = spark.createDataFrame([*data, (-1, None, None, False)], "doc_id long, text string, confirmed boolean, toxic boolean")
    found = toxicity.score_toxicity(df, toxicity.fit_toxicity(toxicity.training_sample(df, "confirmed"), "confirmed", 0.2)).collect()
    assert all((r["score"] >= 0.5) == r["toxic"] for r in found)
    nothing = toxicity.fit_toxicity(df.limit(0), "confirmed", 0.2)
    assert {round(r["score"], 6) for r in toxicity.score_toxicity(df, nothing).collect()} == {0.2}


def test_licences_in_other_spellings(spark):
    mit = next(t for name, t in licenses.KNOWN_TEXTS if name == "MIT" and "hereby" in t)
    changed = mit.replace("MIT License\n", "MIT LICENCE\n\nCopyright (c) 2020 Somebody Made Up\n").replace("copyright", "Copyright ").upper()
    data = [(1, changed), (2, "released under the MIT licence"), (3, mit + " And more."), (4, None), (5, "...")]
    found = rows(licenses.find_licenses(spark.createDataFrame(data, "doc_id long, text string"), licenses.known_licenses(spark)))
    assert {k: r["license_id"] for k, r in found.items()} == {1: "MIT", 2: "MIT", 3: None, 4: None, 5: None}


def test_whole_copies_of_common_licences(spark):
    texts = {}
    for name, text in licenses.common_licenses():
        texts[name] = max(texts.get(name, ""), text, key=len)
    mit = next(t for name, t in licenses.KNOWN_TEXTS if name == "MIT" and "hereby" in t)
    bare, apache, gpl = mit.replace("MIT License\n", ""), texts["Apache-2.0"], texts["GPL-2.0-only"]
    # Made-up copyright lines, with and without a year.
    data = {"MIT": [bare, "Copyright (c) Some Company\n" + bare, "Copyright Some Company, Inc.\n" + bare],
            "Apache-2.0": [apache, apache[apache.index("TERMS AND"):], apache[:apache.index("APPENDIX")]],
            "GPL-2.0-only": [gpl, gpl[gpl.index("Preamble"):], gpl[:gpl.index("How to Apply")]],
            "BSD-3-Clause": ["Copyright (c) Some Company\nAll rights reserved.\n" + texts["BSD-3-Clause"].split("License", 1)[-1].split("reserved.")[-1]],
            "MPL-2.0": [texts["MPL-2.0"]], None: [apache[:5000], gpl[5000:], bare[:300]]}
    asked = [(name, text) for name, some in data.items() for text in some]
    found = licenses.find_licenses(spark.createDataFrame(asked, "expected string, text string"), licenses.known_licenses(spark))
    assert [(r["expected"], r["license_id"]) for r in found.collect() if r["expected"] != r["license_id"]] == []


def test_pipeline_stages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.union(docs.limit(1).select(F.lit(-1).cast("long"), F.lit(None).cast("string"), "lang", "source", "n_chars"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd, folder)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= odd.count()
    sequences = corpus_pipeline.run(spark, folder)
    assert sequences.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_pipeline_keeps_one_of_repeated_rows_and_rows_without_an_id(spark):
    # Made-up documents: one row three times, another text under the same id, and texts without an id.
    rng = random.Random(8)
    a, b, c, d = (" ".join(rng.choice(DIGITS) + str(rng.randrange(1000)) for _ in range(80)) for _ in range(4))
    data = [(7, a), (7, a), (7, a), (7, b), (None, c), (None, c), (None, d), (9, d)]
    docs = spark.createDataFrame([(k, t, "en", "made up", len(t)) for k, t in data],
                                 "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    kept = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(7, a), (7, b), (None, c), (9, d)])


def test_pipeline_keeps_texts_with_letters_when_no_language_is_known(spark):
    data = [(1, "some words"), (2, "12 !?"), (3, None), (4, "日本")]
    docs = spark.createDataFrame(data, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    assert set(rows(corpus_pipeline.keep_known_languages(spark, docs, ""))) == {1, 4}


def test_document_digests_match_their_texts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    whole = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in substrings.document_repeats(spark, folder).where("n_removed = 0").collect():
        assert r["kept_sha256"] == hashlib.sha256(b" ".join(whole[r["doc_id"]].encode().split())).hexdigest()
