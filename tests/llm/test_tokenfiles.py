"""Token files: every answer of a wavelet matrix against the plain ids, and an exact round trip of odd texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sylva.llm import tokenfiles as tf
from sylva.llm.bytetokens import ByteTokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("length,largest", [(0, 1), (1, 0), (3, 0), (511, 7), (512, 9), (5000, 50_000)])
def test_wavelet_matrix_answers_like_the_plain_ids(length, largest):
    ids = np.random.default_rng(length).integers(0, largest + 1, length).astype(np.uint32)
    matrix, documents = tf.WaveletMatrix.load(tf.WaveletMatrix.build(ids).dump([("a", length)]))
    assert documents == [["a", length]]
    assert matrix.decode().tolist() == ids.tolist()
    for position in {0, length // 3, length - 1} & set(range(length)):
        token = int(ids[position])
        assert matrix.access(position) == token
        assert matrix.count(token, 1, position) == (ids[1:position] == token).sum()
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places)
        assert [matrix.position(token, n) for n in {0, len(places) - 1}] == [places[n] for n in {0, len(places) - 1}]
    assert matrix.count(largest + 1) == 0
    with pytest.raises(IndexError):
        matrix.position(largest + 1, 0)


LIBRARY, WORDS = Tokenizer.from_file(PATH), ByteTokens(PATH, max_words=50)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([" ", "  ", "\n", "\t", "a", "B!", "'s", "don't", "\x1c", "\x85", "\xa0", "1²", "é", "é",
                                 "日本", "<|endoftext|>", "_", "\r\n", "🎉"]) | st.characters(codec="utf-8"), max_size=12))
def test_words_give_the_ids_of_the_whole_text(parts):
    text = "".join(parts)
    assert np.frombuffer(WORDS.encode(text), np.uint32).tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def test_round_trip(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tf, "FILE_TOKENS", 50)
    texts = {5: "one two", 1: None, 9: "", 3: "words " * 400, None: "no id", 4: "Ünïcode 🎉", 7: "one two"}
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in texts.items()] + [(5, "one two", 1, "x")],
                                 "doc_id long, text string, start int, ids string")
    files = tf.write_token_files(docs, PATH, str(tmp_path))
    got = tf.read_token_files(files, str(tmp_path), docs.schema["doc_id"].dataType).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 1, 3, 4, 5, 5, 7, 9]
    start = 0
    for row in got:
        ids = LIBRARY.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    everything = np.concatenate([np.frombuffer(r.ids, "<u4") for r in got])
    wanted = [2, int(everything[3]), 50_000]
    found = tf.find_tokens(files, str(tmp_path), wanted).groupBy("token").agg(F.sum("n"), F.min("first")).collect()
    assert set(map(tuple, found)) == {(t, (everything == t).sum(), np.flatnonzero(everything == t)[0])
                                      for t in wanted if t in everything}
    none = tf.write_token_files(docs.limit(0), PATH, str(tmp_path / "none"))
    assert tf.read_token_files(none, str(tmp_path / "none"), docs.schema["doc_id"].dataType).count() == 0


def test_document_checksums(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {r.doc_id: r for r in tf.document_token_files(spark, folder).collect()}
    start = 0
    for doc_id, text in sorted(map(tuple, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())):
        ids = np.array(LIBRARY.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(got[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from([" ", "  ", "\n", " a", "B!", "é,", "×.", "ė;", "don't", "5%", "\xa0", " 日本", " Öl", "x", "<|endoftext|>"]),
                         max_size=6).map("".join), max_size=6))
def test_many_texts_give_the_ids_of_each(texts):
    ids, sizes = WORDS.encode_texts([t.encode() for t in texts], [2])
    each = [LIBRARY.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert (ids.tolist(), sizes.tolist()) == ([i for e in each for i in e], [len(e) for e in each])


def test_white_space_before_an_added_token_stays_together():
    text = "\n\n<|endoftext|>"
    assert np.frombuffer(WORDS.encode(text), "<u4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def test_new_words_are_learned_together(monkeypatch):
    table, learned = ByteTokens(PATH), []
    monkeypatch.setattr(table, "learn", lambda words: (learned.append(len(words)), ByteTokens.learn(table, words)))
    text = " ".join(f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst")
    for _ in range(2):
        table.encode(text)
    assert learned == [100]
