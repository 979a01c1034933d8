"""What the first and fourth stage of the corpus pipeline do to documents. All texts are made up for these tests."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, spans string"
FILLER = " ".join(f"word{k}" for k in range(600))
ITEM = "what is the capital city of the small country between the two high mountains"


def document(doc_id, text, lang=None):
    return doc_id, text, lang, "s", None if text is None else len(text), 7, "own"


def test_missing_languages_are_filled_in(spark):
    english, german = "the cat and the dog were in the house with them ", "der hund und die katze sind nicht im haus "
    docs = spark.createDataFrame(
        [document(k, (english, german)[k % 2] * 3, ("en", "de")[k % 2]) for k in range(20)]
        + [document(20, english), document(21, german), document(22, "123"), document(23, None)], SCHEMA)
    kept = {r.doc_id: r for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert (kept[20].lang, kept[21].lang, kept[0].lang) == ("en", "de", "en")
    assert set(kept) == set(range(22)) and {(r.score, r.spans) for r in kept.values()} == {(7, "own")}


def test_benchmark_passages_are_cut_from_kept_documents(spark, tmp_path):
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [document(1, f"Before, é {ITEM.upper()}? After. {FILLER}"), document(2, f"{ITEM} and more"),
            document(3, FILLER + " É."), document(4, None), document(5, f"{FILLER} {ITEM}")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id: r for r in corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path)).collect()}
    assert {k: r.text for k, r in kept.items()} == {1: f"Before, é After. {FILLER}", 3: FILLER + " É.", 4: None, 5: FILLER + " "}
    assert all(r.text is None or r.n_chars == len(r.text) for r in kept.values())
    assert {(r.score, r.spans) for r in kept.values()} == {(7, "own")}
