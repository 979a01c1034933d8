"""Language identification by rank-order n-gram profiles.

A language's profile ranks its most frequent n-grams of one to three letters. A document's own
ranking is compared with each profile by out-of-place distance: the sum of rank differences,
with the largest possible one for n-grams that the profile lacks.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.batches import add_text_columns, remainder, text_bytes, text_slices
from sylva.sources.tables import table_path

UNDETERMINED = "und"


@cache
def _letter_symbols() -> np.ndarray:
    """Each letter's symbol, 1 to 510, by code point; 0 for all other characters."""
    return np.array([1 + code % 510 if chr(code).isalpha() else 0 for code in range(0x110000)], np.int32)


def ngrams(text: bytes) -> np.ndarray:
    """All n-grams of one to three letters as numbers; a word's edges count as a sign of their own."""
    codes = np.frombuffer(f" {text.decode('utf-8', 'replace').lower()} ".encode("utf-32-le"), np.uint32)
    s = _letter_symbols()[codes]
    pairs, triples = s[:-1] << 9 | s[1:], s[:-2] << 18 | s[1:-1] << 9 | s[2:]
    return np.concatenate([s[s > 0], pairs[pairs > 0] | 1 << 27, triples[s[1:-1] > 0] | 2 << 27])


def _count_ngrams(lang: str, batches):
    for part in text_slices(batches, "text"):
        by_lang = defaultdict(list)
        for name, text in zip(part.column(lang).to_pylist(), text_bytes(part, "text")):
            by_lang[name].append(ngrams(text))
        for name, grams in by_lang.items():
            gram, n = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram), pa.string()), pa.array(gram, pa.int32()),
                                              pa.array(n, pa.int64())], names=["lang", "gram", "n"])


def learn_profiles(df: DataFrame, text: str = "text", lang: str = "lang", size: int = 400) -> DataFrame:
    """The `size` most frequent n-grams of each language with their rank from 0.

    Rows without a language are left out. Ties rank the smaller n-gram number first.
    """
    known = df.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    counts = known.mapInArrow(partial(_count_ngrams, "lang"), "lang string, gram int, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size)
            .select("lang", "gram", "rank"))


class ProfileMatcher:
    """Compares texts with language profiles given as (language, n-gram, rank) rows."""

    def __init__(self, profiles: list[tuple[str, int, int]], size: int):
        self.size = size
        self.langs = sorted({lang for lang, _, _ in profiles})
        self.grams = np.array(sorted({gram for _, gram, _ in profiles}), np.int32)
        self.ranks = np.full((len(self.langs), len(self.grams) + 1), -1, np.int64)
        place = {lang: k for k, lang in enumerate(self.langs)}
        for lang, gram, rank in profiles:
            self.ranks[place[lang], np.searchsorted(self.grams, gram)] = rank

    def match(self, text: bytes) -> tuple[str, float]:
        """The nearest language and 1 less its distance as a share of the largest possible."""
        grams = np.sort(ngrams(text))
        if not len(grams) or not self.langs:
            return UNDETERMINED, 0.0
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        counts = np.diff(first, append=len(grams))
        # One number orders by falling count, then by n-gram.
        order = np.sort(((1 << 32) - counts.astype(np.int64)) << 30 | grams[first])[:self.size]
        top = (order & (1 << 30) - 1).astype(np.int32)
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[:, at]
        out = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top)))).sum(axis=1)
        best = int(out.argmin())
        return self.langs[best], float(1 - out[best] / (self.size * len(top)))


def identify_language(df: DataFrame, profiles: DataFrame, text: str = "text", size: int = 400,
                      keep: list[str] | None = None) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) to each row by the nearest profile.

    Null texts and texts without a letter, or any text when there are no profiles, get `und` and 0.
    Equal distances take the language first in order. Profiles have at most `size` rows a language,
    so they are small enough to send to every executor. Columns named like a new one are replaced.
    """
    rows = [tuple(r) for r in profiles.select("lang", "gram", "rank").collect()]
    matcher = df.sparkSession.sparkContext.broadcast(ProfileMatcher(rows, size))

    def start():
        def compute(texts: list[bytes]) -> list[pa.Array]:
            found = list(map(matcher.value.match, texts))
            return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        return compute

    return add_text_columns(df, start, {"lang_pred": T.StringType(), "score": T.DoubleType()}, text, keep)


def document_languages(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Predicted language of every document; one fold in `folds` is held out of the profiles."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    profiles = learn_profiles(docs.where(remainder(F.col("doc_id"), folds) != 0))
    return identify_language(docs, profiles, keep=["doc_id"]).select(
        "doc_id", (remainder(F.col("doc_id"), folds) == 0).alias("held_out"), "lang_pred", "score")
