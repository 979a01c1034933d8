"""Log-probabilities of texts under a hashed maximum-entropy language model.

The model factors each word into its class and the word within the class. The class follows from
a softmax over hashed features of the words before: the last word, the one before it (a skip
feature) and both their classes. The word within its class follows its corpus count. Classes are
word endings, so that words never seen have one too.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from sylva.llm.batches import LOWER_ASCII, remainder, text_bytes, text_slices
from sylva.llm.exchange import in_blocks, parts_of, per_block, text_volume
from sylva.llm.vocabulary import Counts, count_keys, look_up
from sylva.llm.wordhash import SPLIT, hash_words, pieces
from sylva.sources.tables import table_path

CLASSES = 64
BUCKETS = 1 << 13
FEATURES = 2 * BUCKETS + CLASSES * CLASSES
END = np.uint64(0)  # the end of a text: the only member of class 0
BATCH = 8192  # tokens of one gradient step


WORDS = bytes(SPLIT[b] for b in LOWER_ASCII)
MARK = np.isin(np.arange(256), list(b".,;:!?"))
# The class (1-63) of each ending: two bytes, then one, then none.
ENDING_CLASS = np.array([1 + xxh64_intdigest(e) % 63 for e in (*(n.to_bytes(2) for n in range(1 << 16)), *(bytes([n]) for n in range(256)), b"")],
                        np.uint64)


def _classes(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The class of each word by its last two bytes before any punctuation."""
    letter = np.maximum.accumulate(np.where(MARK[text], 0, np.arange(len(text))))
    last = letter[end - 1]  # before the start if there is only punctuation
    final = text[last].astype(np.int64)
    ending = np.where(last > start, text[last - 1] * np.int64(256) + final, np.where(last == start, final + (1 << 16), (1 << 16) + 256))
    return ENDING_CLASS[ending]


def token_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words of some texts, each text followed by END, and the number of tokens of each.

    A word's 64-bit key has its class in the last six bits.
    """
    keys, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for text, start, end, words in pieces(texts, WORDS):
        found = hash_words(text, start, end) & ~np.uint64(63) | _classes(text, start, end)
        keys.append(np.insert(found, np.cumsum(words), END))
        lengths.append(words + 1)
    return np.concatenate(keys), np.concatenate(lengths)


def context_features(keys: np.ndarray) -> np.ndarray:
    """The three features of each token; a text starts after the END of the one before."""
    last = np.concatenate([[END], keys[:-1]])
    skip = np.concatenate([[END], last[:-1]])
    skip[last == END] = END
    classes = (last & np.uint64(63)) * np.uint64(CLASSES) + (skip & np.uint64(63))
    bucket = np.uint64(BUCKETS)
    return np.stack([(last >> np.uint64(6)) % bucket, (skip >> np.uint64(6)) % bucket + bucket,
                     classes + np.uint64(2) * bucket]).astype(np.int64)


def class_odds(weights: np.ndarray, bias: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unnormalised probabilities of all classes for each token, and their sums."""
    odds = weights[features[0]]
    for feature in features[1:]:
        odds += weights[feature]
    odds += bias
    odds -= odds.max(axis=1, keepdims=True)
    np.exp(odds, out=odds)
    return odds, odds.sum(axis=1)


def sums_by_feature(slope: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a batch, and for each the sum of its tokens' slopes (given by class, then token)."""
    order = np.argsort(feature.astype(np.uint16), kind="stable")
    new = np.diff(feature[order], prepend=-1) > 0
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    rows = feature[order[new]]
    # counting one class at a time keeps all that it touches in the processor's cache
    return rows, np.stack([np.bincount(place, of_class, len(rows)) for of_class in slope], axis=1).astype(np.float32)


def _train(start, rate: float, batches):
    """One pass of gradient steps over a partition; returns the changed weights."""
    weights, bias = start.value[0].copy(), start.value[1]
    squares, tokens = np.full(FEATURES, 1e-2, np.float32), 0
    for part in text_slices(batches, "text_", 1 << 20):
        keys, _ = token_keys(text_bytes(part, "text_"))
        features, classes = context_features(keys), (keys & np.uint64(63)).astype(np.int64)
        for a in range(0, len(keys), BATCH):
            batch = features[:, a:a + BATCH]
            slope, total = class_odds(weights, bias, batch)
            slope /= -total[:, None]
            slope[np.arange(len(slope)), classes[a:a + BATCH]] += 1
            by_class = np.ascontiguousarray(slope.T, np.float64)
            for feature in batch:
                rows, total = sums_by_feature(by_class, feature)
                squares[rows] += (total ** 2).sum(axis=1)
                weights[rows] += rate * total / np.sqrt(squares[rows])[:, None]
        tokens += len(keys)
    if tokens:
        change = (weights - start.value[0]).astype(np.float16).reshape(-1, 512 * CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(change)), pa.int32()), pa.array([tokens] * len(change), pa.int64()),
                                          pa.array([c.tobytes() for c in change], pa.binary())], names=["part", "tokens", "change"])


def _average(table):
    """The mean change of one part of the weights over all partitions, by their tokens."""
    tokens = table["tokens"].to_numpy()
    total = np.zeros(512 * CLASSES, np.float32)
    for share, change in zip((tokens / tokens.sum()).tolist(), table["change"].to_pylist()):
        total += share * np.frombuffer(change, np.float16)
    return pa.table({"part": table["part"][:1], "tokens": pa.array([tokens.sum()]), "change": pa.array([total.tobytes()], pa.binary())})


def fit_classes(training: DataFrame, bias: np.ndarray, rounds: int = 2, rate: float = 0.3) -> np.ndarray:
    """Weights of the class softmax. Every text of `training` (columns `text_`, `round_`) is used in one round.

    In a round, each partition takes gradient steps from the shared weights; their mean change is applied.
    """
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    schema = "part int, tokens long, change binary"
    for k in range(rounds):
        start = training.sparkSession.sparkContext.broadcast((weights, bias))
        steps = training.where(F.col("round_") == k).select("text_").mapInArrow(partial(_train, start, rate), schema)
        weights = weights.reshape(-1, 512 * CLASSES).copy()
        for row in steps.groupBy("part").applyInArrow(_average, schema).collect():
            weights[row["part"]] += np.frombuffer(row["change"], np.float32)
        weights = weights.reshape(FEATURES, CLASSES)
    return weights


def _class_totals(batches):
    for batch in batches:
        for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
            classes = (np.frombuffer(keys, np.uint64) & np.uint64(63)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(range(CLASSES), pa.int32()), pa.array(np.bincount(classes, minlength=CLASSES), pa.int64()),
                pa.array(np.bincount(classes, np.frombuffer(counts, np.uint32), CLASSES).astype(np.int64))],
                names=["class", "words", "tokens"])


def _score(model, names: list[str], block: int, table: pa.Table, found: pa.Table) -> pa.Table:
    weights, bias, words, tokens = model.value
    counts, out = Counts(found), []
    inside = np.log(tokens + words + 1)
    for part, texts in parts_of(table):
        keys, lengths = token_keys(texts)
        seen = counts.of(keys)
        features, classes = context_features(keys), (keys & np.uint64(63)).astype(np.int64)
        score = np.log(seen + 1.0) - inside[classes]
        for a in range(0, len(keys), BATCH):
            odds, total = class_odds(weights, bias, features[:, a:a + BATCH])
            own = odds[np.arange(len(odds)), classes[a:a + BATCH]]
            score[a:a + BATCH] += np.log(np.maximum(own, 1e-38) / total)
        starts = np.cumsum(lengths) - lengths
        base = np.log10((seen + 1.0) / (tokens.sum() + words.sum() + 1))
        columns = [part.column(k) for k in range(2, part.num_columns)]
        out.append(pa.table([*columns, pa.array(lengths, pa.int64()), pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts)),
                             pa.array([int(tokens.sum())] * len(texts), pa.int64()), pa.array(np.add.reduceat(base, starts)),
                             pa.array(np.add.reduceat(score, starts) / np.log(10))], names=names))
    return pa.concat_tables(out)


def score_texts(df: DataFrame, training: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Score the texts of `df` under a model learned from all texts of `training`.

    Words part at ASCII white space and A-Z count as a-z; every text ends with one more token. Adds
    `n_tokens`, `n_known` (tokens that training has), `train_tokens`, `base_score` (log10 probability
    by smoothed word counts alone) and `score` (by the model). Null texts count as empty and have the
    end token only. Without training texts all words are unknown. Columns named like a new one are replaced.
    """
    new = {"n_tokens": T.LongType(), "n_known": T.LongType(), "train_tokens": T.LongType(),
           "base_score": T.DoubleType(), "score": T.DoubleType()}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField(n, t) for n, t in new.items()])
    volume = text_volume(df, text)
    shards = volume // (64 << 20) + 1
    rounds = 2
    learned = training.select(training[text].alias("text_"), F.pmod(F.xxhash64(training[text]), F.lit(rounds)).alias("round_"))
    vocabulary = count_keys(learned.select("text_"), lambda b: token_keys(text_bytes(b, "text_"))[0], shards)
    totals = (vocabulary.mapInArrow(_class_totals, "class int, words long, tokens long")
              .groupBy("class").agg(F.sum("words").alias("words"), F.sum("tokens").alias("tokens")).collect())
    words, tokens = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in totals:
        words[row["class"]], tokens[row["class"]] = row["words"], row["tokens"]
    bias = np.log((tokens + 1) / (tokens + 1).sum()).astype(np.float32)
    model = df.sparkSession.sparkContext.broadcast((fit_classes(learned, bias, rounds), bias, words, tokens))
    blocks = in_blocks(df, volume, text, kept)
    known = look_up(blocks, lambda t: np.concatenate([np.unique(token_keys(x)[0]) for _, x in parts_of(t)]), vocabulary, shards)
    return per_block(blocks, partial(_score, model, schema.names), schema, known)


def document_scores(spark: SparkSession, folder: str, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Log10 probability of every document, by a model that has not seen one fold of them."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    fold = remainder(F.col("doc_id"), folds)
    scored = score_texts(docs, docs.where(fold != held_out), keep=["doc_id"])
    return scored.select("doc_id", (fold == held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
