"""Counting the tokens of every text with a compiled vocabulary."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.batches import add_text_columns
from sylva.llm.transducer import TokenTransducer
from sylva.sources.tables import table_path

_TRANSDUCERS: dict[str, TokenTransducer] = {}


def load_transducer(model_path: str) -> TokenTransducer:
    """The transducer of a SentencePiece BPE model, compiled once per process.

    Models whose normaliser changes texts, or that read some pieces as user-defined symbols, are refused.
    """
    if model_path not in _TRANSDUCERS:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = {model.id_to_piece(k): model.get_score(k) for k in range(model.get_piece_size())
                  if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))}
        transducer = TokenTransducer(pieces)
        probes = ["  Two  spaces ", "ﬁ Å é\t\n", "<s>", "日本", "".join(sorted(pieces, key=len)[-20:])]
        if transducer.count(probes).tolist() != [len(x) for x in model.encode(probes, num_threads=1)]:
            raise ValueError(f"{model_path} is not a plain byte-fallback BPE model")
        _TRANSDUCERS[model_path] = transducer
    return _TRANSDUCERS[model_path]


def count_tokens(df: DataFrame, model_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` of each text; a null or empty text has none.

    Counts equal those of the SentencePiece library without begin, end or added tokens. The
    model file must lie at the same path on every executor. Other columns pass unchanged;
    those named like a new one are replaced.
    """
    def start():
        transducer = load_transducer(model_path)

        def compute(texts: list[bytes]) -> list[pa.Array]:
            counts = transducer.count([t.decode("utf-8", "replace") for t in texts])
            return [pa.array([len(t) for t in texts], pa.int64()), pa.array(counts, pa.int64())]

        return compute

    return add_text_columns(df, start, {"n_bytes": T.LongType(), "n_tokens": T.LongType()}, text, keep)


def document_token_counts(spark: SparkSession, folder: str, limit: int = 4096,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, marking those longer than a context of `limit` tokens."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(spark.read.parquet(table_path(folder, "documents")), model, keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
