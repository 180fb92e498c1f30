"""Packing of token sequences: whole documents placed side by side in sequences of a fixed length.

A sequence is a bin with three capacities: tokens, documents and attention cost (the sum of squared lengths, as
attention stays within a document). Pieces are placed from the longest to the shortest. Each goes to the open bin that
it fills best under every constraint, by the smallest weighted norm of what remains or by the largest weighted
dot product of the piece's needs with what remains.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.ragged import small_batches
from cardlens.llm.store import save_table
from cardlens.llm.tokens import spaced_words_of, text_encoder, tokenizer_path
from cardlens.session import ship_package
from cardlens.sources.tables import table_path

WEIGHTS = (1.0, 0.05, 0.05)  # of tokens, documents and attention cost, each as a share of its capacity


def best_fit(lengths: np.ndarray, tokens: int, documents: int, cost: float, rule: str = "norm", weights: tuple = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each piece. ``rule`` is "norm" or "dot". A piece that fits no empty bin raises."""
    needs = np.stack([lengths / tokens, np.full(len(lengths), 1 / documents), lengths.astype(float) ** 2 / cost])
    if len(lengths) and needs.max() > 1 + 1e-9:
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    scale = np.array(weights)[:, None]
    free = np.empty((3, len(lengths)))  # of the open bins, which fill the first columns
    number, filled = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    n_open, n_bins = 0, 0
    shortest = lengths.min(initial=1) / tokens
    for i in np.argsort(-lengths, kind="stable"):
        need = needs[:, i : i + 1]
        at = -1
        if n_open:
            fits = np.flatnonzero((free[:, :n_open] >= need - 1e-12).all(axis=0))
            if len(fits):
                left = free[:, fits]
                score = (scale * (left - need) ** 2).sum(axis=0) if rule == "norm" else -(scale * left * need).sum(axis=0)
                at = fits[np.argmin(score)]
        if at < 0:
            at, n_open, n_bins = n_open, n_open + 1, n_bins + 1
            free[:, at], number[at], filled[at] = 1, n_bins - 1, 0
        bins[i], offsets[i] = number[at], filled[at]
        free[:, at] -= need[:, 0]
        filled[at] += lengths[i]
        if free[0, at] < shortest - 1e-12 or free[1, at] < 1 / documents - 1e-12:  # full: the last open bin takes its place
            n_open -= 1
            free[:, at], number[at], filled[at] = free[:, n_open], number[n_open], filled[n_open]
    return bins, offsets


def cut_documents(docs: DataFrame, tokenizer: str, tokens: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``tokens`` ids: row, doc_id, piece, start, length, ids_crc32.

    Each document ends with ``end_id``. Only a longer one is cut, and its first piece takes what the full ones leave.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, spaced_words_of)
        for batch in small_batches(batches, 1, 4 << 20):
            ids, offsets = encoder.look_up(batch.column(1))
            out = []
            for row, doc_id in enumerate(batch.column(0).to_pylist()):
                own = np.append(ids[offsets[row] : offsets[row + 1]], np.uint32(end_id)).astype("<u4")
                ends = np.arange(len(own) % tokens or tokens, len(own) + 1, tokens)
                for piece, end in enumerate(ends.tolist()):
                    start = ends[piece - 1].item() if piece else 0
                    out.append((doc_id, piece, start, end - start, zlib.crc32(own[start:end])))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), [pa.int64(), pa.int32(), *[pa.int64()] * 3])], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame, tokenizer: str, tokens: int = 1024, end_id: int = 2, documents: int | None = None, cost: float | None = None,
    rule: str = "norm", pool: int = 30_000, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Place all documents in sequences of ``tokens`` ids: the pieces with sequence_id and offset.

    ``documents`` and ``cost`` bound the documents and the attention cost of a sequence; by default neither binds.
    Pieces that fill a sequence take one each. The others are dealt by a hash to pools of about ``pool`` pieces, each
    packed on its own, so no task holds more than its pool however large the corpus is. A null text is an empty one
    and takes the place of its end id; null and repeated ids are packed like any other. No documents: no rows.
    """
    documents, cost = documents or tokens, cost or float(tokens) ** 2
    pieces = save_table(cut_documents(docs, tokenizer, tokens, end_id, id_col, text_col), "pieces")
    full = F.col("length") == tokens
    pools = max(1, -(-pieces.where(~full).count() // pool))
    dealt = pieces.where(~full).withColumn("pool", F.pmod(F.xxhash64("doc_id", "ids_crc32", F.monotonically_increasing_id()), F.lit(pools)))
    # pandas would round whole numbers beside a null, so a missing id is marked instead.
    dealt = dealt.withColumn("has_id", F.col("doc_id").isNotNull()).fillna(0, "doc_id")

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "ids_crc32"], ascending=[False, True, True], ignore_index=True)
        bins, offsets = best_fit(rows["length"].to_numpy(), tokens, documents, cost, rule)
        return rows.assign(sequence_id=bins * pools + rows["pool"], offset=offsets).drop(columns="pool")

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    packed = dealt.groupBy("pool").applyInPandas(pack, f"{schema}, has_id boolean")
    packed = packed.withColumn("doc_id", F.when(F.col("has_id"), F.col("doc_id"))).drop("has_id")
    alone = pieces.where(full).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)


def run_sequence_packing(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents in sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), tokenizer or tokenizer_path("byte_bpe_50k.json"))
