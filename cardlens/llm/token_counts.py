"""Token counts of whole texts under a byte-pair vocabulary, without making the tokens.

All distinct stretches of a batch merge in step: in each pass every stretch applies its own lowest-ranked pair, at all
places at once, as array operations over the whole batch. What is left of a stretch when no pair merges is its count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.bytebpe import ByteVocabulary, byte_vocabulary
from cardlens.llm.ragged import offsets_of, small_batches
from cardlens.llm.tokens import PieceMemo, spaced_words_of, tokenizer_path
from cardlens.session import ship_package
from cardlens.sources.tables import table_path

NO_RANK = np.iinfo(np.int64).max


class MergeTable:
    """Merge ranks by pair, looked up for whole arrays."""

    def __init__(self, vocabulary: ByteVocabulary):
        keys = np.fromiter(vocabulary.ranks, np.int64, len(vocabulary.ranks))
        order = np.argsort(keys)
        self.keys, self.values, self.merged = np.append(keys[order], NO_RANK), np.append(order, -1), vocabulary.merged

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.searchsorted(self.keys, pairs)
        return np.where(self.keys[at] == pairs, self.values[at], NO_RANK)


def merged_lengths(symbols: np.ndarray, starts: np.ndarray, table: MergeTable) -> np.ndarray:
    """How many symbols each sequence (flat, with offsets) has once no pair of it merges."""
    lengths = np.diff(starts)
    row = np.repeat(np.arange(len(lengths)), lengths)
    rank = np.full(len(symbols), NO_RANK)  # of the pair that begins at each symbol
    inside = np.flatnonzero(row[:-1] == row[1:])
    rank[inside] = table.ranks(symbols[inside], symbols[inside + 1])
    while len(symbols):
        heads = np.flatnonzero(np.diff(row, prepend=-1))
        lowest = np.minimum.reduceat(rank, heads)
        sizes = np.diff(heads, append=len(row))
        busy = np.repeat(lowest != NO_RANK, sizes)
        lowest = np.repeat(lowest, sizes)[busy]
        symbols, row, rank = symbols[busy], row[busy], rank[busy]
        hit = np.flatnonzero(rank == lowest)
        if not len(hit):
            break
        # A symbol repeated makes overlapping pairs: of a run of them every second one merges, from the left.
        run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
        hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))) % 2 == 0]
        symbols[hit] = table.merged[rank[hit]]
        np.subtract.at(lengths, row[hit], 1)
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[hit] = True
        changed[hit[hit > 0] - 1] = True
        changed[np.maximum(hit - 2, 0)] = True  # the symbol before may have merged away
        symbols, row, rank, changed = symbols[keep], row[keep], rank[keep], np.flatnonzero(changed[keep])
        rank[changed] = NO_RANK
        changed = changed[changed + 1 < len(symbols)]
        changed = changed[row[changed] == row[changed + 1]]
        rank[changed] = table.ranks(symbols[changed], symbols[changed + 1])
    return lengths


@lru_cache(maxsize=2)
def token_counter(path: str) -> PieceMemo:
    """Token counts of pieces of text; a Python worker keeps the counter from task to task."""
    vocabulary = byte_vocabulary(path)
    table = MergeTable(vocabulary)

    def counts(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        symbols, starts, stretches, offsets = vocabulary.distinct_stretches(pieces)
        return np.diff(offsets_of(merged_lengths(symbols, starts, table)[stretches])[offsets]), np.arange(len(pieces) + 1)

    return PieceMemo(counts, spaced_words_of)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of each text: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    One row per input row, repeated rows included. A null text counts as empty, a null id stays null. Special strings
    in a text count as one token each. Other columns are neither needed nor returned.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        for batch in small_batches(batches, 1):
            texts = batch.column(1)
            counts, offsets = counter.look_up(texts)
            tokens = np.diff(offsets_of(counts)[offsets])
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def run_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary."""
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")), vocabulary or tokenizer_path("byte_bpe_50k.json"))
