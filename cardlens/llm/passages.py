"""Removal of passages that an earlier document holds too, by windows of words whose length doubles.

Windows of half the wanted length come first, and of these only anchors: the window with the least hash among all
inside a full-length window. Equal full-length windows have equal anchors at the same place, so a passage that repeats
has an anchor that repeats. Anchors that occur in one document only are dropped. Around the others the text is extended
to all full-length windows that share the anchor: where that whole stretch repeats it is settled at once, and only
stretches that differ around the same anchor are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.ragged import offsets_of, small_batches
from cardlens.llm.shingles import mixed
from cardlens.llm.store import save_table
from cardlens.llm.tokens import words_of
from cardlens.session import ship_package
from cardlens.sources.tables import table_path

BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)  # odd, so that each has an inverse among 64-bit numbers
STRETCH = "doc_id long, text_key long, anchor long, first long, last long, a long, b long"
WINDOW = "doc_id long, text_key long, first long, a long, b long"


class WordHashes:
    """Hashes of any run of words in a batch of texts, from sums over all words before (modulo 2**64)."""

    def __init__(self, texts: pa.Array):
        words, self.offsets = words_of(texts)
        coded = words.dictionary_encode()
        kinds = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
        codes = kinds[coded.indices.to_numpy(zero_copy_only=False)]
        self.sums, self.shrink = [], []
        for base in BASES:
            grow = np.full(len(codes) + 1, base, np.uint64)
            shrink = np.full(len(codes) + 1, pow(base, -1, 1 << 64), np.uint64)
            grow[0] = shrink[0] = 1
            self.shrink.append(np.multiply.accumulate(shrink))
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * np.multiply.accumulate(grow)[:-1], dtype=np.uint64)]))

    def runs(self, starts: np.ndarray, ends: np.ndarray, which: int) -> np.ndarray:
        """One of two hashes of the words from each start to its end."""
        sums = self.sums[which]
        return mixed((sums[ends] - sums[starts]) * self.shrink[which][starts] + (ends - starts).astype(np.uint64))


def anchored(hashes: WordHashes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows with one anchor: the text's number, the first and last window's start, the anchor's hash.

    Starts count through the batch. Of equal hashes the leftmost is the anchor.
    """
    half = max(1, window // 2)
    ends = hashes.offsets[1:]
    lengths = np.maximum(np.diff(hashes.offsets) - window + 1, 0)
    text = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.arange(len(text)) + np.repeat(hashes.offsets[:-1] - offsets_of(lengths)[:-1], lengths)
    if not len(starts):
        return starts, starts, starts, np.zeros(0, np.uint64)
    every = np.arange(ends[-1] - half + 1)
    halves = hashes.runs(every, every + half, 0)
    # The least of each window by doubling: the least of 2, 4, 8, ... neighbours, then two overlapping spans.
    inside, span, least = window - half + 1, 1, every
    better = lambda x, y: np.where(halves[y] < halves[x], y, x)
    while span * 2 <= inside:
        least = better(least[: len(least) - span], least[span:])
        span *= 2
    anchor = better(least[starts], least[starts + inside - span])
    heads = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    lasts = np.append(heads[1:], len(starts)) - 1
    return text[heads], starts[heads], starts[lasts], halves[anchor[heads]]


def _key(text: Column) -> Column:
    return F.xxhash64(text)


def _stretches(texts: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2, 4 << 20):
            hashes = WordHashes(batch.column(2))
            text, first, last, anchor = anchored(hashes, window)
            begin = hashes.offsets[text]
            columns = [anchor, first - begin, last - begin, *(hashes.runs(first, last + window, i) for i in (0, 1))]
            own = [pc.take(batch.column(i), pa.array(text)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*own, *(pa.array(x.view(np.int64)) for x in columns)], [x.split(" ")[0] for x in STRETCH.split(", ")])

    return texts.mapInArrow(find, STRETCH)


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """Hashes of single windows: ``texts`` has a column ``spans`` of the first and last starts to take."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2, 4 << 20):
            hashes, spans = WordHashes(batch.column(2)), batch.column(3)
            text = np.repeat(np.arange(batch.num_rows), pc.list_value_length(spans).to_numpy(zero_copy_only=False))
            flat = spans.flatten()
            first, last = (flat.field(i).to_numpy() for i in (0, 1))
            lengths = last - first + 1
            starts = np.arange(lengths.sum()) + np.repeat(first - offsets_of(lengths)[:-1], lengths)
            text = np.repeat(text, lengths)
            there = starts + hashes.offsets[text]
            own = [pc.take(batch.column(i), pa.array(text)) for i in (0, 1)]
            codes = [pa.array(hashes.runs(there, there + window, i).view(np.int64)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*own, pa.array(starts), *codes], [x.split(" ")[0] for x in WINDOW.split(", ")])

    return texts.mapInArrow(find, WINDOW)


def repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where texts repeat ``window`` words or more of a document with a smaller id.

    doc_id, text_key (the text's hash, which tells rows with the same id apart) and spans: first word and the word after
    the last one, in order, overlaps included. Words stand between ASCII white space and count as they are written.
    Repetition inside one document or under the same id does not count. Rows without an id or text take no part.
    """
    ship_package(docs.sparkSession)
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), _key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    stretches = save_table(_stretches(texts, window), "passages")

    in_several = stretches.groupBy("anchor").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y")).where("x < y").select("anchor")
    shared = save_table(stretches.join(in_several, "anchor", "left_semi"), "shared-passages")
    kinds = save_table(shared.groupBy("a", "b").agg(F.min("doc_id").alias("earliest"), F.min("anchor").alias("anchor")), "passage-kinds")
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    known = save_table(shared.join(kinds.join(several, "anchor").select("a", "b", "earliest", "kinds"), ["a", "b"]), "known-passages")
    whole = known.where("earliest < doc_id").select("doc_id", "text_key", "first", F.col("last") + window)

    # What is first of its kind may still share some of its windows with other kinds.
    open_spans = known.where("earliest = doc_id and kinds > 1").groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    single = save_table(_windows(texts.dropDuplicates(["doc_id", "text_key"]).join(open_spans, ["doc_id", "text_key"]), window), "single-windows")
    earliest = single.groupBy("a", "b").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest")
    parts = single.join(earliest, ["a", "b"]).where("earliest < doc_id").select("doc_id", "text_key", "first", F.col("first") + window)
    spans = whole.union(parts).toDF("doc_id", "text_key", "first", "end")
    return spans.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(F.struct("first", "end"))).alias("spans"))


def without_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The words of each text that no repeated passage covers: doc_id, n_words, n_removed and kept_text.

    One row per input row. The words left are joined by single spaces; a null text has none. See ``repeated_passages``
    for what repeats; a row without an id keeps all its words.
    """
    spans = save_table(repeated_passages(docs, window, id_col, text_col), "repeated-passages")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), _key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            words, offsets = words_of(batch.column(1))
            spans = batch.column(2)
            text = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False))
            flat = spans.flatten()
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, flat.field(0).to_numpy() + offsets[text], 1)
            np.subtract.at(edges, flat.field(1).to_numpy() + offsets[text], 1)
            kept = np.cumsum(edges)[:-1] == 0
            left = offsets_of(kept)[offsets]
            lists = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)).cast(pa.string()))
            count = np.diff(offsets)
            columns = [batch.column(0), pa.array(count), pa.array(count - np.diff(left)), pc.binary_join(lists, " ")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])

    marked = rows.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans")
    return marked.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and the digest of what is left."""
    kept = without_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
