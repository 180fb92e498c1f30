"""Near-duplicate documents: MinHash bands propose, sequential Bayesian verification prunes, full sets decide.

Texts with equal shingle sets are one node. Nodes that agree in a band of their signatures share a bucket. A bucket's
nodes are compared in the task that holds them: signatures batch by batch, dropping a pair once the probability that it
reaches the threshold, given the matches so far, is below ``miss``; then what survives by its full sets. Nodes already
connected in the bucket are not compared again, so a bucket yields fewer links than it has nodes. The links'
connected components are the groups of near duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.components import components
from cardlens.llm.ragged import offsets_of, small_batches, take
from cardlens.llm.shingles import mixed, set_digest, shingle_sets, signatures
from cardlens.llm.store import save_table
from cardlens.session import ship_package
from cardlens.sources.tables import table_path

BANDS, ROWS = 32, 4  # a pair at 0.75 misses all bands once in 200,000 times
HASHES = BANDS * ROWS
BAND_BITS = 58  # a bucket's number has its band above so many bits of hash
BATCH = 32  # hashes compared before the next decision
SMALL = 32 << 20  # bytes up to which a list of documents is broadcast


@lru_cache
def least_matches(percent: int, miss: float) -> list[int]:
    """Matches that a pair needs after each batch to stay in the race.

    With every similarity equally likely beforehand, the similarity after m matches in n hashes reaches t with the
    probability that n + 1 draws of chance t succeed at most m times.
    """
    t, out = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return out


class Forest:
    """Union of numbered nodes."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: int, b: int) -> bool:
        """Whether the two were apart."""
        a, b = self.root[a], self.root[b]
        if a != b:
            self.root[self.root == max(a, b)] = min(a, b)
        return a != b


def linked_pairs(marks: np.ndarray, sets: np.ndarray, offsets: np.ndarray, band: int, percent: int, miss: float) -> Iterator[tuple[int, int]]:
    """Links that connect what a bucket's full comparison would connect.

    ``marks`` are the signatures, ``band`` is the band that the nodes agree in. A pair that agrees in an earlier band
    too belongs to that band's bucket.
    """
    sizes, forest, needed = np.diff(offsets), Forest(len(marks)), least_matches(percent, miss)
    for i in range(len(marks) - 1):
        others = np.flatnonzero(forest.root[i + 1 :] != forest.root[i]) + i + 1
        small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[small * 100 >= large * percent]
        matches = np.zeros(len(others), np.int64)
        for k, least in enumerate(needed):
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches += (marks[others, part] == marks[i, part]).sum(axis=1)
            others, matches = others[matches >= least], matches[matches >= least]
        if band and len(others):
            earlier = (marks[others, : band * ROWS] == marks[i, : band * ROWS]).reshape(len(others), band, ROWS).all(axis=2).any(axis=1)
            others = others[~earlier]
        if len(others):
            own = sets[offsets[i] : offsets[i + 1]]
            flat, ends = take(sets, offsets, others)
            shared = np.add.reduceat(own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat, ends[:-1], dtype=np.int64)
            for j in others[shared * 100 >= (sizes[others] + sizes[i] - shared) * percent].tolist():
                if forest.join(i, j):
                    yield i, j


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """id, n_shingles, digest of the set and the band keys of each text."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, 4 << 20):
            sets, offsets = shingle_sets(batch.column(1), words)
            marks = signatures(sets, offsets, HASHES).astype(np.uint64)
            keys = np.zeros((len(marks), BANDS), np.uint64)
            for i in range(ROWS):
                keys = mixed(keys + marks[:, i::ROWS])
            keys = keys & np.uint64((1 << BAND_BITS) - 1) | np.arange(BANDS, dtype=np.uint64) << np.uint64(BAND_BITS)
            digests = [set_digest(sets[a:b]) for a, b in zip(offsets, offsets[1:])]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(marks) + 1) * BANDS, pa.int32()), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets)), pa.array(digests, pa.binary()), lists], ["id", "n_shingles", "digest", "bands"])

    return docs.mapInArrow(sign, "id long, n_shingles long, digest binary, bands array<long>")


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, 4 << 20):
            sets, offsets = shingle_sets(batch.column(1), words)
            marks = signatures(sets, offsets, HASHES)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([x.tobytes() for x in marks], pa.binary()), pa.array([sets[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary()),
            ], ["node", "marks", "shingles"])

    return docs.mapInArrow(build, "node long, marks binary, shingles binary")


def near_duplicates(docs: DataFrame, percent: int = 75, words: int = 5, miss: float = 1e-5, block: int = 2000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or by others.

    One row per input row: doc_id, n_shingles, component_id (the smallest id reachable) and kept (it is its own).
    Texts are compared in lower-case A-Z as sets of ``words``-word shingles. A null, empty or blank text is linked with
    nothing. A row without an id has the component of the ids that it equals, and is kept if there is none. Rows that
    repeat an id each follow their own text.

    ``miss`` bounds the chance that one step of the signature comparison drops a true link. A bucket of more than
    ``block`` nodes is compared as pairs of blocks, so a task holds at most two.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = save_table(_signed(texts, words), "signatures")
    classes = signed.where("n_shingles > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("node"), F.any_value("bands").alias("bands"))
    keyed = classes.select("node", F.explode("bands").alias("bucket"))

    # Small groups agree in many bands; of buckets with the same nodes the first band's is enough.
    buckets = keyed.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who")).where("n > 1")
    buckets = buckets.groupBy("n", "who").agg(F.min("bucket").alias("bucket"))
    members = save_table(keyed.join(buckets, "bucket"), "buckets")

    wanted = save_table(members.select(F.col("node").alias("id")).distinct(), "candidates")
    sets = save_table(_full_sets(texts.join(_small(wanted), "id", "left_semi"), words), "shingle-sets")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select("bucket", "node", F.least(own, "other").alias("x"), F.greatest(own, "other").alias("y"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        marks = np.frombuffer(b"".join(rows["marks"]), np.uint32).reshape(len(rows), HASHES)
        lists = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        nodes, band = rows["node"].to_numpy(), int(rows["bucket"].iloc[0]) >> BAND_BITS
        pairs = list(linked_pairs(marks, np.concatenate(lists), offsets_of(np.array([len(x) for x in lists])), band, percent, miss))
        return pd.DataFrame({"a": nodes[[i for i, _ in pairs]], "b": nodes[[j for _, j in pairs]]}, dtype=np.int64)

    links = dealt.join(sets, "node").groupBy("bucket", "x", "y").applyInPandas(compare, "a long, b long")
    roots = components(links)
    grouped = classes.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("component"))
    found = signed.select("id", "n_shingles", "digest").join(grouped, "digest", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _small(ids: DataFrame) -> DataFrame:
    """``ids`` to be broadcast if their number shows that they are small; else Spark joins them as it sees fit."""
    return F.broadcast(ids) if ids.count() * 16 <= SMALL else ids


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rows that have a near duplicate with a smaller id; columns stay as they are.

    Where several rows share an id, the id does not tell which text has the duplicate, so all of them stay.
    """
    dropped = near_duplicates(docs, id_col=id_col, text_col=text_col, **options).where("not kept").select(F.col("doc_id").alias(id_col)).distinct()
    dropped = dropped.join(docs.groupBy(id_col).agg(F.count("*").alias("rows")).where("rows > 1"), id_col, "left_anti")
    return docs.join(_small(save_table(dropped, "near-duplicates")), id_col, "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
