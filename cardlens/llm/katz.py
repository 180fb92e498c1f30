"""A Katz backoff language model over words, trained and applied in one pass of exchanges.

The corpus is kept in blocks, files of a few million tokens each. A block asks for what it needs to know of its own
distinct n-grams: it sends their hashes and what it can add to their sums to the shards of the hash space, and each
shard answers every block with the sums over all blocks. So an n-gram that is frequent in the corpus is still one
entry per block, and no task sees more than a block or a shard.

Three kinds of sums make the model: counts of n-grams; for each context the counts, the discounted counts and the
lower-order probabilities of the words seen after it. The last give the backoff weight with which the probabilities
after a context add up to exactly one. The tables of sums are stored by shard until the documents are scored.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.ragged import small_batches
from cardlens.llm.shingles import mixed, word_hashes
from cardlens.llm.store import open_store, save_table, shared_folder
from cardlens.session import ship_package
from cardlens.sources.tables import table_path

END, START = np.uint64(1), np.uint64(2)
DISCOUNTED = 5  # counts up to this one are discounted
COLUMNS = {"count": 2, "context": 4}  # of an answer: the sums and whether the block is the first with the key
ANSWERS = "block string, shard int, topic string, sums binary, census array<double>"


def _packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def _unpacked(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


class Block:
    """Tokens of some documents, and the n-gram and context that each token stands in."""

    def __init__(self, ids: np.ndarray, known: np.ndarray, held_out: np.ndarray, sizes: np.ndarray, kinds: np.ndarray, codes: np.ndarray):
        self.ids, self.known, self.held_out, self.sizes, self.kinds, self.codes = ids, known, held_out, sizes, kinds, codes

    PARTS = (np.int64, np.bool_, np.bool_, np.int64, np.uint64, np.uint32)

    def save(self, sink) -> None:
        for part in (self.ids, self.known, self.held_out, self.sizes, self.kinds, self.codes):
            data = _packed(part)
            sink.write(struct.pack("<Q", len(data)) + data)

    @classmethod
    def load(cls, source) -> Block:
        return cls(*(_unpacked(source.read(struct.unpack("<Q", source.read(8))[0]), kind) for kind in cls.PARTS))

    def learned(self) -> np.ndarray:
        """Whether each token is one to learn from."""
        return np.repeat(~self.held_out, self.sizes)

    def contexts(self, order: int) -> np.ndarray:
        """Hash of the ``order - 1`` tokens before each token; before the text there are start marks."""
        words = self.kinds[self.codes]
        at = np.arange(len(words)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        out = np.full(len(words), order, np.uint64)
        for back in range(order - 1, 0, -1):
            word = np.where(at >= back, np.roll(words, back), START)
            out = mixed(out * np.uint64(31) + word)
        return out

    def grams(self, order: int) -> np.ndarray:
        """Hash of each token with its context."""
        words = self.kinds[self.codes]
        return words if order == 1 else mixed(self.contexts(order) * np.uint64(31) + words)


class Model:
    """What the shards have answered a block, and the corpus-wide figures."""

    def __init__(self, census: dict[str, list[float]], answers: dict[str, np.ndarray]):
        self.census, self.answers = census, answers

    def discounts(self, order: int) -> np.ndarray:
        """What share of a count stays with the n-gram, by count; the last holds for all larger ones.

        Good-Turing with Katz's correction, so that larger counts need no discount. Where a small corpus gives no share
        between 0 and 1, half an occurrence is taken off.
        """
        n = np.array([0.0, *self.census[f"count {order}"][2:]])
        out = np.ones(DISCOUNTED + 2)
        common = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
        for r in range(1, DISCOUNTED + 1):
            turing = (r + 1) * n[r + 1] / n[r] / r if n[r] else 1.0
            share = (turing - common) / (1 - common) if common < 1 else 1.0
            out[r] = share if 0 < share < 1 else 1 - 0.5 / r
        return out

    def kept(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return counts * self.discounts(order)[np.minimum(counts, DISCOUNTED + 1).astype(np.int64)]

    def probabilities(self, block: Block, order: int) -> np.ndarray:
        """Probability of each token after its context, backing off order by order."""
        _, at = np.unique(block.grams(order), return_inverse=True)
        counts = self.answers[f"count {order}"][at, 0]
        if order == 1:
            tokens, kinds = self.census["count 1"][:2]
            return (counts + 1) / (tokens + kinds + 1)
        lower = self.probabilities(block, order - 1)
        _, at = np.unique(block.contexts(order), return_inverse=True)
        total, kept, covered = self.answers[f"context {order}"][at, :3].T
        seen = total > 0
        total = np.where(seen, total + (kept >= total), 1.0)  # one more where no count was small enough to be discounted
        weight = np.where(seen, (1 - kept / total) / (1 - covered), 1.0)
        return np.where(counts > 0, self.kept(order, counts) / total, weight * lower)


def _write_blocks(docs: DataFrame, folder: str, tokens: int) -> DataFrame:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        parts, size = [], 0

        def saved() -> pa.RecordBatch:
            ids, known, held_out, sizes = (np.concatenate([p[i] for p in parts]) for i in range(4))
            kinds, codes = np.unique(np.concatenate([p[4] for p in parts]), return_inverse=True)
            store.create_dir(base, recursive=True)
            path = f"{base}/{uuid.uuid4().hex}.block"
            with store.open_output_stream(path, compression=None) as sink:
                Block(ids, known, held_out, sizes, kinds, codes.astype(np.uint32)).save(sink)
            return pa.RecordBatch.from_pydict({"block": [path]})

        for batch in small_batches(batches, 1):
            words, offsets = word_hashes(batch.column(1))
            ids, held_out = batch.column(0), batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            parts.append((ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False), held_out, np.diff(offsets) + 1, np.insert(words, offsets[1:], END)))
            size += len(parts[-1][4])
            if size >= tokens:
                yield saved()
                parts, size = [], 0
        if parts:
            yield saved()

    return docs.mapInArrow(write, "block string")


def _requests(topic: str, path: str, keys: np.ndarray, sums: np.ndarray, shards: int) -> pd.DataFrame:
    """A block's distinct keys, sorted, and what it adds to their sums, a column each, split by shard."""
    bounds = np.searchsorted(keys, np.arange(1, shards, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // shards))
    rows = zip(np.split(keys, bounds), np.split(sums, bounds))
    return pd.DataFrame([(path, i, topic, _packed(np.diff(k, prepend=np.uint64(0))), _packed(s.T)) for i, (k, s) in enumerate(rows) if len(k)], columns=["block", "shard", "topic", "keys", "sums"])


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over all blocks for each block's keys, and last whether the block is the first with that key."""
    rows = rows.sort_values("block", ignore_index=True)
    keys = [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in rows["keys"]]
    sums = np.concatenate([_unpacked(x, np.float64).reshape(-1, len(k)).T for x, k in zip(rows["sums"], keys)])
    ends = np.cumsum([len(k) for k in keys])
    kinds, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.stack([np.bincount(at, weights=column, minlength=len(kinds)) for column in sums.T], axis=1)
    census = [totals[:, 0].sum(), (totals[:, 0] > 0).sum(), *((totals[:, 0] == r).sum() for r in range(1, DISCOUNTED + 2))]
    owner = np.zeros(len(at))
    owner[first] = 1
    answers = np.split(np.column_stack([totals[at], owner]), ends[:-1])
    out = rows[["block", "shard", "topic"]].assign(sums=[_packed(x.T) for x in answers])
    out["census"] = [[float(x) for x in census] if i == 0 else None for i in range(len(out))]
    return out


class Exchange:
    """Runs steps over the blocks; each sees its block and everything answered so far."""

    def __init__(self, blocks: DataFrame, folder: str):
        self.blocks, self.folder, self.shards = blocks, folder, max(1, blocks.count())
        self.answers, self.census = None, {}

    def each(self, step: Callable[[str, Block, Model], pd.DataFrame], schema: str) -> DataFrame:
        folder, census = self.folder, self.census

        def run(rows: pd.DataFrame) -> pd.DataFrame:
            path = rows["block"].iloc[0]
            with open_store(folder)[0].open_input_stream(path, compression=None) as source:
                block = Block.load(source)
            parts: dict[str, list[np.ndarray]] = {}
            for topic, data in rows.dropna(subset=["topic"]).sort_values("shard")[["topic", "sums"]].itertuples(index=False):
                parts.setdefault(topic, []).append(_unpacked(data, np.float64).reshape(COLUMNS[topic.split()[0]], -1).T)
            return step(path, block, Model(census, {k: np.concatenate(v) for k, v in parts.items()}))

        none = self.blocks.select("block", F.lit(0).alias("shard"), F.lit(None).cast("string").alias("topic"), F.lit(None).cast("binary").alias("sums"))
        rows = none if self.answers is None else none.unionByName(self.answers.select("block", "shard", "topic", "sums"))
        # A block's rows are small next to the work they ask for, so tasks are not to be joined by their size.
        return rows.repartition(self.shards, "block").groupBy("block").applyInPandas(run, schema)

    def ask(self, topic: str, question: Callable[[Block, Model], tuple[np.ndarray, np.ndarray]]) -> None:
        """``question`` gives a block's sorted distinct keys and its part of their sums; the totals become known to all steps."""
        shards = self.shards
        step = lambda path, block, model: _requests(topic, path, *question(block, model), shards)
        asked = self.each(step, "block string, shard int, topic string, keys binary, sums binary")
        answers = save_table(asked.groupBy("shard").applyInPandas(_answer, ANSWERS), "ngram-sums")
        figures = answers.where("census is not null").agg(*[F.sum(F.get("census", i)) for i in range(DISCOUNTED + 3)]).first()
        self.census = self.census | {topic: [x or 0.0 for x in figures]}
        self.answers = answers if self.answers is None else self.answers.unionByName(answers)


def _counts(order: int) -> Callable:
    def question(block: Block, model: Model) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(block.grams(order), return_inverse=True)
        return keys, np.bincount(at, weights=block.learned(), minlength=len(keys))[:, None]

    return question


def _context_sums(order: int) -> Callable:
    def question(block: Block, model: Model) -> tuple[np.ndarray, np.ndarray]:
        _, first = np.unique(block.grams(order), return_index=True)
        counts, owner = model.answers[f"count {order}"].T
        keys, at = np.unique(block.contexts(order), return_inverse=True)
        mine = np.flatnonzero((owner > 0) & (counts > 0))  # each n-gram seen in training counts once
        where, counts = first[mine], counts[mine]
        lower = model.probabilities(block, order - 1)[where]
        sums = [np.bincount(at[where], weights=x, minlength=len(keys)) for x in (counts, model.kept(order, counts), lower)]
        return keys, np.stack(sums, axis=1)

    return question


def score_documents(docs: DataFrame, held_out: Column, order: int = 2, block_tokens: int = 2_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of each text under a model learned from the documents for which ``held_out`` is not true.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (single words with
    one added to each count) and score (the backoff model of ``order``). Words are in lower-case A-Z, and a text ends
    with an end token. A null text is an empty one; a null id stays null; repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = shared_folder(spark, "token-blocks")
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col), F.coalesce(held_out, F.lit(False)))
    exchange = Exchange(save_table(_write_blocks(texts, folder, block_tokens), "token-block-list"), folder)
    exchange.ask("count 1", _counts(1))
    for n in range(2, order + 1):
        exchange.ask(f"count {n}", _counts(n))
        exchange.ask(f"context {n}", _context_sums(n))

    def score(path: str, block: Block, model: Model) -> pd.DataFrame:
        starts = np.cumsum(block.sizes) - block.sizes
        known = model.answers["count 1"][block.codes, 0] > 0
        total = lambda x: np.add.reduceat(x, starts)
        return pd.DataFrame({
            "doc_id": pd.array(block.ids, "Int64"), "held_out": block.held_out, "n_tokens": block.sizes, "n_known": total(known.astype(np.int64)),
            "train_tokens": int(model.census["count 1"][0]), "base_score": total(np.log10(model.probabilities(block, 1))), "score": total(np.log10(model.probabilities(block, order))),
        }).assign(doc_id=lambda x: x["doc_id"].where(block.known))

    return exchange.each(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def run_backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; every seventh, by a hash of its id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(spark.read.parquet(table_path(data_dir, "documents")), held_out)
