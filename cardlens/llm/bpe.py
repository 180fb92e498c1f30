"""Byte-pair encoding and decoding of whole texts with an index from pairs to their places.

The distinct stretches of a batch lie in one array of symbols with links to the neighbours. The index maps each pair
that can merge, by its rank, to all its places in that array. Ranks are taken in ascending order; a merge at a place
changes only the lists of the two pairs that it creates. A pair that holds a merged symbol always ranks after the merge
that made the symbol, so this order is each stretch's own order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.bytebpe import ByteVocabulary, byte_vocabulary
from cardlens.llm.ragged import offsets_of, small_batches, take
from cardlens.llm.tokens import PieceMemo, spaced_words_of, tokenizer_path
from cardlens.session import ship_package
from cardlens.sources.tables import table_path


def merge_all(symbols: np.ndarray, starts: np.ndarray, vocabulary: ByteVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to sequences given flat with offsets; returns them in the same form."""
    ranks, merged = vocabulary.ranks, vocabulary.merged.tolist()
    after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
    after[starts[1:] - 1], before[starts[:-1]] = -1, -1
    s, after, before = symbols.tolist(), after.tolist(), before.tolist()
    places: dict[int, list[int]] = {}
    for i, j in enumerate(after):
        if j > 0 and (rank := ranks.get(s[i] << 32 | s[j])) is not None:
            places.setdefault(rank, []).append(i)
    active = list(places)
    heapify(active)
    while active:
        rank = heappop(active)
        here = places.pop(rank)
        here.sort()
        pair, new = vocabulary.pairs[rank], merged[rank]
        for i in here:
            j = after[i]
            if j < 0 or s[i] << 32 | s[j] != pair:
                continue  # an earlier merge took one of the two symbols
            s[i], s[j] = new, -1
            k = after[i] = after[j]
            if k >= 0:
                before[k] = i
                if (x := ranks.get(new << 32 | s[k])) is not None:
                    if x not in places:
                        places[x] = []
                        heappush(active, x)
                    places[x].append(i)
            h = before[i]
            if h >= 0 and (x := ranks.get(s[h] << 32 | new)) is not None:
                if x not in places:
                    places[x] = []
                    heappush(active, x)
                places[x].append(h)
    out = np.array(s, np.int64)
    left = offsets_of(out >= 0)
    return out[out >= 0], left[starts]


@lru_cache(maxsize=2)
def pair_encoder(path: str) -> PieceMemo:
    """Ids of pieces of text; a Python worker keeps the encoder from task to task."""
    vocabulary = byte_vocabulary(path)

    def encode(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        symbols, starts, stretches, offsets = vocabulary.distinct_stretches(pieces)
        ids, ends = take(*merge_all(symbols, starts, vocabulary), stretches)
        return ids, ends[offsets]

    return PieceMemo(encode, spaced_words_of)


def decode(ids: list[int], token_bytes: list[bytes]) -> str:
    """The text of ids, special ones included; bytes that are no UTF-8 become U+FFFD."""
    return b"".join([token_bytes[i] for i in ids]).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of each text and the text that they decode to: doc_id, ids, decoded.

    One row per input row, repeated rows included. A null text is an empty one, a null id stays null; a special string
    in a text becomes its special id. Other columns are neither needed nor returned.
    """
    return _encoded(docs, vocabulary, id_col, text_col, "ids array<int>, decoded string", lambda ids, text: (ids, text))


def digest_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like ``encode_documents``, with digests in place of ids and text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The digests are of the decimal ids joined by commas and of the decoded text in UTF-8, in lower-case hex.
    """

    def digests(ids: list[int], text: str) -> tuple:
        return len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return _encoded(docs, vocabulary, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _encoded(docs: DataFrame, path: str, id_col: str, text_col: str, columns: str, describe) -> DataFrame:
    ship_package(docs.sparkSession)
    names = ["doc_id", *(x.split()[0] for x in columns.split(", "))]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, token_bytes = pair_encoder(path), byte_vocabulary(path).token_bytes()
        for batch in small_batches(batches, 1):
            ids, offsets = encoder.look_up(batch.column(1))
            rows = []
            for a, b in zip(offsets, offsets[1:]):
                own = ids[a:b].tolist()
                rows.append(describe(own, decode(own, token_bytes)))
            columns = [pa.array(x, pa.list_(pa.int32())) if name == "ids" else pa.array(x) for name, x in zip(names[1:], zip(*rows))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, f"doc_id long, {columns}")


def run_bpe_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode all documents with the 50k byte-level vocabulary and list the digests of both."""
    return digest_documents(spark.read.parquet(table_path(data_dir, "documents")), vocabulary or tokenizer_path("byte_bpe_50k.json"))
