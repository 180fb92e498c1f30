"""Token files: the ids of a corpus in document order, readable document by document.

A file is a sequence of independent zstandard frames, one for each document, which any zstandard reader can
decompress. It ends with two skippable frames: the documents' ids, and the seek table of the zstandard seekable format
(sizes and a checksum of each frame). A reader fetches the end of the file and then only the frames it wants.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.llm.ragged import small_batches
from cardlens.llm.store import open_store, save_table, shared_folder
from cardlens.llm.tokens import text_encoder, tokenizer_path, words_of
from cardlens.session import ship_package
from cardlens.sources.tables import table_path

SKIPPABLE = 0x184D2A50  # magic number of the skippable frame that holds the documents' ids
SEEK_TABLE = 0x184D2A5E  # the same for the seek table, as the seekable format fixes it
SEEKABLE = 0x8F92EAB1  # ends the seek table and the file
CHECKSUMS = 0x80  # the table's descriptor: each entry has a checksum
ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
NAME = np.dtype([("doc_id", "<i8"), ("known", "u1")])


class DamagedFrameError(ValueError):
    """A frame's ids do not have the checksum that the seek table gives."""


class TokenFileWriter:
    """Appends documents to an open binary file; ``close`` writes the tables that end it."""

    def __init__(self, sink, level: int = 1):
        self.sink, self.packer = sink, zstandard.ZstdCompressor(level=level)
        self.entries, self.names = [], []

    def append(self, doc_id: int | None, ids: np.ndarray) -> None:
        data = ids.astype("<u4").tobytes()
        frame = self.packer.compress(data)
        self.sink.write(frame)
        self.entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.names.append((doc_id or 0, doc_id is not None))

    def close(self) -> None:
        names, entries = np.array(self.names, NAME).tobytes(), np.array(self.entries, ENTRY).tobytes()
        self.sink.write(struct.pack("<II", SKIPPABLE, len(names)) + names)
        self.sink.write(struct.pack("<II", SEEK_TABLE, len(entries) + 9) + entries)
        self.sink.write(struct.pack("<IBI", len(self.entries), CHECKSUMS, SEEKABLE))


class TokenFileReader:
    """Reads single documents from an open, seekable binary file."""

    def __init__(self, source):
        self.source, self.unpacker = source, zstandard.ZstdDecompressor()
        end = source.seek(0, 2)
        source.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE:
            raise ValueError("the file does not end with a seek table")
        start = end - 9 - count * ENTRY.itemsize - 8 - count * NAME.itemsize
        source.seek(start)
        self.names = np.frombuffer(source.read(count * NAME.itemsize), NAME)
        source.seek(8, 1)
        self.entries = np.frombuffer(source.read(count * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["stored"], dtype=np.int64)])

    def __len__(self) -> int:
        return len(self.entries)

    def doc_id(self, row: int) -> int | None:
        return int(self.names["doc_id"][row]) if self.names["known"][row] else None

    def read(self, row: int) -> np.ndarray:
        """The ids of the file's document number ``row``; nothing else is decompressed."""
        self.source.seek(int(self.starts[row]))
        data = self.unpacker.decompress(self.source.read(int(self.entries["stored"][row])))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.entries["checksum"][row]:
            raise DamagedFrameError(f"frame {row} does not match its checksum")
        return np.frombuffer(data, "<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", partitions: int | None = None) -> DataFrame:
    """Encode whole texts and write them in ascending id order; one row for each file.

    The texts are range-partitioned by id, so the files in the order of ``first_id`` hold the corpus in order. Each
    document ends with ``end_id``. A null text is an empty one; a null id comes first and stays null; rows that repeat
    an id stay next to each other. ``partitions`` is the number of files, by default that of shuffle partitions.
    An empty table gives no file. Columns: path, first_id, n_docs, n_tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        encoder = text_encoder(tokenizer, words_of)
        store, base = open_store(folder)
        writer, tokens, path = None, 0, f"{base}/{uuid.uuid4().hex}.tokens.zst"
        for batch in small_batches(batches, 1):
            if writer is None:
                store.create_dir(base, recursive=True)
                writer = TokenFileWriter(store.open_output_stream(path, compression=None))
            ids, offsets = encoder.look_up(batch.column(1))
            for row, doc_id in enumerate(batch.column(0).to_pylist()):
                writer.append(doc_id, np.append(ids[offsets[row] : offsets[row + 1]], np.uint32(end_id)))
            tokens += len(ids) + batch.num_rows
        if writer:
            writer.close()
            writer.sink.close()
            first = writer.names[0]
            yield pa.RecordBatch.from_pydict({"path": [path], "first_id": pa.array([first[0] if first[1] else None], pa.int64()), "n_docs": [len(writer.names)], "n_tokens": [tokens]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id")
    return ordered.mapInArrow(write, "path string, first_id long, n_docs long, n_tokens long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read every document of the files that ``write_token_files`` listed.

    One row per document: doc_id, start (ids in all documents before it), n_tokens, ids_crc32 (unsigned CRC-32 of the
    ids as little-endian 32-bit integers) and path. A frame that fails its checksum raises ``DamagedFrameError``.
    """
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        for path, start in (row.values() for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(path) as source:
                reader = TokenFileReader(source)
                lengths = reader.entries["size"].astype(np.int64) // 4
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(reader.names["doc_id"], mask=reader.names["known"] == 0),
                    "start": start + np.cumsum(lengths) - lengths,
                    "n_tokens": lengths,
                    "ids_crc32": pa.array((zlib.crc32(reader.read(row)) for row in range(len(reader))), pa.int64()),
                    "path": [path] * len(reader),
                })

    spread = placed.repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, path string")


def run_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of all documents and list what each document became, as read back from them."""
    folder = shared_folder(spark, "token-files")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    files = save_table(write_token_files(docs, folder, tokenizer or tokenizer_path("word_bpe_49k.json")), "token-file-list")
    return read_token_files(files, folder)
