"""Token files, counts and pair-index encoding against the tokenizers library."""

import hashlib
import io
import zlib

import numpy as np
import pytest
import zstandard

from cardlens.llm import bpe, token_counts, token_files
from cardlens.llm.store import save_table, shared_folder
from cardlens.llm.tokens import load_tokenizer, tokenizer_path
from tests.llm.corpora import documents

BYTES, WORDS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("word_bpe_49k.json")


def library(path, rows):
    return [x.ids for x in load_tokenizer(path).encode_batch([r.text or "" for r in rows], add_special_tokens=False)]


def test_token_files_hold_the_corpus_in_order(spark):
    docs, folder = documents(spark), shared_folder(spark, "test-token-files")
    files = save_table(token_files.write_token_files(docs, folder, WORDS, partitions=3), "test-files")
    rows, at, want = sorted(docs.collect(), key=lambda x: x.doc_id), 0, []
    for row, ids in zip(rows, library(WORDS, rows)):
        data = np.array([*ids, 2], "<u4").tobytes()
        want.append((row.doc_id, at, len(ids) + 1, zlib.crc32(data)))
        at += len(ids) + 1
    got = token_files.read_token_files(files, folder).collect()
    assert sorted(tuple(x)[:4] for x in got) == want


def test_token_files_with_null_and_repeated_ids_and_without_rows(spark):
    docs, folder = documents(spark, [(None, "a b", "s"), (4, "a", "s"), (4, "a", "s"), (None, None, None)]), shared_folder(spark, "test-token-files")
    got = token_files.read_token_files(save_table(token_files.write_token_files(docs, folder, WORDS), "test-files"), folder).orderBy("start").collect()
    assert [x.doc_id for x in got] == [None, None, 4, 4] and sum(x.n_tokens for x in got) == got[-1].start + got[-1].n_tokens
    none = save_table(token_files.write_token_files(documents(spark, []), folder, WORDS), "test-files")
    assert none.count() == 0 and token_files.read_token_files(none, folder).count() == 0


def test_a_frame_is_read_alone_and_checked():
    sink = io.BytesIO()
    writer = token_files.TokenFileWriter(sink)
    for i in range(5):
        writer.append(i, np.arange(i * 10, dtype=np.uint32))
    writer.close()
    data = bytearray(sink.getvalue())
    reader = token_files.TokenFileReader(io.BytesIO(data))
    assert reader.read(3).tolist() == list(range(30)) and reader.doc_id(3) == 3
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert len(whole) == 4 * (0 + 10 + 20 + 30 + 40)  # any zstandard reader skips the tables at the end
    reader.entries = reader.entries.copy()
    reader.entries["checksum"][3] += 1
    with pytest.raises(token_files.DamagedFrameError):
        reader.read(3)


def test_counts_equal_the_library(spark):
    rows = documents(spark).collect()
    want = {r.doc_id: (len((r.text or "").encode()), len(ids), len(ids) > 1024) for r, ids in zip(rows, library(BYTES, rows))}
    assert {x.doc_id: tuple(x)[1:] for x in token_counts.count_tokens(documents(spark), BYTES).collect()} == want
    assert token_counts.count_tokens(documents(spark, []), BYTES).count() == 0


def test_encoding_and_decoding_equal_the_library(spark):
    rows, tokenizer = documents(spark).collect(), load_tokenizer(BYTES)
    want = {r.doc_id: (ids, tokenizer.decode(ids, skip_special_tokens=False)) for r, ids in zip(rows, library(BYTES, rows))}
    assert {x.doc_id: (x.ids, x.decoded) for x in bpe.encode_documents(documents(spark), BYTES).collect()} == want
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    digests = {i: (len(ids), digest(",".join(map(str, ids))), digest(text)) for i, (ids, text) in want.items()}
    assert {x.doc_id: tuple(x)[1:] for x in bpe.digest_documents(documents(spark), BYTES).collect()} == digests
