"""Token ids of whole texts from a ``tokenizers`` file, encoding each distinct stretch of a batch only once.

A byte-pair tokenizer never merges across the boundaries that its split pattern sets, so a text may be cut at places
that are such boundaries whatever stands around them, and the ids of the pieces joined are the ids of the text. Words
repeat, so a batch has far fewer distinct pieces than pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardlens.llm.ragged import offsets_of, take

# Unicode's White_Space characters, as the split patterns of the tokenizers understand \s.
WHITE_SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
CUT = "\uffff"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    """The tokenizer of a file, without the truncation and padding that the file may ask for."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space, flat, and the offsets of each text's words. A null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    return _without_empty(lists.flatten(), np.asarray(lists.offsets))


def spaced_words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut before each space that follows something other than white space; the pieces joined are the text."""
    marked = pc.replace_substring_regex(pc.fill_null(texts, "").cast(pa.large_string()), pattern=f"([^{WHITE_SPACE}]) ", replacement=f"\\1{CUT} ")
    lists = pc.split_pattern(marked, CUT)
    return _without_empty(lists.flatten(), np.asarray(lists.offsets))


def _without_empty(flat: pa.Array, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    full = pc.greater(pc.binary_length(flat), 0)
    before = offsets_of(full.to_numpy(zero_copy_only=False))
    return flat.filter(full), before[offsets - offsets[0]]


class PieceMemo:
    """Values of texts put together from the values of their pieces, each computed once as long as it is remembered.

    ``compute`` gives the values of an array of pieces (flat, offsets); ``cut`` is ``words_of`` where white space has
    no values, else ``spaced_words_of``. ``most_pieces`` bounds what is remembered between calls; beyond it only the
    last call's pieces stay.
    """

    def __init__(self, compute: Callable, cut: Callable, most_pieces: int = 1 << 21):
        self.compute, self.cut, self.most_pieces = compute, cut, most_pieces
        self._forget()

    def _forget(self) -> None:
        self.pieces = pa.array([], pa.large_string())
        self.values, self.starts = self.compute(self.pieces)

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The values of each text (null: empty), flat with offsets."""
        if pc.any(pc.fill_null(pc.match_substring(texts, CUT), False)).as_py():
            return self.compute(pc.fill_null(texts, "").cast(pa.large_string()))  # they hold the mark used for cutting
        pieces, offsets = self.cut(texts)
        coded = pieces.dictionary_encode()
        kinds, codes = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
        if len(self.pieces) + len(kinds) > self.most_pieces:
            self._forget()
        rows = pc.index_in(kinds, value_set=self.pieces)
        unknown = rows.is_null().to_numpy(zero_copy_only=False)
        rows = rows.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        rows[unknown] = len(self.pieces) + np.arange(unknown.sum())
        new = kinds.filter(pa.array(unknown))
        values, starts = self.compute(new)
        self.values, self.starts = np.concatenate([self.values, values]), np.concatenate([self.starts, starts[1:] + self.starts[-1]])
        self.pieces = pa.concat_arrays([self.pieces, new])
        flat, ends = take(self.values, self.starts, rows[codes])
        return flat, ends[offsets]


def library_ids(tokenizer, texts: pa.Array, at_once: int = 1 << 15) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text as the library gives them, without added special tokens."""
    ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for i in range(0, len(texts), at_once):
        lists = [x.ids for x in tokenizer.encode_batch_fast(texts.slice(i, at_once).to_pylist(), add_special_tokens=False)]
        lengths.append(np.fromiter(map(len, lists), np.int64, len(lists)))
        ids.append(np.fromiter(chain.from_iterable(lists), np.uint32, lengths[-1].sum()))
    return np.concatenate(ids), offsets_of(np.concatenate(lengths))


@lru_cache(maxsize=2)
def text_encoder(path: str, cut: Callable) -> PieceMemo:
    """Ids of whole texts by a tokenizer file; a Python worker keeps the encoder from task to task."""
    return PieceMemo(partial(library_ids, load_tokenizer(path)), cut)
