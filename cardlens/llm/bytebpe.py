"""Byte-level byte-pair vocabularies: their merge ranks, and texts split into the stretches that merges stay within."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from cardlens.llm.ragged import offsets_of
from cardlens.llm.tokens import load_tokenizer

# The split pattern of byte-level vocabularies. Texts with characters beyond Latin go to the tokenizer's own splitter,
# whose Unicode tables may be older than those of the regex package.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LATIN = re.compile("[\t-\r -\u024f]*")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte: itself where it shows, else the next one from U+0100 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteVocabulary:
    """The parts of a byte-level BPE file that encoding and decoding need.

    ``pairs`` gives the pair ``left << 32 | right`` of each merge by rank, ``ranks`` the reverse, and ``merged`` the
    new symbol by rank.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.splitter = load_tokenizer(path).pre_tokenizer
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.byte_ids = np.array([self.ids[c] for c, _ in sorted(byte_alphabet().items(), key=lambda x: x[1])], np.int64)
        self.special: dict[str, int] = {x["content"]: x["id"] for x in spec["added_tokens"]}
        pairs = [x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"]]
        self.pairs = [self.ids[a] << 32 | self.ids[b] for a, b in pairs]
        self.ranks = {pair: rank for rank, pair in enumerate(self.pairs)}
        self.merged = np.array([self.ids[a + b] for a, b in pairs], np.int64)
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None

    def token_bytes(self) -> list[bytes]:
        """What each id decodes to."""
        alphabet, out = byte_alphabet(), [b""] * (max([*self.ids.values(), *self.special.values()]) + 1)
        for token, i in self.ids.items():
            out[i] = bytes(alphabet[c] for c in token)
        for token, i in self.special.items():
            out[i] = token.encode()
        return out

    def stretches(self, text: str) -> list[str | int]:
        """The stretches that merges stay within; a special string gives its id."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self._split(text)
        parts = self.special_pattern.split(text)
        return list(chain.from_iterable([self.special[x]] if i % 2 else self._split(x) for i, x in enumerate(parts) if x))

    def _split(self, text: str) -> list[str]:
        if LATIN.fullmatch(text):
            return SPLIT.findall(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def distinct_stretches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of the distinct stretches of all texts (flat, offsets), and each text's stretches by number (flat, offsets)."""
        numbers: dict[str | int, int] = {}
        lists = [[numbers.setdefault(x, len(numbers)) for x in self.stretches(text)] for text in texts.to_pylist()]
        offsets = offsets_of(np.fromiter(map(len, lists), np.int64, len(lists)))
        data = [b"?" if isinstance(x, int) else x.encode() for x in numbers]
        starts = offsets_of(np.fromiter(map(len, data), np.int64, len(data)))
        symbols = self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
        for x in self.special.values():
            if x in numbers:
                symbols[starts[numbers[x]]] = x
        return symbols, starts, np.fromiter(chain.from_iterable(lists), np.int64, offsets[-1]), offsets


@lru_cache(maxsize=2)
def byte_vocabulary(path: str) -> ByteVocabulary:
    """The vocabulary that a Python worker keeps from task to task."""
    return ByteVocabulary(path)
