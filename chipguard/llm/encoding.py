"""Token ids of whole texts, with each distinct word encoded once.

A byte-level BPE splits a text into words before it merges anything, so the
ids of a text are the ids of its words in a row. Texts are cut at single
spaces, which always end a word, and the tokenizers library encodes every
distinct piece once per worker.
"""

from __future__ import annotations

import json
import os
import re
import string
from itertools import chain

import numpy as np

#: How a byte-level vocabulary writes bytes: the printable ones of Latin-1 as themselves, the others from 256 up.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
SPACE_SIGN = chr(BYTE_SIGNS[32])


class WordIndex(dict):
    """Numbers words from 0 as they are looked up; `new` holds those not seen before."""

    def __init__(self):
        super().__init__()
        self.new: list = []

    def __missing__(self, word):
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordEncoder:
    """Encodes texts with the tokenizer in the file `path`, without added special tokens.

    Strings of special tokens inside a text follow the library's default. At most
    `max_words` words and one batch are remembered, so memory stays bounded.
    """

    #: White space after a space: a run that must stay in one piece.
    _RUN = re.compile(r" \s")

    def __init__(self, path: str, max_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        spec = json.loads(self.tokenizer.to_str())
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (spec.get("normalizer") is None and split.get("type") == "ByteLevel"
                        and split.get("use_regex", True) and not split.get("add_prefix_space"))
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self._forget()

    def _forget(self) -> None:
        self.words, self.tails = WordIndex(), {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _pieces(self, text: str) -> list:
        """The text cut before single spaces. The first piece, and a text that can't be cut, stand in a tuple."""
        if not self.by_word or self._RUN.search(text) or any(s in text for s in self.special):
            return [(text,)]
        first, *rest = text.split(" ")
        return [(first,), *rest]

    def _ids(self, piece) -> list[int]:
        if isinstance(piece, tuple):
            return self.tokenizer.encode(piece[0], add_special_tokens=False).ids
        stem = piece.rstrip(string.punctuation)
        if not stem.isalpha():
            return self.tokenizer.encode(f" {piece}", add_special_tokens=False).ids
        # Letters end where punctuation begins, so both parts can go to the model without another split.
        if not stem.isascii():
            stem = stem.encode().decode("latin-1").translate(BYTE_SIGNS)
        ids = [t.id for t in self.tokenizer.model.tokenize(SPACE_SIGN + stem)]
        if rest := piece[len(piece.rstrip(string.punctuation)):]:
            ids += self._tail(rest)
        return ids

    def _tail(self, marks: str) -> list[int]:
        if marks not in self.tails:
            if len(self.tails) > 10_000:
                self.tails = {}
            # An apostrophe after a letter may take letters with it, but here none follow.
            self.tails[marks] = self.tokenizer.encode(marks, add_special_tokens=False).ids
        return self.tails[marks]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row (unsigned 32-bit), and the number of ids of each text."""
        if len(self.words) > self.max_words:
            self._forget()
        codes, ends, look = [], [], self.words.__getitem__
        for text in texts:
            codes.extend(map(look, self._pieces(text)))
            ends.append(len(codes))
        if self.words.new:
            found = list(map(self._ids, self.words.new))
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())))
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
            self.words.new = []
        code = np.array(codes, np.int64)
        first = self.starts[code]
        length = self.starts[code + 1] - first
        done = np.append(0, np.cumsum(length))
        ids = self.ids[np.repeat(first - done[:-1], length) + np.arange(done[-1])]
        return ids, np.diff(done[np.array([0, *ends], np.int64)])


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with `end_id` after each, and where each text starts (one more entry than texts)."""
    bounds = np.concatenate([[0], np.cumsum(lengths + 1)])
    out = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4")
    return out, bounds
