"""Token counts by a sentencepiece BPE model, merged in numpy.

Texts are cut into words, and each distinct word is counted once. A batch of
words is held as one ragged array of symbols. In every step each word merges
its lowest-ranked adjacent pair, as a rule wherever it stands in the word (from the
left, where two overlap), all words at the same time, until no word has a pair left
that the vocabulary knows. The
symbols that survive are the tokens; one outside the vocabulary falls back to
its bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chipguard.llm.encoding import WordIndex
from chipguard.llm.texts import id_and_text, id_type, slices

#: The model's sign for a space.
SPACE = "▁"
NORMAL, USER_DEFINED = 1, 4


class PieceCounter:
    """Counts a text's tokens as the sentencepiece model in the file `path` gives them."""

    #: Spaces and the word after them; no piece spans more.
    _WORD = re.compile(r" +[^ ]*")

    def __init__(self, path: str, max_words: int = 1_000_000):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.library = SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(self.library.serialized_model_proto())
        rules, trainer = model.normalizer_spec, model.trainer_spec
        score = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        #: Other models rewrite texts or split them by rules of their own; the library counts for them.
        self.by_word = (trainer.model_type == trainer.BPE and trainer.byte_fallback and not rules.precompiled_charsmap
                        and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
                        and not trainer.treat_whitespace_as_suffix
                        and not any(p.type == USER_DEFINED for p in model.pieces)
                        and not any(SPACE in p.lstrip(SPACE) for p in score))
        self.max_words = max_words
        self.symbol = {s: i for i, s in enumerate(dict.fromkeys([*score, *(c for p in score for c in p)]))}
        self.known = np.array([s in score for s in self.symbol])
        self.width = np.array([len(s.encode()) for s in self.symbol])
        rank = {p: r for r, p in enumerate(sorted(score, key=lambda p: -score[p]))}
        level = {s: i for i, s in enumerate(sorted(set(score.values()), reverse=True))}
        pairs = sorted((self.symbol[p[:i]] * len(self.symbol) + self.symbol[p[i:]], level[score[p]], self.symbol[p])
                       for p in rank for i in range(1, len(p)) if p[:i] in self.symbol and p[i:] in self.symbol)
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs)) if pairs else [np.zeros(0, np.int64)] * 3
        # Some pieces can take part in a merge that ranks before their own. That merge then comes before the next
        # of their kind, so in each step only one of them is merged; so are pieces that share a rank.
        first = np.full(len(self.symbol), np.iinfo(np.int64).max)
        for part in (self.pairs // len(self.symbol), self.pairs % len(self.symbol)):
            np.minimum.at(first, part, self.ranks)
        pieces = np.bincount([level[x] for x in score.values()], minlength=1)
        self.one_by_one = pieces > 1
        self.one_by_one[self.ranks[first[self.merged] <= self.ranks]] = True
        self._forget()

    def _forget(self) -> None:
        self.words, self.counts = WordIndex(), np.zeros(0, np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; a pair outside the vocabulary ranks last."""
        key = np.where((left < 0) | (right < 0), -1, left * len(self.symbol) + right)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], np.iinfo(np.int64).max), self.merged[at]

    def merge(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word, all merged in step. Words are not empty."""
        tokens = np.zeros(len(words), np.int64)
        # Characters outside the vocabulary never merge: -n stands for one of n bytes.
        symbols = np.array([self.symbol.get(c) if c in self.symbol else -len(c.encode()) for w in words for c in w], np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        last = np.iinfo(np.int64).max
        rank, merged = np.full(len(word), last), np.zeros(len(word), np.int64)
        changed = np.arange(len(word))
        while len(symbols):
            # Only pairs beside a new symbol have another rank than before.
            inside = changed[changed < len(word) - 1]
            inside = inside[word[inside] == word[inside + 1]]
            rank[changed] = last
            rank[inside], merged[inside] = self._rank(symbols[inside], symbols[inside + 1])
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(word)))
            # Words without a pair left are done: their symbols are counted and leave the arrays.
            gone = np.repeat(best == last, sizes)
            if gone.any():
                s = symbols[gone]
                tokens += np.bincount(word[gone], np.where((s >= 0) & self.known[s], 1, np.where(s < 0, -s, self.width[s])),
                                      len(words)).astype(np.int64)
            hit = np.flatnonzero((rank == np.repeat(best, sizes)) & ~gone)
            if len(hit):
                leading = np.append(True, word[hit[1:]] != word[hit[:-1]])
                # Of overlapping pairs, every second one.
                place = np.arange(len(hit))
                run = np.maximum.accumulate(np.where(leading | np.append(True, np.diff(hit) != 1), place, 0))
                hit = hit[leading | (~self.one_by_one[rank[hit]] & ((place - run) % 2 == 0))]
            symbols[hit] = merged[hit]
            gone[hit + 1] = True
            new = np.zeros(len(word), bool)
            new[hit] = True
            kept = ~gone
            symbols, word, rank, merged, new = symbols[kept], word[kept], rank[kept], merged[kept], np.flatnonzero(new[kept])
            changed = np.unique(np.concatenate([new, new[new > 0] - 1]))
        return tokens

    def count(self, texts: list[str]) -> np.ndarray:
        if not self.by_word:
            return np.array([len(x) for x in self.library.encode(texts, num_threads=1)], np.int64)
        if len(self.words) > self.max_words:
            self._forget()
        codes, ends, look = [], [], self.words.__getitem__
        for text in texts:
            if text:
                # A word stands without its one space; several spaces stay with it.
                text = text.replace(SPACE, " ")
                words = text.split(" ") if "  " not in text and text[0] != " " and text[-1] != " " else self._WORD.findall(f" {text}")
                codes.extend(map(look, words))
            ends.append(len(codes))
        if new := self.words.new:
            full = [(w if w[:1] == " " else f" {w}").replace(" ", SPACE) for w in new]
            self.counts = np.concatenate([self.counts, self.merge(full)])
            self.words.new = []
        total = np.concatenate([[0], np.cumsum(self.counts[np.array(codes, np.int64)])])
        return np.diff(total[np.array([0, *ends], np.int64)])


def token_counts(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens) of every whole text.

    A null or empty text has no bytes and no tokens. Repeated rows are counted
    each, an empty table gives no rows, and other columns are ignored.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model)
        for doc_ids, texts in slices(batches):
            n = counter.count(texts)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(n), pa.array(n > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return id_and_text(docs).mapInArrow(
        counted, f"doc_id {id_type(docs)}, n_bytes long, n_tokens long, over_limit boolean")
