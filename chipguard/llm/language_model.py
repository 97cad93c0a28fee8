"""A hierarchical Pitman-Yor language model of words, their contexts and their spelling.

What follows each word is learnt in `word_contexts`. Single words are customers
of one restaurant. Whenever a word opens a table there,
the word is drawn from its parent, a spelling model: every byte of the word
is a customer of the restaurant of the three bytes before it, whose new tables
are customers of the restaurant of two bytes, then one, then none. Contexts
that end alike so share parents.

Half of the parent's mass is spread evenly over the known words and one more
type, which stands for any unseen word. So scores compare with those of other
word models, which treat unseen words as one type, and an unseen word that is
spelled like the others is still likelier than noise.

Bytes fall into 32 classes as contexts, which bounds the spelling model at
32**3 restaurants of 256 bytes, whatever the corpus. The word counts stay
distributed. Each sweep seats all customers of every restaurant anew, given
the predictions of its parent, as in blocked Gibbs sampling. Customers are
seated one by one at first and in growing blocks later; within a block of at
most a sixteenth of those seated, the chance of a new table stands still.
Predictions are averaged over the sweeps after burn-in.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from chipguard.llm.encoding import WordIndex
from chipguard.llm.seating import DISCOUNT, STRENGTH, hashed_draws, seat
from chipguard.llm.texts import checkpointed, id_and_text, id_type, slices
from chipguard.llm.word_contexts import END, ContextModel, as_key, as_keys, gains, neighbours

ORDER, CLASSES = 3, 32


def _context_classes() -> np.ndarray:
    """Letters a-z are classes of their own; then space, line feed, digits, other ASCII, and two kinds of UTF-8 bytes."""
    byte = np.arange(256)
    kind = np.select([byte == 32, byte == 10, (byte >= 48) & (byte < 58), byte < 128, byte < 192], [26, 27, 28, 29, 30], 31)
    return np.where((byte >= 97) & (byte < 123), byte - 97, kind).astype(np.int64)


CLASS_OF = _context_classes()


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(cell, word) of every byte of the words and the space that ends each: cell = context * 256 + byte."""
    start = END * ORDER
    data = np.frombuffer(b"".join(start + w + b" " for w in words), np.uint8)
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    word = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(word)) + ORDER * (word + 1)
    classes = CLASS_OF[data]
    context = sum(classes[at - k - 1] * CLASSES ** k for k in range(ORDER))
    return context * 256 + data[at], word


def seat_spelling(counts: np.ndarray, parents: list[np.ndarray], seed: int) -> list[np.ndarray]:
    """One sweep over all context restaurants; `parents` holds the last predictions by context length.

    `counts` are the customers of the longest contexts. Returns the new predictions by context length.
    """
    seats = []
    for order in range(ORDER, -1, -1):
        shape = (CLASSES ** order, 256)
        cells = np.flatnonzero(counts)
        n, context = counts[cells], cells // 256
        parent = parents[order - 1].ravel()[context % CLASSES ** (order - 1) * 256 + cells % 256] if order else np.full(len(cells), 1 / 256)
        # A context's tables so far are at least its dishes.
        weight = (STRENGTH + DISCOUNT * np.bincount(context, minlength=shape[0])[context]) * parent
        tables = seat(n, weight, hashed_draws(cells, ORDER * seed + order))
        seats.append((order, cells, n, tables))
        counts = np.bincount(context % CLASSES ** max(0, order - 1) * 256 + cells % 256, tables,
                             CLASSES ** max(0, order - 1) * 256).astype(np.int64)
    predictions: list[np.ndarray] = []
    for order, cells, n, tables in reversed(seats):
        size = CLASSES ** order
        parent = np.tile(predictions[-1], (size // len(predictions[-1]), 1)) if order else np.full((1, 256), 1 / 256)
        total = np.bincount(cells // 256, n, size)[:, None]
        opened = np.bincount(cells // 256, tables, size)[:, None]
        mass = (STRENGTH + DISCOUNT * opened) * parent
        mass.ravel()[cells] += n - DISCOUNT * tables
        predictions.append((mass / (STRENGTH + total)).astype(np.float32))
    return predictions


@dataclass
class Spelling:
    """log10 probabilities of bytes after contexts; contexts never seen share the row of their parent."""

    row: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, predictions: np.ndarray, seen: np.ndarray) -> Spelling:
        context = np.arange(len(predictions))
        unseen, parent = context[~seen], context[~seen] % (len(predictions) // CLASSES)
        alike = np.zeros(len(predictions) // CLASSES, np.int64)
        alike[parent] = unseen
        context[unseen] = alike[parent]
        kept, row = np.unique(context, return_inverse=True)
        return cls(row.astype(np.int32), np.log10(np.maximum(predictions[kept], 1e-30)).astype(np.float32))

    def drawn(self, words: list[bytes], distinct: int) -> np.ndarray:
        """The probability that the parent draws each word, where `distinct` words are known."""
        cell, word = spelled(words)
        logs = self.table.ravel()[self.row[cell >> 8].astype(np.int64) * 256 + (cell & 255)]
        return 0.5 * 10 ** np.bincount(word, logs, len(words)) + 0.5 / (distinct + 1)


@dataclass
class WordModel:
    """`words` (word, n, logp) is distributed; the rest is bounded. `logp` is the log10 probability of a known word."""

    words: DataFrame
    tokens: int
    distinct: int
    spelling: Spelling
    #: Share of the probability that goes to the parent.
    new_word: float

    def common(self, size: int, max_bytes: int = 64) -> dict[bytes, tuple[int, float]]:
        """(n, logp) of the `size` most frequent words of at most `max_bytes` bytes."""
        top = self.words.where(F.octet_length("word") <= max_bytes).orderBy(F.desc("n"), "word").limit(size).toArrow()
        return dict(zip(top["word"].to_pylist(), zip(top["n"].to_pylist(), top["logp"].to_pylist())))


def _word_batches(batches: Iterator[pa.RecordBatch], size: int = 200_000) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """About `size` (word, n) rows at a time."""
    words, counts = [], []
    for batch in batches:
        words += batch.column("word").to_pylist()
        counts.append(batch.column("n").to_numpy())
        if len(words) >= size:
            yield words, np.concatenate(counts)
            words, counts = [], []
    if words:
        yield words, np.concatenate(counts)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts: words lower-cased in A-Z and ended by ASCII white space, and one END per text."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])

        held: Counter[bytes] = Counter()
        for _, texts in slices(batches):
            for text in texts:
                held.update(text.encode().lower().split())
            held[END] += len(texts)
            if len(held) > 500_000:
                yield flushed()
                held = Counter()
        yield flushed()

    return id_and_text(docs).mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_words(docs: DataFrame, sweeps: int = 4, burn_in: int = 2, seed: int = 11, discount: float | None = None) -> WordModel:
    """Learns from every text in `docs`. An empty table gives a model in which all bytes are equally likely.

    The words' `discount` is estimated from the words that occur once and twice, unless given.
    """
    counts = checkpointed(count_words(docs))
    tokens, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    if discount is None:
        discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    context = counts.sparkSession.sparkContext
    predictions = [np.full((CLASSES ** k, 256), 1 / 256, np.float32) for k in range(ORDER + 1)]
    tables, held, kept, seen = float(distinct), 0.0, np.zeros_like(predictions[-1]), np.zeros(CLASSES ** ORDER, bool)
    spelling = Spelling.of(predictions[-1], seen)

    for sweep in range(sweeps if tokens else 0):
        shared = context.broadcast((spelling, STRENGTH + discount * tables))

        def seated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            spelling, strength = shared.value
            cells, opened = np.zeros(CLASSES ** ORDER * 256, np.int64), 0
            for words, n in _word_batches(batches):
                t = seat(n, strength * spelling.drawn(words, distinct), hashed_draws(_hashes(words), seed + sweep), discount)
                cell, word = spelled(words)
                cells += np.bincount(cell, t[word], len(cells)).astype(np.int64)
                opened += int(t.sum())
            used = np.flatnonzero(cells)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(cells[used], opened))], names=["cell", "n"])

        # At most one row for each byte of each context.
        found = counts.mapInArrow(seated, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        shared.destroy()
        cell, n = found["cell"].to_numpy(), found["n"].to_numpy()
        tables = float(n[cell < 0].sum())
        customers = np.zeros(CLASSES ** ORDER * 256, np.int64)
        customers[cell[cell >= 0]] = n[cell >= 0]
        predictions = seat_spelling(customers, predictions, seed + sweep)
        seen = customers.reshape(-1, 256).any(1)
        spelling = Spelling.of(predictions[-1], seen)
        if sweep >= burn_in:
            kept += predictions[-1]
            held += tables
    if tokens:
        samples = max(1, sweeps - burn_in)
        spelling, tables = Spelling.of(kept / samples, seen), held / samples

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, n in _word_batches(batches):
            drawn = spelling.drawn(words, distinct)
            weight, keys = (STRENGTH + discount * tables) * drawn, _hashes(words)
            opened = sum(seat(n, weight, hashed_draws(keys, seed + sweeps + k), discount) for k in range(2)) / 2
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(n), pa.array(opened), pa.array(drawn)],
                                             names=["word", "n", "opened", "drawn"])

    # The parent gets what these last tables leave, so that all probabilities add up to one.
    last = checkpointed(counts.mapInArrow(valued, "word binary, n long, opened double, drawn double"))
    parent = STRENGTH + discount * (last.agg(F.sum("opened")).first()[0] or 0.0)
    words = last.select("word", "n", F.log10(
        (F.col("n") - discount * F.col("opened") + parent * F.col("drawn")) / (STRENGTH + tokens)).alias("logp"))
    return WordModel(words, tokens, distinct, spelling, parent / (STRENGTH + tokens))


def score_texts(docs: DataFrame, model: WordModel, contexts: ContextModel | None = None, common_words: int = 200_000,
                common_pairs: int = 2_000_000) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every whole text.

    `score` is the model's log10 probability of the text, `base_score` that of single
    words with 0.1 added to each count, and `n_known` the tokens that were learnt;
    perplexity is 10 ** (-score / n_tokens). Without `contexts`, words are scored alone.
    The `common_words` most frequent words (with `contexts`, its own) and up to
    `common_pairs` pairs of them are looked up in place; the others meet their counts in a join.

    A null or empty text is its end token alone. Repeated rows are scored each, an
    empty table gives no rows, and other columns are ignored.
    """
    known, pairs, other = model.common(common_words) if contexts is None else contexts.words, None, 0.0
    if contexts:
        pairs, other = contexts.common(common_pairs), contexts.other
    common = docs.sparkSession.sparkContext.broadcast((known, model.spelling, pairs))
    new_word, distinct = model.new_word, model.distinct
    schema = f"row long, doc_id {id_type(docs)}, word binary, tokens long, n long, pairs long, known long, base double, logp double"

    def rows_of(row: np.ndarray, word: pa.Array, doc_ids: pa.Array, **numbers: np.ndarray) -> pa.RecordBatch:
        """Rows in which all numbers but those given are 0."""
        counts = [pa.array(numbers.get(c, np.zeros(len(row))).astype(np.int64)) for c in ("tokens", "n", "pairs", "known")]
        values = [pa.array(numbers.get(c, np.zeros(len(row)))) for c in ("base", "logp")]
        return pa.RecordBatch.from_arrays([pa.array(row), doc_ids, word, *counts, *values],
                                          names=["row", "doc_id", "word", "tokens", "n", "pairs", "known", "base", "logp"])

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, spelling, pairs = common.value
        numbers = {w: i for i, w in enumerate(known)}
        row = TaskContext.get().partitionId() << 33
        for doc_ids, texts in slices(batches):
            index, codes, sizes = WordIndex(), [], []
            for text in texts:
                own = text.encode().lower().split()
                codes.extend(map(index.__getitem__, own))
                codes.append(index[END])
                sizes.append(len(own) + 1)
            found = [known.get(w) for w in index]
            there = np.array([f is not None for f in found])
            n, logp = (np.array([f[k] if f else 0 for f in found], float) for k in range(2))
            code, doc = np.array(codes), np.repeat(np.arange(len(texts)), sizes)
            here = there[code]
            sums = [np.bincount(doc[here], v[code[here]], len(texts)).astype(float) for v in (np.ones(len(found)), np.log10(n + 0.1), logp)]
            sums[2] += other * (np.array(sizes) - sums[0])
            if pairs:
                number = np.array([numbers.get(w, len(known)) for w in index])
                pair, which = np.unique(neighbours(number[code], sizes, numbers.get(END, len(known)), len(known) + 1), return_inverse=True)
                gain, near = gains(pair, *pairs)
                sums[2] += np.bincount(doc, gain[which], len(texts))
                far = ~near[which]
                pair_doc, times = np.unique(which[far] * len(texts) + doc[far], return_counts=True)
                yield rows_of(row + pair_doc % len(texts), as_keys(pair[pair_doc // len(texts)]), pa.nulls(len(times), doc_ids.type), pairs=times)
            # These rows need no word, and distinct ones keep them from meeting in one task.
            rows = np.arange(row, row + len(texts))
            yield rows_of(rows, pa.array([b" %d" % r for r in rows.tolist()], pa.binary()), doc_ids, tokens=np.array(sizes), known=sums[0],
                          base=sums[1], logp=sums[2])
            word_doc, times = np.unique(doc[~here] * len(found) + code[~here], return_counts=True)
            if len(times):
                rare, which = np.unique(word_doc % len(found), return_inverse=True)
                names = list(index)
                words = [names[i] for i in rare.tolist()]
                guess = np.log10(new_word * spelling.drawn(words, distinct))
                yield rows_of(row + word_doc // len(found), pa.array(words, pa.binary()).take(pa.array(which)),
                              pa.nulls(len(times), doc_ids.type), n=times, logp=guess[which])
            row += len(texts)

    learnt = model.words.select("word", F.col("n").alias("seen"), F.col("logp").alias("learnt"))
    if contexts:
        learnt = learnt.unionByName(contexts.pairs.where(F.col("n") < pairs[2]).select(
            as_key(F.col("pair")).alias("word"), F.lit(None).cast("long").alias("seen"), F.col("gain").alias("learnt")))
    found = id_and_text(docs).mapInArrow(looked_up, schema).join(learnt, "word", "left")
    times = F.col("n")
    sums = found.groupBy("row").agg(
        F.first("doc_id", ignorenulls=True).alias("doc_id"), F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when(F.col("seen").isNotNull(), times).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + times * F.log10(F.coalesce("seen", F.lit(0)) + F.lit(0.1))).alias("base"),
        F.sum(F.when(times == 0, F.col("logp") + F.col("pairs") * F.coalesce("learnt", F.lit(0.0)))
              .otherwise(times * F.coalesce("learnt", "logp"))).alias("score"))
    scale = math.log10(model.tokens + 0.1 * (model.distinct + 1))
    return sums.select("doc_id", "n_tokens", "n_known", (F.col("base") - F.col("n_tokens") * scale).alias("base_score"), "score")
