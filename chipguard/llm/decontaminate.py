"""Finds and removes passages of benchmark items in documents.

Texts are lower-cased (A-Z) and reduced to words of letters, digits and
non-ASCII characters. A window is `length` consecutive words of an item; a
shorter item is one window. Most documents hold none, so a cheap probe comes
first: every window spans one of a document's evenly spaced short word
groups, and only texts with a group known from the benchmark are compared in
full. What is found in a text is joined back by the text's digest, and copies of
one text are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from chipguard.llm.texts import id_and_text

_UPPER = "".join(map(chr, range(0x41, 0x5B)))
_BREAKS = "".join(chr(c) for c in range(0x80) if not chr(c).isalnum())
#: A word in its original case, and what may stand before it.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BEFORE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
#: Benchmark windows up to this number are sent to every executor; more are joined by shuffling.
BROADCAST_WINDOWS = 1_000_000

#: Copies of one text meet what was found in it in so many tasks.
SHARES = 32


def _spread(rows: DataFrame) -> DataFrame:
    """Adds the text's `digest` and the `share` of its copies that a row belongs to."""
    return rows.withColumn("digest", F.md5("text")).withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)))


def _for_all_shares(found: DataFrame) -> DataFrame:
    return found.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))


def normal_words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, _UPPER + _BREAKS, _UPPER.lower() + " " * len(_BREAKS)), " "), "")


def probe(length: int) -> tuple[int, int]:
    """(step, size) of word groups such that any `length` words hold a whole group."""
    step = (length + 1) // 2
    return step, length - step + 1


def _grams(words: Column, start: Column, step: int, size: int) -> Column:
    """Hashes of `size` words, every `step` words from the position `start`."""
    last = F.size(words) - size + 1
    return F.when(last >= start, F.transform(F.sequence(start, last, F.lit(step)), lambda i: F.xxhash64(F.slice(words, i, size)))
                  ).otherwise(F.array().cast("array<bigint>"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """doc_id, text, n_words, n_hit, items and spans of every whole text.

    `items` are the distinct item_ids with a window in the text, as sorted strings,
    and `spans` the runs of words inside any window, as (start, end) from 0 with
    exclusive ends; `n_hit` counts their words.

    Null texts, of documents and of items, have no words. Windows of items without
    an id are hits too. Repeated rows are kept, empty tables are allowed, and other
    columns are ignored.
    """
    rows = _spread(id_and_text(docs))
    counted = rows.withColumn("n_words", F.regexp_count("text", F.lit(WORD)))
    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>"))
    return (counted.join(_for_all_shares(found_passages(rows, benchmark, length)), ["digest", "share"], "left")
            .select("doc_id", "text", "n_words",
                    F.aggregate(spans, F.lit(0), lambda a, s: a + s["end"] - s["start"]).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), spans.alias("spans")))


def without_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The rows of `docs`, all columns, with every passage of an item removed from `text`. Null texts stay null."""
    found = _for_all_shares(found_passages(_spread(id_and_text(docs)), benchmark, length)).select("digest", "share", "spans")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), "doc_id")
    joined = _spread(rows).join(found, ["digest", "share"], "left")
    clean = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(without_words(F.col("text"), F.col("spans")))
    return joined.select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def found_passages(rows: DataFrame, benchmark: DataFrame, length: int) -> DataFrame:
    """(digest, items, spans) of the texts that hold a passage; `rows` have digest, share and text."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), normal_words(F.coalesce("text", F.lit(""))).alias("words"))
    n = F.size("words")
    windows = (items.where(n > 0).withColumn("length", F.least(n, F.lit(length)))
               .select("item_id", "length", F.explode(F.transform(
                   F.sequence(F.lit(1), n - F.col("length") + 1), lambda i: F.slice("words", i, F.col("length")))).alias("window"))
               .distinct())
    sizes = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}  # at most `length` rows
    small = F.broadcast if sum(sizes.values()) <= BROADCAST_WINDOWS else lambda df: df

    if not sizes:
        return rows.where("false").select("digest", F.array().cast("array<string>").alias("items"),
                                          F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    words = F.col("words")
    steps = {k: probe(k) for k in sizes}
    groups = None
    for k, (step, size) in steps.items():
        own = windows.where(F.col("length") == k).select(F.explode(_grams(F.col("window"), F.lit(1), 1, size)).alias("gram"))
        groups = own if groups is None else groups.unionByName(own)
    suspects = (rows.select("digest", normal_words(F.col("text")).alias("words"))
                .select("digest", F.explode(F.concat(*[_grams(words, F.lit(1), step, size) for step, size in set(steps.values())])).alias("gram"))
                .join(small(groups.distinct()), "gram", "left_semi").select("digest").distinct())

    def at_each_word(k: int) -> Column:
        return F.when(F.size(words) >= k, F.transform(
            F.sequence(F.lit(1), F.size(words) - k + 1),
            lambda i: F.struct((i - 1).alias("start"), (i - 1 + k).alias("end"), F.array_join(F.slice(words, i, k), " ").alias("window")))
            ).otherwise(F.array().cast("array<struct<start:int,end:int,window:string>>"))

    hits = (rows.join(_for_all_shares(suspects), ["digest", "share"], "left_semi").select("digest", normal_words(F.col("text")).alias("words"))
            .select("digest", F.explode(F.concat(*map(at_each_word, sizes))).alias("at")).select("digest", "at.*")
            .join(small(windows.select("item_id", F.array_join("window", " ").alias("window"))), "window")
            .select("digest", "start", "end", "item_id").distinct()
            .groupBy("digest").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("windows"),
                                   F.array_sort(F.collect_set("item_id")).alias("items")))
    return hits.select("digest", "items", merged(F.col("windows")).alias("spans"))


def merged(spans: Column) -> Column:
    """Sorted (start, end) spans with overlapping and touching ones joined."""
    kind = "array<struct<start:int,end:int>>"
    first = F.struct(spans[0]["start"].alias("start"), spans[0]["end"].alias("end"), F.array().cast(kind).alias("done"))

    def closed(s: Column) -> Column:
        return F.concat(s["done"], F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def step(state: Column, s: Column) -> Column:
        return F.when(s["start"] <= state["end"], F.struct(
            state["start"].alias("start"), F.greatest(state["end"], s["end"]).alias("end"), state["done"].alias("done"))
            ).otherwise(F.struct(s["start"].alias("start"), s["end"].alias("end"), closed(state).alias("done")))

    return F.aggregate(spans, first, step, closed)


def without_words(text: Column, spans: Column) -> Column:
    """The text without the words in `spans` and what stands right before each of them."""
    pieces = F.regexp_extract_all(text, F.lit(BEFORE + WORD), F.lit(0))
    kept = F.filter(pieces, lambda _, i: ~F.exists(spans, lambda s: (s["start"] <= i) & (i < s["end"])))
    used = F.aggregate(pieces, F.lit(0), lambda n, p: n + F.length(p))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(F.array_join(kept, ""), F.substring(text, used + 1, F.length(text))))
