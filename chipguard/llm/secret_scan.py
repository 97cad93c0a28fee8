"""Secrets in documents: patterns of known kinds, and random-looking strings.

Keys have no fixed form, but their characters are close to uniformly random.
A window slides over every long candidate string. It keeps one count for each
character, and its Shannon entropy follows from the counts of the one that
enters and the one that leaves. Each character class has its own threshold, as hexadecimal digits
can't be as varied as Base64. What the allow-list matches is blanked out
first, so that it hides nothing beside it.

Positions count code points from 0, with exclusive ends.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from chipguard.llm.texts import id_and_text


@dataclass(frozen=True)
class Pattern:
    """`regex` finds the span; its group `value` must have `min_length` characters."""

    kind: str
    regex: str
    value: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Candidates are whole runs of `characters` of `min_length` or more that also match `needs`."""

    kind: str
    characters: str
    min_length: int
    window: int
    min_entropy: float
    needs: str


#: In the order in which spans with the same start are listed.
PATTERNS = (
    Pattern("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Pattern("access", r"AKIA[A-Z0-9]{14,}"),
    Pattern("hex", r"[0-9a-f]{16,}"),
)
CLASSES = (
    CharacterClass("hex_entropy", "A-Fa-f0-9", 32, 32, 3.0, r"[0-9].*[A-Fa-f]|[A-Fa-f].*[0-9]"),
    CharacterClass("base64_entropy", "A-Za-z0-9+/_=-", 24, 24, 3.9, r"(?s)(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"),
    # Joined words may end in a number, so digits must stand in two places.
    CharacterClass("lower_entropy", "a-z0-9", 24, 24, 3.5, r"[0-9][a-z]+[0-9]"),
    CharacterClass("upper_entropy", "A-Z0-9", 24, 24, 3.4, r"[0-9].*[A-Z]|[A-Z].*[0-9]"),
)
#: Identifiers and placeholders that look random or secret but are neither.
ALLOWED = (
    r"(?i)example|sample|dummy|placeholder|changeme",
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"(?i)abcdefghij(?:klmnopqrst(?:uvwxyz)?)?|0123456789abcdef|(.)\1{7,}",
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), where the value is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """For each of the whole numbers, what it and all before it combine to, as a running total does.

    It works in blocks, as an array that grows by one element at a time is copied each time.
    """
    def scanned(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<int>"), lambda done, x: F.concat(
            done, F.array(F.coalesce(combine(F.get(done, F.size(done) - 1), x), x))))

    def joined(parts: Column) -> Column:
        before = scanned(F.transform(parts, lambda p: F.get(p, F.size(p) - 1)))
        return let(before, lambda b: F.flatten(F.transform(parts, lambda p, i: F.transform(
            p, lambda x: F.coalesce(combine(F.get(b, i - 1), x), x)))))

    parts = F.transform(F.sequence(F.lit(0), F.floor((F.greatest(F.size(values), F.lit(1)) - 1) / block).cast("int")),
                        lambda i: F.slice(values, i * block + 1, F.lit(block)))
    return let(F.transform(parts, scanned), joined)


def located(text: Column, regex: str, value: int = 0) -> Column:
    """Every match, leftmost first, as (start, end, found); `found` is the group `value`.

    What lies between matches gives their positions, so one pass over the text finds them.
    """
    parts = F.arrays_zip(F.split(text, regex, -1).alias("gap"), F.regexp_extract_all(text, F.lit(regex), F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, F.lit(regex), F.lit(value)).alias("found"))

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["all"]), F.lit(0))), lambda a, b: a + b)
        spans = F.zip_with(parts, ends, lambda p, end: F.struct(
            (end - F.length(p["all"])).alias("start"), end.alias("end"), p["found"].alias("found")))
        return F.filter(spans, lambda s: s["start"].isNotNull())

    return F.when(text.rlike(regex), let(parts, placed)).otherwise(F.array().cast("array<struct<start:int,end:int,found:string>>"))


def peak_entropy(string: Column, window: int, characters: str = "!-~") -> Column:
    """The highest Shannon entropy, in bits a character, of any `window` neighbouring characters; 0 for a shorter string.

    Those outside `characters`, a regular expression's ranges, count as one. The string is scanned in
    pieces that overlap by less than a window.
    """
    alphabet = "".join(re.findall(f"[{characters}]", "".join(map(chr, range(128)))))
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])

    def step(state: Column, move: Column) -> Column:
        enters, leaves = move["enters"], move["leaves"]
        before = F.get(state["counts"], enters)
        leaving = F.get(state["counts"], leaves) + (enters == leaves).cast("int")
        total = (state["sum"] + F.get(weights, before + 1) - F.get(weights, before)
                 - F.coalesce(F.get(weights, leaving) - F.get(weights, leaving - 1), F.lit(0.0)))
        counts = F.transform(state["counts"], lambda n, k: n + F.when(k == enters, 1).otherwise(0) - F.when(k == leaves, 1).otherwise(0))
        return let(total, lambda t: F.struct(counts.alias("counts"), t.alias("sum"), F.when(move["full"], F.greatest(
            state["peak"], F.lit(math.log2(window)) - t / window)).otherwise(state["peak"]).alias("peak")))

    def peak(codes: Column) -> Column:
        moves = F.transform(codes, lambda c, i: F.struct(
            c.alias("enters"), F.get(codes, i - window).alias("leaves"), (i >= window - 1).alias("full")))
        start = F.struct(F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("peak"))
        return F.aggregate(moves, start, step, lambda s: s["peak"])

    def of_pieces(pieces: Column) -> Column:
        whole = F.transform(pieces, lambda p, i: F.concat(p, F.substring(F.coalesce(F.get(pieces, i + 1), F.lit("")), F.lit(1), F.lit(window - 1))))
        return F.array_max(F.transform(whole, lambda p: let(
            F.transform(F.regexp_extract_all(p, F.lit("(?s)."), F.lit(0)), lambda c: F.instr(F.lit(alphabet), c)), peak)))

    return F.coalesce(let(F.regexp_extract_all(string, F.lit(f"(?s).{{1,{8 * window}}}"), F.lit(0)), of_pieces), F.lit(0.0))


def with_secrets(df: DataFrame, out: str, patterns: tuple[Pattern, ...] = PATTERNS, classes: tuple[CharacterClass, ...] = CLASSES,
                 allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Adds the column `out`: (start, end, kind) of every secret in the whole `text`, by start, then kind as given.

    Pattern matches always count. A random-looking string is left out only where
    one of them covers all of it. A null or empty text has no spans.
    """
    order = {p.kind: i for i, p in enumerate([*patterns, *classes])}
    text = F.coalesce(F.col("text"), F.lit(""))

    def spans(found: Column, kind: str) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(order[kind]).alias("rank"),
                                                     s["end"].alias("end"), F.lit(kind).alias("kind"), s["found"].alias("found")))

    def matches(p: Pattern) -> Column:
        return spans(F.filter(located(text, p.regex, p.value), lambda s: F.length(s["found"]) >= p.min_length), p.kind)

    def candidates(c: CharacterClass) -> Column:
        return spans(located(text, f"(?<![{c.characters}])[{c.characters}]{{{c.min_length},}}"), c.kind)

    def tested(c: CharacterClass) -> Callable[[Column], Column]:
        return lambda rest: F.when(rest.rlike(c.needs), peak_entropy(rest, c.window, c.characters) >= c.min_entropy).otherwise(F.lit(False))

    def random(span: Column) -> Column:
        found = F.lit(False)
        for c in classes:
            found = F.when(span["kind"] == c.kind, let(_blanked(span["found"], allowed, c.window), tested(c))).otherwise(found)
        return found

    def chosen(every: Column) -> Column:
        # Sorted by start, and patterns come first: the furthest end so far tells whether one of them covers a span.
        reach = running(F.transform(every, lambda s: F.when(s["rank"] < len(patterns), s["end"]).otherwise(0)), F.greatest)
        kept = let(reach, lambda r: F.filter(every, lambda s, i: F.when(s["rank"] < len(patterns), F.lit(True)).when(
            F.get(r, i) >= s["end"], F.lit(False)).otherwise(random(s))))
        return F.transform(kept, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))

    return df.withColumn(out, let(F.array_sort(F.concat(*map(matches, patterns), *map(candidates, classes))), chosen))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, text and spans of every whole text, with the default patterns and classes.

    Repeated rows are scanned each, an empty table gives no rows, and other columns are ignored.
    """
    return with_secrets(id_and_text(docs), "spans")


def _blanked(string: Column, expressions: tuple[str, ...], window: int) -> Column:
    """The string with `window` spaces for each match, so that no window joins what lies on both sides."""
    for e in expressions:
        string = F.regexp_replace(string, e, " " * window)
    return string


def redacted(text: Column, spans: Column, mark: str = "[secret]", block: int = 256) -> Column:
    """The text with each span, or run of overlapping spans, replaced by `mark`. Spans must be sorted by start.

    Each block of spans first takes its own part of the text, as cutting at a position walks there from the start.
    """
    def cut(text: Column, start: Column, end: Column) -> Column:
        return F.substring(text, start + 1, end - start)

    def marked(found: Column) -> Column:
        """`found` are spans with `from`, where the text before them begins."""
        first, last = F.get(found, F.lit(0))["from"], F.get(found, F.size(found) - 1)["end"]
        return let(F.struct(cut(text, first, last).alias("part"), first.alias("first")), lambda own: F.array_join(F.transform(
            found, lambda s: F.when(s["from"] > s["start"], "").otherwise(F.concat(
                cut(own["part"], s["from"] - own["first"], s["start"] - own["first"]), F.lit(mark)))), ""))

    def replaced(spans: Column) -> Column:
        reach = running(F.transform(spans, lambda s: s["end"]), F.greatest)
        found = let(reach, lambda r: F.transform(spans, lambda s, i: F.struct(
            F.coalesce(F.get(r, i - 1), F.lit(0)).alias("from"), s["start"].alias("start"), F.get(r, i).alias("end"))))
        return let(found, lambda f: F.concat(
            F.array_join(F.transform(F.sequence(F.lit(0), F.floor((F.size(f) - 1) / block).cast("int")),
                                     lambda i: marked(F.slice(f, i * block + 1, F.lit(block)))), ""),
            F.substring(text, F.get(f, F.size(f) - 1)["end"] + 1, F.length(text))))

    return F.when(F.size(spans) > 0, let(spans, replaced)).otherwise(text)
