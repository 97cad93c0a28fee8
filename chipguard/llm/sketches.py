"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A sketch holds every hash below a threshold, so its size follows the text.
The sketches of two texts then hold the same part of what the texts share,
however unequal they are, and the union of two sketches describes both texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from chipguard.llm.texts import id_and_text

#: Words in a shingle, and the share of hashes that is kept: short shingles and a large share give texts
#: of a few words hashes below the threshold too.
SHINGLE, ONE_IN = 3, 2


def with_sketch(df: DataFrame, text: str, out: str, shingle: int = SHINGLE, one_in: int = ONE_IN) -> DataFrame:
    """Adds `out`: the sorted distinct hashes of word shingles in the lowest `one_in`-th part of all values.

    Words are lower-cased and end at white space; a text of fewer than `shingle` words is one
    shingle. A text with no hash in that part keeps its smallest one, which tells it apart from
    other texts but isn't evidence of overlap with longer ones. Only an empty text has an empty sketch.
    """
    # Each step is a column of its own, as an expression inside a lambda would run once per element.
    words = F.split(F.translate(F.lower(text), "\t\n\r", "   "), " ")
    hashed, all_hashes = F.col("_hashed"), F.col("_shingles")
    count = F.greatest(F.size(hashed) - shingle + 1, F.lit(1))
    row = F.arrays_zip(*[F.slice(hashed, i + 1, count).alias(f"w{i}") for i in range(shingle)])
    limit = (1 << 64) // one_in - (1 << 63)
    low = F.array_sort(F.array_distinct(F.filter(all_hashes, lambda h: h < limit)))
    return (df.withColumn("_hashed", F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn("_shingles", F.transform(row, lambda z: F.xxhash64(z)))
            .withColumn("_low", low)
            .withColumn(out, F.when(F.length(text) == 0, F.array().cast("array<bigint>"))
                        .when(F.size("_low") == 0, F.array(F.array_min(all_hashes))).otherwise(F.col("_low")))
            .drop("_hashed", "_shingles", "_low"))


def containment(of: Column, inside: Column) -> Column:
    """The estimated share of one text's shingles that the other has too (0 to 1); two empty texts contain each other."""
    shared = F.size(F.array_intersect(of, inside))
    return F.when(F.size(of) > 0, shared / F.size(of)).otherwise((F.size(inside) == 0).cast("double"))


def as_text(sketch: Column) -> Column:
    """The hashes as 16 hex digits each, joined."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


#: At most about twice so many ranges, so that the list of them can be sent to every executor.
MAX_RANGES = 100_000


def in_ranges(rows: DataFrame, docs_per_range: int = 256) -> DataFrame:
    """Cuts documents into short ranges of `doc_id`, so that neighbours can be found without one global order.

    Adds `_range` and `_copy`. Each range also gets a copy of the first document, in
    descending order, of the range below it; the least range gets that of the greatest.

    Ids are first cut into cells of equal width, then each cell between its own least and
    greatest id into as many ranges as its documents need. So ids in distant clusters spread too.
    """
    low, high, n = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count("doc_id")).first()
    held = max(docs_per_range, (n or 0) // MAX_RANGES)
    width = max(1, held * (high - low + 1) // n) if n else 1
    celled = rows.withColumn("_cell", F.floor((F.col("doc_id") - F.lit(low or 0)) / width))
    cells = (celled.where("doc_id is not null").groupBy("_cell").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"), F.count("*").alias("_n"))
             .select("_cell", "_first", F.greatest(F.lit(1), F.ceil((F.col("_last") - F.col("_first") + 1) * held / F.col("_n"))).alias("_width")))
    ranged = (celled.join(F.broadcast(cells), "_cell", "left")
              .withColumn("_range", F.struct("_cell", F.floor((F.col("doc_id") - F.col("_first")) / F.col("_width")).alias("part")))
              .select(*rows.columns, "_range", F.lit(False).alias("_copy")))
    tops = ranged.where("doc_id is not null").groupBy("_range").agg(F.max("doc_id").alias("doc_id"))
    order = Window.orderBy("_range")
    above = tops.select("doc_id", F.coalesce(F.lead("_range").over(order), F.min("_range").over(
        order.rowsBetween(Window.unboundedPreceding, 0))).alias("_range"))
    return ranged.unionByName(rows.join(F.broadcast(above), "doc_id").withColumn("_copy", F.lit(True)))


def fingerprint_with_edits(docs: DataFrame, shingle: int = SHINGLE, one_in: int = ONE_IN) -> DataFrame:
    """How stable and how distinctive the sketches of a table are.

    Every text is edited: its last third is replaced by the start of the next
    document. Returns doc_id, text, edited, sketch, edited_sketch, near_edited and
    near_next, the containment of the sketch in those of the edited text and of
    the next document.

    The next document is the one with the next smaller `doc_id`; the greatest
    follows the least. Of repeated ids, rows follow each other by text. Rows
    without an id follow only each other, and an empty document the last of them.

    Null texts count as empty. Repeated rows are kept, an empty table gives no
    rows, and other columns are ignored. `doc_id` must be a number.
    """
    follow = Window.partitionBy("_range").orderBy("_copy", F.desc("doc_id"), "text")
    # Sketches are made after the texts have moved: hashes don't compress, and making them again is cheaper.
    rows = (in_ranges(id_and_text(docs)).withColumn("next", F.coalesce(F.lead("text").over(follow), F.lit("")))
            .where(~F.col("_copy")))
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - third), F.substring("next", F.lit(1), third)))
    for text, out in (("text", "sketch"), ("edited", "edited_sketch"), ("next", "next_sketch")):
        rows = with_sketch(rows, text, out, shingle, one_in)
    return rows.select("doc_id", "text", "edited", "sketch", "edited_sketch",
                       containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                       containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
