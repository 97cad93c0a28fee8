"""Ordered series frames that stay balanced when one series is huge.

Every rolling rule looks at a reading and a fixed number of readings before
and after it in its series (machine and channel, in timestamp order). A
window partitioned by the series alone puts each series in one task, and a
single series may hold a large share of all readings. Here each series is
cut into chunks of about `chunk_rows` readings. Each chunk also receives
copies of the readings next to it, at least the `preceding` before it and
the one after it, so a window partitioned by (series, chunk) sees every
frame whole. The copies are dropped again by `SeriesFrames.own`.

Chunks are made of whole time blocks. Readings are counted per block, and
running totals of these counts tell where chunks begin. Only series longer
than one chunk need a table of their chunks' time spans, which is small
enough to send to every task. So the readings themselves move once, into
their chunks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from chipguard.config import SpcConfig
from chipguard.functions.keys import seconds_of_day_index
from chipguard.schemas import SERIES_KEY

SEQ = "seq"
_BLOCK, _RANK, _COUNT, _OFFSET = "_blk", "_blk_rank", "_blk_n", "_blk_offset"
_KEY, _OKEY = "_blk_key", "_blk_okey"
_CHUNK, _ROLE = "_chunk", "_role"
#: The table of chunks is looked up by series and span of so many blocks.
_SPAN_BLOCKS = 1440


def number_readings(df: DataFrame, ts: str = "timestamp", series: list[str] | None = None,
                    tiebreak: list[str] | None = None, block_seconds: int = 60) -> DataFrame:
    """Add `seq`, the 0-based position of each reading in its series.

    Readings are ordered by `ts`, then by `tiebreak` so that the numbering is
    deterministic even for readings sharing a timestamp.
    """
    series = list(series or SERIES_KEY)
    tiebreak = list(tiebreak or [])
    # The (series, block) key is one struct: struct equality matches NULL
    # fields, so the offset join can use plain equality and keep the rank
    # window's partitioning instead of shuffling every reading again.
    with_block = df.withColumn(_BLOCK, F.floor(seconds_of_day_index(ts) / F.lit(block_seconds)).cast("long"))
    with_block = with_block.withColumn(_KEY, F.struct(*series, _BLOCK))
    ranked = with_block.withColumn(
        _RANK, F.row_number().over(Window.partitionBy(_KEY).orderBy(ts, *tiebreak)))
    counts = with_block.groupBy(*series, _BLOCK).agg(F.count(F.lit(1)).alias(_COUNT))
    before = Window.partitionBy(*series).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.struct(*series, _BLOCK).alias(_OKEY),
                            F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).cast("long").alias(_OFFSET))
    joined = ranked.join(offsets, ranked[_KEY] == offsets[_OKEY], "inner")
    out = joined.withColumn(SEQ, F.col(_OFFSET) + F.col(_RANK) - 1)
    return out.drop(_BLOCK, _RANK, _OFFSET, _KEY, _OKEY)


def _time_block(ts: str, block_seconds: int) -> Column:
    """Number of the time block holding `ts`; readings without a time come first."""
    return F.coalesce(F.floor(seconds_of_day_index(ts) / F.lit(block_seconds)).cast("long"), F.lit(-2**40))


def chunk_spans(df: DataFrame, cfg: SpcConfig, ts: str, series: list[str], following: int = 1) -> DataFrame:
    """Which blocks of long series belong to which chunk, in their own right (`_of` equals the chunk) or as neighbours.

    Blocks that belong to a series' first chunk alone are left out. `_offset` is the position in
    the series of the first reading that the chunk receives.
    """
    size, reach = int(cfg.chunk_rows), max(cfg.preceding, 1)
    order = Window.partitionBy(*series).orderBy(_BLOCK)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = (df.groupBy(*series, _time_block(ts, cfg.index_block_seconds).alias(_BLOCK)).agg(F.count(F.lit(1)).alias(_COUNT))
              .withColumn("_first", F.coalesce(F.sum(_COUNT).over(before), F.lit(0)))
              .withColumn("_part", F.floor(F.col("_first") / F.lit(size)))
              .withColumn("_starts", F.coalesce(F.col("_part") != F.lag("_part").over(order), F.lit(False)))
              .withColumn("_of", F.count_if("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    # Chunks that begin before `preceding` more readings have passed need this block too.
    starts = F.collect_list(F.when(F.col("_starts"), F.col("_first"))).over(order.rowsBetween(1, reach))
    last = F.col("_of") + F.size(F.filter(starts, lambda at: at < F.col("_first") + F.col(_COUNT) + cfg.preceding))
    first = F.min("_of").over(order.rowsBetween(-following, 0))
    spans = (placed.withColumns({"_from": first, "_to": last}).where("_to > 0")
             .withColumn(_CHUNK, F.explode(F.sequence("_from", "_to")))
             .groupBy(*series, F.floor(F.col(_BLOCK) / _SPAN_BLOCKS).alias("_span"), _CHUNK, "_of")
             .agg(F.min(_BLOCK).alias("_from_block"), F.max(_BLOCK).alias("_to_block"), F.min("_first").alias("_first")))
    received = F.min("_first").over(Window.partitionBy(*series, _CHUNK))
    return spans.select(F.struct(*series, "_span").alias(_OKEY), _CHUNK, "_of", "_from_block", "_to_block",
                        F.when(F.col(_CHUNK) > 0, received).otherwise(F.lit(0)).alias(_OFFSET))


@dataclass
class SeriesFrames:
    """Rows prepared for series windows, and the window to use on them."""

    df: DataFrame
    window: WindowSpec
    series: list[str]

    def frame(self, preceding: int, following: int = 0) -> WindowSpec:
        return self.window.rowsBetween(-preceding, following)

    def own(self, df: DataFrame) -> DataFrame:
        """Keep each reading once (drop halo copies) and remove helper columns."""
        return df.where(F.col(_ROLE) == 0).drop(_ROLE, _CHUNK)


def series_frames(df: DataFrame, cfg: SpcConfig, ts: str = "timestamp",
                  series: list[str] | None = None, tiebreak: list[str] | None = None,
                  following: int = 1, keep_seq: bool = False) -> SeriesFrames:
    """Prepare `df` for windows over its series with frames of `cfg.preceding`
    readings before and `following` readings after the current one."""
    series = list(series or SERIES_KEY)
    tiebreak = [c for c in (tiebreak if tiebreak is not None else df.columns)
                if c not in series and c != ts]
    if cfg.chunk_rows is None:
        prepared = df.withColumn(_ROLE, F.lit(0)).withColumn(_CHUNK, F.lit(0))
        if keep_seq:
            prepared = prepared.withColumn(
                SEQ, F.row_number().over(Window.partitionBy(*series).orderBy(ts, *tiebreak)) - 1)
        window = Window.partitionBy(*series).orderBy(ts, *tiebreak)
        return SeriesFrames(prepared, window, series)

    size = int(cfg.chunk_rows)
    if size <= cfg.preceding + following:
        raise ValueError("chunk_rows must exceed the frame's preceding and following rows")
    # The key is one struct, as struct equality matches NULL fields.
    block = _time_block(ts, cfg.index_block_seconds)
    keyed = df.withColumn(_BLOCK, block).withColumn(_KEY, F.struct(*series, F.floor(F.col(_BLOCK) / _SPAN_BLOCKS).alias("_span")))
    spans = F.broadcast(chunk_spans(df, cfg, ts, series, following))
    prepared = (keyed.join(spans, (F.col(_KEY) == F.col(_OKEY)) & F.col(_BLOCK).between(F.col("_from_block"), F.col("_to_block")), "left")
                .withColumn(_ROLE, F.coalesce(F.col(_CHUNK) - F.col("_of"), F.lit(0)))
                .withColumn(_CHUNK, F.coalesce(_CHUNK, F.lit(0))))
    window = Window.partitionBy(*series, _CHUNK).orderBy(ts, *tiebreak)
    if keep_seq:
        prepared = prepared.withColumn(SEQ, (F.coalesce(_OFFSET, F.lit(0)) + F.row_number().over(window) - 1).cast("long"))
    return SeriesFrames(prepared.drop(_BLOCK, _KEY, _OKEY, "_of", "_from_block", "_to_block", _OFFSET), window, series)
