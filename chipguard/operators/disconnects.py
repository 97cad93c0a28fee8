"""How far a disconnect reaches: one loose sensor, a whole machine, or many machines at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from chipguard.config import DEFAULT_CONFIG, SpcConfig
from chipguard.operators.production import HOUR, wall_micros
from chipguard.operators.runs import DISCONNECT_EPISODES_SQL, disconnect_episodes


def running_counts(changes: DataFrame) -> DataFrame:
    """(group, t, change, active): running totals of `change` by time, taken per hour and carried from hour to hour."""
    net = changes.groupBy("group", "t").agg(F.sum("change").alias("change")).withColumn("hour", F.col("t") - F.pmod("t", F.lit(HOUR)))
    carried = net.groupBy("group", "hour").agg(F.sum("change").alias("held")).select("group", "hour", (
        F.sum("held").over(Window.partitionBy("group").orderBy("hour")) - F.col("held")).alias("carried"))
    within = F.sum("change").over(Window.partitionBy("group", "hour").orderBy("t"))
    return net.withColumn("within", within).join(carried, ["group", "hour"]).select(
        "group", "t", "change", (F.col("carried") + F.col("within")).alias("active"))


def highest_between(spans: DataFrame, counts: DataFrame, levels: int, out: str) -> DataFrame:
    """Adds the highest `active` of `counts` in the span's group from its `start` to its `end`, both included.

    Time is cut into blocks of 1, 2, 4 ... microseconds, each with its highest count. A span is made up
    of at most two blocks of each length, so no span meets all counts that lie in it.
    """
    level = F.sequence(F.lit(0), F.lit(levels))

    def block(t: Column, j: Column) -> Column:
        return F.call_function("shiftright", t, j)

    highest = (counts.select("group", "t", "active", F.explode(level).alias("level"))
               .groupBy("group", "level", block(F.col("t"), F.col("level")).alias("block")).agg(F.max("active").alias(out)))
    first, last = -block(-F.col("start"), F.col("level")), block(F.col("end") + 1, F.col("level"))
    ends = F.array_compact(F.array(F.when(F.pmod("first", F.lit(2)) == 1, F.col("first")), F.when(F.pmod("last", F.lit(2)) == 1, F.col("last") - 1)))
    made_of = (spans.withColumn("level", F.explode(level)).withColumn("first", first).withColumn("last", last)
               .where("first < last").withColumn("block", F.explode(ends)).drop("first", "last"))
    return made_of.join(highest, ["group", "level", "block"]).groupBy(*spans.columns).agg(F.max(out).alias(out))


def disconnect_extent(raw: DataFrame, cfg: SpcConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each disconnect episode with the most channels of its machine, and the most machines, that were disconnected at once.

    A loose sensor takes one channel; a data server that times out takes many machines. Both
    figures are the highest at any instant of the episode, whose first and last reading belong to it.
    """
    found = disconnect_episodes(raw, cfg).checkpoint()
    episodes = found.select("*", F.struct("machine_id").alias("group"), wall_micros(F.col("start_ts")).alias("start"),
                            wall_micros(F.col("end_ts")).alias("end"))
    longest = episodes.agg(F.max(F.col("end") - F.col("start"))).first()[0] or 0
    levels, machines = (longest + 1).bit_length(), raw.agg(F.count_distinct("machine_id")).first()[0]
    changes = episodes.select("group", F.explode(F.array(
        F.struct(F.col("start").alias("t"), F.lit(1).alias("change")), F.struct((F.col("end") + 1).alias("t"), F.lit(-1).alias("change")))).alias("c"))
    channels = running_counts(changes.select("group", "c.*"))
    # A machine counts from its first disconnected channel to its last.
    fell = (F.col("active") > 0).cast("int") - (F.col("active") - F.col("change") > 0).cast("int")
    everywhere = F.struct(F.lit("all").alias("machine_id"))
    together = running_counts(channels.select(everywhere.alias("group"), "t", fell.alias("change")))
    reached = highest_between(episodes, channels, levels, "channels").withColumn("group", everywhere)
    return highest_between(reached, together, levels, "machines").select(
        *found.columns, "channels", "machines", (F.col("machines") / F.lit(machines)).alias("machine_share"))


# Reference SQL (DuckDB): counts rise only where an episode starts, so starts are the instants to look at.
DISCONNECT_EXTENT_SQL = f"""
WITH e AS ({DISCONNECT_EPISODES_SQL}),
moments AS (
  SELECT e.machine_id, e.channel_id, e.start_ts, e.end_ts, e.readings, i.start_ts AS instant
  FROM e JOIN (SELECT DISTINCT start_ts FROM e) i ON i.start_ts BETWEEN e.start_ts AND e.end_ts
), n AS (
  SELECT p.*, (SELECT count(DISTINCT o.channel_id) FROM e o WHERE o.machine_id = p.machine_id AND instant BETWEEN o.start_ts AND o.end_ts) AS c,
         (SELECT count(DISTINCT o.machine_id) FROM e o WHERE instant BETWEEN o.start_ts AND o.end_ts) AS m
  FROM moments p
)
SELECT machine_id, channel_id, start_ts, end_ts, readings, max(c) AS channels, max(m) AS machines,
       max(m) / (SELECT count(DISTINCT machine_id) FROM raw_machine_logs) AS machine_share
FROM n GROUP BY ALL
"""
