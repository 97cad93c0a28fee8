"""What the log says about the line itself: how busy machines are, and which units that passed are unlike their lot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from chipguard.config import DEFAULT_CONFIG, SpcConfig
from chipguard.functions.cleaning import clean_measure, parse_timestamp
from chipguard.operators.quality import distinct_rows
from chipguard.schemas import MEASURES

#: So many pieces of tests are sorted in one task, about.
TESTS_PER_TASK = 250_000
SECOND = 1_000_000
HOUR, DAY = 3600 * SECOND, 86400 * SECOND


def wall_micros(ts: Column) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's zone is."""
    whole = F.unix_date(ts.cast("date")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return whole * SECOND + (F.extract(F.lit("SECOND"), ts) * SECOND).cast("long")


def machine_utilisation(raw: DataFrame) -> DataFrame:
    """Seconds of each day that every machine spent testing, and their share of the part of that day the log covers.

    Tests that overlap count once in `busy_seconds` and each in `test_seconds`. Rows delivered
    twice count once. Tests are cut at full hours, so that a busy machine's day is spread over tasks.
    """
    start = wall_micros(parse_timestamp("timestamp"))

    def tests(rows: DataFrame) -> DataFrame:
        return rows.where("test_duration_ms > 0").select("machine_id", start.alias("start"), (start + F.col("test_duration_ms") * 1000).alias("end"))

    first, last, count = tests(raw).agg(F.min("start"), F.max("end"), F.count("*")).first()
    hour_of = [F.col(c) - F.pmod(F.col(c) - late, F.lit(HOUR)) - late for c, late in (("start", 0), ("end", 1))]
    cut = (tests(distinct_rows(raw)).withColumn("hour", F.explode(F.sequence(*hour_of, F.lit(HOUR).cast("long"))))
           .select("machine_id", "hour", F.greatest("start", "hour").alias("start"), F.least("end", F.col("hour") + HOUR).alias("end"))
           .repartition(max(1, -(-count // TESTS_PER_TASK)), "machine_id", "hour"))
    before = Window.partitionBy("machine_id", "hour").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    day = F.col("hour") - F.pmod("hour", F.lit(DAY))
    days = (cut.withColumn("free_from", F.greatest("start", F.max("end").over(before)))
            .groupBy("machine_id", day.alias("day")).agg(
                F.sum(F.greatest(F.col("end") - F.col("free_from"), F.lit(0))).alias("busy"), F.sum(F.col("end") - F.col("start")).alias("tested")))
    covered = F.least(F.col("day") + DAY, F.lit(last)) - F.greatest("day", F.lit(first))
    return days.select("machine_id", F.date_from_unix_date((F.col("day") / DAY).cast("int")).alias("window_date"),
                       (F.col("busy") / SECOND).alias("busy_seconds"), (F.col("tested") / SECOND).alias("test_seconds"),
                       (F.col("busy") / covered).alias("utilisation"))


def grouped_quantiles(values: DataFrame, keys: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """One row per group with exact interpolated quantiles of `value`, which must not be null.

    Equal values are counted before they are sorted, and running totals place them, so no group is held in memory.
    """
    group = Window.partitionBy(*keys)
    placed = (values.groupBy(*keys, F.col(value).alias("x")).agg(F.count("*").alias("n"))
              .withColumn("end", F.sum("n").over(group.orderBy("x").rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("total", F.sum("n").over(group)))

    def quantile(share: float) -> Column:
        at = F.lit(share) * (F.col("total") - 1)
        low, high = (F.max(F.when((F.col("end") - F.col("n") <= p) & (p < F.col("end")), F.col("x"))) for p in (F.floor(at), F.ceil(at)))
        return low + F.max(at - F.floor(at)) * (high - low)

    return placed.groupBy(*keys).agg(*[quantile(share).alias(name) for name, share in shares.items()])


def part_average_testing(raw: DataFrame, spread: float = 6.0, cfg: SpcConfig = DEFAULT_CONFIG) -> DataFrame:
    """Units that passed although a measure lies far from those of their lot: likely early failures.

    A lot's limits are its median and `spread` robust deviations either way, the distance of its
    quartiles divided by 1.35 being one deviation. They follow the passed units of that lot alone.
    A measure whose quartiles are equal has no limits. Rows delivered twice count once.
    """
    unit = Window.partitionBy("lot_id", "wafer_id_unit_id")
    passed = (distinct_rows(raw.where("wafer_id_unit_id is not null"), together=["lot_id", "wafer_id_unit_id"])
              .select("lot_id", "wafer_id_unit_id", "pass_fail", *[clean_measure(m, cfg.sentinel).alias(m) for m in MEASURES])
              .withColumn("passes", F.count_if(F.col("pass_fail") == "PASS").over(unit))
              .withColumn("fails", F.count_if(F.col("pass_fail") == "FAIL").over(unit)).where("passes > 0 and fails = 0"))
    values = passed.select("lot_id", "wafer_id_unit_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])).alias("v")).select(
        "lot_id", "wafer_id_unit_id", "v.*").where("value is not null")
    reach = spread * (F.col("p75") - F.col("p25")) / 1.35
    limits = grouped_quantiles(values, ["lot_id", "measure"], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).where("p75 > p25").select(
        F.col("lot_id").alias("lot"), F.col("measure").alias("of"), (F.col("p50") - reach).alias("lower_limit"), (F.col("p50") + reach).alias("upper_limit"))
    # The limits have at most three rows for each lot, so they go to the readings.
    judged = values.join(F.broadcast(limits), F.col("lot_id").eqNullSafe(F.col("lot")) & (F.col("measure") == F.col("of")))
    return judged.groupBy("lot_id", "wafer_id_unit_id", "measure").agg(
        F.count("*").alias("readings"),
        F.count_if((F.col("value") < F.col("lower_limit")) | (F.col("value") > F.col("upper_limit"))).alias("outliers"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.first("lower_limit").alias("lower_limit"), F.first("upper_limit").alias("upper_limit")).where("outliers > 0")


MACHINE_UTILISATION_SQL = """
WITH t AS (
  SELECT DISTINCT * FROM raw_machine_logs WHERE test_duration_ms > 0
), s AS (
  SELECT machine_id, epoch_us(CAST(timestamp AS TIMESTAMP)) AS a, a + test_duration_ms * 1000 AS b FROM t
), d AS (
  SELECT machine_id, day * 86400000000 AS d, greatest(a, d) AS a, least(b, d + 86400000000) AS b
  FROM (SELECT *, unnest(generate_series(a // 86400000000, (b - 1) // 86400000000)) AS day FROM s)
), starts AS (
  SELECT *, CASE WHEN a <= max(b) OVER (PARTITION BY machine_id, d ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 0 ELSE 1 END AS fresh FROM d
), spells AS (
  SELECT *, sum(fresh) OVER (PARTITION BY machine_id, d ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS spell FROM starts
), busy AS (
  SELECT machine_id, d, max(b) - min(a) AS busy, sum(b - a) AS tested FROM spells GROUP BY machine_id, d, spell
)
SELECT machine_id, CAST(make_timestamp(d) AS DATE) AS window_date, sum(busy) / 1e6 AS busy_seconds, sum(tested) / 1e6 AS test_seconds,
       sum(busy) / (least(d + 86400000000, (SELECT max(b) FROM s)) - greatest(d, (SELECT min(a) FROM s))) AS utilisation
FROM busy GROUP BY machine_id, d
"""

PART_AVERAGE_TESTING_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM raw_machine_logs WHERE wafer_id_unit_id IS NOT NULL
), u AS (
  SELECT lot_id, wafer_id_unit_id FROM r GROUP BY ALL
  HAVING count(*) FILTER (WHERE pass_fail = 'PASS') > 0 AND count(*) FILTER (WHERE pass_fail = 'FAIL') = 0
), v AS (
  SELECT r.lot_id, r.wafer_id_unit_id, unnest(['voltage', 'current', 'temperature']) AS measure,
         unnest([r.voltage, r.current, r.temperature]) AS x
  FROM r JOIN u ON r.wafer_id_unit_id = u.wafer_id_unit_id AND r.lot_id IS NOT DISTINCT FROM u.lot_id
), c AS (
  SELECT * FROM v WHERE x IS NOT NULL AND NOT isnan(x) AND x != -99.0
), q AS (
  SELECT lot_id, measure, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75 FROM c GROUP BY ALL
), l AS (
  SELECT lot_id, measure, p50 - 6 * (p75 - p25) / 1.35 AS lower_limit, p50 + 6 * (p75 - p25) / 1.35 AS upper_limit FROM q WHERE p75 > p25
)
SELECT c.lot_id, c.wafer_id_unit_id, c.measure, count(*) AS readings, count(*) FILTER (WHERE x < lower_limit OR x > upper_limit) AS outliers,
       min(x) AS min_value, max(x) AS max_value, any_value(lower_limit) AS lower_limit, any_value(upper_limit) AS upper_limit
FROM c JOIN l ON c.measure = l.measure AND c.lot_id IS NOT DISTINCT FROM l.lot_id
GROUP BY c.lot_id, c.wafer_id_unit_id, c.measure HAVING outliers > 0
"""
