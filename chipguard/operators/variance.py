"""Where the variation of the measures comes from: machines, their channels, the units under test, or the test itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from chipguard.config import DEFAULT_CONFIG, SpcConfig
from chipguard.operators.quality import distinct_rows
from chipguard.operators.scoring import SCORED_SQL_TEMPLATE, score_readings
from chipguard.schemas import MEASURES, SERIES_KEY

#: Each source of variation with the column that tells its groups apart, within those of the sources before it.
SOURCES = {"machine": "machine_id", "channel": "channel_id", "unit": "wafer_id_unit_id"}


def unit_sums(scored: DataFrame) -> DataFrame:
    """Count, total and sum of squares of each unit's values, one row per measure that has any.

    One row per unit moves, with all its measures, and is then taken apart.
    """
    sums = scored.groupBy(*SOURCES.values()).agg(*[F.struct(
        F.lit(m).alias("measure"), F.count(m).alias("n"), F.sum(m).alias("total"), (F.var_pop(m) * F.count(m)).alias("squares")).alias(m) for m in MEASURES])
    return sums.select(*SOURCES.values(), F.inline(F.array(*MEASURES))).where("n > 0")


def variance_study(raw: DataFrame, cfg: SpcConfig = DEFAULT_CONFIG) -> DataFrame:
    """A nested analysis of variance of each measure.

    Rows delivered twice count once; readings flagged as noise or without a unit don't count.
    A source's sum of squares is what its groups' means differ from those one level up, taken over
    all readings, so that the sums add up to the measure's total. `f_ratio` compares a source with
    the next finer one. A measure without any value gives no rows.
    """
    # Neighbouring readings have much in common, so they are smaller to move when they lie together.
    minutes = raw.withColumn("minute", F.hash(F.substring("timestamp", 1, 16)))
    scored = score_readings(distinct_rows(minutes, together=[*SERIES_KEY, "minute"]), cfg).where("is_noise = 0 and wafer_id_unit_id is not null")
    keys = ["measure", *SOURCES.values()]
    units = unit_sums(scored).checkpoint()
    parts = [units.groupBy("measure").agg(F.sum("squares").alias("sum_squares"), (F.sum("n") - F.count("*")).alias("df"))
             .withColumn("source", F.lit("repeat"))]
    fine = units
    for depth, source in reversed(list(enumerate(SOURCES, 1))):
        coarse = fine.groupBy(*keys[:depth]).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        means = coarse.select(*keys[:depth], (F.col("total") / F.col("n")).alias("mean"))
        apart = F.col("total") / F.col("n") - F.col("mean")
        groups = fine.join(means, keys[:depth]).groupBy("measure").agg(F.sum(F.col("n") * apart * apart).alias("sum_squares"), F.count("*").alias("fine"))
        parts.append(groups.join(coarse.groupBy("measure").agg(F.count("*").alias("coarse")), "measure")
                     .select("measure", "sum_squares", (F.col("fine") - F.col("coarse")).alias("df"), F.lit(source).alias("source")))
        fine = coarse
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    # At most four rows for each measure.
    finer = Window.partitionBy("measure").orderBy(F.array_position(F.array(*map(F.lit, [*SOURCES, "repeat"])), F.col("source")))
    return (table.withColumn("mean_square", F.try_divide("sum_squares", "df"))
            .withColumn("f_ratio", F.try_divide("mean_square", F.lead("mean_square").over(finer)))
            .select("measure", "source", "sum_squares", "df", "mean_square", "f_ratio"))


# Reference SQL (DuckDB) for the study of the landing log.
VARIANCE_STUDY_SQL = """
WITH s AS (
  SELECT * FROM (""" + SCORED_SQL_TEMPLATE.format(carry="", source="(SELECT DISTINCT * FROM raw_machine_logs)") + """)
  WHERE is_noise = 0 AND wafer_id_unit_id IS NOT NULL
), v AS (
  SELECT machine_id AS a, channel_id AS b, wafer_id_unit_id AS c, unnest(['voltage', 'current', 'temperature']) AS measure,
         unnest([voltage, current, temperature]) AS x FROM s
), m AS (
  SELECT *, avg(x) OVER (PARTITION BY measure) AS m0, avg(x) OVER (PARTITION BY measure, a) AS m1,
         avg(x) OVER (PARTITION BY measure, a, b) AS m2, avg(x) OVER (PARTITION BY measure, a, b, c) AS m3
  FROM v WHERE x IS NOT NULL
), t AS (
  SELECT measure, sum((m1 - m0) ** 2) AS s1, sum((m2 - m1) ** 2) AS s2, sum((m3 - m2) ** 2) AS s3, sum((x - m3) ** 2) AS s4,
         count(DISTINCT a) AS n1, count(DISTINCT (a, b)) AS n2, count(DISTINCT (a, b, c)) AS n3, count(*) AS n4 FROM m GROUP BY measure
), r AS (
  SELECT measure, unnest([1, 2, 3, 4]) AS level, unnest(['machine', 'channel', 'unit', 'repeat']) AS source,
         unnest([s1, s2, s3, s4]) AS sum_squares, unnest([n1 - 1, n2 - n1, n3 - n2, n4 - n3]) AS df FROM t
), q AS (
  SELECT *, sum_squares / nullif(df, 0) AS mean_square FROM r
)
SELECT measure, source, sum_squares, df, mean_square,
       mean_square / nullif(lead(mean_square) OVER (PARTITION BY measure ORDER BY level), 0) AS f_ratio FROM q
"""
