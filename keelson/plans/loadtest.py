"""Load-test reports over the per-transaction log ``txn_log``.

Latency statistics use non-null latencies of transactions that did not
fail. Exact percentiles are narrowed down by a histogram, so that no task
holds all latencies of a run; the approximate report uses
``percentile_approx``, whose sketch has a fixed size per group however many
transactions a run holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.sources.tables import read_table


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with whole-row copies counted once."""
    return read_table(spark, data_dir, "txn_log").distinct()


def ok_latency():
    return F.when(~F.col("failed"), F.col("latency_ms"))


def exact_percentile(values: DataFrame, group_cols: list[str], col: str, percent: int, steps: int = 4096) -> DataFrame:
    """(``group_cols``, ``percentile``): the smallest value with at least ``percent`` percent of the values up to it.

    Values are counted, then summed in buckets of which ``steps`` cover a
    factor of two, so a group has a bounded number of buckets however many
    values it holds. The bucket where the percentile falls is searched value
    by value; all others are done with. Nulls do not count.
    """
    size = F.floor(F.log2(F.abs(col)) * steps) + 2**40  # positive for every double
    bucket = F.when(F.col(col) > 0, size).when(F.col(col) < 0, -size).otherwise(0)
    counts = values.where(F.col(col).isNotNull()).groupBy(*group_cols, col).agg(F.count("*").alias("n")).withColumn("bucket", bucket)
    group, up_to = Window.partitionBy(*group_cols), Window.partitionBy(*group_cols).orderBy("bucket")
    sums = (counts.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("held"))
            .withColumns({"below": F.sum("held").over(up_to) - F.col("held"), "every": F.sum("held").over(group)}))
    hit = sums.where((F.col("below") * 100 < F.col("every") * percent) & ((F.col("below") + F.col("held")) * 100 >= F.col("every") * percent))
    inside = counts.join(hit.drop("held"), [*group_cols, "bucket"])
    reached = F.col("below") + F.sum("n").over(group.orderBy(col))
    return (inside.withColumn("reached", reached).where(F.col("reached") * 100 >= F.col("every") * percent)
            .groupBy(*group_cols).agg(F.min(col).alias("percentile")))


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and script: transactions, failures, duration, rate and latency statistics."""
    t = transactions(spark, data_dir)
    lat = ok_latency()
    agg = t.groupBy("run_id", "kind").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if("failed").alias("failed"),
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1e6).alias("duration_s"),
        F.min(lat).alias("lat_min"), F.avg(lat).alias("lat_avg"), F.stddev_pop(lat).alias("lat_stddev"),
        F.max(lat).alias("lat_max"), F.sum(lat).alias("lat_total"))
    p95 = exact_percentile(t.select("run_id", "kind", lat.alias("latency")), ["run_id", "kind"], "latency", 95)
    agg = agg.join(p95.withColumnRenamed("percentile", "lat_p95"), ["run_id", "kind"], "left")
    tps = F.when(F.col("duration_s") != 0, (F.col("transactions") - F.col("failed")) / F.col("duration_s"))
    return agg.select("run_id", "kind", "transactions", "failed", "duration_s", tps.alias("tps"),
                      "lat_min", "lat_avg", "lat_stddev", "lat_p95", "lat_max", "lat_total")


def tuning_effect(spark: SparkSession, data_dir: str, limit: float = 1.96) -> DataFrame:
    """Each run against the run before it of the same script, by rate and by a t test of the latencies."""
    lat = F.when(~F.isnan("latency_ms") & (F.abs("latency_ms") != float("inf")), ok_latency())
    seconds = (F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1e6
    runs = transactions(spark, data_dir).groupBy("run_id", "kind").agg(
        F.min("ts").alias("first_ts"), (F.count_if(~F.col("failed")) / F.nullif(seconds, F.lit(0.0))).alias("tps"),
        F.avg(lat).alias("lat_avg"), F.count(lat).alias("n"), (F.var_samp(lat) / F.count(lat)).alias("spread"),
        (F.min(lat) < F.max(lat)).alias("varies"))
    w = Window.partitionBy("kind").orderBy("first_ts", "run_id")
    pairs = runs.withColumn("b", F.lag(F.struct(*runs.columns)).over(w)).where("b is not null")
    known = (F.col("n") > 1) & (F.col("b.n") > 1) & (F.col("varies") | F.col("b.varies"))
    t = F.when(known, (F.col("lat_avg") - F.col("b.lat_avg")) / F.sqrt(F.col("spread") + F.col("b.spread")))
    verdict = F.when(t > limit, "slower").when(t < -limit, "faster").when(t.isNotNull(), "same")
    return pairs.select("run_id", "kind", F.col("b.run_id").alias("before_run"), "tps", F.col("b.tps").alias("before_tps"),
                        (100 * (F.col("tps") / F.nullif("b.tps", F.lit(0.0)) - 1)).alias("tps_change_pct"), "lat_avg",
                        F.col("b.lat_avg").alias("before_lat_avg"), t.alias("t"), verdict.alias("verdict"))


TUNING_EFFECT_SQL = """
WITH r AS (
  SELECT run_id, kind, min(ts) AS first_ts,
    count(*) FILTER (WHERE NOT failed) / nullif((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6, 0) AS tps,
    avg(latency_ms) FILTER (WHERE ok) AS m, count(latency_ms) FILTER (WHERE ok) AS n, var_samp(latency_ms) FILTER (WHERE ok) AS v,
    count(DISTINCT latency_ms) FILTER (WHERE ok) AS d
  FROM (SELECT DISTINCT *, NOT failed AND isfinite(latency_ms) AS ok FROM txn_log) GROUP BY run_id, kind
), p AS (
  SELECT *, lag(run_id) OVER w AS b_run, lag(tps) OVER w AS b_tps, lag(m) OVER w AS b_m, lag(n) OVER w AS b_n, lag(v) OVER w AS b_v,
    lag(d) OVER w AS b_d FROM r WINDOW w AS (PARTITION BY kind ORDER BY first_ts, run_id)
), q AS (
  SELECT *, CASE WHEN n > 1 AND b_n > 1 AND (d > 1 OR b_d > 1) THEN (m - b_m) / sqrt(v / n + b_v / b_n) END AS t FROM p WHERE b_run IS NOT NULL
)
SELECT run_id, kind, b_run, tps, b_tps, 100 * (tps / nullif(b_tps, 0) - 1), m, b_m, t,
  CASE WHEN t > 1.96 THEN 'slower' WHEN t < -1.96 THEN 'faster' WHEN t IS NOT NULL THEN 'same' END FROM q
"""


def approx_latency_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per run: exact count and sketch-based p50, p95 and p99 latencies.

    The sketch's rank error is at most ``1 / accuracy`` of the count.
    """
    t = transactions(spark, data_dir).filter(~F.col("failed") & F.col("latency_ms").isNotNull())
    agg = t.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("p"))
    return agg.select("run_id", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"),
                      F.col("p")[2].alias("p99"))


def worker_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of transactions and busy time across the workers of each run."""
    per_worker = transactions(spark, data_dir).groupBy("run_id", "worker").agg(
        F.count(F.lit(1)).alias("txns"), F.coalesce(F.sum("latency_ms"), F.lit(0.0)).alias("busy_ms"))
    return per_worker.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("workers"), F.avg("txns").alias("txns_avg"),
        F.stddev_pop("txns").alias("txns_stddev"), F.avg("busy_ms").alias("busy_avg_ms"),
        F.stddev_pop("busy_ms").alias("busy_stddev_ms"),
        (F.max("txns") / F.min("txns")).alias("max_over_min"))


LATENCY_SUMMARY_SQL = """
SELECT run_id, kind, count(*) AS transactions, count(*) FILTER (WHERE failed) AS failed,
  (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s,
  CASE WHEN max(ts) = min(ts) THEN NULL ELSE (count(*) - count(*) FILTER (WHERE failed)) / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) END AS tps,
  min(latency_ms) FILTER (WHERE NOT failed) AS lat_min, avg(latency_ms) FILTER (WHERE NOT failed) AS lat_avg,
  stddev_pop(latency_ms) FILTER (WHERE NOT failed) AS lat_stddev,
  quantile_disc(latency_ms, 0.95) FILTER (WHERE NOT failed AND latency_ms IS NOT NULL) AS lat_p95,
  max(latency_ms) FILTER (WHERE NOT failed) AS lat_max, sum(latency_ms) FILTER (WHERE NOT failed) AS lat_total
FROM (SELECT DISTINCT * FROM txn_log) GROUP BY run_id, kind
"""

WORKER_FAIRNESS_SQL = """
SELECT run_id, CAST(count(*) AS INTEGER) AS workers, avg(txns) AS txns_avg, stddev_pop(txns) AS txns_stddev,
  avg(busy_ms) AS busy_avg_ms, stddev_pop(busy_ms) AS busy_stddev_ms, max(txns) / min(txns) AS max_over_min
FROM (SELECT run_id, worker, count(*) AS txns, coalesce(sum(latency_ms), 0.0) AS busy_ms
      FROM (SELECT DISTINCT * FROM txn_log) GROUP BY run_id, worker)
GROUP BY run_id
"""
