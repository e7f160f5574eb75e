"""Event-time window reports over log streams.

* ``keyword_alerts``: per host and aligned 30-second window, the system-log
  events whose message contains a keyword.
* ``stream_throughput``: per load-test run and aligned interval, the
  transaction rate, failures and latency statistics.

Both read their table as a stream, aggregate with a watermark in append
mode, so each window is written once the watermark passes its end, and
write the windows to a Parquet sink whose commit log keeps a restarted run
from writing a window twice. The aggregation state is bounded by the
watermark: windows older than the delay are evicted. Partial aggregates
are combined per key on the shuffle, so a host or run holding a large
share of the rows spreads over the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import run_dir
from keelson.sources.tables import read_table, table_path
from keelson.streaming.files import close_open_windows, stream_table

SYSLOG_COLUMNS = ["ts", "host", "program", "facility", "severity", "message"]
TXN_COLUMNS = ["run_id", "ts", "worker", "kind", "latency_ms", "failed"]


def _seconds(interval: str) -> int:
    value, unit = interval.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(float(value) * scale)


def keyword_hits(events: DataFrame, word: str) -> DataFrame:
    """Events whose message contains ``word`` (case-sensitive substring)."""
    return events.filter(F.col("message").contains(word))


def alert_windows(hits: DataFrame, width: str = "30 seconds") -> DataFrame:
    w = F.window("ts", width)
    return (hits.groupBy("host", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("hits"), F.min("ts").alias("first_ts"))
            .select("host", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "hits", "first_ts"))


def keyword_alerts(spark: SparkSession, data_dir: str, word: str = "ALERT", delay: str = "3 hours",
                   root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Matching events per (host, 30-second window), streamed with a watermark of ``delay``."""
    root = root or run_dir(spark, "keyword_alerts")
    stream_table(spark, table_path(data_dir, "syslog"), lambda events: (
        alert_windows(keyword_hits(events, word).withWatermark("ts", delay)).writeStream.format("parquet")
        .outputMode("append").option("path", f"{root}/windows")), f"{root}/checkpoint", files_per_batch, SYSLOG_COLUMNS)
    table = keyword_hits(read_table(spark, data_dir, "syslog", ["ts", "host", "message"]), word)
    return close_open_windows(spark.read.parquet(f"{root}/windows"), table, alert_windows, "ts",
                              ["host", "window_start"], _seconds(delay) + 30)


def interval_stats(txns: DataFrame, width: str = "6 seconds") -> DataFrame:
    """Per run and aligned interval: counts, rate over the interval and latency of successes."""
    seconds = _seconds(width)
    ok_latency = F.when(~F.col("failed"), F.col("latency_ms"))
    w = F.window("ts", width)
    agg = txns.groupBy("run_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("txns"), F.count_if("failed").alias("failed"),
        F.avg(ok_latency).alias("lat_avg"), F.stddev_pop(ok_latency).alias("lat_stddev"))
    return agg.select("run_id", F.col("w.start").alias("window_start"), "txns", "failed",
                      ((F.col("txns") - F.col("failed")) / F.lit(float(seconds))).alias("tps"),
                      "lat_avg", "lat_stddev")


def stream_throughput(spark: SparkSession, data_dir: str, width: str = "6 seconds", delay: str = "60 seconds",
                      root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Load-test progress per (run, interval), whole-row copies counted once.

    Copies are dropped within the watermark: a copy has the same ``ts``, so
    the de-duplication state is evicted together with the windows.
    """
    root = root or run_dir(spark, "stream_throughput")
    stream_table(spark, table_path(data_dir, "txn_log"), lambda txns: (
        interval_stats(txns.withWatermark("ts", delay).dropDuplicates(TXN_COLUMNS), width).writeStream.format("parquet")
        .outputMode("append").option("path", f"{root}/intervals")), f"{root}/checkpoint", files_per_batch, TXN_COLUMNS)
    table = read_table(spark, data_dir, "txn_log", TXN_COLUMNS).distinct()
    out = close_open_windows(spark.read.parquet(f"{root}/intervals"), table,
                             lambda t: interval_stats(t, width), "ts", ["run_id", "window_start"],
                             _seconds(delay) + _seconds(width))
    return out.select("run_id", "window_start", "txns", "failed", "tps", "lat_avg", "lat_stddev")


KEYWORD_ALERTS_SQL = """
SELECT host, make_timestamp(b * 30000000) AS window_start, make_timestamp((b + 1) * 30000000) AS window_end,
       count(*) AS hits, min(ts) AS first_ts
FROM (SELECT host, ts, epoch_us(ts) // 30000000 AS b FROM syslog
      WHERE ts IS NOT NULL AND contains(message, 'ALERT'))
GROUP BY host, b
"""

STREAM_THROUGHPUT_SQL = """
SELECT run_id, make_timestamp(b * 6000000) AS window_start, count(*) AS txns,
       count(*) FILTER (WHERE failed) AS failed,
       (count(*) - count(*) FILTER (WHERE failed)) / 6.0 AS tps,
       avg(latency_ms) FILTER (WHERE NOT failed) AS lat_avg,
       stddev_pop(latency_ms) FILTER (WHERE NOT failed) AS lat_stddev
FROM (SELECT *, epoch_us(ts) // 6000000 AS b FROM (SELECT DISTINCT * FROM txn_log) WHERE ts IS NOT NULL)
GROUP BY run_id, b
"""
