"""Host metric jobs over long-format samples ``(ts, host, metric, labels, value)``.

A series is ``(host, metric, labels without 'instance')`` with the labels
rendered as sorted ``k=v`` pairs, so it is an ordinary grouping key.
Rollups aggregate per series and time bucket (partial aggregation before the
shuffle); counter growth needs the previous sample of a series, a ``lag``
over the series ordered by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.sources.tables import read_table


def metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metrics")


def series_labels(labels: Column) -> Column:
    """Labels other than 'instance' as 'k=v' pairs sorted by key and joined by ','."""
    kept = F.map_filter(labels, lambda k, v: k != "instance")
    pairs = F.transform(F.array_sort(F.map_entries(kept)), lambda e: F.concat(e["key"], F.lit("="), e["value"]))
    return F.coalesce(F.array_join(pairs, ","), F.lit(""))


def clean_samples(df: DataFrame) -> DataFrame:
    """Whole-row copies once; null and NaN values skipped.

    Maps cannot be compared, so copies are found on the sorted label entries.
    """
    keyed = df.withColumn("_lk", F.array_sort(F.map_entries("labels")))
    return (keyed.filter(F.col("value").isNotNull() & ~F.isnan("value"))
            .dropDuplicates(["ts", "host", "metric", "_lk", "value"]).drop("_lk"))


# Rules: (metric, direction, warn, crit, strict). ``strict`` makes the critical
# comparison exclusive (``up`` is critical only below 1).
DEFAULT_RULES = [
    ("node_load1", "high", 4.0, 8.0, False),
    ("node_memory_MemAvailable_bytes", "low", float(2 ** 30), float(2 ** 28), False),
    ("node_filesystem_avail_bytes", "low", 1e11, 5e10, False),
    ("up", "low", 1.0, 1.0, True),
]


def classify(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Status per sample against its metric's rule; samples of other metrics drop out.

    ``rules`` is parameter-sized and broadcast. Values on a threshold take
    the worse status; null or NaN values are 'unknown'.
    """
    j = samples.join(F.broadcast(rules), "metric")
    v = F.col("value")
    high = F.col("direction") == "high"
    crit = F.when(high, v >= F.col("crit")).otherwise(
        F.when(F.col("strict"), v < F.col("crit")).otherwise(v <= F.col("crit")))
    warn = F.when(high, v >= F.col("warn")).otherwise(v <= F.col("warn"))
    status = (F.when(v.isNull() | F.isnan(v), "unknown").when(crit, "critical").when(warn, "warning")
              .otherwise("ok"))
    return j.select(*samples.columns, status.alias("status"))


def threshold_status(spark: SparkSession, data_dir: str, rules: list | None = None) -> DataFrame:
    """ok, warning, critical or unknown for every sample of a metric with a rule."""
    r = spark.createDataFrame(rules or DEFAULT_RULES,
                              "metric string, direction string, warn double, crit double, strict boolean")
    return classify(metrics(spark, data_dir).drop("labels"), r)


def alert_incidents(spark: SparkSession, data_dir: str, rules: list | None = None) -> DataFrame:
    """Incidents of each series: from the first sample that is not ok to the last before it is ok again.

    A target that answers (``up`` of 1 or more) is ok. The worst status holds
    where a series has several at one time.
    """
    r = spark.createDataFrame(rules or DEFAULT_RULES,
                              "metric string, direction string, warn double, crit double, strict boolean")
    samples = metrics(spark, data_dir).select("ts", "host", "metric", "value", series_labels(F.col("labels")).alias("labels"))
    level = (F.when((F.col("status") == "ok") | (F.col("metric") == "up") & (F.col("value") >= 1), 0)
             .when(F.col("status") == "warning", 1).otherwise(2))
    series = ["host", "metric", "labels"]
    moments = classify(samples, r).where("status <> 'unknown'").groupBy(*series, "ts").agg(F.max(level).alias("level"))
    ok = F.col("level") == 0
    w = Window.partitionBy(*series).orderBy("ts")
    following = F.first(F.when(ok, F.col("ts")), ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))
    placed = moments.withColumn("before", F.sum(ok.cast("int")).over(w)).withColumn("ended", following).where(~ok)
    return placed.groupBy(*series, "before").agg(
        F.min("ts").alias("started"), F.max("ts").alias("last_bad"), F.first("ended").alias("ended"), F.count("*").alias("moments"),
        F.when(F.max("level") == 2, "critical").otherwise("warning").alias("worst"),
        F.min(F.when(F.col("level") == 2, F.col("ts"))).alias("critical_at")).drop("before")


def metric_rollup(spark: SparkSession, data_dir: str, step: str = "1 hour") -> DataFrame:
    """Per series and aligned time step: samples, min, mean, max and last value.

    For ``up`` the mean is the share of scrapes that found the target up.
    """
    s = clean_samples(metrics(spark, data_dir)).withColumn("labels_text", series_labels(F.col("labels")))
    return s.groupBy("host", "metric", F.col("labels_text").alias("labels"),
                     F.window("ts", step).start.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("samples"), F.min("value").alias("min_value"), F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"), F.max_by("value", F.struct("ts", "value")).alias("last_value"))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth and rate of ``*_total`` counters between consecutive samples; resets restart from zero."""
    s = clean_samples(metrics(spark, data_dir).filter(F.col("metric").endswith("_total")))
    s = s.select("host", "metric", series_labels(F.col("labels")).alias("labels"), "ts", "value")
    w = Window.partitionBy("host", "metric", "labels").orderBy("ts", "value")
    prev_v, prev_t = F.lag("value").over(w), F.lag("ts").over(w)
    s = s.select("*", prev_v.alias("_pv"), prev_t.alias("_pt"))
    reset = F.col("value") < F.col("_pv")
    delta = F.when(reset, F.col("value")).otherwise(F.col("value") - F.col("_pv"))
    secs = (F.unix_micros("ts") - F.unix_micros("_pt")) / 1e6
    out = s.filter(F.col("_pt").isNotNull() & (F.col("ts") != F.col("_pt")))
    return out.select("host", "metric", "labels", "ts", delta.alias("delta"), (delta / secs).alias("rate"),
                      reset.alias("reset"))


def metrics_label_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's label names in code-point order with '__name__' appended."""
    m = metrics(spark, data_dir)
    names = F.array_append(F.coalesce(F.array_sort(F.map_keys("labels")), F.array().cast("array<string>")),
                           F.lit("__name__"))
    return m.select("ts", "host", "metric", names.alias("names"))


ALERT_INCIDENTS_SQL = """
WITH s AS (
  SELECT ts, host, metric, value, coalesce(array_to_string(list_sort(list_transform(
    list_filter(map_entries(labels), lambda e: e.key <> 'instance'), lambda e: e.key || '=' || e.value)), ','), '') AS labels
  FROM metrics WHERE value IS NOT NULL AND NOT isnan(value)
), levels AS (
  SELECT host, metric, labels, ts, max(CASE metric
    WHEN 'node_load1' THEN CASE WHEN value >= 8 THEN 2 WHEN value >= 4 THEN 1 ELSE 0 END
    WHEN 'node_memory_MemAvailable_bytes' THEN CASE WHEN value <= 268435456 THEN 2 WHEN value <= 1073741824 THEN 1 ELSE 0 END
    WHEN 'node_filesystem_avail_bytes' THEN CASE WHEN value <= 5e10 THEN 2 WHEN value <= 1e11 THEN 1 ELSE 0 END
    ELSE CASE WHEN value < 1 THEN 2 ELSE 0 END END) AS level
  FROM s WHERE metric IN ('node_load1', 'node_memory_MemAvailable_bytes', 'node_filesystem_avail_bytes', 'up') GROUP BY ALL
), placed AS (
  SELECT *, count(*) FILTER (WHERE level = 0) OVER w AS part,
    min(CASE WHEN level = 0 THEN ts END) OVER (PARTITION BY host, metric, labels ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ok
  FROM levels WINDOW w AS (PARTITION BY host, metric, labels ORDER BY ts)
)
SELECT host, metric, labels, min(ts), max(ts), any_value(next_ok), count(*),
  CASE WHEN max(level) = 2 THEN 'critical' ELSE 'warning' END, min(ts) FILTER (WHERE level = 2)
FROM placed WHERE level > 0 GROUP BY host, metric, labels, part
"""

THRESHOLD_STATUS_SQL = """
WITH r(metric, direction, warn, crit, strict) AS (VALUES ('node_load1', 'high', 4.0, 8.0, false),
  ('node_memory_MemAvailable_bytes', 'low', 1073741824.0, 268435456.0, false),
  ('node_filesystem_avail_bytes', 'low', 1e11, 5e10, false), ('up', 'low', 1.0, 1.0, true))
SELECT ts, host, m.metric, value,
  CASE WHEN value IS NULL OR isnan(value) THEN 'unknown'
    WHEN (direction = 'high' AND value >= crit) OR (direction = 'low' AND ((strict AND value < crit) OR (NOT strict AND value <= crit))) THEN 'critical'
    WHEN (direction = 'high' AND value >= warn) OR (direction = 'low' AND value <= warn) THEN 'warning'
    ELSE 'ok' END AS status
FROM metrics m JOIN r ON m.metric = r.metric
"""

SERIES_SQL = """
WITH s AS (
  SELECT DISTINCT ts, host, metric, labels, value FROM metrics
), c AS (
  SELECT ts, host, metric, value,
    coalesce(array_to_string(list_transform(list_sort(list_filter(map_entries(labels), lambda e: e.key <> 'instance')),
      lambda e: e.key || '=' || e.value), ','), '') AS lbl
  FROM s WHERE value IS NOT NULL AND NOT isnan(value)
)
"""

METRIC_ROLLUP_SQL = SERIES_SQL + """
SELECT host, metric, lbl AS labels, time_bucket(INTERVAL 1 HOUR, ts) AS bucket_start, count(*) AS samples,
  min(value) AS min_value, avg(value) AS avg_value, max(value) AS max_value, arg_max(value, (ts, value)) AS last_value
FROM c GROUP BY ALL
"""

COUNTER_RATES_SQL = SERIES_SQL.replace("FROM metrics", "FROM metrics WHERE ends_with(metric, '_total')") + """
SELECT host, metric, lbl AS labels, ts, CASE WHEN value < pv THEN value ELSE value - pv END AS delta,
  (CASE WHEN value < pv THEN value ELSE value - pv END) / ((epoch_us(ts) - epoch_us(pt)) / 1e6) AS rate,
  value < pv AS reset
FROM (SELECT *, lag(value) OVER w AS pv, lag(ts) OVER w AS pt FROM c
      WINDOW w AS (PARTITION BY host, metric, lbl ORDER BY ts, value))
WHERE pt IS NOT NULL AND ts <> pt
"""

METRICS_LABEL_NAMES_SQL = """
SELECT ts, host, metric, list_append(coalesce(list_sort(map_keys(labels)), []::VARCHAR[]), '__name__') AS names FROM metrics
"""
