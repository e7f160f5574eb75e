"""The hourly access-log report, run incrementally over new log lines.

Each run reads the lines that arrived since the previous run from the
stream checkpoint, and leaves out lines already seen (equal ``(file, line_no)``)
by a ledger of the line ranges read so far. A file that was read from its
start is one range, so the ledger's size follows the number of files, not
the number of lines. Every micro-batch stores, under its batch id:

* ``partials``: the batch's part of every report section, as
  (section, item, hits, first_ts, last_ts) rows: line counts, time range,
  error count, and hits per client, URL and status;
* ``errors``: the batch's 4xx/5xx request lines;
* ``ledger``: the ranges (file, first, last) read up to and with this batch.

Each run writes its batches below its own run id, so nothing written by an
earlier run is replaced; a batch counts once, from its first complete
attempt, so a batch replayed after a stop is neither lost nor counted
twice. When a run ends, its report (over its own batches) and its error
lines are written under its run id; the returned report
combines the partials of every batch so far. Combining sums counts and
takes min/max times, then ranks clients and URLs: per-client totals are
aggregated with partial aggregation, so one very busy client does not land
whole in one task. A lock file keeps a second concurrent run out.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.ranking import top_k
from keelson.operators.runs import consecutive_runs, merged_runs
from keelson.plans.access import PARSED_ACCESS_LOG_SQL, error_requests_of, parse_access_lines, well_formed
from keelson.session import run_dir
from keelson.sources.store import _fs, exists, list_children, write_parquet
from keelson.sources.tables import table_path
from keelson.streaming.files import stream_table

LEDGER = "file string, first long, last long"
LINE_BLOCK = 4096
REPORTED = ["file", "line_no", "ip", "ts", "url", "status", "malformed"]
REPORT_COLUMNS = ["section", "item", "hits", "first_ts", "last_ts"]


def no_ts():
    return F.lit(None).cast("timestamp")


class RunInProgress(RuntimeError):
    """Another run of the same report holds the lock."""


class RunLock:
    """An exclusive lock file, created atomically and removed by the run that made it.

    The holder renews the file's time from a thread of its own, however long
    a batch takes. A file that has not been renewed for ``stale_s`` seconds
    was left by a run that was killed; it stays where it is, and the next run
    makes the file with the next number.
    """

    def __init__(self, spark: SparkSession, path: str, stale_s: float = 120):
        self.spark = spark
        self.path = path
        self.stale_s = stale_s
        self.held: str | None = None
        self.released = threading.Event()

    def __enter__(self):
        folder, _, name = self.path.rpartition("/")
        numbers = [int(f[len(name) + 1:] or 0) for f in list_children(self.spark, folder)
                   if f == name or f.startswith(f"{name}.") and f[len(name) + 1:].isdigit()]
        mine = self.path
        if numbers:
            last = self._file(max(numbers))
            fs, p, _ = _fs(self.spark, last)
            if time.time() - fs.getFileStatus(p).getModificationTime() / 1000 < self.stale_s:
                raise RunInProgress(f"a run holds {last}")
            mine = self._file(max(numbers) + 1)
        fs, p, _ = _fs(self.spark, mine)
        try:
            out = fs.create(p, False)
        except Exception as err:
            raise RunInProgress(f"a run holds {mine}") from err
        out.close()
        self.held = mine
        threading.Thread(target=self._keep, daemon=True).start()
        return self

    def _file(self, number: int) -> str:
        return f"{self.path}.{number}" if number else self.path

    def renew(self) -> None:
        fs, p, _ = _fs(self.spark, self.held)
        fs.setTimes(p, int(time.time() * 1000), -1)

    def _keep(self) -> None:
        while not self.released.wait(self.stale_s / 4):
            self.renew()

    def __exit__(self, *exc):
        self.released.set()
        if self.held:
            fs, p, _ = _fs(self.spark, self.held)
            fs.delete(p, False)
            self.held = None


def complete(spark: SparkSession, folder: str) -> bool:
    return all(exists(spark, f"{folder}/{part}/_SUCCESS") for part in ("partials", "errors", "ledger"))


def first_complete(spark: SparkSession, batch_folder: str) -> str | None:
    """The earliest run's complete attempt at a batch (all attempts hold the same lines)."""
    for attempt in list_children(spark, batch_folder):
        if complete(spark, f"{batch_folder}/{attempt}"):
            return f"{batch_folder}/{attempt}"
    return None


def last_ledger(spark: SparkSession, batches: str, batch_id: int) -> DataFrame:
    """The ranges read before batch ``batch_id``."""
    for earlier in reversed([b for b in list_children(spark, batches) if int(b) < batch_id]):
        if folder := first_complete(spark, f"{batches}/{earlier}"):
            return spark.read.parquet(f"{folder}/ledger")
    return spark.createDataFrame([], LEDGER).limit(0)  # known to be empty when a query is planned


def unread_lines(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """The rows of ``lines`` (file, line_no, ...) that lie in no range of ``ledger``.

    Ranges are cut to the part that the lines span and then into blocks of
    ``LINE_BLOCK`` numbers, so the join has equal keys and small groups. Mostly
    no range is near; then ``lines`` are returned as they are, without a shuffle.
    """
    spans = lines.groupBy("file").agg(F.min("line_no").alias("low"), F.max("line_no").alias("high"))
    near = (ledger.join(spans, "file").where("first <= high and last >= low")
            .select("file", F.greatest("first", "low").alias("first"), F.least("last", "high").alias("last"))
            .withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / LINE_BLOCK), F.floor(F.col("last") / LINE_BLOCK)))))
    if near.isEmpty():
        return lines
    a, b = lines.withColumn("block", F.floor(F.col("line_no") / LINE_BLOCK)).alias("a"), near.alias("b")
    same = F.expr("a.file = b.file and a.block = b.block and a.line_no between b.first and b.last")
    return a.join(b, same, "left_anti").drop("block")


def batch_partials(parsed: DataFrame) -> DataFrame:
    """One batch's share of every report section; all but clients and URLs come from one count per status."""
    ok, status, hits = ~F.col("malformed"), F.col("status"), F.col("hits")

    def row(section: str, item, hits, first_ts=no_ts(), last_ts=no_ts()):
        return F.struct(F.lit(section).alias("section"), item.cast("string").alias("item"), hits.alias("hits"),
                        first_ts.alias("first_ts"), last_ts.alias("last_ts"))

    def total(hits):
        return F.coalesce(F.sum(hits), F.lit(0))

    by_status = parsed.groupBy("malformed", "status").agg(
        F.count(F.lit(1)).alias("hits"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    fixed = by_status.agg(
        F.array(row("entries", F.lit(None), total(hits), F.min(F.when(ok, F.col("first_ts"))), F.max(F.when(ok, F.col("last_ts")))),
                row("errors", F.lit(None), total(F.when(ok & status.between(400, 599), hits)))).alias("totals"),
        F.collect_list(F.when(ok, row("status", status, hits))).alias("statuses"))  # of three digits, so at most 1,000

    def per(section: str, frame: DataFrame) -> DataFrame:
        return frame.groupBy(F.col(section).alias("item")).agg(F.count(F.lit(1)).alias("hits")).select(
            F.lit(section).alias("section"), "item", "hits", no_ts().alias("first_ts"), no_ts().alias("last_ts"))

    return (fixed.select(F.inline(F.concat("totals", "statuses")))
            .unionByName(per("ip", well_formed(parsed)))
            .unionByName(per("url", well_formed(parsed).filter(F.col("url").isNotNull()))))


def combine(partials: DataFrame, k: int = 10) -> DataFrame:
    """The report over all given partials."""
    totals = partials.groupBy("section", "item").agg(
        F.sum("hits").cast("bigint").alias("hits"), F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"))
    fixed = totals.filter(F.col("section").isin("entries", "errors", "status"))
    ranked = [top_k(totals.filter(F.col("section") == src), [F.desc("hits"), F.desc("item")], k)
              .select(F.lit(dst).alias("section"), "item", "hits", "first_ts", "last_ts")
              for src, dst in (("ip", "top_ip"), ("url", "top_url"))]
    return fixed.unionByName(ranked[0]).unionByName(ranked[1]).select(*REPORT_COLUMNS)


def access_hourly_report(spark: SparkSession, data_dir: str, root: str | None = None,
                         files_per_batch: int | None = None, k: int = 10) -> DataFrame:
    """Run the report over lines new since the last run; return the report over all lines read."""
    root = root or run_dir(spark, "access_hourly_report")
    run_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    with RunLock(spark, f"{root}/run.lock"):
        batches: list[int] = []

        def each_batch(batch: DataFrame, batch_id: int) -> None:
            folder = f"{root}/batches/{batch_id:010d}/{run_id}"
            if not complete(spark, folder):
                ledger = last_ledger(spark, f"{root}/batches", batch_id)
                # Files are read once: lines are typed and stored before those already seen are left out.
                # Shuffled first, copies of a line meet without sorting a whole file in one task.
                # Fields that no section reports are neither parsed nor kept.
                typed = parse_access_lines(batch.repartition("file", "line_no")).select(*REPORTED).persist()
                parsed = unread_lines(typed, ledger)
                if parsed is not typed:
                    parsed.persist()
                # The error lines come first: one read stores all lines, where the sections' reads side by side type some twice.
                write_parquet(error_requests_of(parsed), f"{folder}/errors")
                write_parquet(batch_partials(parsed), f"{folder}/partials")
                read = ledger.unionByName(consecutive_runs(parsed, ["file"], "line_no"))
                write_parquet(merged_runs(read, ["file"]), f"{folder}/ledger")
                parsed.unpersist()
                typed.unpersist()
            batches.append(batch_id)

        stream_table(spark, table_path(data_dir, "access_log"), lambda lines: lines.writeStream.foreachBatch(each_batch),
                     f"{root}/checkpoint", files_per_batch, ["file", "line_no", "value"])
        run_folder = f"{root}/runs/{run_id}"
        mine = [f"{root}/batches/{b:010d}/{run_id}" for b in sorted(set(batches))]
        if mine:
            write_parquet(combine(spark.read.parquet(*[f"{m}/partials" for m in mine]), k), f"{run_folder}/report")
            write_parquet(spark.read.parquet(*[f"{m}/errors" for m in mine]), f"{run_folder}/errors")
    done = [f"{f}/partials" for f in (first_complete(spark, f"{root}/batches/{b}")
                                      for b in list_children(spark, f"{root}/batches")) if f]
    if not done:
        return spark.createDataFrame([], "section string, item string, hits bigint, first_ts timestamp, "
                                         "last_ts timestamp")
    if done == [f"{m}/partials" for m in mine]:  # no earlier run: the report of this one is the whole
        return spark.read.parquet(f"{run_folder}/report")
    return combine(spark.read.parquet(*done), k)


ACCESS_HOURLY_REPORT_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT 'entries' AS section, CAST(NULL AS VARCHAR) AS item, count(*) AS hits,
       min(ts) FILTER (WHERE NOT malformed) AS first_ts, max(ts) FILTER (WHERE NOT malformed) AS last_ts
FROM parsed
UNION ALL
SELECT 'errors', NULL, count(*) FILTER (WHERE status BETWEEN 400 AND 599), NULL, NULL FROM parsed WHERE NOT malformed
UNION ALL
SELECT 'status', CAST(status AS VARCHAR), count(*), NULL, NULL FROM parsed WHERE NOT malformed GROUP BY status
UNION ALL
(SELECT 'top_ip', ip, hits, NULL, NULL
 FROM (SELECT ip, count(*) AS hits FROM parsed WHERE NOT malformed GROUP BY ip)
 ORDER BY hits DESC, ip DESC LIMIT 10)
UNION ALL
(SELECT 'top_url', url, hits, NULL, NULL
 FROM (SELECT url, count(*) AS hits FROM parsed WHERE NOT malformed AND url IS NOT NULL GROUP BY url)
 ORDER BY hits DESC, url DESC LIMIT 10)
"""
