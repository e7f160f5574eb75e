"""System-log jobs: routing, archiving, selection, audit trails, logins, knocks and CSV export.

Events carry ``ts``, ``host``, ``program``, ``facility``, ``severity`` and
``message``. Field extraction from messages uses JVM regex expressions;
parameter lists (routes, watches, holidays, admins) are small by
construction and become expressions or broadcast literals, never joins
against the log.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.session import run_dir
from keelson.sources.store import write_parquet
from keelson.sources.tables import read_table

COLUMNS = ["ts", "host", "program", "facility", "severity", "message"]
SCHEMA = "ts timestamp, host string, program string, facility string, severity int, message string"


def syslog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "syslog").select(*COLUMNS)


def default_routes() -> list[tuple[str, Column]]:
    """Destinations and their rules: severity 0-2 to 'critical', facility local6 to 'web'."""
    return [("critical", F.col("severity") <= 2), ("web", F.col("facility") == "local6")]


def route(events: DataFrame, routes: list[tuple[str, Column]] | None = None) -> DataFrame:
    """One row per (event, matching destination); events matching nothing are absent."""
    rules = routes or default_routes()
    dests = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
                     lambda x: x.isNotNull())
    return events.select(F.explode(dests).alias("destination"), *events.columns)


def syslog_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event under every destination whose rule it matches."""
    return route(syslog(spark, data_dir))


def syslog_host_ignore_case(spark: SparkSession, data_dir: str, value: str = "GW-EDGE-01") -> DataFrame:
    """Events of one host, host names compared lower-cased (nothing trimmed)."""
    return syslog(spark, data_dir).filter(F.lower("host") == F.lower(F.lit(value)))


def like_pattern(pattern: str) -> str:
    """A LIKE pattern in which ``\\`` may stand before any character, as Spark's ``like`` takes it.

    Spark allows the escape only before ``%``, ``_`` and itself.
    """
    plain = re.sub(r"\\([^%_\\])|\\([%_\\])", lambda m: m[1] or m[0], pattern)
    return plain + "\\" if (len(plain) - len(plain.rstrip("\\"))) % 2 else plain


def syslog_message_pattern(spark: SparkSession, data_dir: str, pattern: str = "%Failed password%",
                           ignore_case: bool = False, negate: bool = False) -> DataFrame:
    """Events whose whole message matches (or, negated, fails) a LIKE pattern."""
    msg, pattern = F.col("message"), like_pattern(pattern)
    if ignore_case:
        cond = F.lower(msg).like(pattern.lower())
    else:
        cond = msg.like(pattern)
    return syslog(spark, data_dir).filter(msg.isNotNull() & (~cond if negate else cond))


def syslog_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (host, program, facility) triples; nulls form their own values."""
    return syslog(spark, data_dir).select("host", "program", "facility").distinct()


def time_parts(df: DataFrame, as_of: str) -> DataFrame:
    t = F.col("ts")
    now = F.to_timestamp(F.lit(as_of))
    age = F.expr(f"(unix_micros(to_timestamp('{as_of}')) - unix_micros(ts)) div 1000000")
    return df.select(
        "ts", F.date_format(t, "yyyy-MM-dd").alias("day_text"), (F.dayofweek(t) - 1).alias("dow"),
        F.hour(t).alias("hour"), age.alias("age_seconds"),
        F.when(t.isNotNull(), (t >= now - F.expr("INTERVAL 24 HOURS")) & (t <= now)).alias("recent"))


def syslog_time_parts(spark: SparkSession, data_dir: str, as_of: str = "2026-03-29 12:00:00") -> DataFrame:
    """UTC calendar parts of each event time and its age at ``as_of`` (the clock is never read)."""
    return time_parts(syslog(spark, data_dir), as_of)


def syslog_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store events by host and program, and by event day; events per (host, program, day).

    Rows are rebalanced by folder first, so that a small folder gets one file
    and a large one (one host carries a tenth of the events) several of even
    size. A folder name cannot be empty, so names made only of ``=`` (the empty one too) are
    stored with one ``=`` more.
    """
    base = (root or run_dir(spark, "syslog_archive")).rstrip("/")
    events = syslog(spark, data_dir)
    named = events.withColumns({c: F.when(F.col(c).rlike(r"^=*\z"), F.concat(F.lit("="), c)).otherwise(F.col(c))
                                for c in ("host", "program")})
    named.hint("rebalance", "host", "program").write.partitionBy("host", "program").parquet(f"{base}/by_source")
    events.withColumn("day", F.to_date("ts")).hint("rebalance", "day").write.partitionBy("day").parquet(f"{base}/by_day")
    stored = (spark.read.schema(SCHEMA).option("basePath", f"{base}/by_source")
              .parquet(f"{base}/by_source"))
    stored = stored.withColumns({c: F.when(F.col(c).rlike(r"^=+\z"), F.expr(f"substring({c}, 2)")).otherwise(F.col(c))
                                 for c in ("host", "program")})
    return stored.groupBy("host", "program", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"))


# --- kinds of messages ---------------------------------------------------------

def message_kinds(spark: SparkSession, data_dir: str, recent: int = 7) -> DataFrame:
    """The log reduced to its kinds of message; ``is_new`` marks those first seen in the last ``recent`` days.

    Messages of a kind differ only in white space and in words with digits, which are written ``#``.
    """
    events = syslog(spark, data_dir).distinct()
    plain = F.regexp_replace("message", r"(?<!\S)(?=\S*?[0-9])\S+", "#")
    kinds = events.groupBy("program", F.trim(F.regexp_replace(plain, r"\s+", " ")).alias("kind")).agg(
        F.count("*").alias("events"), F.count_distinct("host").alias("hosts"),
        F.min(F.when(F.col("severity").between(0, 7), F.col("severity"))).alias("worst"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    latest = syslog(spark, data_dir).agg(F.max("ts")).first()[0]
    return kinds.withColumn("is_new", F.col("first_ts") > F.lit(latest).cast("timestamp") - F.make_dt_interval(F.lit(recent)))


MESSAGE_KINDS_SQL = r"""
SELECT program, trim(regexp_replace(regexp_replace(message, '[^ \t\n\x0B\f\r]*[0-9][^ \t\n\x0B\f\r]*', '#', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g')) AS kind,
  count(*), count(DISTINCT host), min(severity) FILTER (WHERE severity BETWEEN 0 AND 7), min(ts), max(ts),
  min(ts) > (SELECT max(ts) FROM syslog) - INTERVAL 7 DAY
FROM (SELECT DISTINCT * FROM syslog) GROUP BY ALL
"""


# --- audit trail ---------------------------------------------------------------

AUDIT_FIELDS = {
    "key": r"(?:^| )key=(\S*)",
    "auid": r"(?:^| )auid=(\S*)",
    "comm": r'(?:^| )comm="([^"]*)"',
    "path": r'(?:^| )path="([^"]*)"',
    "action": r"(?:^| )action=(\S*)",
    "res": r"(?:^| )res=(\S*)",
}


def audit_events(events: DataFrame) -> DataFrame:
    """Audit rows with all six fields, once per (ts, host, message)."""
    audit = events.filter(F.col("program") == "audit").dropDuplicates(["ts", "host", "message"])
    has_all = F.lit(True)
    for pattern in AUDIT_FIELDS.values():
        has_all = has_all & F.col("message").rlike(pattern)
    fields = [F.regexp_extract("message", p, 1).alias(name) for name, p in AUDIT_FIELDS.items()]
    return audit.filter(has_all).select("ts", "host", "message", *fields)


# Watched path prefixes: (name, prefix).
DEFAULT_WATCHES = [("etc", "/etc/"), ("nginx", "/etc/nginx/"), ("www", "/var/www/")]


def audit_watch_matches(spark: SparkSession, data_dir: str,
                        watches: list[tuple[str, str]] | None = None) -> DataFrame:
    """Writes and attribute changes under watched paths, once per event with all its watches."""
    w = sorted(watches or DEFAULT_WATCHES)
    a = audit_events(syslog(spark, data_dir)).filter(F.col("action").isin("write", "attr"))
    names = F.array_sort(F.filter(F.array(*[F.when(F.col("path").startswith(prefix), F.lit(name))
                                            for name, prefix in w]), lambda x: x.isNotNull()))
    hit = a.withColumn("watches", names).filter(F.size("watches") > 0)
    return hit.select("ts", "host", F.col("auid").alias("user"), "comm", "path", "action",
                      (F.col("res") == "failed").alias("denied"), "watches", "message")


def audit_denials_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit events, denials and distinct denied users per program (comm)."""
    a = audit_events(syslog(spark, data_dir))
    denied = F.col("res") == "failed"
    return a.groupBy("comm").agg(F.count(F.lit(1)).alias("events"), F.count_if(denied).alias("denied"),
                                 F.count_distinct(F.when(denied, F.col("auid"))).alias("users"))


# --- logins on days off --------------------------------------------------------

LOGIN_PATTERN = r"^Accepted (\S+) for (\S+) from (\S+) port "
DEFAULT_HOLIDAYS = ["2026-03-08", "2026-03-09"]
DEFAULT_ADMINS = ["opsadmin", "root"]


def off_day_logins(spark: SparkSession, data_dir: str, holidays: list[str] | None = None,
                   admins: list[str] | None = None) -> DataFrame:
    """Logins on Saturdays, Sundays and holidays by users who are not administrators."""
    hol = holidays if holidays is not None else DEFAULT_HOLIDAYS
    adm = admins if admins is not None else DEFAULT_ADMINS
    ev = syslog(spark, data_dir).filter((F.col("program") == "sshd") & F.col("message").rlike(LOGIN_PATTERN))
    ev = ev.dropDuplicates(["ts", "host", "message"])
    logins = ev.select("ts", "host", F.regexp_extract("message", LOGIN_PATTERN, 2).alias("user"),
                       F.regexp_extract("message", LOGIN_PATTERN, 3).alias("ip"), "message")
    day = F.to_date("ts")
    off = F.dayofweek("ts").isin(1, 7) | day.isin([F.to_date(F.lit(h)) for h in hol] or [F.lit(None)])
    return logins.filter(off & ~F.col("user").isin(adm))


# --- port knocking -------------------------------------------------------------

KNOCK_SRC = r"(?:^| )SRC=(\S+)"
KNOCK_DPT = r"(?:^| )DPT=([0-9]+)"
DEFAULT_PORTS = [1111, 2222, 3333]


def knocks(events: DataFrame) -> DataFrame:
    k = events.filter((F.col("program") == "kernel") & F.col("message").rlike(KNOCK_SRC)
                      & F.col("message").rlike(KNOCK_DPT)).distinct()
    return k.select("ts", "host", F.regexp_extract("message", KNOCK_SRC, 1).alias("src"),
                    F.regexp_extract("message", KNOCK_DPT, 1).cast("int").alias("port"))


def knock_sequence_match(spark: SparkSession, data_dir: str, ports: list[int] | None = None,
                         within: int = 10) -> DataFrame:
    """Three given ports hit in order by one source within ``within`` seconds."""
    return knock_matches(syslog(spark, data_dir), ports, within)


def knock_matches(events: DataFrame, ports: list[int] | None = None, within: int = 10) -> DataFrame:
    """Knock sequences in ``events``: one row per match (host, src, first_ts, last_ts)."""
    return match_knocks(knocks(events), ports or DEFAULT_PORTS, within)


def separate_starts(starts: Iterable[int], length: int, free: int = 0) -> list[int]:
    """Of ascending match positions, the earliest ones that share no place, from position ``free`` on."""
    kept = []
    for start in starts:
        if start >= free:
            kept.append(start)
            free = start + length
    return kept


def match_knocks(knocks: DataFrame, ports: list[int], within: int) -> DataFrame:
    """Matches of ``ports`` among the knocks of each (host, src), ordered by time and port.

    A knock belongs to one match at most, the earliest. Only a sequence that
    begins as it ends (1111, 2222, 1111) can overlap itself; its candidates
    are cut into groups that do not touch each other, and each group is
    scanned from its earliest candidate.
    """
    n = len(ports)
    w = Window.partitionBy("host", "src").orderBy("ts", "port")
    fits = [(F.lead("port", i).over(w) if i else F.col("port")) == p for i, p in enumerate(ports)]
    found = knocks.select("host", "src", F.col("ts").alias("first_ts"), F.lead("ts", n - 1).over(w).alias("last_ts"),
                          F.row_number().over(w).alias("place"), functools.reduce(Column.__and__, fits).alias("fits"))
    found = found.filter(F.col("fits") & (F.unix_micros("last_ts") - F.unix_micros("first_ts") <= within * 1_000_000))
    columns = ["host", "src", "first_ts", "last_ts"]
    if not any(ports[i:] == ports[:-i] for i in range(1, n)):
        return found.select(*columns)
    order = Window.partitionBy("host", "src").orderBy("place")
    apart = F.coalesce(F.col("place") - F.lag("place").over(order) >= n, F.lit(True)).cast("long")
    groups = found.withColumn("apart", apart).withColumn("part", F.sum("apart").over(order)).select(*columns, "place", "part")

    def earliest(group: pd.DataFrame) -> pd.DataFrame:
        return group[group["place"].isin(separate_starts(sorted(group["place"]), n))][columns]

    return groups.groupBy("host", "src", "part").applyInPandas(earliest, groups.select(*columns).schema)


# --- rate limiting ---------------------------------------------------------------

def rate_windows(events: DataFrame, burst: int, width: str) -> DataFrame:
    return events.groupBy("host", "program", F.window("ts", width).alias("w")).agg(
        F.count(F.lit(1)).alias("events"))


def syslog_rate_limit(spark: SparkSession, data_dir: str, burst: int = 1000, width: str = "30 seconds",
                      out_dir: str | None = None) -> DataFrame:
    """Events, passed (at most ``burst``) and suppressed per (host, program) and window.

    The passed events are stored in ``out_dir`` for the next job.
    """
    events = syslog(spark, data_dir)
    write_parquet(passed_events(events, burst, width), out_dir or run_dir(spark, "syslog_passed"))
    counted = rate_windows(events, burst, width)
    return counted.select("host", "program", F.col("w.start").alias("window_start"), "events",
                          F.least("events", F.lit(burst).cast("bigint")).alias("passed"),
                          (F.col("events") - F.least("events", F.lit(burst).cast("bigint"))).alias("suppressed"))


def passed_events(events: DataFrame, burst: int = 1000, width: str = "30 seconds") -> DataFrame:
    """The first ``burst`` events of each (host, program, window) in ts order, passed downstream."""
    w = Window.partitionBy("host", "program", F.window("ts", width)).orderBy("ts")
    return events.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= burst).drop("_n")


# --- CSV export ----------------------------------------------------------------

CSV_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "quoteAll": "true", "nullValue": "\\N", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "encoding": "UTF-8",
}


def csv_export(df: DataFrame, path: str) -> str:
    """Write CSV with a header. Every field is quoted, so an empty string reads back as
    empty while a null, written as the marker \\N, reads back as null; text that looks
    like the marker gets one backslash more."""
    texts = [f.name for f in df.schema if f.dataType.simpleString() == "string"]
    df = df.withColumns({c: F.when(F.col(c).rlike(r"^\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in texts})
    df.write.options(**CSV_OPTIONS).csv(path)
    return path


def csv_import(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by ``csv_export`` with a given schema (multi-line fields allowed)."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").option(
        "mode", "FAILFAST").csv(path)
    texts = [f.name for f in df.schema if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(F.col(c).rlike(r"^\\\\+N\z"), F.expr(f"substring(`{c}`, 2)")).otherwise(F.col(c)) for c in texts})


def syslog_csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The system log written as CSV and read back with its own schema."""
    events = syslog(spark, data_dir)
    path = csv_export(events, out_dir or run_dir(spark, "syslog_csv"))
    return csv_import(spark, path, events.schema)


SYSLOG_ROUTING_SQL = """
SELECT 'critical' AS destination, * FROM syslog WHERE severity <= 2
UNION ALL SELECT 'web', * FROM syslog WHERE facility = 'local6'
"""

SYSLOG_HOST_IGNORE_CASE_SQL = "SELECT * FROM syslog WHERE lower(host) = lower('GW-EDGE-01')"

SYSLOG_MESSAGE_PATTERN_SQL = "SELECT * FROM syslog WHERE message LIKE '%Failed password%' ESCAPE '\\'"

SYSLOG_DISTINCT_SOURCES_SQL = "SELECT DISTINCT host, program, facility FROM syslog"

SYSLOG_TIME_PARTS_SQL = """
SELECT ts, strftime(ts, '%Y-%m-%d') AS day_text, CAST(dayofweek(ts) AS INTEGER) AS dow, CAST(hour(ts) AS INTEGER) AS hour,
  CAST(trunc((epoch_us(TIMESTAMPTZ '2026-03-29 12:00:00+00') - epoch_us(ts)) / 1000000) AS BIGINT) AS age_seconds,
  ts >= TIMESTAMPTZ '2026-03-28 12:00:00+00' AND ts <= TIMESTAMPTZ '2026-03-29 12:00:00+00' AS recent
FROM syslog
"""

SYSLOG_ARCHIVE_SQL = "SELECT host, program, CAST(ts AS DATE) AS day, count(*) AS events FROM syslog GROUP BY ALL"

AUDIT_EVENTS_SQL = r"""
WITH a AS (SELECT DISTINCT ON (ts, host, message) ts, host, message FROM syslog WHERE program = 'audit'),
f AS (
  SELECT ts, host, message,
    regexp_extract(message, '(?:^| )auid=(\S*)', 1) AS auid, regexp_extract(message, '(?:^| )comm="([^"]*)"', 1) AS comm,
    regexp_extract(message, '(?:^| )path="([^"]*)"', 1) AS path, regexp_extract(message, '(?:^| )action=(\S*)', 1) AS action,
    regexp_extract(message, '(?:^| )res=(\S*)', 1) AS res
  FROM a WHERE regexp_matches(message, '(?:^| )key=(\S*)') AND regexp_matches(message, '(?:^| )auid=(\S*)')
    AND regexp_matches(message, '(?:^| )comm="([^"]*)"') AND regexp_matches(message, '(?:^| )path="([^"]*)"')
    AND regexp_matches(message, '(?:^| )action=(\S*)') AND regexp_matches(message, '(?:^| )res=(\S*)')
)
"""

AUDIT_WATCH_MATCHES_SQL = AUDIT_EVENTS_SQL + """
SELECT * FROM (
  SELECT ts, host, auid AS "user", comm, path, action, res = 'failed' AS denied,
    list_sort(list_filter([CASE WHEN starts_with(path, '/etc/') THEN 'etc' END,
      CASE WHEN starts_with(path, '/etc/nginx/') THEN 'nginx' END,
      CASE WHEN starts_with(path, '/var/www/') THEN 'www' END], lambda x: x IS NOT NULL)) AS watches, message
  FROM f WHERE action IN ('write', 'attr'))
WHERE len(watches) > 0
"""

AUDIT_DENIALS_BY_PROGRAM_SQL = AUDIT_EVENTS_SQL + """
SELECT comm, count(*) AS events, count(*) FILTER (WHERE res = 'failed') AS denied,
  count(DISTINCT auid) FILTER (WHERE res = 'failed') AS users
FROM f GROUP BY comm
"""

OFF_DAY_LOGINS_SQL = r"""
SELECT ts, host, regexp_extract(message, '^Accepted (\S+) for (\S+) from (\S+) port ', 2) AS "user",
  regexp_extract(message, '^Accepted (\S+) for (\S+) from (\S+) port ', 3) AS ip, message
FROM (SELECT DISTINCT ON (ts, host, message) * FROM syslog
      WHERE program = 'sshd' AND regexp_matches(message, '^Accepted (\S+) for (\S+) from (\S+) port '))
WHERE (dayofweek(ts) IN (0, 6) OR CAST(ts AS DATE) IN (DATE '2026-03-08', DATE '2026-03-09'))
  AND regexp_extract(message, '^Accepted (\S+) for (\S+) from (\S+) port ', 2) NOT IN ('opsadmin', 'root')
"""

KNOCK_SEQUENCE_MATCH_SQL = r"""
WITH k AS (
  SELECT DISTINCT ts, host, regexp_extract(message, '(?:^| )SRC=(\S+)', 1) AS src,
    CAST(regexp_extract(message, '(?:^| )DPT=([0-9]+)', 1) AS INTEGER) AS port, message, program, facility, severity
  FROM syslog WHERE program = 'kernel' AND regexp_matches(message, '(?:^| )SRC=(\S+)')
    AND regexp_matches(message, '(?:^| )DPT=([0-9]+)')
), s AS (
  SELECT host, src, ts, port, lead(port, 1) OVER w AS p2, lead(port, 2) OVER w AS p3, lead(ts, 2) OVER w AS t3
  FROM k WINDOW w AS (PARTITION BY host, src ORDER BY ts, port)
)
SELECT host, src, ts AS first_ts, t3 AS last_ts FROM s
WHERE port = 1111 AND p2 = 2222 AND p3 = 3333 AND epoch_us(t3) - epoch_us(ts) <= 10000000
"""

SYSLOG_RATE_LIMIT_SQL = """
SELECT host, program, time_bucket(INTERVAL 30 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
  count(*) AS events, least(count(*), 1000) AS passed, count(*) - least(count(*), 1000) AS suppressed
FROM syslog GROUP BY ALL
"""

SYSLOG_CSV_ROUND_TRIP_SQL = "SELECT * FROM syslog"
