"""Web access-log reports: the parsed request table and the hourly report's parts.

All reports start from ``parsed_access_log``: raw lines, from a table or a
folder of text files, are typed where they are read and then de-duplicated on
``(file, line_no)`` (redelivered copies count once), so only the columns that
a report needs are shuffled. Counting reports aggregate with partial (map-side)
aggregation, so the one very busy client address never lands whole in one
task; top-k reports use Spark's take-ordered plan, which keeps only k rows
per partition before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.access_log import access_fields
from keelson.functions.network import ipv4_to_long, subnet_table
from keelson.operators.ranking import top_k
from keelson.operators.ranges import longest_prefix_match
from keelson.sources.lines import read_lines

PARSED_COLUMNS = ["file", "line_no", "ip", "user", "ts", "method", "url", "protocol",
                  "status", "bytes", "referrer", "agent", "forwarded_for", "malformed"]


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Typed request rows from raw ``(file, line_no, value)`` lines, one per line."""
    return access_fields(lines.select("file", "line_no", "value")).dropDuplicates(["file", "line_no"])


def parsed_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_lines(read_lines(spark, data_dir, "access_log"))


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw access lines as typed rows; malformed lines kept and flagged."""
    return parsed_access_log(spark, data_dir).select(*PARSED_COLUMNS)


def well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("malformed"))


def client_hits(parsed: DataFrame) -> DataFrame:
    return well_formed(parsed).groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))


def url_hits(parsed: DataFrame) -> DataFrame:
    return (well_formed(parsed).filter(F.col("url").isNotNull())
            .groupBy("url").agg(F.count(F.lit(1)).alias("hits")))


def top_clients_of(parsed: DataFrame, k: int = 10) -> DataFrame:
    return top_k(client_hits(parsed), [F.desc("hits"), F.desc("ip")], k).select("rank", "ip", "hits")


def top_urls_of(parsed: DataFrame, k: int = 10) -> DataFrame:
    return top_k(url_hits(parsed), [F.desc("hits"), F.desc("url")], k).select("rank", "url", "hits")


def top_clients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest client addresses; ties broken by address, descending."""
    return top_clients_of(parsed_access_log(spark, data_dir), k)


def top_urls(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most requested URLs as written, query string included."""
    return top_urls_of(parsed_access_log(spark, data_dir), k)


def error_requests_of(parsed: DataFrame) -> DataFrame:
    return (well_formed(parsed).filter(F.col("status").between(400, 599))
            .select("file", "line_no", "ts", "ip", "status", "url"))


def error_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests answered 4xx or 5xx, judged by the status field only."""
    return error_requests_of(parsed_access_log(spark, data_dir))


def status_counts_of(parsed: DataFrame) -> DataFrame:
    return well_formed(parsed).groupBy("status").agg(F.count(F.lit(1)).alias("hits"))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per HTTP status over well-formed lines."""
    return status_counts_of(parsed_access_log(spark, data_dir))


def log_span_of(parsed: DataFrame) -> DataFrame:
    return parsed.agg(
        F.min(F.when(~F.col("malformed"), F.col("ts"))).alias("first_ts"),
        F.max(F.when(~F.col("malformed"), F.col("ts"))).alias("last_ts"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("malformed")).alias("malformed"),
    )


def log_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time range (by time, not file position) and line counts."""
    return log_span_of(parsed_access_log(spark, data_dir))


# Default address blocks for client labelling: (name, CIDR).
DEFAULT_SUBNETS = [
    ("corp", "10.0.0.0/8"),
    ("dc-east", "10.44.0.0/16"),
    ("dc-east-db", "10.44.12.0/24"),
    ("vpn", "172.16.0.0/12"),
    ("office", "192.168.0.0/16"),
    ("partners", "198.51.100.0/24"),
    ("cgnat", "100.64.0.0/10"),
]


def client_subnets(spark: SparkSession, data_dir: str,
                   subnets: list[tuple[str, str]] | None = None) -> DataFrame:
    """Requests per client address with its most specific enclosing block."""
    hits = client_hits(parsed_access_log(spark, data_dir))
    blocks = subnet_table(spark, subnets or DEFAULT_SUBNETS)
    labelled = longest_prefix_match(hits.withColumn("addr", ipv4_to_long(F.col("ip"))),
                                    "addr", blocks)
    return labelled.select("ip", "subnet", "prefix", "hits")


def approx_distinct_clients(spark: SparkSession, data_dir: str, log2_buckets: int = 14) -> DataFrame:
    """Distinct clients per UTC hour by a HyperLogLog sketch, exact line counts.

    Each hour keeps one sketch of a fixed size, so memory does not grow with
    the number of clients. A small set is held as it is and counted exactly;
    with 2^14 buckets larger estimates are off by about one percent.
    """
    lines = well_formed(parsed_access_log(spark, data_dir))
    return (lines.groupBy(F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("ip", F.lit(log2_buckets))).alias("clients")))


def merged_visits(parts: DataFrame, pause: int, within: list[str]) -> DataFrame:
    """Join parts of visits of one visitor, and of one value of ``within``, unless more than ``pause`` seconds lie between."""
    order = Window.partitionBy("ip", "agent", *within).orderBy("entry")
    apart = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(order)) > pause * 1_000_000
    numbered = parts.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_visit", F.sum("_new").over(order))
    return numbered.groupBy("ip", "agent", *within, "_visit").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"), F.sum("bytes").alias("bytes"), F.min("entry").alias("entry"),
        F.max("exit").alias("exit")).drop("_visit")


def web_sessions(spark: SparkSession, data_dir: str, pause: int = 1800) -> DataFrame:
    """Each visitor's requests as visits, which end when nothing follows for ``pause`` seconds.

    One visitor can send a third of all requests. Visits are therefore built
    per hour first, and what reaches over the hour is joined afterwards.
    """
    lines = well_formed(parsed_access_log(spark, data_dir))
    request = F.struct("ts", "file", "line_no", "url")
    parts = lines.select(
        "ip", "agent", F.date_trunc("hour", "ts").alias("hour"), F.col("ts").alias("started"), F.col("ts").alias("ended"),
        F.lit(1).cast("long").alias("requests"), F.col("status").between(400, 599).cast("long").alias("errors"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("decimal(28,0)").alias("bytes"), request.alias("entry"), request.alias("exit"))
    visits = merged_visits(merged_visits(parts, pause, ["hour"]), pause, [])
    return visits.select("ip", "agent", "started", "ended", "requests", "errors", F.col("bytes").cast("decimal(38,0)").alias("bytes"),
                         F.col("entry.url").alias("entry_url"), F.col("exit.url").alias("exit_url"))


# DuckDB twin of the parser: a CTE named ``parsed`` over the table ``access_log``.
PARSED_ACCESS_LOG_SQL = r"""
WITH raw AS (
  SELECT file, line_no, any_value(value) AS value FROM access_log GROUP BY file, line_no
), m AS (
  SELECT file, line_no,
    regexp_extract(value, '^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "((?:[^"\\]|\\.)*)" (\d{3}) (\d+|-) "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"(?: ("(?:[^"\\]|\\.)*"))?$',
      ['ip','ident','usr','tm','request','status','bytes','referrer','agent','fwd']) AS g,
    regexp_full_match(value, '(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "((?:[^"\\]|\\.)*)" (\d{3}) (\d+|-) "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"(?: "((?:[^"\\]|\\.)*)")?') AS matched
  FROM raw
), t AS (
  SELECT *, CASE WHEN matched THEN try_strptime(g.tm, '%d/%b/%Y:%H:%M:%S %z') END AS ts0 FROM m
), parsed AS (
  SELECT file, line_no,
    CASE WHEN ok AND g.ip <> '-' THEN g.ip END AS ip,
    CASE WHEN ok AND g.usr <> '-' THEN g.usr END AS "user",
    CASE WHEN ok THEN ts0 END AS ts,
    CASE WHEN ok AND req3 AND split_part(g.request, ' ', 1) <> '-' THEN split_part(g.request, ' ', 1) END AS method,
    CASE WHEN ok AND req3 AND split_part(g.request, ' ', 2) <> '-' THEN split_part(g.request, ' ', 2) END AS url,
    CASE WHEN ok AND req3 AND split_part(g.request, ' ', 3) <> '-' THEN split_part(g.request, ' ', 3) END AS protocol,
    CASE WHEN ok THEN TRY_CAST(g.status AS INTEGER) END AS status,
    CASE WHEN ok AND g.bytes <> '-' THEN TRY_CAST(g.bytes AS BIGINT) END AS bytes,
    CASE WHEN ok AND g.referrer <> '-' THEN replace(g.referrer, '\"', '"') END AS referrer,
    CASE WHEN ok AND g.agent <> '-' THEN replace(g.agent, '\"', '"') END AS agent,
    CASE WHEN ok AND g.fwd NOT IN ('', '"-"') THEN replace(g.fwd[2:-2], '\"', '"') END AS forwarded_for,
    NOT ok AS malformed
  FROM (SELECT *, coalesce(matched AND ts0 IS NOT NULL, false) AS ok,
               regexp_full_match(g.request, '[^ ]+ [^ ]+ [^ ]+') AS req3 FROM t)
)
"""

ACCESS_LOG_PARSE_SQL = PARSED_ACCESS_LOG_SQL + "SELECT * FROM parsed"

TOP_CLIENTS_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT CAST(row_number() OVER (ORDER BY hits DESC, ip DESC) AS INTEGER) AS rank, ip, hits
FROM (SELECT ip, count(*) AS hits FROM parsed WHERE NOT malformed GROUP BY ip)
ORDER BY hits DESC, ip DESC LIMIT 10
"""

TOP_URLS_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT CAST(row_number() OVER (ORDER BY hits DESC, url DESC) AS INTEGER) AS rank, url, hits
FROM (SELECT url, count(*) AS hits FROM parsed WHERE NOT malformed AND url IS NOT NULL GROUP BY url)
ORDER BY hits DESC, url DESC LIMIT 10
"""

WEB_SESSIONS_SQL = PARSED_ACCESS_LOG_SQL + """
, marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS starts FROM parsed WHERE NOT malformed
  WINDOW w AS (PARTITION BY ip, agent ORDER BY ts, file, line_no)
), numbered AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY ip, agent ORDER BY ts, file, line_no) AS visit FROM marked
)
SELECT ip, agent, min(ts), max(ts), count(*), count(*) FILTER (WHERE status BETWEEN 400 AND 599),
  CAST(coalesce(sum(bytes), 0) AS DECIMAL(38,0)), first(url ORDER BY ts, file, line_no), last(url ORDER BY ts, file, line_no)
FROM numbered GROUP BY ip, agent, visit
"""

ERROR_REQUESTS_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT file, line_no, ts, ip, status, url FROM parsed
WHERE NOT malformed AND status BETWEEN 400 AND 599
"""

STATUS_COUNTS_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT status, count(*) AS hits FROM parsed WHERE NOT malformed GROUP BY status
"""

LOG_SPAN_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT min(ts) FILTER (WHERE NOT malformed) AS first_ts, max(ts) FILTER (WHERE NOT malformed) AS last_ts,
       count(*) AS entries, count(*) FILTER (WHERE malformed) AS malformed
FROM parsed
"""

CLIENT_SUBNETS_SQL = PARSED_ACCESS_LOG_SQL + r"""
, blocks(name, cidr) AS (VALUES ('corp', '10.0.0.0/8'), ('dc-east', '10.44.0.0/16'),
    ('dc-east-db', '10.44.12.0/24'), ('vpn', '172.16.0.0/12'), ('office', '192.168.0.0/16'),
    ('partners', '198.51.100.0/24'), ('cgnat', '100.64.0.0/10'))
, b AS (
  SELECT name, CAST(split_part(cidr, '/', 2) AS INTEGER) AS prefix,
    (CAST(split_part(split_part(cidr, '/', 1), '.', 1) AS BIGINT) * 16777216
     + CAST(split_part(split_part(cidr, '/', 1), '.', 2) AS BIGINT) * 65536
     + CAST(split_part(split_part(cidr, '/', 1), '.', 3) AS BIGINT) * 256
     + CAST(split_part(split_part(cidr, '/', 1), '.', 4) AS BIGINT)) AS net
  FROM blocks
), h AS (
  SELECT ip, count(*) AS hits,
    CASE WHEN regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
      THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS addr
  FROM parsed WHERE NOT malformed GROUP BY ip
)
SELECT ip, arg_max(name, prefix) AS subnet, max(prefix) AS prefix, any_value(hits) AS hits
FROM (SELECT h.ip, h.hits, b.name, b.prefix FROM h LEFT JOIN b
      ON h.addr IS NOT NULL AND h.addr // CAST(pow(2, 32 - b.prefix) AS BIGINT) = b.net // CAST(pow(2, 32 - b.prefix) AS BIGINT))
GROUP BY ip
"""
