"""Replicated-cluster status jobs over polled JSON documents, and history thinning.

Documents are parsed once with ``from_json`` against a declared schema;
invalid or truncated JSON parses to null and is skipped. Members become rows
with ``explode``; per-document facts (how many leaders, the leader's log
position) come from array functions on the parsed members, not from joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.sources.tables import read_table

MEMBER = ("struct<name:string, role:string, state:string, host:string, port:string, timeline:string, "
          "lsn:string, lag:string>")
DOC_SCHEMA = f"struct<scope:string, state:string, members:array<{MEMBER}>, pause:boolean>"


def lsn_to_long(lsn) -> F.Column:
    """A log position 'H/L' (hexadecimal) as ``H * 2^32 + L``."""
    parts = F.split(lsn, "/")
    ok = lsn.rlike(r"^[0-9A-Fa-f]+/[0-9A-Fa-f]+\z")
    return F.when(ok, F.conv(parts[0], 16, 10).cast("bigint") * F.lit(4294967296)
                  + F.conv(parts[1], 16, 10).cast("bigint"))


def status_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed status documents, copies once, invalid JSON skipped: ts, node, doc struct."""
    raw = read_table(spark, data_dir, "cluster_status").distinct()
    parsed = raw.select("ts", "node", F.from_json("doc", DOC_SCHEMA, {"mode": "PERMISSIVE"}).alias("d"))
    return parsed.filter(F.col("d").isNotNull() & F.col("d.members").isNotNull())


def leader_count() -> F.Column:
    return F.size(F.filter("d.members", lambda m: m["role"] == "leader"))


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member of each document, with the document's leader count."""
    docs = status_docs(spark, data_dir).withColumn("leaders", leader_count())
    m = docs.select("ts", "node", F.col("d.scope").alias("scope"), "leaders", F.explode("d.members").alias("m"))
    return m.select("ts", "node", "scope", F.col("m.name").alias("name"), F.col("m.role").alias("role"),
                    F.col("m.state").alias("state"), F.col("m.host").alias("host"), F.col("m.lsn").alias("lsn"),
                    F.when(F.col("m.lag").rlike(r"^-?[0-9]+\z"), F.col("m.lag").cast("bigint")).alias("lag"),
                    (F.col("m.role") == "leader").alias("is_leader"), F.col("leaders").cast("int"))


def replica_lag(spark: SparkSession, data_dir: str, max_bytes: int = 1048576) -> DataFrame:
    """Bytes behind the leader per replica, over documents with exactly one leader."""
    docs = status_docs(spark, data_dir).filter(leader_count() == 1)
    leader = F.filter("d.members", lambda m: m["role"] == "leader")[0]
    d = docs.select("ts", F.col("d.scope").alias("scope"), lsn_to_long(leader["lsn"]).alias("leader_pos"),
                    F.explode(F.filter("d.members", lambda m: F.coalesce(m["role"] != "leader", F.lit(True))))
                    .alias("m"))
    s = d.select("scope", F.col("m.name").alias("name"), "ts",
                 (F.col("leader_pos") - lsn_to_long(F.col("m.lsn"))).alias("behind"))
    over = F.col("behind") > max_bytes
    per = s.groupBy("scope", "name").agg(
        F.count(F.lit(1)).alias("samples"), F.max("behind").alias("max_behind_bytes"),
        F.max_by("behind", F.struct("ts", "behind")).alias("last_behind_bytes"),
        F.count_if(over).alias("over_limit"),
        F.max_by(over, F.struct("ts", "behind")).alias("_last_over"),
        F.max("ts").alias("_last_ts"),
        F.max(F.when(~F.coalesce(over, F.lit(False)), F.struct("ts", "behind"))).alias("_last_ok"))
    # First sample of the latest run of over-limit samples: the earliest after the last sample within the limit.
    # Samples of one time are ordered by how far behind they are.
    run_start = (s.join(per.select("scope", "name", "_last_ok"), ["scope", "name"])
                 .filter(F.col("_last_ok").isNull() | (F.struct("ts", "behind") > F.col("_last_ok")))
                 .groupBy("scope", "name").agg(F.min("ts").alias("_run_start")))
    out = per.join(run_start, ["scope", "name"], "left")
    behind_s = F.when(F.coalesce(F.col("_last_over"), F.lit(False)),
                      (F.unix_micros("_last_ts") - F.unix_micros("_run_start")) / 1e6).otherwise(F.lit(0.0))
    return out.select("scope", "name", "samples", "max_behind_bytes", "last_behind_bytes", "over_limit",
                      behind_s.alias("behind_s"))


def leader_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose leader differs from the previous document's, per scope."""
    docs = status_docs(spark, data_dir)
    leaders = F.filter("d.members", lambda m: m["role"] == "leader")
    label = (F.when(F.size(leaders) == 0, "none").when(F.size(leaders) > 1, "several")
             .otherwise(leaders[0]["name"]))
    d = docs.select(F.col("d.scope").alias("scope"), "ts", "node", label.alias("leader"))
    w = Window.partitionBy("scope").orderBy("ts", "node")
    prev = F.lag("leader").over(w)
    first = F.row_number().over(w) == 1
    d = d.select("*", prev.alias("previous"), first.alias("_first"))
    return d.filter(F.col("_first") | ~F.col("leader").eqNullSafe(F.col("previous"))).drop("_first")


def failover_report(spark: SparkSession, data_dir: str, max_gap: int = 300) -> DataFrame:
    """Each recovery of a cluster against its targets: a leader within ``max_gap`` seconds, and no data lost.

    A recovery lies between two documents with one leader each that differ,
    or that have a document without a leader between them. How far the new
    leader was behind is read from the first of the two documents.
    """
    raw = read_table(spark, data_dir, "cluster_status").distinct()
    docs = raw.withColumn("d", F.from_json("doc", DOC_SCHEMA, {"mode": "PERMISSIVE"})).where("d.members is not null")
    docs = docs.withColumn("leaders", leader_count()).where("leaders < 2")
    leader = F.filter("d.members", lambda m: m["role"] == "leader")[0]
    w = Window.partitionBy("scope").orderBy("ts", "node", "doc")
    docs = docs.select(F.col("d.scope").alias("scope"), "ts", "node", "doc", "leaders", F.col("d.members").alias("members"),
                       F.when(F.col("leaders") == 1, leader).alias("leader"))
    clear = docs.withColumn("without", F.sum(1 - F.col("leaders")).over(w)).where("leaders = 1")
    before = F.lag(F.struct("ts", "leader", "members", "without")).over(w)
    pairs = clear.select("scope", "ts", "node", "doc", "leader", "without", before.alias("last")).where(
        F.col("last").isNotNull() & (~F.col("leader.name").eqNullSafe(F.col("last.leader.name")) | (F.col("without") > F.col("last.without"))))
    same = F.filter("last.members", lambda m: m["name"] == F.col("leader.name"))
    behind = lsn_to_long(F.col("last.leader.lsn")) - lsn_to_long(F.try_element_at(same, F.lit(1))["lsn"])
    gap = (F.unix_micros("ts") - F.unix_micros("last.ts")) / 1e6
    return pairs.select(
        "scope", F.row_number().over(w).cast("long").alias("n"), F.col("last.leader.name").alias("old_leader"),
        F.col("leader.name").alias("new_leader"), F.col("last.ts").alias("last_seen"), F.col("ts").alias("recovered"),
        gap.alias("gap_s"), behind.alias("behind_bytes"), (gap <= max_gap).alias("in_time"), (behind <= 0).alias("no_loss"))


def thin_history(spark: SparkSession, data_dir: str, days: int = 7, weeks: int = 4, last: int = 10) -> DataFrame:
    """Snapshots kept by a keep-daily, keep-weekly, keep-last-N policy, with the rules keeping each."""
    rows = read_table(spark, data_dir, "cluster_status", ["ts", "node", "doc"])

    def newest_of(rule: str, period: Column, keep: int) -> DataFrame:
        """The newest snapshot of each of a node's newest periods; periods are summed up before they are ranked."""
        best = rows.groupBy("node", period.alias("period")).agg(F.max(F.struct("ts", "doc")).alias("best"))
        place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("period")))
        return best.withColumn("place", place).where(F.col("place") <= keep).select("best.ts", "node", "best.doc", F.lit(rule).alias("rule"))

    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("ts"), F.desc("doc")))
    latest = (rows.distinct().withColumn("place", place).where(F.col("place") <= last)
              .select("ts", "node", "doc", F.lit("last").alias("rule")))
    kept = newest_of("day", F.to_date("ts"), days).union(newest_of("week", F.date_trunc("week", "ts"), weeks)).union(latest)
    rules = kept.groupBy("ts", "node", "doc").agg(F.collect_set("rule").alias("rules"))
    order = F.array(F.lit("day"), F.lit("week"), F.lit("last"))
    return rules.select("ts", "node", F.array_intersect(order, "rules").alias("kept_by"))


def retain_window(spark: SparkSession, data_dir: str, as_of: str = "2026-03-30 00:00:00", span_days: int = 7,
                  min_keep: int = 1) -> DataFrame:
    """Price versions needed for as-of questions over the last ``span_days`` days."""
    p = read_table(spark, data_dir, "goods_prices").distinct()
    cutoff = F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {int(span_days)} DAYS")
    w = Window.partitionBy("goods_id").orderBy(F.col("valid_from").desc())
    before = F.col("valid_from") < cutoff
    in_force = F.row_number().over(Window.partitionBy("goods_id", before).orderBy(F.col("valid_from").desc()))
    r = p.select("*", F.row_number().over(w).alias("_n"), in_force.alias("_nb"), before.alias("_before"))
    keep = (~F.col("_before")) | (F.col("_before") & (F.col("_nb") == 1)) | (F.col("_n") <= min_keep)
    return r.filter(keep).select("goods_id", "valid_from", "good_price")


CLUSTER_MEMBERS_SQL = """
WITH d AS (SELECT DISTINCT ts, node, doc FROM cluster_status),
p AS (SELECT ts, node, CASE WHEN json_valid(doc) THEN json(doc) END AS j FROM d),
m AS (SELECT ts, node, j->>'$.scope' AS scope, unnest(CAST(j->'$.members' AS JSON[])) AS mem,
        len(list_filter(CAST(j->'$.members' AS JSON[]), lambda x: x->>'$.role' = 'leader')) AS leaders
      FROM p WHERE j IS NOT NULL AND json_type(j->'$.members') = 'ARRAY')
SELECT ts, node, scope, mem->>'$.name' AS name, mem->>'$.role' AS role, mem->>'$.state' AS state,
  mem->>'$.host' AS host, mem->>'$.lsn' AS lsn,
  CASE WHEN regexp_full_match(mem->>'$.lag', '-?[0-9]+') THEN CAST(mem->>'$.lag' AS BIGINT) END AS lag,
  coalesce(mem->>'$.role' = 'leader', false) AS is_leader, CAST(leaders AS INTEGER) AS leaders
FROM m
"""

LEADER_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT ts, node, doc FROM cluster_status),
p AS (SELECT ts, node, CASE WHEN json_valid(doc) THEN json(doc) END AS j FROM d),
l AS (SELECT ts, node, j->>'$.scope' AS scope,
        list_filter(CAST(j->'$.members' AS JSON[]), lambda x: x->>'$.role' = 'leader') AS ls
      FROM p WHERE j IS NOT NULL AND json_type(j->'$.members') = 'ARRAY'),
x AS (SELECT scope, ts, node, CASE WHEN len(ls) = 0 THEN 'none' WHEN len(ls) > 1 THEN 'several' ELSE ls[1]->>'$.name' END AS leader FROM l),
y AS (SELECT *, lag(leader) OVER w AS previous, row_number() OVER w AS rn FROM x WINDOW w AS (PARTITION BY scope ORDER BY ts, node))
SELECT scope, ts, node, leader, previous FROM y WHERE rn = 1 OR leader IS DISTINCT FROM previous
"""

RETAIN_WINDOW_SQL = """
WITH p AS (SELECT DISTINCT * FROM goods_prices),
r AS (SELECT *, valid_from < TIMESTAMPTZ '2026-03-23 00:00:00+00' AS b,
        row_number() OVER (PARTITION BY goods_id ORDER BY valid_from DESC) AS n,
        row_number() OVER (PARTITION BY goods_id, valid_from < TIMESTAMPTZ '2026-03-23 00:00:00+00' ORDER BY valid_from DESC) AS nb
      FROM p)
SELECT goods_id, valid_from, good_price FROM r WHERE NOT b OR (b AND nb = 1) OR n <= 1
"""
