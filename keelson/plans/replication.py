"""Replicating the sales table from its row-level change feed, and auditing the feed.

The replica starts from ``sales_snapshot`` and applies the ``public.sales``
changes (see ``keelson.operators.changes``). ``ReplicaStore`` keeps what each
batch changes in a fresh folder with the last applied ``seq`` per publisher,
so a stopped run resumes and a replayed batch changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.changes import (apply_changes, distinct_changes, events_with_prior_state,
                                       key_events, last_events, tables_like)
from keelson.operators.runs import consecutive_runs, gaps_between
from keelson.session import run_dir
from keelson.sources.store import exists, file_stats, list_children, read_json, write_json, write_parquet
from keelson.sources.tables import read_table

SALES_COLUMNS = ["sales_id", "good_id", "sales_qty", "sold_at"]
SALES_VALUES = ["good_id", "sales_qty", "sold_at"]
PUBLISHED = "public.sales"


def sales_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct changes of the published sales table."""
    feed = read_table(spark, data_dir, "row_changes").filter(F.col("table_name") == PUBLISHED)
    return distinct_changes(feed)


def replay_sales(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    return apply_changes(snapshot.select(*SALES_COLUMNS), changes, "sales_id", SALES_VALUES)


class BatchRejected(ValueError):
    """A batch holds a change at or below a sequence number already applied."""


def applied_positions(batch: DataFrame) -> dict[str, tuple[int, int]]:
    """(min seq, max seq) per publisher in a batch: one row per publisher."""
    rows = batch.groupBy("source").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).collect()
    return {r["source"]: (r["lo"], r["hi"]) for r in rows}


class VersionedState:
    """A keyed table kept as numbered, never overwritten versions.

    ``<root>/v<n>/`` holds the table in a data folder and ``applied.json``
    with the last applied seq per publisher and the data folder's name. A
    version counts once that file exists; it is written after the data, so
    a crash mid-write leaves the previous version current. A version
    written again after such a crash goes to a new data folder beside the
    unfinished one, which is left as it is.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _meta(self, version: int):
        return read_json(self.spark, f"{self.root}/v{version:08d}/applied.json")

    def latest(self) -> tuple[int, dict]:
        """The last committed version and its record; 0 and an empty one before the first."""
        for name in reversed(list_children(self.spark, self.root)):
            if name.startswith("v") and name[1:].isdigit() and (meta := self._meta(int(name[1:]))) is not None:
                return int(name[1:]), meta
        return 0, {"applied": {}}

    def is_committed(self, version: int) -> bool:
        return self._meta(version) is not None

    def current(self) -> DataFrame | None:
        version, meta = self.latest()
        return self.spark.read.parquet(f"{self.root}/{meta['data']}") if version else None

    def write(self, version: int, name: str, data: DataFrame) -> str:
        """Store ``data`` below the version's folder under a new name, which is returned relative to the root."""
        path = f"v{version:08d}/{name}"
        if exists(self.spark, f"{self.root}/{path}"):
            path += f"-{uuid.uuid4().hex[:12]}"
        write_parquet(data, f"{self.root}/{path}")
        return path

    def record(self, version: int, **meta) -> None:
        write_json(self.spark, f"{self.root}/v{version:08d}/applied.json", meta)

    def commit(self, version: int, data: DataFrame, applied: dict[str, int]) -> None:
        self.record(version, applied=applied, data=self.write(version, "data", data))


def new_changes(batch: DataFrame, applied: dict[str, int]) -> tuple[DataFrame | None, dict[str, int]]:
    """Filter a batch against the recorded positions.

    A batch that is wholly applied already is a replay and yields nothing. A
    batch mixing applied and new changes of one publisher is rejected.
    """
    positions = applied_positions(batch)
    fresh = {s: r for s, r in positions.items() if r[1] > applied.get(s, -1)}
    if not fresh:
        return None, applied
    for s, (lo, _) in fresh.items():
        if s in applied and lo <= applied[s]:
            raise BatchRejected(f"publisher {s}: batch starts at seq {lo}, already applied up to {applied[s]}")
    merged = dict(applied)
    merged.update({s: hi for s, (_, hi) in fresh.items()})
    keep = F.col("source").isin(list(fresh))
    return batch.filter(keep), merged


class ReplicaStore(VersionedState):
    """The sales replica, kept current batch by batch and merged when it is read.

    A batch stores only the last state of each row that it changes, so what is
    written follows the batch, not the replica. When the stored changes have
    grown to ``compact_share`` of the whole table's bytes, or to
    ``compact_batches`` folders, the table is written whole again.
    """

    def __init__(self, spark: SparkSession, root: str, compact_share: float = 0.25, compact_batches: int = 100):
        super().__init__(spark, root)
        self.compact_share, self.compact_batches = compact_share, compact_batches

    def start(self, snapshot: DataFrame) -> None:
        if not self.latest()[0]:
            self.commit(1, snapshot.select(*SALES_COLUMNS), {})

    def _merged(self, data: str, changes: list[str]) -> DataFrame:
        table = self.spark.read.parquet(f"{self.root}/{data}")
        if not changes:
            return table
        rows = self.spark.read.parquet(*[f"{self.root}/{c}" for c in changes])
        last = rows.groupBy("sales_id").agg(F.max_by(F.struct("put", *SALES_VALUES), "version").alias("last"))
        return table.join(last, "sales_id", "left_anti").unionByName(
            last.where("last.put").select("sales_id", *[f"last.{c}" for c in SALES_VALUES]))

    def current(self) -> DataFrame | None:
        version, meta = self.latest()
        return self._merged(meta["data"], meta.get("changes", [])) if version else None

    def apply(self, version: int, changes: DataFrame, applied: dict[str, int]) -> None:
        _, meta = self.latest()
        last = last_events(key_events(changes, "sales_id"), ["sales_id"]).select(
            "sales_id", "put", *[f"row.{c}" for c in SALES_VALUES], F.lit(version).alias("version"))
        data, stored = meta["data"], [*meta.get("changes", []), self.write(version, "changes", last)]
        sizes = [sum(size for _, size in file_stats(self.spark, f"{self.root}/{path}")) for path in (data, stored[-1])]
        written = meta.get("bytes", 0) + sizes[1]
        if written > self.compact_share * sizes[0] or len(stored) > self.compact_batches:
            data, stored, written = self.write(version, "data", self._merged(data, stored)), [], 0
        self.record(version, applied=applied, data=data, changes=stored, bytes=written)

    def apply_batch(self, batch: DataFrame) -> None:
        version, meta = self.latest()
        changes, merged = new_changes(distinct_changes(batch), meta["applied"])
        if changes is not None:
            self.apply(version + 1, changes, merged)


def replica_apply(spark: SparkSession, data_dir: str, root: str | None = None,
                  batches: int = 1) -> DataFrame:
    """The replica after the whole feed, applied in ``batches`` seq-ordered slices."""
    store = ReplicaStore(spark, root or run_dir(spark, "replica_apply"))
    store.start(read_table(spark, data_dir, "sales_snapshot"))
    feed = tables_like(read_table(spark, data_dir, "row_changes"), [PUBLISHED])
    for lo, hi in seq_slices(feed, batches):
        store.apply_batch(feed.filter(F.col("seq").between(lo, hi)))
    return store.current()


def seq_slices(feed: DataFrame, batches: int) -> list[tuple[int, int]]:
    """Split the feed's seq range into ``batches`` contiguous slices."""
    lo, hi = feed.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return []
    step = max(1, -(-(hi - lo + 1) // batches))
    return [(a, min(a + step - 1, hi)) for a in range(lo, hi + 1, step)]


def current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table after every published change, without storing states."""
    return replay_sales(read_table(spark, data_dir, "sales_snapshot"), sales_changes(spark, data_dir))


DEFAULT_AS_OF = "2026-03-16 00:00:00"


def table_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The sales table with only the changes committed at or before ``as_of``."""
    changes = sales_changes(spark, data_dir).filter(F.col("commit_ts") <= F.to_timestamp(F.lit(as_of)))
    return replay_sales(read_table(spark, data_dir, "sales_snapshot"), changes)


def feed_table_filter(spark: SparkSession, data_dir: str, allow: list[str] | None = None,
                      ignore: list[str] | None = None) -> DataFrame:
    """Changes of published tables by wildcard allow and ignore lists."""
    return tables_like(read_table(spark, data_dir, "row_changes"),
                       allow if allow is not None else ["public.%"],
                       ignore if ignore is not None else ["tmp.%"])


# Which publisher owns which table: (source name suffix, table).
OWNERSHIP = [("_main", "public.sales"), ("_arch", "public.sales_archive")]


def owned_changes(changes: DataFrame) -> DataFrame:
    cond = F.lit(False)
    for suffix, table in OWNERSHIP:
        cond = cond | (F.col("source").endswith(suffix) & (F.col("table_name") == table))
    return changes.filter(cond)


def merged_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting rows of both replicated tables: sales from the snapshot, archive empty."""
    return read_table(spark, data_dir, "sales_snapshot").select(
        F.lit(PUBLISHED).alias("table_name"), *SALES_COLUMNS)


def feed_merge_publishers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One replica fed by several publishers, each owning its tables, written per table."""
    changes = owned_changes(distinct_changes(read_table(spark, data_dir, "row_changes")))
    state = apply_changes(merged_start(spark, data_dir), changes, "sales_id", SALES_VALUES,
                          extra_keys=["table_name"])
    path = out_dir or run_dir(spark, "feed_merge_publishers")
    write_parquet(state, path, partition_by=["table_name"])
    return spark.read.parquet(path).select("table_name", *SALES_COLUMNS)


def skip_applied(spark: SparkSession, data_dir: str, applied: dict[str, int] | None = None) -> DataFrame:
    """Changes still to apply after the last fully applied transaction per publisher."""
    feed = distinct_changes(read_table(spark, data_dir, "row_changes"))
    applied = applied or {}
    if not applied:
        return feed
    last = F.create_map(*[x for k, v in applied.items() for x in (F.lit(k), F.lit(v))])
    bound = F.element_at(last, F.col("source"))
    return feed.filter(bound.isNull() | (F.col("txn_id") > bound))


def txn_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publisher's transaction numbers as ranges, and the gaps between them."""
    feed = read_table(spark, data_dir, "row_changes", ["source", "txn_id"])
    runs = consecutive_runs(feed, ["source"], "txn_id")
    gaps = gaps_between(runs, ["source"])
    both = runs.withColumn("kind", F.lit("range")).unionByName(gaps.withColumn("kind", F.lit("gap")))
    return both.select("source", "kind", "first", "last", (F.col("last") - F.col("first") + 1).alias("size"))


def feed_seq_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing sequence numbers per publisher, with the count of redelivered rows."""
    feed = read_table(spark, data_dir, "row_changes", ["source", "seq"])
    gaps = gaps_between(consecutive_runs(feed, ["source"], "seq"), ["source"])
    redelivered = feed.groupBy("source").agg(
        (F.count(F.lit(1)) - F.count_distinct("seq")).alias("redelivered"))
    return gaps.join(redelivered, "source").select(
        "source", "first", "last", (F.col("last") - F.col("first") + 1).alias("size"), "redelivered")


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts that hit a key already live just before them."""
    events = key_events(sales_changes(spark, data_dir), "sales_id")
    start = read_table(spark, data_dir, "sales_snapshot", ["sales_id"])
    ev = events_with_prior_state(start, events, ["sales_id"])
    return (ev.filter((F.col("op") == "I") & (F.col("sub") == 1) & F.col("was_present"))
            .select("source", "seq", "txn_id", "commit_ts", "sales_id", "live_since_seq"))


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales change with the names of the columns it changed."""
    ch = sales_changes(spark, data_dir)
    op = F.col("op")

    def differs(c):
        return ~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}"))

    changed_u = F.filter(F.array(*[F.when(differs(c), F.lit(c)) for c in SALES_COLUMNS]), lambda x: x.isNotNull())
    changed_i = F.filter(F.array(*[F.when(F.col(f"after.{c}").isNotNull(), F.lit(c)) for c in SALES_COLUMNS]),
                         lambda x: x.isNotNull())
    changed = (F.when(op == "U", changed_u).when(op == "I", changed_i)
               .otherwise(F.array().cast("array<string>")))
    key = F.when(op == "D", F.col("before.sales_id")).otherwise(F.col("after.sales_id"))
    return ch.select("source", "seq", "commit_ts", "op", key.alias("sales_id"), changed.alias("changed"))


def sales_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that each sale has had, with the time and the change that began and ended it."""
    events = key_events(sales_changes(spark, data_dir), "sales_id")
    events = events.select("sales_id", "source", "seq", "sub", "put", "commit_ts", *[f"row.{c}" for c in SALES_VALUES])
    first = read_table(spark, data_dir, "sales_snapshot").select(*SALES_COLUMNS).withColumn("put", F.lit(True))
    w = Window.partitionBy("sales_id").orderBy(F.asc_nulls_first("source"), "seq", "sub")
    states = events.unionByName(first, allowMissingColumns=True).select(
        "sales_id", F.sum(F.col("put").cast("long")).over(w).alias("version"), *SALES_VALUES, F.col("commit_ts").alias("valid_from"),
        F.col("seq").alias("from_seq"), F.lead("commit_ts").over(w).alias("valid_to"), F.lead("seq").over(w).alias("to_seq"), "put")
    return states.where("put").drop("put")


SALES_VERSIONS_SQL = """
WITH c AS (SELECT DISTINCT ON (source, seq) * FROM row_changes WHERE table_name = 'public.sales'), e AS (
  SELECT sales_id, NULL AS source, NULL AS seq, 1 AS sub, true AS put, NULL AS changed_at, good_id, sales_qty, sold_at FROM sales_snapshot
  UNION ALL SELECT before.sales_id, source, seq, 0, false, commit_ts, NULL, NULL, NULL FROM c
  WHERE before.sales_id IS NOT NULL AND (op = 'D' OR op = 'U' AND before.sales_id IS DISTINCT FROM after.sales_id)
  UNION ALL SELECT after.sales_id, source, seq, 1, true, commit_ts, after.good_id, after.sales_qty, after.sold_at FROM c
  WHERE after.sales_id IS NOT NULL AND op IN ('I', 'U')
), v AS (
  SELECT sales_id, count(*) FILTER (WHERE put) OVER w AS version, good_id, sales_qty, sold_at, changed_at AS valid_from, seq AS from_seq,
    lead(changed_at) OVER w AS valid_to, lead(seq) OVER w AS to_seq, put
  FROM e WINDOW w AS (PARTITION BY sales_id ORDER BY source NULLS FIRST, seq, sub)
)
SELECT * EXCLUDE (put) FROM v WHERE put
"""


def churn_report(spark: SparkSession, data_dir: str, base: int = 50, fraction: float = 0.2) -> DataFrame:
    """Live and superseded row versions per replicated table; flags compaction."""
    changes = owned_changes(distinct_changes(read_table(spark, data_dir, "row_changes")))
    start = merged_start(spark, data_dir)
    keys = ["table_name", "sales_id"]
    events = key_events(changes, "sales_id", extra_keys=["table_name"])
    ev = events_with_prior_state(start, events, keys)
    superseded = ev.groupBy("table_name").agg(F.count_if(F.col("was_present")).alias("superseded"))
    live = (apply_changes(start, changes, "sales_id", SALES_VALUES, extra_keys=["table_name"])
            .groupBy("table_name").agg(F.count(F.lit(1)).alias("live")))
    tables = spark.createDataFrame([(t,) for _, t in OWNERSHIP], "table_name string")
    out = tables.join(live, "table_name", "left").join(superseded, "table_name", "left").fillna(
        0, ["live", "superseded"])
    return out.select("table_name", "live", "superseded",
                      (F.col("superseded") > F.lit(base) + F.lit(fraction) * F.col("live")).alias("needs_compaction"))


def reconcile(source: DataFrame, copy: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Keys whose rows differ between a table and its copy.

    ``status`` is missing (source only), extra (copy only) or changed, with
    the differing columns in table order; two nulls count as equal.
    """
    s = source.select(*key, F.lit(True).alias("_in_s"), *[F.col(c).alias("_s_" + c) for c in columns])
    c = copy.select(*key, F.lit(True).alias("_in_c"), *[F.col(x).alias("_c_" + x) for x in columns])
    m = s.join(c, key, "full")
    diffs = F.filter(F.array(*[F.when(~F.col("_s_" + x).eqNullSafe(F.col("_c_" + x)), F.lit(x))
                               for x in columns]), lambda v: v.isNotNull())
    status = (F.when(F.col("_in_c").isNull(), "missing").when(F.col("_in_s").isNull(), "extra")
              .when(F.size(diffs) > 0, "changed"))
    empty = F.array().cast("array<string>")
    out = m.select(*key, status.alias("status"),
                   F.when(F.col("_in_s") & F.col("_in_c"), diffs).otherwise(empty).alias("changed"))
    return out.filter(F.col("status").isNotNull())


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales snapshot against its replica: missing, extra and changed keys."""
    source = read_table(spark, data_dir, "sales_snapshot")
    copy = current_sales(spark, data_dir)
    return reconcile(source, copy, ["sales_id"], SALES_COLUMNS[1:])


FEED_TABLE_FILTER_SQL = """
SELECT * FROM row_changes WHERE table_name LIKE 'public.%' AND NOT table_name LIKE 'tmp.%'
"""

SKIP_APPLIED_SQL = """
SELECT DISTINCT ON (source, seq) * FROM row_changes
"""

TXN_RANGES_SQL = """
WITH d AS (SELECT DISTINCT source, txn_id FROM row_changes WHERE txn_id IS NOT NULL),
g AS (SELECT source, txn_id, txn_id - row_number() OVER (PARTITION BY source ORDER BY txn_id) AS grp FROM d),
r AS (SELECT source, min(txn_id) AS first, max(txn_id) AS last FROM g GROUP BY source, grp),
gaps AS (SELECT source, last + 1 AS first, lead(first) OVER (PARTITION BY source ORDER BY first) - 1 AS last FROM r)
SELECT source, 'range' AS kind, first, last, last - first + 1 AS size FROM r
UNION ALL
SELECT source, 'gap', first, last, last - first + 1 FROM gaps WHERE last IS NOT NULL
"""

FEED_SEQ_GAPS_SQL = """
WITH d AS (SELECT DISTINCT source, seq FROM row_changes),
g AS (SELECT source, seq, seq - row_number() OVER (PARTITION BY source ORDER BY seq) AS grp FROM d),
r AS (SELECT source, min(seq) AS first, max(seq) AS last FROM g GROUP BY source, grp),
gaps AS (SELECT source, last + 1 AS first, lead(first) OVER (PARTITION BY source ORDER BY first) - 1 AS last FROM r),
red AS (SELECT source, count(*) - count(DISTINCT seq) AS redelivered FROM row_changes GROUP BY source)
SELECT gaps.source, first, last, last - first + 1 AS size, redelivered
FROM gaps JOIN red USING (source) WHERE last IS NOT NULL
"""

# The replayed sales table: last event per key decides (DuckDB form).
CURRENT_SALES_SQL = """
WITH ch AS (SELECT DISTINCT ON (source, seq) * FROM row_changes WHERE table_name = 'public.sales'{extra}),
ev AS (
  SELECT after.sales_id AS k, source, seq, 1 AS sub, true AS put, after AS row FROM ch WHERE op IN ('I', 'U')
  UNION ALL
  SELECT before.sales_id, source, seq, 0, false, NULL FROM ch
  WHERE op = 'D' OR (op = 'U' AND before.sales_id IS DISTINCT FROM after.sales_id)
),
last AS (SELECT k, arg_max(put, (source, seq, sub)) AS put, arg_max(row, (source, seq, sub)) AS row
         FROM ev WHERE k IS NOT NULL GROUP BY k),
cur AS (
  SELECT coalesce(s.sales_id, l.k) AS sales_id,
    CASE WHEN l.k IS NOT NULL THEN l.row.good_id ELSE s.good_id END AS good_id,
    CASE WHEN l.k IS NOT NULL THEN l.row.sales_qty ELSE s.sales_qty END AS sales_qty,
    CASE WHEN l.k IS NOT NULL THEN l.row.sold_at ELSE s.sold_at END AS sold_at
  FROM sales_snapshot s FULL JOIN last l ON s.sales_id = l.k
  WHERE CASE WHEN l.k IS NOT NULL THEN l.put ELSE true END
)
"""

REPLICA_APPLY_SQL = CURRENT_SALES_SQL.format(extra="") + "SELECT * FROM cur"

TABLE_AS_OF_SQL = (CURRENT_SALES_SQL.format(extra=" AND commit_ts <= TIMESTAMPTZ '2026-03-16 00:00:00+00'")
                   + "SELECT * FROM cur")

RECONCILE_TABLES_SQL = CURRENT_SALES_SQL.format(extra="") + """
SELECT coalesce(s.sales_id, c.sales_id) AS sales_id,
  CASE WHEN c.sales_id IS NULL THEN 'missing' WHEN s.sales_id IS NULL THEN 'extra' ELSE 'changed' END AS status,
  CASE WHEN c.sales_id IS NULL OR s.sales_id IS NULL THEN []::VARCHAR[] ELSE list_filter(
    [CASE WHEN s.good_id IS DISTINCT FROM c.good_id THEN 'good_id' END,
     CASE WHEN s.sales_qty IS DISTINCT FROM c.sales_qty THEN 'sales_qty' END,
     CASE WHEN s.sold_at IS DISTINCT FROM c.sold_at THEN 'sold_at' END], lambda x: x IS NOT NULL) END AS changed
FROM sales_snapshot s FULL JOIN cur c ON s.sales_id = c.sales_id
WHERE c.sales_id IS NULL OR s.sales_id IS NULL OR s.good_id IS DISTINCT FROM c.good_id
   OR s.sales_qty IS DISTINCT FROM c.sales_qty OR s.sold_at IS DISTINCT FROM c.sold_at
"""

CHANGE_HISTORY_SQL = """
SELECT source, seq, commit_ts, op,
  CASE WHEN op = 'D' THEN before.sales_id ELSE after.sales_id END AS sales_id,
  CASE WHEN op = 'U' THEN list_filter([
      CASE WHEN before.sales_id IS DISTINCT FROM after.sales_id THEN 'sales_id' END,
      CASE WHEN before.good_id IS DISTINCT FROM after.good_id THEN 'good_id' END,
      CASE WHEN before.sales_qty IS DISTINCT FROM after.sales_qty THEN 'sales_qty' END,
      CASE WHEN before.sold_at IS DISTINCT FROM after.sold_at THEN 'sold_at' END], lambda x: x IS NOT NULL)
    WHEN op = 'I' THEN list_filter([
      CASE WHEN after.sales_id IS NOT NULL THEN 'sales_id' END,
      CASE WHEN after.good_id IS NOT NULL THEN 'good_id' END,
      CASE WHEN after.sales_qty IS NOT NULL THEN 'sales_qty' END,
      CASE WHEN after.sold_at IS NOT NULL THEN 'sold_at' END], lambda x: x IS NOT NULL)
    ELSE []::VARCHAR[] END AS changed
FROM (SELECT DISTINCT ON (source, seq) * FROM row_changes WHERE table_name = 'public.sales')
"""
