"""Flight segment jobs: selective reads, bulk changes, partitioned layouts and checks.

``segments`` is keyed by (ticket_no, flight_id, fare_conditions) and heavily
skewed by class (Economy about 83 %). Class values are compared exactly:
'economy', ' Business', 'Premium' and null are their own values. Filters are
plain column predicates so they reach the Parquet scan as pushed filters, and
over the class-partitioned copy a class filter reads one partition only.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.decimals import div_round_half_up
from keelson.operators.layout import (RangeCopy, append_partitioned, create_partitions, write_clustered,
                                      write_partitioned)
from keelson.operators.quality import key_problems, profile, split_by_rules
from keelson.operators.ranking import global_positions
from keelson.session import run_dir
from keelson.sources.store import list_children, write_parquet
from keelson.sources.tables import read_table, table_path

COLUMNS = ["ticket_no", "flight_id", "fare_conditions", "amount", "created_at", "updated_at"]
KEY = ["ticket_no", "flight_id", "fare_conditions"]
# The fare classes a segment may have.
CLASSES = ["Economy", "Business", "Comfort"]


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segments").select(*COLUMNS)


def dec(x) -> F.Column:
    return F.lit(Decimal(str(x)))


def segments_amount_range(spark: SparkSession, data_dir: str, lo="10000.00", hi="20000.00") -> DataFrame:
    """Segments with ``lo <= amount <= hi`` (inclusive; null never qualifies)."""
    return segments(spark, data_dir).filter(F.col("amount").between(dec(lo), dec(hi)))


def segments_amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price band of every segment: low, mid or high by amount; null amount, null band."""
    a = F.col("amount")
    band = (F.when(a < dec("10000.00"), "low").when(a < dec("50000.00"), "mid")
            .when(a >= dec("50000.00"), "high"))
    return segments(spark, data_dir).select("ticket_no", "flight_id", "amount", band.alias("band"))


def delete_where(df: DataFrame, cond: F.Column) -> DataFrame:
    """Remove rows where ``cond`` is true; an unknown (null) condition keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, cond: F.Column, assignments: dict[str, F.Column]) -> DataFrame:
    """Set columns where ``cond`` is true; every expression sees the old row."""
    hit = F.coalesce(cond, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                       for c in df.columns])


def segments_delete_negative(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The segment table without negative amounts, written back as the table's next state."""
    path = out_dir or run_dir(spark, "segments_delete_negative")
    write_parquet(delete_where(segments(spark, data_dir), F.col("amount") < 0), path)
    return spark.read.parquet(path)


def segments_reprice(spark: SparkSession, data_dir: str, cls: str = "Comfort", factor: str = "1.10",
                     as_of: str = "2026-03-30 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Delete negative amounts, then reprice one class by ``factor`` and stamp ``updated_at``."""
    kept = delete_where(segments(spark, data_dir), F.col("amount") < 0)
    new_amount = F.round(F.col("amount") * dec(factor), 2).cast("decimal(10,2)")
    nxt = update_where(kept, F.col("fare_conditions") == cls,
                       {"amount": new_amount, "updated_at": F.to_timestamp(F.lit(as_of))})
    path = out_dir or run_dir(spark, "segments_reprice")
    write_parquet(nxt, path)
    return spark.read.parquet(path)


def segments_class_filter(spark: SparkSession, data_dir: str, cls: str = "Business") -> DataFrame:
    """All segments of one class, by exact value."""
    return segments(spark, data_dir).filter(F.col("fare_conditions") == cls)


def count_by_class(df: DataFrame) -> DataFrame:
    return df.groupBy("fare_conditions").agg(F.count(F.lit(1)).alias("segments"))


def segments_count_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments per exact class value, null its own group."""
    return count_by_class(segments(spark, data_dir))


def segments_point_lookup(spark: SparkSession, data_dir: str, ticket: str | None = None,
                          cls: str = "Economy") -> DataFrame:
    """The segments of one ticket in one class. Without a ticket, the first ticket of the class."""
    seg = segments(spark, data_dir)
    if ticket is None:
        ticket = seg.filter(F.col("fare_conditions") == cls).agg(F.min("ticket_no")).first()[0]
    return seg.filter((F.col("ticket_no") == F.lit(ticket)) & (F.col("fare_conditions") == cls))


def page_order() -> list[F.Column]:
    return [F.col(c).asc_nulls_last() for c in KEY]


def segments_page(spark: SparkSession, data_dir: str, lim: int = 100, skip: int = 0) -> DataFrame:
    """Rows ``skip + 1`` to ``skip + lim`` in key order, with their positions.

    ``orderBy().offset().limit()`` keeps only ``skip + lim`` rows per
    partition before the final merge; repeated rows are identical, so their
    order among themselves does not matter.
    """
    page = segments(spark, data_dir).orderBy(*page_order()).offset(skip).limit(lim)
    from pyspark.sql import Window
    pos = F.row_number().over(Window.orderBy(*page_order())) + F.lit(skip)
    return page.select(pos.cast("bigint").alias("pos"), *COLUMNS)


def segments_clustered_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The segment table rewritten clustered by flight and ticket, read back.

    Bloom filters serve lookups of a ticket alone.
    """
    path = out_dir or run_dir(spark, "segments_clustered")
    write_clustered(segments(spark, data_dir), path, ["flight_id", "ticket_no"], lookups=["ticket_no"])
    return spark.read.parquet(path).select(*COLUMNS)


def name_stored_table(spark: SparkSession, name: str, path: str) -> None:
    """Point a catalog name, which every session sees, at a stored table."""
    spark.catalog.dropTempView(name)  # a session's own view would hide it
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")


class Migration:
    """Move the segment table to a class-partitioned copy and switch its name.

    The catalog name points at the new copy only after row counts and a
    content checksum per class agree with the source, rejects included. The
    old table stays readable in the catalog as ``<name>_old``.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "segments"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.table = f"{self.root}/partitioned"
        self.rejects = f"{self.root}/rejects"

    def run(self, source_path: str) -> DataFrame:
        source = self.spark.read.parquet(source_path).select(*COLUMNS)
        write_partitioned(source, self.table, "fare_conditions", CLASSES, self.rejects)
        copy = self.spark.read.parquet(self.table).select(*COLUMNS)
        self.verify(source, copy.unionByName(self.spark.read.parquet(self.rejects).select(*COLUMNS)))
        name_stored_table(self.spark, f"{self.name}_old", source_path)
        name_stored_table(self.spark, self.name, self.table)
        return copy

    @staticmethod
    def fingerprint(df: DataFrame) -> DataFrame:
        h = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in COLUMNS])
        return df.groupBy("fare_conditions").agg(F.count(F.lit(1)).alias("rows"),
                                                 F.sum(h.cast("decimal(38,0)")).alias("checksum"))

    def verify(self, source: DataFrame, copy: DataFrame) -> None:
        diff = self.fingerprint(source).exceptAll(self.fingerprint(copy)).union(
            self.fingerprint(copy).exceptAll(self.fingerprint(source)))
        bad = diff.limit(1).collect()
        if bad:
            raise ValueError(f"partitioned copy differs from the source: {bad}")


def segments_partition_migration(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Migrate to a class-partitioned layout; per source class value, its target and row count."""
    source = segments(spark, data_dir)
    Migration(spark, root or run_dir(spark, "segments_migration")).run(table_path(data_dir, "segments"))
    target = F.when(F.col("fare_conditions").isin(CLASSES), F.col("fare_conditions")).otherwise(F.lit("rejected"))
    return count_by_class(source).select("fare_conditions", target.alias("target"),
                                         F.col("segments").alias("rows"))


def storage_report(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Rows, files and bytes per partition of the class-partitioned table, largest first.

    ``table`` is the folder that a migration wrote; without it the report is
    on a copy of its own, and no name is switched. File names and sizes come
    from the scan's ``_metadata`` columns, so the report is one distributed
    aggregation over the stored files.
    """
    if table is None:
        root = run_dir(spark, "storage_report")
        table = f"{root}/partitioned"
        write_partitioned(segments(spark, data_dir), table, "fare_conditions", CLASSES, f"{root}/rejects")
    stored = spark.read.parquet(table).select(
        "fare_conditions", F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("size"))
    per_file = stored.groupBy("fare_conditions", "f").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"))
    per_part = per_file.groupBy("fare_conditions").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))
    from pyspark.sql import Window
    total = F.sum("rows").over(Window.partitionBy())
    return per_part.select("fare_conditions", "rows", "files", "bytes",
                           (F.col("rows") / total).alias("share")).orderBy(F.desc("rows"))


def class_summary(df: DataFrame) -> DataFrame:
    n_amount = F.count("amount")
    total = F.sum("amount")
    return df.groupBy("fare_conditions").agg(
        F.count(F.lit(1)).alias("segments"), total.cast("decimal(20,2)").alias("total_amount"),
        div_round_half_up(total, n_amount.cast("decimal(20,0)"), 2, "decimal(14,2)").alias("avg_amount"))


class StoredSummary:
    """A summary table rewritten to a new folder on each refresh; a stable view name points at the latest."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.version = max((int(v[1:]) for v in list_children(spark, self.root) if v.startswith("v")), default=0)

    def refresh(self, source: DataFrame) -> DataFrame:
        self.version += 1
        path = f"{self.root}/v{self.version:08d}"
        write_parquet(class_summary(source), path)
        name_stored_table(self.spark, self.name, path)
        return self.spark.table(self.name)


def segments_class_summary_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-class summary of the segments, stored and read back by its stable name.

    Callers refresh it after each change to the segments; every refresh
    writes a new folder and repoints the name.
    """
    summary = StoredSummary(spark, root or run_dir(spark, "segments_summary"), "segments_class_summary")
    return summary.refresh(segments(spark, data_dir))


def segments_append_new_classes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append all segments into the class-partitioned table, creating partitions for new values."""
    base = (root or run_dir(spark, "segments_append")).rstrip("/")
    table, rejects = f"{base}/table", f"{base}/rejects"
    create_partitions(spark, table, "fare_conditions", CLASSES)
    seg = segments(spark, data_dir)
    append_partitioned(seg.filter(F.col("fare_conditions").isNotNull()), table, "fare_conditions")
    seg.filter(F.col("fare_conditions").isNull()).withColumn("reason", F.lit("fare_conditions is null")) \
        .write.mode("append").parquet(rejects)
    stored = count_by_class(spark.read.parquet(table)).withColumnRenamed("segments", "rows")
    initial = spark.createDataFrame([(c,) for c in CLASSES], "fare_conditions string")
    out = initial.join(stored, "fare_conditions", "full").fillna(0, ["rows"])
    return out.select("fare_conditions", "rows", (~F.col("fare_conditions").isin(CLASSES)).alias("created"))


def segments_backfill_ranges(spark: SparkSession, data_dir: str, size: int = 10000,
                             root: str | None = None) -> DataFrame:
    """Restartable copy of the segments in flight_id ranges; rows copied per range."""
    copy = RangeCopy(spark, root or run_dir(spark, "segments_backfill"), size)
    copy.run(segments(spark, data_dir), "flight_id")
    start = F.col("range_id") * size
    return copy.progress().select(start.alias("range_start"), (start + size - 1).alias("range_end"), "rows")


def column_rules() -> list[tuple[str, F.Column]]:
    """The declared rules of the segment table, in reporting order."""
    t = F.col("ticket_no")
    fare = F.col("fare_conditions")
    return [
        ("ticket_no_format", t.isNull() | ~t.rlike(r"^[0-9]{13}\z")),
        ("flight_id_null", F.col("flight_id").isNull()),
        ("fare_null", fare.isNull()),
        ("fare_unknown", fare.isNotNull() & ~fare.isin(CLASSES)),
        ("amount_null", F.col("amount").isNull()),
        ("amount_negative", F.col("amount") < 0),
        ("created_null", F.col("created_at").isNull()),
        ("updated_before_created", F.col("updated_at").isNotNull() & (F.col("updated_at") < F.col("created_at"))),
    ]


def check_columns(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rows breaking the column rules with all their reasons; rejects stored apart from clean rows."""
    rejected, clean = split_by_rules(segments(spark, data_dir), column_rules())
    base = (root or run_dir(spark, "segments_checks")).rstrip("/")
    write_parquet(rejected, f"{base}/rejected")
    write_parquet(clean, f"{base}/clean")
    return spark.read.parquet(f"{base}/rejected")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key groups with a null key column or more than one row."""
    return key_problems(segments(spark, data_dir), KEY)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, exact distinct count, minimum and maximum of every segment column."""
    return profile(segments(spark, data_dir))


def id_order() -> list[F.Column]:
    return [F.col(c).asc_nulls_last() for c in ["created_at", *KEY]]


def segments_assign_ids(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Consecutive surrogate ids in (created_at, key) order, without a global window."""
    numbered = global_positions(segments(spark, data_dir), id_order(), "_pos")
    return numbered.select((F.col("_pos") + F.lit(start - 1)).alias("id"), *COLUMNS)


SEGMENTS_AMOUNT_RANGE_SQL = "SELECT * FROM segments WHERE amount BETWEEN 10000.00 AND 20000.00"

SEGMENTS_AMOUNT_BANDS_SQL = """
SELECT ticket_no, flight_id, amount,
  CASE WHEN amount < 10000.00 THEN 'low' WHEN amount < 50000.00 THEN 'mid' WHEN amount >= 50000.00 THEN 'high' END AS band
FROM segments
"""

SEGMENTS_DELETE_NEGATIVE_SQL = "SELECT * FROM segments WHERE NOT coalesce(amount < 0, false)"

SEGMENTS_REPRICE_SQL = """
SELECT ticket_no, flight_id, fare_conditions,
  CASE WHEN fare_conditions = 'Comfort' THEN CAST(round(amount * 1.10, 2) AS DECIMAL(10,2)) ELSE amount END AS amount,
  created_at,
  CASE WHEN fare_conditions = 'Comfort' THEN TIMESTAMPTZ '2026-03-30 00:00:00+00' ELSE updated_at END AS updated_at
FROM segments WHERE NOT coalesce(amount < 0, false)
"""

SEGMENTS_CLASS_FILTER_SQL = "SELECT * FROM segments WHERE fare_conditions = 'Business'"

SEGMENTS_COUNT_BY_CLASS_SQL = "SELECT fare_conditions, count(*) AS segments FROM segments GROUP BY 1"

SEGMENTS_POINT_LOOKUP_SQL = """
SELECT * FROM segments WHERE fare_conditions = 'Economy'
  AND ticket_no = (SELECT min(ticket_no) FROM segments WHERE fare_conditions = 'Economy')
"""

SEGMENTS_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY ticket_no NULLS LAST, flight_id NULLS LAST, fare_conditions NULLS LAST) AS pos, *
FROM segments ORDER BY ticket_no NULLS LAST, flight_id NULLS LAST, fare_conditions NULLS LAST LIMIT 100
"""

SEGMENTS_CLUSTERED_WRITE_SQL = "SELECT * FROM segments"

SEGMENTS_PARTITION_MIGRATION_SQL = """
SELECT fare_conditions, CASE WHEN fare_conditions IN ('Economy', 'Business', 'Comfort') THEN fare_conditions
  ELSE 'rejected' END AS target, count(*) AS rows FROM segments GROUP BY 1
"""

SEGMENTS_CLASS_SUMMARY_REFRESH_SQL = """
SELECT fare_conditions, count(*) AS segments, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
  CAST(CASE WHEN count(amount) = 0 THEN NULL ELSE
    sign(sum(amount)) * ((abs(CAST(sum(amount) * 100 AS HUGEINT)) * 2 + count(amount)) // (2 * count(amount))) / 100 END
    AS DECIMAL(14,2)) AS avg_amount
FROM segments GROUP BY 1
"""

SEGMENTS_APPEND_NEW_CLASSES_SQL = """
SELECT c AS fare_conditions, coalesce(n, 0) AS rows, c NOT IN ('Economy', 'Business', 'Comfort') AS created
FROM (SELECT coalesce(i.c, s.fare_conditions) AS c, s.n
      FROM (VALUES ('Economy'), ('Business'), ('Comfort')) i(c)
      FULL JOIN (SELECT fare_conditions, count(*) AS n FROM segments WHERE fare_conditions IS NOT NULL GROUP BY 1) s
      ON i.c = s.fare_conditions)
"""

SEGMENTS_BACKFILL_RANGES_SQL = """
SELECT (flight_id // 10000) * 10000 AS range_start, (flight_id // 10000) * 10000 + 9999 AS range_end,
  count(*) AS rows FROM segments GROUP BY 1, 2
"""

CHECK_COLUMNS_SQL = """
SELECT * FROM (
  SELECT list_filter([
    CASE WHEN ticket_no IS NULL OR NOT regexp_full_match(ticket_no, '[0-9]{13}') THEN 'ticket_no_format' END,
    CASE WHEN flight_id IS NULL THEN 'flight_id_null' END,
    CASE WHEN fare_conditions IS NULL THEN 'fare_null' END,
    CASE WHEN fare_conditions IS NOT NULL AND fare_conditions NOT IN ('Economy', 'Business', 'Comfort') THEN 'fare_unknown' END,
    CASE WHEN amount IS NULL THEN 'amount_null' END,
    CASE WHEN amount < 0 THEN 'amount_negative' END,
    CASE WHEN created_at IS NULL THEN 'created_null' END,
    CASE WHEN updated_at IS NOT NULL AND updated_at < created_at THEN 'updated_before_created' END
  ], lambda x: x IS NOT NULL) AS reasons, * FROM segments)
WHERE len(reasons) > 0
"""

CHECK_UNIQUE_SQL = """
SELECT ticket_no, flight_id, fare_conditions,
  CASE WHEN ticket_no IS NULL OR flight_id IS NULL OR fare_conditions IS NULL THEN 'null_key' ELSE 'duplicate' END AS problem,
  count(*) AS rows, count(DISTINCT (ticket_no, flight_id, fare_conditions, amount, created_at, updated_at)) AS distinct_rows
FROM segments GROUP BY ticket_no, flight_id, fare_conditions
HAVING ticket_no IS NULL OR flight_id IS NULL OR fare_conditions IS NULL OR count(*) > 1
"""

SEGMENTS_ASSIGN_IDS_SQL = """
SELECT row_number() OVER (ORDER BY created_at NULLS LAST, ticket_no NULLS LAST, flight_id NULLS LAST,
  fare_conditions NULLS LAST) AS id, * FROM segments
"""
