"""Sales reports over ``goods``, ``goods_prices`` and ``sales_snapshot``.

The revenue report per product *name* (goods sharing a name share a row) is
the first load of the sales summary ("mart"); the same join valued at the
price in force at sale time uses the as-of lookup. Money stays decimal.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.asof import join_asof
from keelson.operators.changes import distinct_changes
from keelson.operators.inserts import create_table, insert_rows
from keelson.operators.ranking import global_positions
from keelson.session import run_dir
from keelson.sources.store import write_parquet
from keelson.sources.tables import read_table

MART_TYPE = "decimal(15,2)"


def revenue_by_name(sales: DataFrame, goods: DataFrame, out_type: str = MART_TYPE) -> DataFrame:
    """Sum of current price times quantity per product name.

    Quantities are summed per product before the join, so prices meet one row per product.
    """
    sold = sales.groupBy("good_id").agg(F.sum("sales_qty").alias("sold"))
    priced = sold.join(goods.select(F.col("goods_id").alias("good_id"), "good_name", "good_price"), "good_id")
    return priced.groupBy("good_name").agg(
        F.sum(F.col("good_price") * F.col("sold")).cast(out_type).alias("sum_sale"))


def sales_mart_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First load of the mart: revenue per name at current prices, written as a table.

    The stored totals keep zero and negative values, since later merges add
    signed amounts to them; the table is read back from where it was written.
    """
    mart = revenue_by_name(read_table(spark, data_dir, "sales_snapshot"),
                           read_table(spark, data_dir, "goods"))
    path = out_dir or run_dir(spark, "sales_mart_load")
    write_parquet(mart, path)
    return spark.read.parquet(path)


def price_at(facts: DataFrame, good_col: str, ts_col: str, prices: DataFrame) -> DataFrame:
    """Add ``price_then``: the goods price in force at ``ts_col``."""
    out = join_asof(facts, good_col, ts_col, prices, "goods_id", "valid_from", ["good_price"], prefix="_then_")
    return out.withColumnRenamed("_then_good_price", "price_then")


def sales_at_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per name valued at the price in force when each sale happened,
    beside the value at current prices and the number of unpriced sales."""
    goods = read_table(spark, data_dir, "goods").select(
        F.col("goods_id").alias("good_id"), "good_name", F.col("good_price").alias("price_now"))
    sales = read_table(spark, data_dir, "sales_snapshot").join(goods, "good_id")
    priced = price_at(sales, "good_id", "sold_at", read_table(spark, data_dir, "goods_prices"))
    then = F.col("sales_qty") * F.col("price_then")
    now = F.col("sales_qty") * F.col("price_now")
    return priced.groupBy("good_name").agg(
        F.sum(then).cast("decimal(18,2)").alias("at_sale_price"),
        F.sum(now).cast("decimal(18,2)").alias("at_current_price"),
        F.count_if(then.isNull()).alias("unpriced"))


def goods_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods with at least one sale (a semi join; each good once)."""
    sales = read_table(spark, data_dir, "sales_snapshot", ["good_id"])
    goods = read_table(spark, data_dir, "goods")
    return goods.join(sales, goods.goods_id == sales.good_id, "left_semi")


def sales_with_good_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with its product name looked up by a left join to the unique key."""
    goods = read_table(spark, data_dir, "goods").select(F.col("goods_id").alias("good_id"), "good_name")
    sales = read_table(spark, data_dir, "sales_snapshot", ["sales_id", "good_id", "sales_qty"])
    return sales.join(goods, "good_id", "left").select("sales_id", "good_id", "sales_qty", "good_name")


def goods_text_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased name, a labelled form and the MD5 digest of each product name."""
    g = read_table(spark, data_dir, "goods")
    return g.select(
        "goods_id",
        F.lower("good_name").alias("name_lower"),
        F.concat(F.col("good_name"), F.lit(" #"), F.col("goods_id").cast("string")).alias("label"),
        F.md5(F.col("good_name").cast("binary")).alias("name_md5"))


def sales_quantity_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negation, truncating division, cap, null-if-zero, text and exact half of quantities."""
    s = read_table(spark, data_dir, "sales_snapshot", ["sales_id", "sales_qty"])
    q = F.col("sales_qty")
    return s.select(
        "sales_id",
        (-q.cast("bigint")).alias("neg_qty"),
        F.expr("sales_qty div 3").cast("int").alias("thirds"),
        F.when(q.isNotNull(), F.least(q, F.lit(100))).alias("capped"),
        F.nullif(q, F.lit(0)).alias("nonzero"),
        q.cast("string").alias("qty_text"),
        (q.cast("decimal(11,0)") / F.lit(2)).cast("decimal(12,1)").alias("half"))


def sales_hot_extract(spark: SparkSession, data_dir: str, good: int = 7,
                      out_dir: str | None = None) -> DataFrame:
    """The sales of one hot good with a day key, stored ordered by day as a lookup
    table (the stand-in for a partial, expression index), and read back."""
    s = read_table(spark, data_dir, "sales_snapshot").filter(F.col("good_id") == good)
    extract = s.withColumn("sold_day", F.to_date("sold_at"))
    path = out_dir or run_dir(spark, "sales_hot_extract")
    write_parquet(extract.repartitionByRange("sold_day").sortWithinPartitions("sold_day", "sales_id"), path)
    return spark.read.parquet(path)


def sales_staged_load(spark: SparkSession, data_dir: str, load_ts: str = "2026-03-30 00:00:00",
                      root: str | None = None) -> DataFrame:
    """Load staged sales, which carry a product and a quantity only, and return the whole sales table.

    New ids run on from the largest one in order of arrival, and the time of
    sale takes the table's default, ``load_ts``. A staged sale of an unknown
    product is stored in ``<root>/rejected`` with the reason instead.
    """
    root = root or run_dir(spark, "sales_staged_load")
    sales, goods = read_table(spark, data_dir, "sales_snapshot"), read_table(spark, data_dir, "goods", ["goods_id"])
    staged = distinct_changes(read_table(spark, data_dir, "row_changes", ["table_name", "op", "source", "seq", "after"])
                              .where("table_name = 'tmp.sales_import' and op = 'I'"))
    staged = staged.select("source", "seq", "after.good_id", "after.sales_qty")
    unknown = staged.join(goods, staged.good_id == goods.goods_id, "left_anti").where("good_id is not null")
    write_parquet(unknown.withColumn("reason", F.lit("unknown product")), f"{root}/rejected")
    known = (staged.join(goods, staged.good_id == goods.goods_id, "left").where("good_id is null or goods_id is not null")
             .select("source", "seq", "good_id", "sales_qty"))

    table = f"sales_{uuid.uuid4().hex[:12]}"
    create_table(spark, table, sales.schema, {"sold_at": f"TIMESTAMP '{load_ts}'"}, f"{root}/sales")
    insert_rows(sales, table)
    last = sales.agg(F.coalesce(F.max("sales_id"), F.lit(0))).first()[0]
    numbered = global_positions(known, [F.col("source"), F.col("seq")], "place")
    insert_rows(numbered.select((F.col("place") + last).alias("sales_id"), "good_id", "sales_qty"), table)
    return spark.table(table)


SALES_STAGED_LOAD_SQL = """
WITH staged AS (
  SELECT DISTINCT ON (source, seq) source, seq, after.good_id AS good_id, after.sales_qty AS sales_qty
  FROM row_changes WHERE table_name = 'tmp.sales_import' AND op = 'I'
)
SELECT sales_id, good_id, sales_qty, sold_at FROM sales_snapshot
UNION ALL
SELECT row_number() OVER (ORDER BY source, seq) + (SELECT coalesce(max(sales_id), 0) FROM sales_snapshot),
       good_id, sales_qty, TIMESTAMP '2026-03-30 00:00:00'
FROM staged WHERE good_id IS NULL OR good_id IN (SELECT goods_id FROM goods)
"""


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose non-null product reference matches no product, per missing id."""
    goods = read_table(spark, data_dir, "goods", ["goods_id"])
    sales = read_table(spark, data_dir, "sales_snapshot", ["sales_id", "good_id"])
    orphans = sales.filter(F.col("good_id").isNotNull()).join(
        goods, sales.good_id == goods.goods_id, "left_anti")
    return orphans.groupBy("good_id").agg(F.count(F.lit(1)).alias("rows"),
                                          F.min("sales_id").alias("first_sales_id"))


def row_text(cols: list) -> F.Column:
    """Null-safe text of a row: fields joined by '|', null written as \\N."""
    return F.concat_ws("|", *[F.coalesce(c, F.lit("\\N")) for c in cols])


def bucket_checksums(spark: SparkSession, data_dir: str, n: int = 64) -> DataFrame:
    """Per key bucket, rows and the sum of a 60-bit MD5 prefix of each row's text.

    Nulls are written explicitly, so ``(null, 'a')`` and ``('a', null)`` differ.
    """
    s = read_table(spark, data_dir, "sales_snapshot")
    text = row_text([F.col("sales_id").cast("string"), F.col("good_id").cast("string"),
                     F.col("sales_qty").cast("string"),
                     F.date_format("sold_at", "yyyy-MM-dd HH:mm:ss.SSSSSS")])
    h = F.conv(F.substring(F.md5(text.cast("binary")), 1, 15), 16, 10).cast("decimal(38,0)")
    return (s.select(F.pmod(F.col("sales_id"), F.lit(n)).cast("int").alias("bucket"), h.alias("h"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"),
                                   F.sum("h").cast("decimal(38,0)").alias("checksum")))


def synthetic_sales_rows(spark: SparkSession, data_dir: str, n: int = 1_000_000, seed: int = 42) -> DataFrame:
    """``n`` load-test sales rows from an integer series, repeatable for a seed.

    Each row's good, quantity and time come from hashes of ``(seed, id)``, so
    the rows do not depend on partitioning or cluster size. Goods are given
    dense indexes by their rank in ``goods_id`` order and picked by index.
    """
    goods = read_table(spark, data_dir, "goods", ["goods_id"]).distinct()
    indexed = global_positions(goods, [F.col("goods_id")], "idx")
    count = indexed.agg(F.max("idx")).first()[0] or 0
    start = 1767225600  # 2026-01-01 00:00:00 UTC
    span_us = 90 * 86400 * 1_000_000
    rows = spark.range(1, n + 1).select(
        F.col("id").alias("sales_id"),
        (F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("good")), F.lit(count)) + 1).alias("idx"),
        (F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("qty")), F.lit(10)) + 1).cast("int").alias("sales_qty"),
        F.timestamp_micros(F.lit(start * 1_000_000)
                           + F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("ts")), F.lit(span_us))).alias("sold_at"))
    return rows.join(indexed.withColumnRenamed("goods_id", "good_id"), "idx").select(
        "sales_id", "good_id", "sales_qty", "sold_at")


def goods_names_collated(spark: SparkSession, data_dir: str, locale: str = "ru") -> DataFrame:
    """Distinct product names with their place in Russian collation order.

    Names equal under the collation share the smaller position (SQL
    ``rank``). The ordering is distributed: a range-partitioned sort on the
    collated name, then the smallest position of each group of equal names.
    """
    names = read_table(spark, data_dir, "goods", ["good_name"]).filter(F.col("good_name").isNotNull())
    counted = names.groupBy("good_name").agg(F.count(F.lit(1)).alias("n_goods"))
    collated = F.collate(F.col("good_name"), locale)
    placed = global_positions(counted, [collated], "position")
    first = F.min("position").over(Window.partitionBy(collated))
    return placed.select("good_name", first.cast("int").alias("position"), "n_goods")


SALES_MART_LOAD_SQL = """
SELECT g.good_name, CAST(sum(g.good_price * s.sales_qty) AS DECIMAL(15,2)) AS sum_sale
FROM sales_snapshot s JOIN goods g ON s.good_id = g.goods_id
GROUP BY g.good_name
"""

SALES_AT_SALE_PRICE_SQL = """
WITH p AS (SELECT DISTINCT ON (goods_id, valid_from) goods_id, valid_from, good_price FROM goods_prices),
iv AS (SELECT *, lead(valid_from) OVER (PARTITION BY goods_id ORDER BY valid_from) AS valid_to FROM p),
j AS (
  SELECT g.good_name, s.sales_qty, g.good_price AS price_now,
    (SELECT any_value(iv.good_price) FROM iv WHERE iv.goods_id = s.good_id AND iv.valid_from <= s.sold_at
       AND (iv.valid_to IS NULL OR s.sold_at < iv.valid_to)) AS price_then
  FROM sales_snapshot s JOIN goods g ON s.good_id = g.goods_id
)
SELECT good_name, CAST(sum(sales_qty * price_then) AS DECIMAL(18,2)) AS at_sale_price,
  CAST(sum(sales_qty * price_now) AS DECIMAL(18,2)) AS at_current_price,
  count(*) FILTER (WHERE sales_qty * price_then IS NULL) AS unpriced
FROM j GROUP BY good_name
"""

GOODS_WITH_SALES_SQL = """
SELECT * FROM goods WHERE goods_id IN (SELECT good_id FROM sales_snapshot WHERE good_id IS NOT NULL)
"""

SALES_WITH_GOOD_NAME_SQL = """
SELECT s.sales_id, s.good_id, s.sales_qty, g.good_name
FROM sales_snapshot s LEFT JOIN goods g ON s.good_id = g.goods_id
"""

GOODS_TEXT_FORMS_SQL = """
SELECT goods_id, lower(good_name) AS name_lower, good_name || ' #' || CAST(goods_id AS VARCHAR) AS label,
  md5(good_name) AS name_md5 FROM goods
"""

SALES_QUANTITY_MATH_SQL = """
SELECT sales_id, -CAST(sales_qty AS BIGINT) AS neg_qty,
  CAST(trunc(sales_qty / 3) AS INTEGER) AS thirds,
  CASE WHEN sales_qty IS NULL THEN NULL ELSE least(sales_qty, 100) END AS capped,
  nullif(sales_qty, 0) AS nonzero, CAST(sales_qty AS VARCHAR) AS qty_text,
  CAST(CAST(sales_qty AS DECIMAL(12,1)) / 2 AS DECIMAL(12,1)) AS half
FROM sales_snapshot
"""

SALES_HOT_EXTRACT_SQL = """
SELECT sales_id, good_id, sales_qty, sold_at, CAST(sold_at AS DATE) AS sold_day
FROM sales_snapshot WHERE good_id = 7
"""

CHECK_REFERENCES_SQL = """
SELECT good_id, count(*) AS rows, min(sales_id) AS first_sales_id FROM sales_snapshot
WHERE good_id IS NOT NULL AND good_id NOT IN (SELECT goods_id FROM goods)
GROUP BY good_id
"""

BUCKET_CHECKSUMS_SQL = r"""
SELECT CAST(sales_id % 64 AS INTEGER) AS bucket, count(*) AS rows,
  CAST(sum(CAST(('0x' || substr(md5(
     coalesce(CAST(sales_id AS VARCHAR), '\N') || '|' || coalesce(CAST(good_id AS VARCHAR), '\N') || '|' ||
     coalesce(CAST(sales_qty AS VARCHAR), '\N') || '|' || coalesce(strftime(sold_at, '%Y-%m-%d %H:%M:%S.%f'), '\N')
  ), 1, 15)) AS BIGINT)) AS DECIMAL(38,0)) AS checksum
FROM sales_snapshot GROUP BY 1
"""
