"""Data-quality checks: rule violations, key uniqueness and column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rule_violations(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows breaking at least one rule, with ``reasons`` (broken rule names, in rule order).

    Every rule is a condition that is true when the row breaks it; all rules
    are evaluated in the same single pass over the rows.
    """
    reasons = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
                       lambda x: x.isNotNull())
    tagged = df.select(reasons.alias("reasons"), *df.columns)
    return tagged.filter(F.size("reasons") > 0)


def split_by_rules(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(rejected rows with reasons, clean rows)."""
    reasons = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
                       lambda x: x.isNotNull())
    tagged = df.select(reasons.alias("reasons"), *df.columns)
    return tagged.filter(F.size("reasons") > 0), tagged.filter(F.size("reasons") == 0).drop("reasons")


def key_problems(df: DataFrame, key: list[str]) -> DataFrame:
    """Key groups that hold a null key column ('null_key') or more than one row ('duplicate').

    Nulls group together. ``rows`` counts the group's rows and
    ``distinct_rows`` its distinct whole rows.
    """
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"))
    problem = F.when(any_null, "null_key").when(F.col("rows") > 1, "duplicate")
    return groups.select(*key, problem.alias("problem"), "rows", "distinct_rows").filter(F.col("problem").isNotNull())


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def profile(df: DataFrame, approximate: bool = False) -> DataFrame:
    """One row per column: ordinal, column_name, rows, nulls, distinct_values, min_value, max_value.

    All columns are profiled in one aggregation and unpivoted afterwards.
    ``approximate`` swaps exact distinct counts for HyperLogLog sketches.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        distinct = F.approx_count_distinct(c) if approximate else F.count_distinct(c)
        aggs += [F.count(c).alias(f"_n{i}"), distinct.alias(f"_d{i}"),
                 _as_text(F.min(c), f.dataType).alias(f"_lo{i}"), _as_text(F.max(c), f.dataType).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                              (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
                              F.col(f"_d{i}").cast("bigint").alias("distinct_values"),
                              F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"))
                     for i, f in enumerate(df.schema.fields)])
    return one.select(F.col("_rows").alias("rows"), F.explode(rows).alias("p")).select(
        "p.ordinal", "p.column_name", "rows", "p.nulls", "p.distinct_values", "p.min_value", "p.max_value")


def same_multiset(left: DataFrame, right: DataFrame) -> bool:
    """Whether two tables hold the same rows, each as often, in one shuffle.

    Rows are tagged +1 (left) and -1 (right) and summed per whole row; the
    tables are equal as multisets when no sum is non-zero. Partial
    aggregation runs before the shuffle, so repeated rows travel once per
    partition. Columns are matched by name.
    """
    cols = left.columns
    tagged = (left.select(*cols, F.lit(1).alias("_tag"))
              .unionByName(right.select(*cols, F.lit(-1).alias("_tag"))))
    off = tagged.groupBy(*cols).agg(F.sum("_tag").alias("_n")).filter(F.col("_n") != 0)
    return off.isEmpty()
