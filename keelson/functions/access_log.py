"""Column expressions that type raw web-server access lines.

A line is well-formed when its whole text is
``ip ident user [dd/Mon/yyyy:HH:MM:SS +hhmm] "request" status bytes "referrer"
"agent"`` with an optional trailing ``"forwarded_for"``; inside quotes ``\\"``
stands for a quote. Parsing stays inside Spark's JVM expressions: one regex
pass rewrites the groups into a NUL-separated string that ``split`` cuts into
fields, and leaves a line that doesn't match as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One quoted field: runs of non-quote, non-backslash characters with
# backslash escapes between them. Possessive, unrolled form so that Java's
# matcher does not recurse per character on fields of many kilobytes.
_QUOTED = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_TIME = r"(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})"

# The combined log format plus the optional forwarded-for field.
ACCESS_LINE_PATTERN = (
    r"^(\S++) (\S++) (\S++) \[" + _TIME + r"\] " + _QUOTED + r" (\d{3}) (\d+|-) "
    + _QUOTED + " " + _QUOTED + r'(?: ("[^"\\]*+(?:\\.[^"\\]*+)*+"))?\z'  # with its quotes, to tell an empty field from none
)
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
FIELDS = ("ip", "ident", "user", "time", "request", "status", "bytes",
          "referrer", "agent", "forwarded_for")
_SEP = "\u0000"


def _null_dash(c: Column) -> Column:
    return F.when(c != "-", c)


def _unquote(c: Column) -> Column:
    return F.regexp_replace(c, r'\\"', '"')


def access_fields(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Replace ``value_col`` by the typed access-log columns and ``malformed``.

    The work is staged in separate projections so each regex runs once per
    line: first the groups, then the field split, then the typing.
    """
    keep = [c for c in df.columns if c != value_col]
    value = F.col(value_col)
    joined = F.regexp_replace(value, F.lit(ACCESS_LINE_PATTERN),
                              F.lit(_SEP.join(f"${i}" for i in range(1, 11))))
    stage1 = df.select(*keep, value, joined.alias("_joined"))
    matched = F.col("_joined") != value  # a match loses its brackets
    stage2 = stage1.select(*keep, value, matched.alias("_matched"),
                           F.when(matched, F.split("_joined", _SEP)).alias("_parts"))
    # A NUL inside a field would shift the split; then take each group on its own.
    groups = F.when(F.size("_parts") == len(FIELDS), F.col("_parts")).otherwise(
        F.array(*[F.regexp_extract(value, ACCESS_LINE_PATTERN, i) for i in range(1, 11)]))
    stage3 = stage2.select(*keep, "_matched", F.when(F.col("_matched"), groups).alias("_g"))
    g = {name: F.col("_g")[i] for i, name in enumerate(FIELDS)}
    stage4 = stage3.select(
        *keep, "_g",
        F.try_to_timestamp(g["time"], F.lit(ACCESS_TIME_FORMAT)).alias("_ts"),
        F.when(g["request"].rlike(r"^[^ ]+ [^ ]+ [^ ]+\z"), F.split(g["request"], " ")).alias("_req"),
    )
    ok = F.col("_ts").isNotNull()
    req = F.col("_req")
    fwd = F.when(g["forwarded_for"] != "", F.substring(g["forwarded_for"], F.lit(2), F.length(g["forwarded_for"]) - 2))
    return stage4.select(
        *keep,
        F.when(ok, _null_dash(g["ip"])).alias("ip"),
        F.when(ok, _null_dash(g["user"])).alias("user"),
        F.col("_ts").alias("ts"),
        F.when(ok, _null_dash(req[0])).alias("method"),
        F.when(ok, _null_dash(req[1])).alias("url"),
        F.when(ok, _null_dash(req[2])).alias("protocol"),
        F.when(ok, g["status"].cast("int")).alias("status"),
        F.when(ok, _null_dash(g["bytes"]).try_cast("bigint")).alias("bytes"),
        F.when(ok, _null_dash(_unquote(g["referrer"]))).alias("referrer"),
        F.when(ok, _null_dash(_unquote(g["agent"]))).alias("agent"),
        F.when(ok, _null_dash(_unquote(fwd))).alias("forwarded_for"),
        (~ok).alias("malformed"),
    )
