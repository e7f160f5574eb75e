"""IPv4 addresses and CIDR blocks as integers, for range joins on addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
DOTTED_IPV4 = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"


def ipv4_to_long(ip: Column) -> Column:
    """Dotted IPv4 text to its 32-bit value as a long; null for anything else."""
    parts = F.split(ip, r"\.")
    value = (parts[0].cast("bigint") * 16777216 + parts[1].cast("bigint") * 65536
             + parts[2].cast("bigint") * 256 + parts[3].cast("bigint"))
    return F.when(ip.rlike(DOTTED_IPV4), value)


def cidr_to_block(name: str, cidr: str) -> tuple[str, int, int]:
    """(name, prefix length, network address) of one ``a.b.c.d/n`` block."""
    addr, prefix = cidr.split("/")
    a, b, c, d = (int(x) for x in addr.split("."))
    n = int(prefix)
    value = (a << 24) | (b << 16) | (c << 8) | d
    network = value & (((1 << n) - 1) << (32 - n)) if n else 0
    return name, n, network


def subnet_table(spark: SparkSession, subnets: list[tuple[str, str]]) -> DataFrame:
    """A small table of blocks: ``subnet``, ``prefix`` and ``network``."""
    rows = [cidr_to_block(name, cidr) for name, cidr in subnets]
    return spark.createDataFrame(rows, "subnet string, prefix int, network bigint")
