"""Byte counts in readable units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")


def readable_size(size: Column) -> Column:
    """A byte count as text, such as ``8192 kB``; null stays null.

    The smallest unit that needs no more than about four digits is used (up
    to 10,239), rounded half up; a unit is 1,024 of the one before.
    """
    whole = F.abs(size.cast("bigint"))
    text = F.when(whole < 10240, F.concat_ws(" ", whole, F.lit(UNITS[0])))
    for power, unit in enumerate(UNITS[1:], 1):
        halves = F.shiftright(whole, 10 * power - 1)
        shown = F.concat_ws(" ", F.shiftright(halves + 1, 1), F.lit(unit))
        text = text.when((halves < 20479) | F.lit(unit == UNITS[-1]), shown)
    return F.when(size.isNotNull(), F.concat(F.when(size < 0, "-").otherwise(""), text))
