"""Column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """``items`` cut into about as many arrays as each has entries."""
    size = F.ceil(F.sqrt(F.size(items))).cast("int")
    return let(size, lambda n: F.transform(F.sequence(F.lit(1), F.size(items), n), lambda i: F.slice(items, i, n)))


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``array<int>``: for every place, 0 and all numbers up to there combined.

    Spark copies an array to add an entry.  Working in blocks keeps the copies short, so an array of
    n entries costs n times the root of n, not n squared.
    """
    none = F.array().cast("array<int>")

    def extend(state: Column, x: Column) -> Column:
        return let(combine(state["last"], x), lambda y: F.struct(y.alias("last"), F.concat(state["all"], F.array(y)).alias("all")))

    def block(state: Column, part: Column) -> Column:
        start = F.struct(state["last"].alias("last"), none.alias("all"))
        return let(F.aggregate(part, start, extend), lambda done: F.struct(
            done["last"].alias("last"), F.concat(state["all"], F.array(done["all"])).alias("all")))

    start = F.struct(F.lit(0).alias("last"), F.array().cast("array<array<int>>").alias("all"))
    return let(numbers, lambda found: F.when(F.size(found) == 0, none).otherwise(
        F.aggregate(_blocks(found), start, block, lambda state: F.flatten(state["all"]))))
