"""Column helpers for array expressions that stay inside Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where the body loops over it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running_sums(values: Column) -> Column:
    """Sums of an integer array up to and including each element.

    Appending to an array copies it, so long arrays are summed in blocks.
    """
    def within(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.array(start), lambda acc, v: F.concat(acc, F.array(F.element_at(acc, -1) + v)))

    def blocks(v: Column) -> Column:
        count = F.greatest(F.ceil(F.size(v) / BLOCK).cast("int"), F.lit(1))
        return F.transform(F.sequence(F.lit(0), count - 1), lambda b: F.slice(v, b * BLOCK + 1, BLOCK))

    def total(block: Column) -> Column:
        return F.aggregate(block, F.lit(0).cast("long"), lambda acc, v: acc + v)

    def joined(parts: Column) -> Column:
        starts = within(F.transform(parts, total), F.lit(0).cast("long"))
        return let(starts, lambda s: F.flatten(F.transform(
            parts, lambda part, i: F.slice(within(part, s[i]), 2, BLOCK))))

    return let(values, lambda v: let(blocks(F.transform(v, lambda x: x.cast("long"))), joined))
