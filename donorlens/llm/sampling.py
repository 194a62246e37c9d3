"""Bounded samples of distinct texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_sample(texts: DataFrame, size: int, kept: Column) -> DataFrame:
    """``group, place, text``: about twice ``size`` distinct texts of every group, or all it has.

    ``texts`` has ``group`` and ``text``; ``kept`` is the part of the text to return.  Copies
    count once, for the share of a group as well as in it.  ``place`` is a hash of the whole
    text, so the ``size`` smallest of a group are a random choice.
    """
    texts = texts.withColumn("place", F.shiftrightunsigned(F.xxhash64("text"), 1))
    sizes = texts.groupBy("group").agg(F.approx_count_distinct("place").alias("n")).collect()
    if sizes:
        limits = F.create_map(*(F.lit(v) for r in sizes for v in (r.group, min(1.0, 2 * size / r.n) * 2.0 ** 63)))
        texts = texts.where(F.col("place") <= limits[F.col("group")])
    return texts.select("group", "place", kept.alias("text")).distinct()
