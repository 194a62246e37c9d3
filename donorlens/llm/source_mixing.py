"""Mixing of sources to target weights, by weighted sampling without replacement.

A source whose target exceeds its size is taken whole as often as it fits; the rest
is filled in the order of exponential keys, scaled by document quality, so better
documents tend to come first (Efraimidis and Spirakis).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.session import checkpoint_root

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
KEY_SEED = 7
# Keys are binned on a logarithmic scale, some thousand bins holding most of a source.
BINS_PER_UNIT = 512
MAX_BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Between 0.1 and 1: falls with the share of markup and filler symbols."""
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>=_~^]+", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(0.1))


def sampling_key(id_col: Column, weight: Column) -> Column:
    """Exponential variate over the weight; depends only on the id, so reruns agree."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(KEY_SEED), id_col), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to a table ``source, source_size`` with one row per source.

    Sources in code-point order (null last) get the weights in turn and share the sum
    of all sizes.  No target exceeds ``most`` times its source; what is cut off goes to
    the others by weight.  Sorted by how soon a source reaches its limit, the first one
    that stays below it fixes the common level.
    """
    ranked = sizes.withColumn("turn", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("turn") % len(weights) + 1)
    table = ranked.withColumn("weight", weight.cast("double")).withColumn("limit", most * F.col("source_size").cast("double"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "turn")
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.orderBy(F.lit(1)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    share = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    table = table.withColumn("level", left / share)
    free = F.col("level") * F.col("weight") <= F.col("limit")
    level = F.max(F.when(free, F.struct(-F.col("limit") / F.col("weight"), -F.col("turn"), "level"))).over(every)["level"]
    return table.select("source", "source_size", F.least("limit", F.coalesce(
        level * F.col("weight"), "limit")).alias("target"))


def mix_sources(docs: DataFrame, whole: bool = False, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``doc_id, source, size, source_size, target, key, taken``, one row per input
    row.  ``taken`` counts repeats; the last document of a source may be taken in part,
    or, with ``whole``, entirely when at least half of it fits.  A null or empty text has
    size zero; null sources form a source of their own; an empty table gives an empty
    result.

    Prefix sums run in two steps, over the sums of key bins and then within a bin, so a
    source that holds most rows is still spread over many tasks.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col(text_col)
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text).alias("size"),
                       sampling_key(F.col(id_col), quality_weight(text)).alias("key"))
    slim = slim.withColumn("bin", F.floor(F.log("key") * BINS_PER_UNIT).cast("int")).checkpoint()
    bins = slim.groupBy("source", "bin").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bins.select(F.col("source").alias("s"), F.col("bin").alias("b"),
                          F.coalesce(F.sum("words").over(earlier.partitionBy("source")), F.lit(0)).alias("before"))
    targets = targets.withColumnRenamed("source", "t")
    offsets = offsets.join(targets, F.col("s").eqNullSafe(F.col("t"))).drop("t")
    inside = Window.partitionBy("source", "bin").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ranked = slim.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = ranked.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")))
    room = F.col("budget") - F.col("before") - F.col("inside")
    part = (F.when(room * 2 >= F.greatest(F.col("size"), F.lit(1)), F.col("size")).otherwise(0) if whole
            else F.greatest(F.lit(0), F.least("size", room)))
    return joined.select("doc_id", "source", "size", "source_size", "target", "key",
                         (F.col("epochs") * F.col("size") + part).cast("long").alias("taken"))


def apply_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, in whole documents.

    Keeps the columns of ``docs``.  Each source is cut at one key, so only a row per source
    travels to the documents, not the documents to their decisions.
    """
    mixed = mix_sources(docs, True, id_col, text_col, source_col)
    full = F.floor(F.col("taken") / F.col("size")).cast("int")
    cuts = mixed.where("size > 0").groupBy("source").agg(
        F.min(full).alias("least"), F.max(full).alias("most"), F.min(F.struct(-full, -F.col("key")))["col2"].alias("cut"))
    cuts = cuts.select(F.struct("*").alias("mix")).checkpoint()
    if cuts.count() <= MAX_BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    key = sampling_key(F.col(id_col), quality_weight(F.col(text_col)))
    copies = F.when(key <= -F.col("mix.cut"), F.col("mix.most")).otherwise(F.col("mix.least"))
    kept = docs.join(cuts, docs[source_col].eqNullSafe(F.col("mix.source"))).where(word_count(F.col(text_col)) > 0)
    return kept.select(*(docs[c] for c in docs.columns), F.explode(F.array_repeat(F.lit(0), copies)).alias("mix_copy")).select(
        *(F.col(f"`{c}`") for c in docs.columns))
