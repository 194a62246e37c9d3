"""Global ranking and ranking-based evaluation without a single-partition window.

A window ordered over the whole list puts every row in one task.  Instead:

1. range-partition the rows on the full sort key (which must be a total
   order, so every tie is broken) and sort inside each partition;
2. checkpoint to the shared checkpoint folder, because range bounds are
   sampled and must not change if a stage is recomputed;
3. count rows (and sum labels) per partition -- one tiny row per
   partition, so at most ``partitions`` values reach the driver -- and turn
   them into offsets;
4. rank = partition offset + position inside the partition.

Running sums (the gain curve) add each partition's label offset to a
running sum inside the partition, computed batch by batch in Arrow.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorlens.session import checkpoint_root, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


@dataclass
class Ranked:
    """Rows with a 1-based ``rank`` (and running sums), plus list totals."""

    df: DataFrame
    n: int
    totals: dict


def _ordered_checkpoint(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or shuffle_partitions(spark)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return ranked_checkpoint(ranged)


def ranked_checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint (shared storage), keeping partitioning and order."""
    return df.checkpoint(eager=True)


def _partition_totals(ck: DataFrame, sum_cols) -> tuple[dict, dict, int]:
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(F.col(c).cast("long")).alias(c) for c in sum_cols]
    rows = ck.groupBy(F.spark_partition_id().alias("pid")).agg(*aggs).collect()
    rows = sorted(rows, key=lambda r: r["pid"])
    offsets = {c: {} for c in ["n", *sum_cols]}
    running = {c: 0 for c in ["n", *sum_cols]}
    for r in rows:
        for c in running:
            offsets[c][r["pid"]] = running[c]
            running[c] += int(r[c] or 0)
    n = running.pop("n")
    return offsets, running, n


def _with_ranks(ck: DataFrame, offsets: dict[int, int], rank_col: str) -> DataFrame:
    """Add each row's partition offset plus its place in the partition; one offset per partition is joined."""
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)) + 1
    rows = ck.select("*", F.spark_partition_id().alias("_pid"), place.alias("_place"))
    table = ck.sparkSession.createDataFrame(list(offsets.items()), "_pid int, _offset long")
    return rows.join(F.broadcast(table), "_pid").select(*ck.columns, (F.col("_offset") + F.col("_place")).alias(rank_col))


def global_rank(df: DataFrame, order: list[Column], partitions: int | None = None,
                sum_cols=(), running: bool = False, rank_col: str = "rank") -> Ranked:
    """Add a gap-free 1-based rank in ``order``; total ``sum_cols`` over the list.

    ``order`` must end in a unique key so that the order is total.  With
    ``running=True`` every column ``c`` in ``sum_cols`` (integers, such as
    0/1 labels) also gains ``cum_c``: its sum over ranks 1 to the row's rank.
    """
    sum_cols = list(sum_cols)
    ck = _ordered_checkpoint(df, order, partitions)
    offsets, totals, n = _partition_totals(ck, sum_cols)
    if not running:
        return Ranked(_with_ranks(ck, offsets["n"], rank_col), n, totals)
    with_pid = ck.select("*", F.spark_partition_id().alias("_pid"))
    out_schema = T.StructType(with_pid.schema.fields + [T.StructField(rank_col, T.LongType())]
                              + [T.StructField(f"cum_{c}", T.LongType()) for c in sum_cols])

    def add_running(batches):
        seen, base, carry = 0, None, {}
        for pdf in batches:
            if pdf.empty:
                continue
            if base is None:
                pid = int(pdf["_pid"].iloc[0])
                base = offsets["n"].get(pid, 0)
                carry = {c: offsets[c].get(pid, 0) for c in sum_cols}
            pdf[rank_col] = base + seen + 1 + pd.RangeIndex(len(pdf)).to_numpy()
            seen += len(pdf)
            for c in sum_cols:
                vals = pdf[c].fillna(0).astype("int64").cumsum() + carry[c]
                carry[c] = int(vals.iloc[-1])
                pdf[f"cum_{c}"] = vals
            yield pdf

    ranked = with_pid.mapInPandas(add_running, out_schema).drop("_pid")
    return Ranked(ranked, n, totals)


def score_order(score: str = "score", key: str = "contact_id") -> list[Column]:
    """Best score first, missing scores last, ties by ascending key."""
    return [F.col(score).desc_nulls_last(), F.col(key).asc()]


def rank_by_score(df: DataFrame, score: str = "score", label: str = "donation",
                  key: str = "contact_id", partitions: int | None = None,
                  running: bool = False) -> Ranked:
    """Rank rows by descending score (nulls last, ties by key), totalling the label."""
    return global_rank(df, score_order(score, key), partitions, sum_cols=[label], running=running)


def assign_folds(train: DataFrame, k: int = 5, key: str = "contact_id",
                 partitions: int | None = None) -> DataFrame:
    """Round-robin folds 1..k in increasing key order; nothing random."""
    ranked = global_rank(train, [F.col(key).asc()], partitions, rank_col="_pos")
    return ranked.df.select("*", ((F.col("_pos") - 1) % k + 1).cast("int").alias("fold")).drop("_pos")


def preview_scores(df: DataFrame, n: int = 6, key: str = "contact_id") -> DataFrame:
    """The first ``n`` rows in key order, for a quick look at scores."""
    return df.orderBy(key).limit(n)


def precision_at_k(ranked: Ranked, k: int = 2000, label: str = "donation") -> DataFrame:
    """Share of donors among ranks 1 to min(k, n); null for an empty list."""
    depth = min(k, ranked.n)
    hits = F.coalesce(F.sum(F.when(F.col("rank") <= depth, F.col(label))), F.lit(0)).cast("double")
    precision = hits / F.lit(float(depth)) if depth > 0 else F.lit(None).cast("double")
    return ranked.df.agg(F.lit(k).cast("bigint").alias("k"), F.lit(ranked.n).cast("bigint").alias("n"),
                         precision.alias("precision"))


def gain_chart(df: DataFrame, score: str = "score", label: str = "donation", key: str = "contact_id",
               partitions: int | None = None) -> DataFrame:
    """Gain, random and perfect lines at every depth: ``rank`` 0 to n."""
    return gain_chart_from(rank_by_score(df, score, label, key, partitions, running=True), label)


def gain_chart_from(r: Ranked, label: str = "donation") -> DataFrame:
    """The gain chart of rows already ranked with running label sums."""
    n, p = r.n, r.totals.get(label, 0)
    spark = r.df.sparkSession
    nd = F.lit(float(n)) if n else F.lit(None).cast("double")
    pd_ = F.lit(float(p)) if p else F.lit(None).cast("double")

    def lines(rank: Column, cum: Column) -> list[Column]:
        return [rank.cast("bigint").alias("rank"), (rank / nd).alias("depth"),
                (cum / pd_).alias("gain"), (rank / nd).alias("random"),
                F.least(rank / pd_, F.lit(1.0)).alias("perfect")]

    origin = spark.range(1).select(*lines(F.lit(0).cast("long"), F.lit(0).cast("long")))
    body = r.df.select(*lines(F.col("rank"), F.col(f"cum_{label}")))
    return origin.unionByName(body)


DEPTHS = (0.01, 0.05, 0.10, 0.25)


def lift_table(ranked: Ranked, label: str = "donation", depths=DEPTHS) -> DataFrame:
    """Hit rate, perfect rate, lift and improvement at each list depth ``q``.

    With ``h = q * n`` the interpolated gain is the sum of
    ``label * clamp(h - rank + 1, 0, 1)`` over P, which reads the curve
    between ranks ``floor(h)`` and ``floor(h) + 1`` without materialising it.
    """
    n, p = ranked.n, ranked.totals.get(label, 0)
    hits = []
    for i, q in enumerate(depths):
        h = q * n
        weight = F.least(F.greatest(F.lit(h) - F.col("rank") + 1, F.lit(0.0)), F.lit(1.0))
        hits.append(F.sum(F.col(label) * weight).alias(f"h{i}"))
    wide = ranked.df.agg(*hits)
    rows = []
    for i, q in enumerate(depths):
        hit = (F.col(f"h{i}") / F.lit(float(p))) if p else F.lit(None).cast("double")
        perfect = F.lit(min(1.0, q * n / p)) if p else F.lit(None).cast("double")
        qv = F.lit(q)
        rows.append(F.struct(
            qv.alias("q"), hit.alias("hit_rate"), perfect.alias("perfect_rate"),
            F.try_divide(hit, qv).alias("lift"),
            F.try_divide(hit - qv, perfect - qv).alias("improvement"),
            F.try_divide(hit, perfect).alias("share_of_perfect")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
