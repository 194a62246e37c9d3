"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.session import checkpoint_root


def _minima(pairs: DataFrame) -> DataFrame:
    """Smallest neighbour of every node, the node itself included."""
    return pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b",
                         max_rounds: int = 100) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` holds undirected links between long ids; order, repeats, self
    links and null ends do not matter.  Returns ``node, root`` with one row
    per node that has a link to another node; an empty table gives no rows.

    Each round re-hangs larger neighbours on the smallest one, then chains
    the smaller ones below their minimum, so paths shrink geometrically.
    Minima are partial aggregates, so a hub node costs a few rows per task.
    The link table is checkpointed every round: a lost executor costs at most
    one round.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    seen = None
    for _ in range(max_rounds):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_minima(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = (large.join(_minima(large), "u")
                 .select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        edges = small.checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
