"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starload.session import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them. In ``edges``, a > b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    inner = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"),
                                                             F.col("least").alias("b"))
    return inner.unionByName(least.withColumnRenamed("least", "b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, its smallest reachable node, for nodes with a link.

    ``edges`` has two columns of comparable values; their order, repeats and self-links don't matter.
    Alternates large-star and small-star steps until every component is a star, which takes about as
    many rounds as the logarithm of its size.
    """
    a, b = edges.columns
    stars = materialize(edges.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
                        "links")
    state = _state(stars)
    while state[0]:
        stars = materialize(_small_star(_large_star(stars)), "links")
        before, state = state, _state(stars)
        if state == before:
            break
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
