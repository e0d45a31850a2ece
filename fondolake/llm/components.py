"""Connected components of a link table, by alternating large and small stars.

Each round links every node to its smallest neighbour, first for its larger
neighbours and then for its smaller ones. The links end as one star for each
component, around its smallest node. A node's smallest neighbour is found with a
partial aggregate, so a node with very many links is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondolake.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link.

    ``links`` has the columns ``a`` and ``b`` in any direction; repeated links, links
    of a node to itself and nulls do no harm. An empty table gives an empty result.
    """
    stars = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        before = state
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(nearest, "a")
        stars = materialize(small.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(nearest.select("a", "low")).distinct())
