"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.staging import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node with a link.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and
    links of a node to itself don't matter.  In turns, every node ties its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Long chains shrink by a constant factor each time, and no step gathers
    the neighbours of a node in one place.  Each turn is written to the
    shared folder, so a lost executor doesn't repeat earlier ones.
    """
    ties = stage_table(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct(), "component-ties")
    before = None
    while True:
        state = ties.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return ties.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                ties.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = ties.unionByName(ties.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        up = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        ties = stage_table(lowest.select("a", F.col("low").alias("b")).unionByName(down).distinct(), "component-ties")
