"""Connected components of a graph given by its links, in rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.sources.workspace import run_dir


def _star(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among them and itself.

    With ``smaller_only`` each node looks at smaller neighbours and is linked
    too; else it looks at all neighbours and passes the least on to larger ones.
    Written links are far smaller than in memory, so neither join may broadcast them.
    """
    if smaller_only:
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        seen = links.join(least.hint("merge"), "high")
        moved = seen.select(F.col("low").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select(F.col("high").alias("a"), F.col("least").alias("b")))
    else:
        both = links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        both = both.unionByName(links.select(F.col("high").alias("node"), F.col("low").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        upward = links.select(F.col("low").alias("node"), F.col("high").alias("a"))
        moved = upward.join(least.hint("merge"), "node").select("a", F.col("least").alias("b"))
    return moved.filter("a != b").select(F.col("b").alias("low"), F.col("a").alias("high")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that it is connected with, for every linked node but the least.

    ``links`` has the columns ``low`` and ``high`` with low < high. Each round is
    written to the shared folder, which cuts lineage; rounds grow with the
    logarithm of a component's width. A node that is missing here is the least of
    its component.
    """
    spark = links.sparkSession
    root, number, last = run_dir(spark, "components"), 0, None
    while True:
        location = f"{root}/{number}"
        links.write.parquet(location)
        links = spark.read.parquet(location)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == last:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        last, number = state, number + 1
        links = _star(_star(links, smaller_only=False), smaller_only=True)
