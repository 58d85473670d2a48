"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``node`` and ``root``.

    ``links`` has two columns of longs, in either order, repeats allowed. Larger
    neighbours and then smaller ones are re-hung on the smallest node around, so
    long chains halve each time. Every pass is written to shared storage.
    """
    a, b = links.columns
    links = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    links, state = written(links.distinct(), "links"), None
    while True:
        both = links.union(links.select(F.col("root"), F.col("node"))).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.first("node"), F.min("near")).alias("root"))
        hung = both.filter("near > node").join(least, "node").select(F.col("near").alias("node"), "root").distinct()
        least = hung.groupBy("node").agg(F.min("root").alias("least"))
        rehung = (
            hung.join(least, "node")
            .select(F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"),
                    F.col("least").alias("root"))
            .distinct()
        )
        links = written(rehung, "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if now == state:
            return links
        state = now
