"""Byte-balanced shards by Karmarkar-Karp differencing.

Equal texts form a group that stays in one shard. Groups that weigh more than
an even bundle are placed one by one; all lighter groups are hashed into a
fixed number of bundles. Only the bundles' and heavy groups' byte counts, at
most twice ``shards * BUNDLES_PER_SHARD`` numbers whatever the corpus size,
reach the differencing step.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from layerflow.llm.common import documents, written

BUNDLES_PER_SHARD = 256
# Rows of a shard are numbered in this many independent pieces.
SLOT_PIECES = 256
ROW_OVERHEAD = 16


def differencing(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each item, found by combining the widest partial partitions.

    Each partial partition holds ``shards`` sums. The two whose sums spread
    most are joined in opposite order, largest sum with smallest, until one is
    left. Ties go by position, so equal input gives equal output.
    """
    joined: list[tuple[int, int]] = []  # node -> its two parts; items are ~index, empty is None

    def join(a, b):
        if a is None or b is None:
            return b if a is None else a
        joined.append((a, b))
        return len(joined) - 1

    heap = []
    for i, size in enumerate(sizes):
        heap.append((-size, i, [(size, ~i)] + [(0, None)] * (shards - 1)))
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        _, _, wide = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        sums = [(a + b, join(x, y)) for (a, x), (b, y) in zip(wide, reversed(other), strict=True)]
        sums.sort(key=lambda s: -s[0])
        heapq.heappush(heap, (sums[-1][0] - sums[0][0], order, sums))
        order += 1
    shard_of = [0] * len(sizes)
    for shard, (_, node) in enumerate(heap[0][2] if heap else []):
        stack = [] if node is None else [node]
        while stack:
            n = stack.pop()
            if n < 0:
                shard_of[~n] = shard
            else:
                stack.extend(joined[n])
    return shard_of


def shard_by_bytes(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every row in a shard so that the shards' byte counts come out nearly even.

    A row weighs its text's UTF-8 bytes plus 16; null weighs like the empty
    text and shares its group. Returns the id, ``size``, ``text_crc32``,
    ``shard`` and ``slot``, the row's gapless number in its shard. Repeated
    rows each get a slot. An empty table gives an empty result. A group heavier
    than an even share fills a shard of its own.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = written(
        docs.select(
            F.col(id_column),
            (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("same_text"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard-rows",
    )
    bundles = shards * BUNDLES_PER_SHARD
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod("same_text", F.lit(bundles))
    items = (
        rows.groupBy("same_text").agg(F.sum("size").alias("bytes"))
        .withColumn("item", F.when(F.col("bytes") > total / bundles, F.col("same_text")).otherwise(bundle))
        .groupBy("item").agg(F.sum("bytes").alias("bytes"))
        .orderBy(F.desc("bytes"), "item").collect()
    )
    placed = differencing([r["bytes"] for r in items], shards)
    place = spark.createDataFrame(
        [(r["item"], s) for r, s in zip(items, placed, strict=True)], "item long, at int"
    )
    heavy, light = F.broadcast(place.toDF("same_text", "own")), F.broadcast(place.toDF("bundle", "shared"))
    located = (
        rows.join(heavy, "same_text", "left")
        .withColumn("bundle", bundle).join(light, "bundle", "left")
        .withColumn("shard", F.coalesce("own", "shared"))
        .withColumn("piece", F.pmod("row", F.lit(SLOT_PIECES)))
    )
    # At most shards * SLOT_PIECES rows.
    before = (
        located.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.sum("n").over(Window.partitionBy("shard").orderBy("piece")) - F.col("n"))
        .drop("n")
    )
    number = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("row"))
    return (
        located.withColumn("number", number).join(F.broadcast(before), ["shard", "piece"])
        .select(id_column, "size", "text_crc32", "shard", (F.col("before") + F.col("number") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; equal texts share a shard."""
    placed = shard_by_bytes(documents(spark, data_dir, "doc_id", "text"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
