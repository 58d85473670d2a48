"""Mix sources to target weights by repeating documents.

Words are summed per source, each source gets a repetition rate, and every
document is taken ``floor(rate)`` times plus once more with the probability of
the rate's fraction, decided by a seeded hash of the document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.common import count_words, documents, written

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2.0


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Divide ``total`` by weight, none above ``most`` times its size; the excess goes to the others by weight."""
    targets = [0.0] * len(sizes)
    free = [i for i, size in enumerate(sizes) if size > 0]
    left = total
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > most * sizes[i]]
        if not full:
            for i in free:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = most * sizes[i]
            left -= targets[i]
        free = [i for i in free if i not in set(full)]
    return targets


def with_copies(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS, seed: int = 42
) -> DataFrame:
    """Add how often the mix takes each row.

    ``docs`` has ``doc_id``, ``source`` and ``size``, its words. Sources in the
    order of their code points, null last, take the weights in turn. Adds
    ``source_size``, ``target`` (the source's words in the mix) and ``copies``.
    A source without words gets no copies. Equal rows get equal copies, and so
    does every rerun. One row for each source reaches the driver, never documents.
    """
    spark = docs.sparkSession
    sums = docs.groupBy("source").agg(F.sum("size").alias("n")).collect()
    sums.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["n"] or 0 for r in sums]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sums))], share * sum(sizes), most)
    rates = spark.createDataFrame(
        [(r["source"], n, t) for r, n, t in zip(sums, sizes, targets, strict=True)],
        "mix_source string, source_size long, target double",
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (
        docs.join(rates, docs["source"].eqNullSafe(rates["mix_source"])).drop("mix_source")
        .withColumn("copies", (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int"))
    )


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with its own columns only."""
    names = docs.columns
    row = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")
    sized = docs.select(row, F.col("doc_id"), F.col("source"), count_words().alias("size"))
    taken = with_copies(sized, **settings).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    sized = documents(spark, data_dir, "doc_id", "source", "text").select("doc_id", "source", count_words().alias("size"))
    mixed = with_copies(written(sized, "mix-sizes"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
