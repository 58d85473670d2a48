"""From raw documents to a mixed, encoded training corpus.

Each stage gets what the stage before it kept and is written before the next
one starts. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm import mixing, near_duplicates, pieces, quality, secrets
from layerflow.llm.common import written


def set_apart(docs: DataFrame) -> DataFrame:
    """Documents with all their columns in one, so that no name clashes with those that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects; null and empty texts are among them. Repeated rows stay or go together."""
    return quality.judge(set_apart(docs)).filter("kept").select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Of repeated rows one stays; texts without words are no duplicates of each other.
    """
    return near_duplicates.keep_one(set_apart(docs)).select("document.*")


def secrets_out(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets inside texts; every row stays, and null texts stay null."""
    apart = set_apart(docs)
    found = secrets.scan(apart, *secrets.learn(apart))
    clean = secrets.without_secrets(F.col("text"), F.col("secrets")).alias("text")
    return found.select(*[clean if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode texts to piece ids, little-endian 32-bit integers with begin and end; null texts count as empty."""
    # Executors still hold memory from the stages before, so workers remember fewer words here.
    coded = pieces.with_pieces(
        docs.select("doc_id", "source", "text"), pieces.model_bytes(), decoded=None, cached_words=200_000
    )
    return coded.select("doc_id", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("secret scan", secrets_out),
    ("source mix", mixed),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
