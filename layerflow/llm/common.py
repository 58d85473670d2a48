"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.session import read_table, run_folder

# A word is a run of characters other than the space and the controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The given columns of the documents table."""
    return read_table(spark, data_dir, "documents").select(*columns)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, instead of
    repeating the work, and see the same rows each time.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def count_words(column: str = "text") -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(WORD)), F.lit(0)).cast("long")
