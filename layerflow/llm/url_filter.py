"""URLs judged by a list of sites and paths, through a Bloom filter and an exact join.

A list entry is a canonical URL: a host in lower case and the start of a path,
such as ``example.com/de/``. It holds for the host, its subdomains and all paths
that start so, and the longest entry that holds decides. A URL can meet an
entry only in a few forms: its host from some label on, with the path cut at some
length. A blocked Bloom filter of the list drops nearly all forms that aren't
listed; what passes is joined with the list itself, so no verdict rests on the
filter.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.session import read_table

# Sites and paths that the pages job blocks or allows.
SITES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

# An entry sets one bit in each 64-bit word of one block. Beyond MOST_BLOCKS (16 MB) the
# filter stops growing: more forms pass it then, and the join drops them.
WORDS, BITS_PER_ENTRY, MOST_BLOCKS = 8, 16, 1 << 18


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def labels(host: Column) -> Column:
    """Number of labels between the dots of a host."""
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def hashes(entry: Column) -> tuple[Column, Column]:
    """Two hashes: one chooses the block, the other the bits."""
    return F.xxhash64(entry), F.xxhash64(entry, F.lit("bits"))


def bloom_filter(entries: DataFrame) -> np.ndarray:
    """Blocks of ``WORDS`` 64-bit words with the bits of every ``entry`` set, combined by Spark."""
    n_blocks = max(1, min(MOST_BLOCKS, math.ceil(entries.count() * BITS_PER_ENTRY / (64 * WORDS))))
    block, bits = hashes(F.col("entry"))
    words = [
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")))
        .alias(f"word{i}") for i in range(WORDS)
    ]
    set_blocks = entries.groupBy(F.pmod(block, F.lit(n_blocks)).alias("block")).agg(*words).toArrow()
    table = np.zeros((n_blocks, WORDS), np.int64)
    table[set_blocks["block"].to_numpy()] = np.stack([set_blocks[f"word{i}"].to_numpy() for i in range(WORDS)], 1)
    return table


def may_hold(table: np.ndarray, block: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the filter may hold entries with these hashes; never false for one that it holds."""
    wanted = np.int64(1) << ((bits[:, None] >> (6 * np.arange(WORDS))) & 63)
    return (table[block % len(table)] & wanted == wanted).all(axis=1)


def judge_urls(pages: DataFrame, sites: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that decides and its ``verdict`` to each page.

    ``sites`` has ``host``, ``path`` and ``verdict``. Of the entries that hold, the
    longest decides, then the one with the longer host, then ``block``. Without any,
    ``rule`` is null and the URL is allowed. A null URL, or one without ``://``, has an
    empty host and path. Pages may repeat; their columns stay, but for older
    ones under the four new names.
    """
    spark = pages.sparkSession
    site = F.translate("host", ascii_uppercase, ascii_lowercase)
    listed = sites.select(
        F.concat(site, "path").alias("entry"), "verdict", labels(site).alias("labels"), F.length("path").alias("cut"),
        F.length(site).alias("host_length"),
    ).dropna()
    # How many labels and characters entries have: bounded by the longest entry, not by their number.
    shapes = F.lit([s.labels * 100_000 + s.cut for s in listed.select("labels", "cut").distinct().collect()] or [0])
    known = spark.sparkContext.broadcast(bloom_filter(listed))

    @F.arrow_udf("array<boolean>")
    def pass_filter(block: pa.Array, bits: pa.Array) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(block).to_numpy())]).astype(np.int32)
        found = may_hold(known.value, block.flatten().to_numpy(), bits.flatten().to_numpy())
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found))

    new = ("host", "path", "rule", "verdict")
    page = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in pages.columns if c not in new])
    parts = pages.select(page.alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    fitting = F.filter(shapes, lambda s: (F.floor(s / 100_000) <= labels(F.col("host"))) & (s % 100_000 <= F.length("path")))
    forms = F.transform(fitting, lambda s: F.concat(
        F.call_function("substring_index", "host", F.lit("."), -F.floor(s / 100_000).cast("int")),
        F.substring("path", F.lit(1), s % 100_000),
    ))
    block, bits = F.transform("forms", lambda f: hashes(f)[0]), F.transform("forms", lambda f: hashes(f)[1])
    possible = (
        parts.select("host", "path", forms.alias("forms"))
        .withColumn("passed", pass_filter(block, bits))
        .select("host", "path", F.explode(F.filter("forms", lambda f, i: F.get("passed", i))).alias("entry"))
    )
    best = F.max(F.struct(F.length("entry"), "host_length", "verdict", "entry")).alias("best")
    decided = possible.join(listed, "entry").groupBy("host", "path").agg(best)
    kept = [F.col(f"page.`{c}`") for c in pages.columns if c not in new]
    return parts.join(decided, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("best.entry").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by the list of sites."""
    sites = spark.createDataFrame(SITES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, sites).select("page_id", "host", "path", "rule", "verdict")
