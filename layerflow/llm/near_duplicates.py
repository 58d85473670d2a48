"""Near duplicates by an inverted join on signature coordinates.

Equal sets of word runs are one node. Each node's set has a signature of
``COORDINATES`` minima, and nodes are posted under their coordinate-value pairs.
Pairs of enough similarity agree in most coordinates, so:

* values that one node has alone are skipped, and so are nodes left with too few;
* of the rest, rarest first, only a prefix is posted: two nodes that agree often
  enough must meet there;
* nodes are left out if too few of their runs lie in any other posted node, as in
  copies that were each edited a lot; two nodes that can't reach the threshold
  even if they share all such runs are no pair;
* in a short posting list all pairs are counted; in a longer one each node is
  counted against the list's most typical nodes.

Pairs above the match threshold are confirmed on their full sets: first each
node's best two partners, then the pairs that no confirmed links connect yet. A
large group of near copies is one component by then, so the pairs that long lists
still owe, those between different components, are few and are all counted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from layerflow.llm.common import documents, written
from layerflow.llm.components import components
from layerflow.llm.hashing import mix, ranges, running

RUN = 5
COORDINATES = 32
# A posting list's nodes are counted against its most typical ones: as many as give LIST_PAIRS
# pairs, but from LEAST_HEADS to MOST_HEADS. Lists of up to 100 nodes are so counted in all pairs.
# In longer ones a few heads connect a large group, and what they leave apart is compared later.
LIST_PAIRS, LEAST_HEADS, MOST_HEADS = 10_000, 12, 100
# Nodes of a long list that one task compares with the nodes outside the list's largest component.
BLOCK = 2_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_random = np.random.default_rng(5)
_FACTORS = _random.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(1, 1 << 63, RUN, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def run_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The set of each text's five-word runs as sorted hashes.

    A text with fewer words has one run of all its words; without words, none.
    """
    coded = [(t or "").encode().translate(_LOWER) for t in texts]
    data = np.frombuffer(b" " + b" ".join(coded) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data].view(np.int8))) + 1
    starts, stops = edges[::2], edges[1::2]
    words = ranges(running(data), starts, stops)
    runs = sum((words[k : len(words) - RUN + 1 + k] * _PLACES[k] for k in range(RUN)), np.zeros(max(len(words) - RUN + 1, 0), np.uint64))
    runs = mix(runs)
    at = np.searchsorted(starts, np.cumsum([1] + [len(c) + 1 for c in coded])).tolist()
    for first, last in zip(at, at[1:], strict=False):
        if last - first >= RUN:
            yield np.unique(runs[first : last - RUN + 1])
        elif last > first:
            own = words[first:last] * _PLACES[: last - first]
            yield mix(np.array([own.sum(dtype=np.uint64) + np.uint64(last - first)], np.uint64))
        else:
            yield np.empty(0, np.uint64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            yield batch.slice(i, 256)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for some in _chunks(batches):
        sizes, nodes, signs = [], [], []
        for runs in run_sets(some.column("text").to_pylist()):
            sizes.append(len(runs))
            if not len(runs):
                nodes.append(None)
                signs.append(None)
                continue
            nodes.append(int.from_bytes(hashlib.blake2b(runs.tobytes(), digest_size=8).digest(), "little", signed=True))
            least = np.full(COORDINATES, (1 << 64) - 1, np.uint64)
            for i in range(0, len(runs), 4096):
                np.minimum(least, (runs[i : i + 4096, None] * _FACTORS).min(axis=0), out=least)
            signs.append((least >> np.uint64(32)).astype(np.uint32).view(np.int32))
        yield pa.RecordBatch.from_arrays(
            [some.column("doc_id"), some.column("text_key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
             pa.array(signs, pa.list_(pa.int32()))],
            ["doc_id", "text_key", "n_shingles", "node", "signature"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for some in _chunks(batches):
        sets = [r.view(np.int64) for r in run_sets(some.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays([some.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "runs"])


def _agreeing() -> Column:
    """One bit for each coordinate in which the signatures of ``a`` and ``b`` agree."""
    a, b = F.col("a.signature"), F.col("b.signature")
    return sum((F.when(a[i] == b[i], 1 << i).otherwise(0).cast("long") for i in range(COORDINATES)), F.lit(0).cast("long"))


def _with_lists(posts: DataFrame) -> DataFrame:
    """Add ``lists``, one bit for each coordinate under which a node is posted."""
    bit = F.expr("shiftleft(1L, coordinate)")
    return posts.withColumn("lists", F.bit_or(bit).over(Window.partitionBy("node")))


def _meet_first() -> Column:
    """Whether ``a`` and ``b`` share no list of an earlier coordinate, so that each pair comes once."""
    shared = _agreeing().bitwiseAND(F.col("a.lists")).bitwiseAND(F.col("b.lists"))
    return shared.bitwiseAND(F.expr("shiftleft(1L, a.coordinate) - 1")) == 0


def least_matches(percent: int) -> int:
    """Coordinates in which nearly all pairs of this similarity agree: four deviations below the mean."""
    share = percent / 100
    return max(1, math.floor(COORDINATES * share - 4 * math.sqrt(COORDINATES * share * (1 - share))))


def postings(nodes: DataFrame, matches: int) -> DataFrame:
    """The prefix of each node's shared coordinate values, rarest first, each with its count ``n`` of nodes."""
    values = nodes.select("node", F.posexplode("signature").alias("coordinate", "value"))
    posted = values.groupBy("coordinate", "value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = (
        values.join(posted, ["coordinate", "value"]).groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("n", "coordinate", "value"))).alias("shared"), F.sum("n").alias("typical"))
        .filter(F.size("shared") >= matches)
    )
    return (
        shared.select("node", "typical", F.explode(F.slice("shared", F.lit(1), F.size("shared") - (matches - 1))).alias("p"))
        .select("node", "typical", "p.*")
    )


def linkable(sets: DataFrame, percent: int) -> DataFrame:
    """Nodes that share enough runs with others to link at all: ``n_runs``, all of a node's runs, and ``n_met``, those that others have too."""
    runs = sets.select("node", F.explode("runs").alias("run"))
    own = (
        runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node")).filter("n = 1")
        .groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    )
    n_runs = F.size("runs").cast("long")
    return (
        sets.select("node", n_runs.alias("n_runs")).join(own, "node", "left")
        .select("node", "n_runs", (F.col("n_runs") - F.coalesce("own", F.lit(0))).alias("n_met"))
        .filter(100 * F.col("n_met") >= percent * F.col("n_runs"))
    )


def among(posts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The posts of the given nodes, with the nodes' columns; lists are counted anew, and those of one node left out."""
    place = ["coordinate", "value"]
    counts = posts.join(nodes.select("node"), "node").groupBy(*place).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return posts.drop("n").join(nodes, "node").join(counts, place)


def _may_link(percent: int) -> Column:
    """Whether ``a`` and ``b`` reach the threshold if they share all runs that others have too."""
    return (100 + percent) * F.least("a.n_met", "b.n_met") >= percent * (F.col("a.n_runs") + F.col("b.n_runs"))


def candidates(posts: DataFrame, matches: int, percent: int) -> DataFrame:
    """Pairs of nodes that a posting list brings together, that agree in at least ``matches`` coordinates and may link.

    ``b`` is the node with more common values, ``typical`` their count. Lists of more
    than ``MOST_HEADS`` nodes give only pairs with their most typical nodes;
    ``across`` gives the others.
    """
    listed = Window.partitionBy("coordinate", "value").orderBy(F.desc("typical"), F.desc("node"))
    heads = (
        posts.withColumn("place", F.row_number().over(listed)).filter(F.col("place") <= MOST_HEADS)
        .filter(F.col("place") <= F.greatest(F.lit(LEAST_HEADS), F.floor(F.lit(LIST_PAIRS) / F.col("n"))))
    )
    agreement = F.bit_count(_agreeing())
    met = (
        (F.col("a.coordinate") == F.col("b.coordinate")) & (F.col("a.value") == F.col("b.value"))
        & (F.struct("a.typical", "a.node") < F.struct("b.typical", "b.node"))
        & _may_link(percent) & (agreement >= matches) & _meet_first()
    )
    near = _with_lists(posts).alias("a").join(_with_lists(heads).alias("b"), met)
    return near.select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.col("b.typical").alias("typical"), agreement.alias("agreement")
    )


def across(posts: DataFrame, roots: DataFrame, matches: int, percent: int) -> DataFrame:
    """All pairs ``a``, ``b`` of long posting lists that agree often enough, may link and lie in different components.

    Of two such nodes at least one is outside the list's largest component, so only
    those nodes meet the whole list, which is dealt into blocks.
    """
    place = ["coordinate", "value"]
    long = (
        posts.filter(F.col("n") > MOST_HEADS).join(roots, "node", "left")
        .select("node", "signature", "n_runs", "n_met", *place, F.coalesce("root", "node").alias("root"))
    )
    largest = (
        long.groupBy(*place, "root").count().groupBy(*place)
        .agg(F.max(F.struct("count", "root")).alias("main"), F.sum("count").alias("size")).filter("main.count < size")
        .select(*place, F.col("main.root").alias("main"), F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    )
    mixed = _with_lists(long.join(largest, place))
    dealt = mixed.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    others = mixed.filter("root != main").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (*place, "block")]
    apart = (F.col("b.root") == F.col("b.main")) | (F.col("a.node") < F.col("b.node"))
    agreed = F.bit_count(_agreeing()) >= matches
    pairs = others.alias("a").join(dealt.alias("b"), [*met, F.col("a.root") != F.col("b.root"), apart, _may_link(percent), agreed, _meet_first()])
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def _best(pairs: DataFrame) -> DataFrame:
    """Each node's partner of most agreement and, among those that agree about as much as links do, its most typical one."""
    return (
        pairs.groupBy("a").agg(
            F.max(F.struct("agreement", "typical", "b"))["b"].alias("nearest"),
            F.max(F.when(F.col("likely"), F.struct("typical", "b")))["b"].alias("hub"),
        )
        .select("a", F.explode(F.array_distinct(F.array("nearest", F.coalesce("hub", "nearest")))).alias("b"))
    )


def _unconnected(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs whose nodes lie in different components."""
    return (
        pairs.join(roots.toDF("a", "root_a"), "a", "left").join(roots.toDF("b", "root_b"), "b", "left")
        .filter(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
    )


def group_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Link texts whose sets of five-word runs overlap by ``percent`` or more of their union.

    ``docs`` has ``doc_id`` and ``text``. Words are compared with A to Z in lower
    case. Returns one row per row: ``doc_id``, ``text_key`` (a hash of the text),
    ``n_shingles``, ``component_id`` (the smallest id reachable over links, the
    own included), ``kept``, true where the two ids are equal, and ``near_group``,
    a number for the group, null for texts without words. A text without
    words links with nothing; repeated rows and equal sets are linked; a null id
    counts as missing unless the whole group has no other.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    rows = written(
        docs.mapInArrow(_sign, "doc_id long, text_key long, n_shingles long, node long, signature array<int>"), "near-rows"
    )
    nodes = written(
        rows.filter("node is not null").groupBy("node")
        .agg(F.min("text_key").alias("text_key"), F.first("signature").alias("signature")), "near-nodes",
    )
    matches = least_matches(percent)
    listed = written(postings(nodes, matches), "near-lists")
    needed = listed.select("node").distinct().join(nodes.select("node", "text_key"), "node")
    sets = written(
        docs.select("text", "text_key").join(needed, "text_key").dropDuplicates(["text_key"])
        .mapInArrow(_sets, "node long, runs array<long>"), "near-sets",
    )
    able = written(linkable(sets, percent), "near-linkable")
    posts = written(among(listed, able.join(nodes.select("node", "signature"), "node")), "near-posts")
    pairs = written(candidates(posts, matches, percent), "near-pairs")

    def confirmed(some: DataFrame) -> DataFrame:
        x, y = F.size("x"), F.size("y")
        enough = (100 + percent) * F.size(F.array_intersect("x", "y")) >= percent * (x + y)
        return (
            some.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .filter(F.when(100 * F.least(x, y) >= percent * F.greatest(x, y), enough)).select("a", "b")
        )

    likely = 100 * F.col("agreement") >= percent * COORDINATES
    roots = components(confirmed(_best(pairs.withColumn("likely", likely))))
    roots = components(roots.union(confirmed(_unconnected(pairs, roots))))
    roots = components(roots.union(confirmed(across(posts, roots, matches, percent))))
    located = rows.drop("signature").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = located.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return located.join(smallest, "root", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"),
        F.coalesce("least", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"), F.col("root").alias("near_group"),
    )


def keep_one(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id, with all its columns.

    Texts without words all stay; only repeated rows of them go.
    """
    found = group_near_duplicates(docs, percent)
    alone = F.col("near_group").isNull()
    first = (
        found.groupBy("near_group", F.when(alone, F.col("doc_id")), F.when(alone, F.col("text_key")))
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
        .select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"))
    )
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    chosen = keyed.join(first, keyed["doc_id"].eqNullSafe(first["_id"]) & (keyed["_text_key"] == first["_key"]), "left_semi")
    return chosen.dropDuplicates(["doc_id", "_text_key"]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at 85 percent overlap."""
    found = group_near_duplicates(documents(spark, data_dir, "doc_id", "text"), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
