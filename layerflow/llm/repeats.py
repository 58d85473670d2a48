"""Remove long byte strings that occur more than once in a corpus.

Every window of ``LEAST`` bytes has an anchor: the piece of ``ANCHOR`` bytes in
it with the smallest hash. Equal windows have equal anchors, so only stretches
around equal anchors can share a window. A stretch holds the windows in a row
that have one anchor. Those whose anchor occurs nowhere else are dropped first.
Equal stretches are counted by their hashes, and what is left, stretches that
share an anchor but differ, is compared with a run-compressed index, one group of
anchors after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.common import documents, whole_text, written
from layerflow.llm.hashing import ranges, running
from layerflow.llm.run_index import long_matches

LEAST, ANCHOR = 400, 200
# An anchor with more different stretches than this has its windows counted by hash over all tasks.
MANY_STRETCHES = 2_000
INDEX_BYTES = 1 << 19
_PLACES = np.uint64((1 << 27) - 1)


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Stretches of all texts: text number, start, stop, anchor hash and stretch hash."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    none = (np.empty(0, np.int64),) * 5
    if len(data) < LEAST:
        return none
    sums, n = running(data), len(data) - ANCHOR + 1
    at = np.arange(n)
    pieces = ranges(sums, at, at + ANCHOR)
    least = (pieces & ~_PLACES) | at.astype(np.uint64)
    width, span = LEAST - ANCHOR + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(data) - LEAST + 1], least[width - span :])
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    windows = np.flatnonzero(at[: len(least)] + LEAST <= ends[text])
    if not len(windows):
        return none
    anchor = (least[windows] & _PLACES).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
    start, stop = windows[first], windows[np.concatenate([first[1:], [len(windows)]]) - 1] + LEAST
    text = text[start]
    begin = (ends - sizes)[text]
    return text, start - begin, stop - begin, pieces[anchor[first]].view(np.int64), ranges(sums, start, stop).view(np.int64)


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        i = 0
        while i < batch.num_rows:
            texts, size, first = [], 0, i
            while i < batch.num_rows and size < INDEX_BYTES:
                texts.append(batch.column("body")[i].as_py())
                size, i = size + len(texts[-1]), i + 1
            text, start, stop, anchor, stretch = stretches(texts)
            keys = batch.column("text_key").slice(first, i - first).take(pa.array(text))
            yield pa.RecordBatch.from_arrays(
                [keys, *(pa.array(c, pa.int64()) for c in (start, stop, anchor, stretch))],
                ["text_key", "start", "stop", "anchor", "stretch"],
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that need comparing."""
    for batch in batches:
        for i in range(batch.num_rows):
            body, key = batch.column("body")[i].as_py(), batch.column("text_key")[i].as_py()
            found = [p for p in batch.column("parts")[i].as_py() if p["compare"] and not p["many"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p["anchor"] for p in found], pa.int64()), pa.array([key] * len(found), pa.int64()),
                 pa.array([p["start"] for p in found], pa.int64()), pa.array([p["known"] for p in found], pa.bool_()),
                 pa.array([body[p["start"] : p["stop"]] for p in found], pa.binary())],
                ["anchor", "text_key", "start", "known", "body"],
            )


def _joined(rows: list[tuple]) -> Iterator[tuple[int, int, bool, bytes]]:
    """Stretches of one anchor, overlapping ones of a text made one, so that no place counts twice."""
    rows.sort(key=lambda r: (r[1], r[2]))
    key = start = known = body = None
    for _, k, s, n, b in rows:
        if k == key and s <= start + len(body):
            body, known = body + b[start + len(body) - s :], known and n
        else:
            if body is not None:
                yield key, start, known, body
            key, start, known, body = k, s, n, b
    if body is not None:
        yield key, start, known, body


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the stretches, whole anchors together, and return what long matches cover."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def matched(held: list[tuple], groups: list[int]) -> pa.RecordBatch:
        found = [(held[i], a, b) for i, a, b in long_matches([h[3] for h in held], groups, LEAST) if not held[i][2]]
        return pa.RecordBatch.from_arrays(
            [pa.array([h[0] for h, _, _ in found], pa.int64()), pa.array([h[1] + a for h, a, _ in found], pa.int64()),
             pa.array([h[1] + b for h, _, b in found], pa.int64())], ["text_key", "start", "stop"],
        )

    held: list[tuple] = []
    groups: list[int] = []
    size = 0
    for number, (_, some) in enumerate(groupby(rows(), key=lambda r: r[0])):
        for piece in _joined(list(some)):
            held.append(piece)
            groups.append(number)
            size += len(piece[3])
        if size >= INDEX_BYTES:
            yield matched(held, groups)
            held, groups, size = [], [], 0
    if held:
        yield matched(held, groups)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each window of the anchors with many stretches."""
    for batch in batches:
        for i in range(batch.num_rows):
            body, key = batch.column("body")[i].as_py(), batch.column("text_key")[i].as_py()
            for p in batch.column("parts")[i].as_py():
                if p["compare"] and p["many"]:
                    data = np.frombuffer(body[p["start"] : p["stop"]], np.uint8)
                    at = np.arange(len(data) - LEAST + 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ranges(running(data), at, at + LEAST).view(np.int64)),
                         pa.array(np.full(len(at), key)), pa.array(at + p["start"])], ["window", "text_key", "start"],
                    )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the covered parts of each text and leave them out."""
    for batch in batches:
        for i in range(batch.num_rows):
            body, key = batch.column("body")[i].as_py(), batch.column("text_key")[i].as_py()
            parts = [(p["start"], p["stop"]) for p in batch.column("parts")[i].as_py() if p["known"]]
            parts += [(p["start"], p["stop"]) for p in batch.column("found")[i].as_py() or []]
            spans: list[dict[str, int]] = []
            for start, stop in sorted(parts):
                if spans and start <= spans[-1]["stop"]:
                    spans[-1]["stop"] = max(stop, spans[-1]["stop"])
                else:
                    spans.append({"start": start, "stop": stop})
            edges = [0, *(e for s in spans for e in (s["start"], s["stop"])), len(body)]
            kept = b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array([key], pa.int64()), pa.array([spans], _SPANS), pa.array([kept], pa.binary())],
                ["text_key", "removed", "kept"],
            )


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Find each byte covered by a 400-byte string that also starts anywhere else, and leave it out.

    ``docs`` has ``text_key``, a 64-bit hash of the text, and ``body``, its
    bytes. Returns, for each different text that may hold repeats, its
    ``text_key``, the ``removed`` spans and the ``kept`` bytes; texts not listed
    stay whole. Copies of a text are repeats of each other, and all copies lose
    the same. Texts under 400 bytes never lose anything.
    """
    found = written(
        docs.mapInArrow(_find_stretches, "text_key long, start long, stop long, anchor long, stretch long"), "stretches"
    )
    again = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    found = written(found.join(again, "anchor"), "shared-stretches")
    counted = found.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("n"), F.min("text_key").alias("holder"))
    counted = written(counted, "stretch-counts")
    relevant = counted.join(counted.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")), "anchor")
    compare = (F.col("kinds") > 1) & ((F.col("n") == 1) | (F.col("text_key") == F.col("holder")))
    part = F.struct(
        "start", "stop", "anchor", (F.col("n") > 1).alias("known"), compare.alias("compare"),
        (F.col("kinds") > MANY_STRETCHES).alias("many"),
    )
    parts = found.join(relevant, ["anchor", "stretch"]).groupBy("text_key").agg(F.collect_set(part).alias("parts"))
    different = docs.groupBy("text_key").agg(F.first("body").alias("body"))
    texts = written(different.join(parts, "text_key"), "repeat-texts")

    cut = texts.mapInArrow(_cut, "anchor long, text_key long, start long, known boolean, body binary")
    indexed = (
        cut.repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_compare, "text_key long, start long, stop long")
    )
    windows = texts.filter(F.exists("parts", lambda p: p["many"])).mapInArrow(_windows, "window long, text_key long, start long")
    twice = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("window")
    counted_twice = windows.join(twice, "window").select("text_key", "start", (F.col("start") + LEAST).alias("stop"))
    spans = indexed.union(counted_twice).groupBy("text_key").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    return texts.join(spans, "text_key", "left").select("text_key", "body", "parts", "found").mapInArrow(
        _remove, "text_key long, removed array<struct<start:long,stop:long>>, kept binary"
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere in the documents, and a digest of the rest."""
    docs = documents(spark, data_dir, "doc_id", "text").select("doc_id", whole_text().cast("binary").alias("body"))
    docs = docs.withColumn("text_key", F.xxhash64("body"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    cleaned = remove_repeats(docs.select("text_key", "body")).select(
        "text_key", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept")
    )
    whole = docs.select("doc_id", "text_key", F.octet_length("body").cast("long").alias("n_bytes"), F.sha2("body", 256).alias("whole"))
    return whole.join(cleaned, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept", "whole").alias("kept_sha256"),
    )
