"""Alignment of two tokenizers over the same texts, column by column in Arrow.

Both encodings of a text spell the same bytes, so tokens are matched by where
they end. Token lists are flattened, running sums of token lengths give every
end a place in the batch, and a hash join on those ends tells which ones both
tokenizers share. Those cut the tokens into groups; between any two ends lies
one link, a pair of tokens that overlap. How many documents hold a pair is
counted per batch and summed by Spark, and then looked up for every document.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from layerflow.llm.common import documents, written

# How a byte-level vocabulary cuts texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts are aligned in parts of about this many characters, or one text if it is longer.
PART_CHARACTERS = 500_000
# Pair counts that a task holds at once; more are looked up in further passes.
COUNTS_AT_ONCE = 4_000_000


class Tokens:
    """Bytes of one tokenizer's tokens."""

    def __init__(self, spelled: list[bytes]):
        self.spelled = pa.array(spelled, pa.large_binary())
        self.length = np.array([len(s) for s in spelled], np.int64)

    def spell(self, lists: list[list[int]], texts: list[bytes]) -> np.ndarray:
        """Which lists of ids give exactly their texts when their bytes are joined."""
        ids, starts = flattened(lists)
        places = np.concatenate([[0], np.cumsum(self.length[ids])])[starts]
        joined = memoryview(self.spelled.take(pa.array(ids)).buffers()[2] or b"")
        return np.array([bytes(joined[i:j]) == t for i, j, t in zip(places[:-1], places[1:], texts, strict=True)], bool)


class ByteLevel(Tokens):
    """A byte-level BPE vocabulary, read from a tokenizers file. Special tokens count as plain text."""

    def __init__(self, description: bytes):
        import tiktoken

        model = json.loads(description)["model"]
        # Printable bytes stand for themselves; the others follow from code point 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        if any(model["vocab"].get(a + b) != 256 + i for i, (a, b) in enumerate(merges)):
            raise ValueError("ids must follow the order of merges")
        spelled = [b""] * (256 + len(merges))
        for token, i in model["vocab"].items():
            if i < len(spelled):
                spelled[i] = bytes(map(byte.__getitem__, token))
        super().__init__(spelled)
        ranks = {s: i for i, s in enumerate(spelled)}
        self.library = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.library.encode_ordinary(" " + t) for t in texts]


class Pieces(Tokens):
    """A SentencePiece model, which puts a space before each text by itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(i, sp.id_to_piece(i)) for i in range(sp.get_piece_size())]
        super().__init__([bytes([int(p[1:-1], 16)]) if sp.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.library.encode(texts, num_threads=1)


def flattened(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after another, and where each list starts and the last one ends."""
    ids = np.concatenate([np.empty(0, np.int64), *[np.array(x, np.int64) for x in lists]])
    return ids, np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])


class Aligner:
    """Aligns the tokens of a byte-level tokenizer A with those of a piece tokenizer B."""

    def __init__(self, description: bytes, model: bytes):
        self.a, self.b = ByteLevel(description), Pieces(model)
        # Every id as text with each mark that can follow it, A's ids first.
        self.shown = pa.array(
            [f"{i}{mark}" for t in (self.a, self.b) for mark in (",", "|", ";", "") for i in range(len(t.length))],
            pa.large_string(),
        )

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns of ``ALIGNED`` for non-empty texts."""
        a, b, n = self.a, self.b, len(texts)
        spelled = [b" " + t.encode() for t in texts]
        lists_a, lists_b = a.encode(texts), b.encode(texts)
        same = a.spell(lists_a, spelled) & b.spell(lists_b, spelled)
        ids_a, starts_a = flattened([x if s else [] for x, s in zip(lists_a, same, strict=True)])
        ids_b, starts_b = flattened([x if s else [] for x, s in zip(lists_b, same, strict=True)])

        ends_a = pa.table({"end": np.cumsum(a.length[ids_a]), "a": np.arange(len(ids_a))})
        ends_b = pa.table({"end": np.cumsum(b.length[ids_b]), "b": np.arange(len(ids_b))})
        ends = ends_a.join(ends_b, "end", join_type="full outer", use_threads=False).sort_by("end")
        shared = pc.and_(ends["a"].is_valid(), ends["b"].is_valid()).to_numpy()
        # The tokens that overlap before an end are the next ones to end.
        at_a, at_b = (pc.fill_null_backward(ends[c]).to_numpy() for c in "ab")
        text_of = np.repeat(np.arange(n), np.diff(starts_a))[at_a]
        links = pa.table({"text": text_of, "pair": ids_a[at_a] * len(b.length) + ids_b[at_b]})
        links = links.group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")
        cuts = np.searchsorted(links["text"].to_numpy(), np.arange(n + 1)).astype(np.int32)
        return [
            pa.array(np.diff(starts_a)), pa.array(np.diff(starts_b)),
            pa.array(np.bincount(text_of[shared], minlength=n)), pa.array(np.bincount(text_of, minlength=n)),
            self.written_out(ids_a, ids_b, starts_a, starts_b, at_a[shared], at_b[shared]),
            pa.ListArray.from_arrays(cuts, links["pair"].combine_chunks()),
            pa.ListArray.from_arrays(cuts, links["count_all"].combine_chunks()),
        ]

    def written_out(self, ids_a, ids_b, starts_a, starts_b, last_a, last_b) -> pa.Array:
        """Each text's groups, given each group's last tokens: ids of A, a bar, ids of B, a semicolon between groups."""
        size_a, size_b = len(self.a.length), len(self.b.length)
        mark_a, mark_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        mark_a[last_a], mark_b[last_b] = 1, 2
        mark_b[starts_b[1:][np.diff(starts_b) > 0] - 1] = 3
        group_a = np.repeat(np.arange(len(last_a)), np.diff(last_a, prepend=-1))
        group_b = np.repeat(np.arange(len(last_b)), np.diff(last_b, prepend=-1))
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + np.concatenate([[0], last_b + 1])[group_a]] = ids_a + mark_a * size_a
        order[np.arange(len(ids_b)) + (last_a + 1)[group_b]] = ids_b + mark_b * size_b + 4 * size_a
        marks = self.shown.take(pa.array(order))
        places = np.frombuffer(marks.buffers()[1], np.int64)[starts_a + starts_b]
        return pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), marks.buffers()[2]).cast(pa.string())


ALIGNED = StructType([
    *[StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")],
    StructField("groups", StringType()), StructField("pairs", ArrayType(LongType())), StructField("times", ArrayType(LongType())),
])


@lru_cache(maxsize=1)
def aligner(description: bytes, model: bytes) -> Aligner:
    """One aligner for all tasks of a worker process."""
    return Aligner(description, model)


def with_alignment(docs: DataFrame, description: bytes, model: bytes) -> DataFrame:
    """Align both tokenizations of ``text``; the other columns stay, in one struct ``kept``.

    Adds ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups`` as
    text (``a1,a2|b1;a3|b2,b3``), and the different linked id pairs with how often
    each occurs, ``pairs`` and ``times``. A pair is the id of A times the size of
    B's vocabulary plus the id of B. A text that is null or empty, or that a
    tokenizer doesn't keep byte for byte, has no tokens. Rows may repeat.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"] or [F.lit(None).cast("int").alias("none")])
    docs = docs.select(kept.alias("kept"), F.coalesce("text", F.lit("")).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(description, model)
        for batch in batches:
            part = np.cumsum(pc.utf8_length(batch["text"]).to_numpy()) // PART_CHARACTERS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                if j > i:
                    some = batch.slice(i, j - i)
                    yield pa.RecordBatch.from_arrays(
                        [some["kept"], *own.align(some["text"].to_pylist())], ["kept", *ALIGNED.fieldNames()]
                    )

    return docs.mapInArrow(align, StructType([docs.schema["kept"], *ALIGNED.fields]))


def document_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each linked pair, as ``pair`` and ``n_docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table({"pair": batch["pairs"].flatten()})
            yield from pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")]).to_batches()

    partial = aligned.select("pairs").mapInArrow(count, "pair long, count_all long")
    return partial.groupBy("pair").agg(F.sum("count_all").alias("n_docs"))


def with_counts(aligned: DataFrame, n_b: int) -> DataFrame:
    """Add ``n_best``, links whose pair is the commonest of its A id, and ``count_sum``, the counts of all links.

    Counts are sent to the tasks in parts of about ``COUNTS_AT_ONCE``, one pass for
    each, so that memory stays bounded however many pairs there are.
    """
    counts = written(document_counts(aligned).withColumn("a", F.expr(f"pair div {n_b}")), "pair-counts")
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    counts = counts.join(most, "a").select("a", "pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))
    parts = 1 + counts.count() // COUNTS_AT_ONCE
    aligned = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k in range(parts):
        table = counts.filter(F.pmod("a", F.lit(parts)) == k).drop("a").toArrow().sort_by("pair")
        known = aligned.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n_docs", "best")])

        def look_up(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            pair, n_docs, best = known.value
            for batch in batches:
                pairs, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
                at = np.minimum(np.searchsorted(pair, pairs), max(len(pair) - 1, 0))
                times = times * (pair[at] == pairs) if len(pair) else np.zeros(0, np.int64)
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(batch["pairs"]).to_numpy())])
                for name, value in (("n_best", best), ("count_sum", n_docs)):
                    sums = np.concatenate([[0], np.cumsum(times * value[at], dtype=np.int64)])[ends]
                    place = batch.schema.get_field_index(name)
                    batch = batch.set_column(place, name, pc.add(batch[name], pa.array(np.diff(sums))))
                yield batch

        aligned = aligned.mapInArrow(look_up, aligned.schema)
        if k + 1 < parts:
            aligned = written(aligned, "counted-links")
    return aligned


def read_file(name: str, tokenizer_dir: str | None) -> bytes:
    """A tokenizer file of the given folder, or of the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents aligned between a byte-level and a piece tokenizer, with how usual their links are."""
    description, model = (read_file(f, tokenizer_dir) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = with_alignment(documents(spark, data_dir, "doc_id", "text"), description, model)
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    columns = ["n_a", "n_b", "n_groups", "n_links"]
    stored = written(aligned.select("kept", *columns, digest, "pairs", "times"), "aligned")
    return with_counts(stored, len(Pieces(model).length)).select(
        "kept.doc_id", *columns, "n_best", "count_sum", "groups_sha256"
    )
