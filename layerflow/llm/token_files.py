"""Token ids in fixed-width bit-packed blocks.

Every id takes the fewest bits that hold the vocabulary. A block is one row of
a Parquet folder: the packed ids of whole documents, their lengths, and the
position of its first id within its part. Parts follow one another in the
order of document ids, so an id's place in the corpus gives its block, and its
place in the block gives its bytes.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from layerflow.llm.common import documents, whole_text, written

BLOCK_IDS = 1 << 20
# Cached encodings per worker; the cache starts afresh when it is full.
CACHE_WORDS = 1_500_000
# Texts of Latin letters, digits, marks and white space only are lower-cased and cut into runs as the
# tokenizer does it: short English endings, runs of letters, single digits and runs of marks.
PLAIN = re.compile("[\t\n\r -~À-ÖØ-öø-ÿ]*").fullmatch
RUNS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\t\n\r a-z0-9ß-öø-ÿ]+").findall
# The model writes bytes that don't print as the letters from code point 256 on.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}

BLOCKS = "part int, block int, first long, bits int, doc_ids array<long>, lengths array<long>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids below ``2 ** bits`` (at most 32 bits) tightly, lowest bit first."""
    n = len(ids)
    eights = np.zeros((-(-n // 8), 8), np.uint64)
    eights.ravel()[:n] = ids
    out = np.zeros((len(eights), bits + 8), np.uint8)
    for j in range(8):
        byte, shift = divmod(j * bits, 8)
        moved = eights[:, j] << np.uint64(shift)
        for k in range((shift + bits + 7) // 8):
            out[:, byte + k] |= (moved >> np.uint64(8 * k)).astype(np.uint8)
    return out[:, :bits].tobytes()[: -(-n * bits // 8)]


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop`` of a packed block, without touching the rest."""
    at = np.arange(start, stop, dtype=np.int64) * bits
    low = start * bits // 8
    data = np.frombuffer(packed[low : -(-stop * bits // 8)] + bytes(8), np.uint8)
    byte, shift = at // 8 - low, (at % 8).astype(np.uint64)
    value = np.zeros(len(at), np.uint64)
    for k in range((bits + 14) // 8):
        value |= data[byte + k].astype(np.uint64) << np.uint64(8 * k)
    return ((value >> shift) & np.uint64((1 << bits) - 1)).astype(np.uint32)


class WordEncoder:
    """Encodes texts run by run, as the tokenizer never joins runs; those seen before cost one lookup.

    The tokenizer must cut and lower-case texts as ``RUNS`` says. Texts with other
    characters or with the start of a special token go to the library, word by word.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.known) > CACHE_WORDS:
            self.known = {}
        return [self.runs(t) if PLAIN(t) and "<|" not in t else self.words(t) for t in texts]

    def runs(self, text: str) -> bytes:
        """Ids of a text that ``PLAIN`` allows."""
        runs, known = RUNS(text.lower()), self.known
        try:
            return b"".join(map(known.__getitem__, runs))
        except KeyError:
            pass
        for run in set(runs).difference(known):
            shown = run if run.isascii() else run.encode().decode("latin-1").translate(BYTE_LETTERS)
            known[run] = array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()
        return b"".join(map(known.__getitem__, runs))

    def words(self, text: str) -> bytes:
        """Ids of any text, from the library."""
        words, known = text.replace("\n", " ").split(" "), self.known
        new = list({w for w in words if w not in known})
        for word, e in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False), strict=True):
            known[word] = struct.pack(f"<{len(e.ids)}I", *e.ids)
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer_json)


def write_blocks(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Encode every text, end it with ``end_id`` and store the ids in packed blocks.

    ``docs`` has ``doc_id`` and ``text``; null text counts as empty and gives
    the end id alone. Documents lie in ascending order of id, null first, rows
    with equal ids by a hash of their text. Returns the stored blocks.
    """
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True)
    bits = max(vocabulary - 1, end_id, 1).bit_length()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json)
        part, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        held: list[bytes] = []
        size = 0

        def filled() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            row = [part, block, first, bits, doc_ids, [len(h) // 4 for h in held], pack(ids, bits)]
            return pa.RecordBatch.from_arrays([pa.array([v], t.type) for v, t in zip(row, arrow, strict=True)], schema=arrow)

        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                some = batch.slice(i, 256)
                texts = some.column("text").to_pylist()
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                    doc_ids.append(doc_id)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_IDS:
                        yield filled()
                        block, first = block + 1, first + size
                        doc_ids, held, size = [], [], 0
        if held:
            yield filled()

    arrow = pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("bits", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("packed", pa.binary()),
    ])
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    )
    return written(ordered.mapInArrow(encode, BLOCKS), "token-blocks")


def read_documents(blocks: DataFrame) -> DataFrame:
    """Unpack stored blocks: per document its ``start`` in the corpus, ``n_tokens`` and the ids' crc32."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = unpack(row["packed"], row["bits"], 0, int(ends[-1])).astype("<u4")
                crcs = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(lengths), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["first"] + ends - lengths), pa.array(lengths), pa.array(crcs, pa.int64()),
                ], ["part", "doc_id", "at", "n_tokens", "ids_crc32"])

    found = blocks.mapInArrow(decode, "part int, doc_id long, at long, n_tokens long, ids_crc32 long")
    # One row for each part that was written.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    starts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return found.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenizer_text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store all documents as packed token ids and report each one's place, length and checksum from the files."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_documents(write_blocks(documents(spark, data_dir, "doc_id", "text"), tokenizer_text(path), 1))
