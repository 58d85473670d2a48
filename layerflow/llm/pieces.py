"""Exact merge-type piece encoding by backtracking, and decoding.

The merges of a byte-pair model give each text one encoding, and a sequence of
pieces is that encoding exactly when every two neighbours stay apart if merged
again from their characters. So an encoder can take the longest matching piece,
step back where two neighbours don't hold, and remember positions that failed.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from layerflow.llm.common import documents, whole_text

SPACE = "▁"
# Limits of the caches in a worker, of about 120 MB together; each starts afresh when it is full.
# Words longer than LONG_WORD are rare and encoded anew each time.
CACHE_WORDS, CACHE_PAIRS, LONG_WORD = 600_000, 300_000, 40

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Encodes and decodes with a SentencePiece model of the merge type with byte fallback."""

    def __init__(self, model: bytes, cached_words: int = CACHE_WORDS):
        import ahocorasick
        import sentencepiece

        self.cached_words = cached_words
        sp = self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end = sp.bos_id(), sp.eos_id()
        self.ids: dict[str, int] = {}
        self.rank: dict[str, float] = {}
        self.bytes = [0] * 256
        self.shown = [b""] * sp.get_piece_size()
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_unused(i):
                raise ValueError("models with unused pieces are not supported")
            if sp.is_byte(i):
                value = int(piece[1:-1], 16)
                self.bytes[value], self.shown[i] = i, bytes([value])
            elif sp.is_unknown(i):
                self.shown[i] = " ⁇ ".encode()
            elif not sp.is_control(i):
                self.ids[piece], self.rank[piece] = i, -sp.get_score(i)
                self.shown[i] = piece.replace(SPACE, " ").encode()
        self.matcher = ahocorasick.Automaton()
        # Pieces with a space mark only in front let words be encoded one by one.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids) and not any("\n" in p for p in self.ids)
        self.words = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if apart else r"(?s).+")
        # Few characters share a piece with a mark. Texts without those can be cut where marks begin or end, too.
        marks = re.escape(punctuation)
        self.runs = re.compile(rf"{SPACE}*(?:[{marks}]+|[^{marks}{SPACE}\n]+)|{SPACE}+|\n" if apart else r"(?s).+")
        joined = re.compile(f"[{marks}][^{marks}]|[^{marks}{SPACE}][{marks}]")
        joining = {c for p in self.ids if joined.search(p) for c in p} - {SPACE, *punctuation}
        self.joining = re.compile(f"[{re.escape(''.join(sorted(joining)))}]" if joining else r"(?!)")
        self.known: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}
        # Pieces that their own characters merge to, the only ones an encoding can hold.
        self.whole = {p for p in self.ids if self.merged(p) == [p]}
        self.texts = {self.ids[p]: p for p in self.whole}
        self.size = [len(self.texts.get(i, "")) for i in range(sp.get_piece_size())]
        for i, piece in self.texts.items():
            self.matcher.add_word(piece, i)
        self.matcher.make_automaton()

    def merged(self, text: str) -> list[str]:
        """Merge characters in the model's order, best pair first and leftmost among equals."""
        parts, rank, none = list(text), self.rank.get, float("inf")
        ranks = [rank(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], none)
        return parts

    def hold(self, left: int, right: int) -> bool:
        """Whether two neighbouring pieces come out again when their characters are merged anew."""
        found = self.pairs.get(left << 32 | right)
        if found is None:
            if len(self.pairs) >= CACHE_PAIRS:
                self.pairs = {}
            a, b = self.texts[left], self.texts[right]
            found = self.pairs[left << 32 | right] = self.merged(a + b) == [a, b]
        return found

    def segment(self, text: str) -> list[int]:
        """The pieces of a text whose characters the model all knows."""
        longest = [i for _, i in self.matcher.iter_long(text)]
        left, known = -1, self.pairs.get
        for k, piece in enumerate(longest):
            if left >= 0 and not known(left << 32 | piece) and not self.hold(left, piece):
                return self.retraced(text, longest[:k])
            left = piece
        return longest

    def retraced(self, text: str, parts: list[int]) -> list[int]:
        """The same by stepping back to shorter pieces where the longest ones, of which ``parts`` hold, don't."""
        size, pairs, hold = self.size, self.pairs, self.hold
        fits: list[list[int]] = [[] for _ in text]
        for last, i in self.matcher.iter(text):
            fits[last + 1 - size[i]].append(i)
        failed = bytearray(len(text) + 1)
        at = 0
        for left in parts:
            fits[at].pop()
            at += size[left]
        while at < len(text):
            options = fits[at]
            while options:
                piece = options.pop()
                if failed[at + size[piece]]:
                    continue
                fit = left < 0 or pairs.get(left << 32 | piece)
                if fit is None:
                    fit, pairs = hold(left, piece), self.pairs
                if fit:
                    parts.append(piece)
                    at, left = at + size[piece], piece
                    break
            else:
                failed[at] = 1
                at -= size[parts.pop()]
                left = parts[-1] if parts else -1
        return parts

    def word(self, word: str) -> bytes:
        """Ids of one word; characters that the model lacks become byte ids."""
        if all(map(self.ids.__contains__, word)):
            return np.array(self.segment(word), "<u4").tobytes()
        ids: list[int] = []
        for known, run in groupby(word, self.ids.__contains__):
            text = "".join(run)
            if known:
                ids.extend(self.segment(text))
            else:
                ids.extend(map(self.bytes.__getitem__, text.encode()))
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers, without begin and end."""
        text = self.library.normalize(text)
        words = (self.words if self.joining.search(text) else self.runs).findall(text)
        known = self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            pass
        if len(known) >= self.cached_words:
            known = self.known = {}
        new = {w for w in words if w not in known}
        for w in new:
            known[w] = self.word(w)
        ids = b"".join(map(known.__getitem__, words))
        for w in new:
            if len(w) > LONG_WORD:
                del known[w]
        return ids

    def decode(self, ids: bytes) -> str:
        """The text of ids; begin and end ids are silent, broken characters become U+FFFD."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        text = b"".join(map(self.shown.__getitem__, numbers)).decode("utf-8", "each_byte")
        first = next((i for i in numbers if self.shown[i]), None)
        return text[1:] if first is not None and first != self.bytes[32] and text[:1] == " " else text


@lru_cache(maxsize=1)
def shared_codec(model: bytes, cached_words: int = CACHE_WORDS) -> PieceCodec:
    """One codec for all tasks of a worker process, so that later tasks know the words of earlier ones."""
    return PieceCodec(model, cached_words)


def with_pieces(
    docs: DataFrame, model: bytes, ids: str = "ids", decoded: str | None = "decoded", cached_words: int = CACHE_WORDS
) -> DataFrame:
    """Replace each text by its piece ids, begin and end included, and the text they decode to.

    Ids are little-endian 32-bit integers in one binary column. Null text counts
    as empty and gives begin and end alone. The other columns stay, but for older
    ones under the two new names; whole texts are encoded, however long. Without
    a name for it, the decoded text is left out. Each worker remembers up to about
    ``cached_words`` words; fewer take less memory and more time.
    """
    kept = [c for c in docs.columns if c not in ("text", ids, decoded)]
    fields = [StructField(ids, BinaryType())] + ([StructField(decoded, StringType())] if decoded is not None else [])
    docs = docs.select(*[F.col(f"`{c}`") for c in kept], "text")
    schema = StructType(docs.schema.fields[:-1] + fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(model, cached_words)
        begin, end = (np.array([i], "<u4").tobytes() for i in (codec.begin, codec.end))
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                some = batch.slice(i, 256)
                coded = [begin + codec.encode(t or "") + end for t in some.column("text").to_pylist()]
                new = [pa.array(coded, pa.binary())]
                if decoded is not None:
                    new.append(pa.array(map(codec.decode, coded), pa.string()))
                yield pa.RecordBatch.from_arrays([*some.columns[:-1], *new], schema.names)

    return docs.mapInArrow(encode, schema)


def model_bytes(tokenizer_dir: str | None = None) -> bytes:
    """The piece model in the given folder, or in the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents encoded to pieces and decoded again, as counts and digests."""
    docs = documents(spark, data_dir, "doc_id", "text").withColumn("text", whole_text())
    return with_pieces(docs, model_bytes(tokenizer_dir)).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
