"""Spelling variants: words one edit apart, found by composing automata.

A vocabulary is held as a minimised acceptor, whose states share all equal word
ends. Composed with a transducer that makes one edit, and with the acceptor
again, it accepts exactly the pairs of words one edit apart. No task can hold the
acceptor of a large corpus, so Spark partitions the composition by the state it
starts in: two words one edit apart agree either before or behind the middle, so
every word goes to the partition of its first half and to that of its last half.
Partitions that are still large are halved in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.common import documents, written

# Words of at least this many letters are compared, if the corpus holds them at least twice.
LETTERS, OCCURRENCES = 7, 2
# A word is a variant of a near word that is at least so many times as frequent.
TIMES = 10
# One in so many runs of letters loses a letter before words are counted.
TYPO_EVERY = 31
# Partitions with more words than this are halved, as long as an edit can lie in more than one place.
MOST_WORDS = 1_000


class Acceptor:
    """A minimised automaton that accepts the given words; states are numbered after those they lead to."""

    def __init__(self, words: Iterable[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.known: dict[tuple, int] = {}
        self.shared: dict[tuple[int, int], list[str]] = {}
        path: list[tuple[dict[str, int], bool]] = [({}, False)]
        last = ""
        for word in sorted(words):
            same = 0
            while same < len(last) and last[same] == word[same]:
                same += 1
            self._close(path, last, same)
            path.extend(({}, False) for _ in range(len(word) - same))
            path[-1] = (path[-1][0], True)
            last = word
        self._close(path, last, 0)
        self.start = self._state(*path[0])

    def _close(self, path: list, word: str, depth: int) -> None:
        while len(path) > depth + 1:
            state = self._state(*path.pop())
            path[-1][0][word[len(path) - 1]] = state

    def _state(self, arcs: dict[str, int], final: bool) -> int:
        """The state with these arcs, made only if there is none yet."""
        key = (final, *arcs.items())
        if key not in self.known:
            self.known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return self.known[key]

    def common(self, a: int, b: int) -> list[str]:
        """What can follow both states up to the end of a word."""
        if not (self.final[a] and self.final[b]) and self.arcs[a].keys().isdisjoint(self.arcs[b]):
            return []
        if (a, b) not in self.shared:
            found, path, stack = [], [], [(a, b, 0, "")]
            while stack:
                x, y, depth, letter = stack.pop()
                path[max(depth - 1, 0):] = [letter]
                if self.final[x] and self.final[y]:
                    found.append("".join(path))
                onward = self.arcs[y]
                stack.extend((s, onward[c], depth + 1, c) for c, s in self.arcs[x].items() if c in onward)
            self.shared[a, b] = found
        return self.shared[a, b]

    def one_edit_apart(self) -> list[tuple[str, str]]:
        """All pairs of accepted words one edit apart, each once, a shorter word first."""
        pairs: list[list[tuple[str, str]]] = []
        for state, arcs in enumerate(self.arcs):
            here = []
            for (c, a), (d, b) in combinations(arcs.items(), 2):
                here.extend((c + end, d + end) for end in self.common(a, b))
            for c, a in arcs.items():
                here.extend((end, c + end) for end in self.common(state, a) if end[:1] != c)
                here.extend((c + x, c + y) for x, y in pairs[a])
            pairs.append(here)
        return pairs[self.start]


def halved(parts: DataFrame) -> DataFrame:
    """Send each word to two partitions: edits in the second and in the first half of where an edit can lie.

    ``size`` is the length of the shorter words of a partition; all its words
    agree in their first ``before`` and last ``behind`` letters.
    """
    middle = F.expr("before + (size - before - behind) div 2")
    return parts.select(
        "word", "n", "size",
        F.explode(F.array(
            F.struct(middle.alias("before"), "behind"), F.struct("before", (F.col("size") - middle).alias("behind")),
        )).alias("half"),
    ).select("word", "n", "size", "half.*")


def partitions(words: DataFrame) -> DataFrame:
    """Partitions of the composition as lists of words, of at most about ``MOST_WORDS``."""
    key = ["size", "before", "behind", "start", "stop"]
    ends = {"start": F.expr("left(word, before)"), "stop": F.expr("right(word, behind)")}
    # Words of a partition are as long as its shorter words or one letter longer.
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    parts = halved(words.select("word", "n", sizes, F.lit(0).alias("before"), F.lit(0).alias("behind"))).withColumns(ends)
    while True:
        large = parts.filter("size - before - behind > 1").groupBy(key).count().filter(F.col("count") > MOST_WORDS)
        large = written(large.drop("count"), "large-partitions")
        if large.isEmpty():
            return parts.groupBy(key).agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts"))
        smaller = halved(parts.join(large, key, "left_semi")).withColumns(ends)
        parts = written(parts.join(large, key, "left_anti").unionByName(smaller), "partitions")


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words, rows of how many a partition holds (``n_near``) and the most frequent one (``near``).

    ``near`` has the count below zero and then the word, so that the least one is
    the most frequent, and the first in code-point order among equals.
    """
    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [])
            words, counts = batch["words"].flatten().to_pylist(), batch["counts"].flatten().to_pylist()
            at = 0
            for size, before, behind, n_words in zip(*(batch[c].to_pylist() for c in ("size", "before", "behind", "n_words")), strict=True):
                own = dict(zip(words[at : at + n_words], counts[at : at + n_words], strict=True))
                at += n_words
                start, stop = words[at - 1][:before], words[at - 1][len(words[at - 1]) - behind :]
                best: dict[str, tuple[int, int, str]] = {}
                for x, y in Acceptor(w[before : len(w) - behind] for w in own).one_edit_apart():
                    # Pairs of longer words, and those with the edit behind the middle, belong to other partitions.
                    if before + len(x) + behind == size and not (behind and y.startswith(x)):
                        x, y = start + x + stop, start + y + stop
                        for word, near in ((x, y), (y, x)):
                            found = best.get(word, (0, 0, ""))
                            best[word] = (found[0] + 1, *min(found[1:], (-own[near], near)))
                for word, (n_near, less, near) in best.items():
                    for column, value in zip(out, (word, n_near, less, near), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(out, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                ["word", "n_near", "less", "near"],
            )

    several = partitions(words).withColumn("n_words", F.size("words")).filter("n_words > 1")
    found = several.select("size", "before", "behind", "n_words", "words", "counts").mapInArrow(
        compose, "word string, n_near long, less long, near string"
    )
    return found.select("word", "n_near", F.struct("less", "near").alias("near"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the end, as ``root``; each pass doubles the steps taken."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = written(
            roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots"
        )


def group_variants(words: DataFrame) -> DataFrame:
    """Group the spelling variants of a vocabulary, ``word`` and its count ``n``, each word once.

    Two words are near if one inserted, deleted or replaced code point tells them
    apart; ``n_near`` counts a word's near words. Its ``form`` is the most frequent
    of them (the first in code-point order among equals), if that is at least
    ``TIMES`` as frequent (``form_n``), else null. ``root`` is the end of the
    chain of forms, the word itself if it has none. Null words are left out.
    """
    words = words.select("word", "n").dropna()
    none = F.lit(None).cast("struct<less: bigint, near: string>").alias("near")
    found = near_words(words).select("word", F.lit(None).cast("long").alias("n"), "n_near", "near")
    near = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), none).unionByName(found)
    near = near.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
    is_form = -F.col("near.less") >= TIMES * F.col("n")
    near = written(near.select(
        "word", F.when(is_form, F.col("near.near")).alias("form"), "n", "n_near", F.when(is_form, -F.col("near.less")).alias("form_n"),
    ), "near-words")
    roots = last_forms(near.filter("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def with_typos(doc_id: Column, word: Column) -> Column:
    """The word, with one letter left out in one of ``TYPO_EVERY`` cases, chosen by document and word."""
    code = F.crc32(F.concat(doc_id.cast("string"), F.lit(":"), word).cast("binary"))
    at = (code % F.length(word)).cast("int")
    without = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
    return F.when(code % TYPO_EVERY == 0, without).otherwise(word)


def document_words(docs: DataFrame) -> DataFrame:
    """Words of all texts with their counts, long and frequent enough to compare. Null texts have none."""
    # Shorter runs can't give a word that is long enough.
    runs = F.regexp_extract_all("text", F.lit(f"([A-Za-z\\u00C0-\\u00FF]{{{LETTERS},}})"), F.lit(1))
    run = F.translate("run", ascii_uppercase, ascii_lowercase)
    words = docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", run.alias("run"))
    words = words.select(with_typos(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.col("run")).alias("word"))
    words = words.groupBy("word").agg(F.count("*").alias("n"))
    return words.filter((F.length("word") >= LETTERS) & (F.col("n") >= OCCURRENCES))


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, some of which get typing errors first."""
    return group_variants(written(document_words(documents(spark, data_dir, "doc_id", "text")), "words"))
