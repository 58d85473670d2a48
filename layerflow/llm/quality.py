"""Quality rules as a short-circuit cascade.

A document goes when any rule rejects it, so rules can run in any order. Each
rule's cost and share of rejected texts are measured on a sample, and rules that
reject most for their time run first; most junk then meets one rule only.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from layerflow.llm.common import WORD, documents

# Rules are measured on about this many texts, whatever the table's size.
SAMPLE_TEXTS = 2_000
SYMBOLS = "#*$%&|<>"
FEW_WORDS, MOST_REPEATED = 50, 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_words = re.compile(WORD).findall
_upper, _letters = re.compile(r"[A-Z]").findall, re.compile(r"[A-Za-z]").findall


def repeated_words(words: list[str]) -> int:
    """Words that lie in a window of three words which the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = covered = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def repeated_lines(text: str) -> int:
    """Lines that have a word and equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def text_counts(text: str, words: list[str]) -> tuple[int, ...]:
    """The values of COUNTS for one text."""
    return (
        len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated_words(words)
    )


def base_fails(counts: tuple[int, ...]) -> bool:
    """Too short, or mostly made of repeated phrases."""
    return counts[0] < FEW_WORDS or 100 * counts[4] > MOST_REPEATED * counts[0]


def many_symbols(text: str, words: list[str]) -> bool:
    return 10 * sum(map(text.count, SYMBOLS)) > len(words)


def shouting(text: str, words: list[str]) -> bool:
    return 10 * len(_upper(text)) > 6 * max(len(_letters(text)), 10)


def exclaiming(text: str, words: list[str]) -> bool:
    return 3 * text.count("!") > len(words)


def copied_lines(text: str, words: list[str]) -> bool:
    return 5 * repeated_lines(text) > 2 * (text.count("\n") + 1)


def odd_word_length(text: str, words: list[str]) -> bool:
    return not 2 * len(words) <= sum(map(len, words)) <= 20 * len(words)


RULES: tuple[Callable[[str, list[str]], bool], ...] = (many_symbols, shouting, exclaiming, copied_lines, odd_word_length)


def cheapest_first(docs: DataFrame, rules=RULES) -> list[int]:
    """Positions of the rules by texts rejected per second on a sample, highest first; ties keep their order."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, hits = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                words = _words(text or "")
                if base_fails(text_counts(text or "", words)):
                    continue
                for i, rule in enumerate(rules):
                    began = time.perf_counter()
                    hits[i] += rule(text or "", words)
                    spent[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": list(range(len(rules))), "s": spent, "hits": hits})

    rows = docs.count()
    sample = docs.select("text").sample(min(1.0, SAMPLE_TEXTS / max(rows, 1)), seed=7)
    seen = sample.mapInArrow(measure, "rule long, s double, hits long").groupBy("rule").agg(F.sum("s"), F.sum("hits"))
    gain = {rule: hits / max(s, 1e-9) for rule, s, hits in seen.collect()}
    return sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0))


def judge(docs: DataFrame, rules=RULES) -> DataFrame:
    """Add the counts that COUNTS names, ``base_failed`` and ``kept`` to each row.

    Null text counts as empty and fails, as do texts under 50 words and texts
    with over half their words in repeated phrases; the cascade judges the rest.
    The verdict doesn't depend on the order of the rules. All columns stay, but
    for older ones under the new names; repeated rows get equal verdicts.
    """
    order = [rules[i] for i in cheapest_first(docs, rules)]
    new = [*COUNTS, "base_failed", "kept"]
    rest = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in new])
    kinds = [LongType()] * len(COUNTS) + [BooleanType()] * 2
    schema = StructType(rest.schema.fields + [StructField(n, kind) for n, kind in zip(new, kinds, strict=True)])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                some = batch.slice(i, 1024)
                found = []
                for text in some.column("text").to_pylist():
                    text = text or ""
                    words = _words(text)
                    counts = text_counts(text, words)
                    failed = base_fails(counts)
                    found.append((*counts, failed, not failed and not any(rule(text, words) for rule in order)))
                columns = [pa.array(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([*some.columns, *columns], [*some.schema.names, *new])

    return rest.mapInArrow(apply, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge(documents(spark, data_dir, "doc_id", "text")).select("doc_id", *COUNTS, "base_failed", "kept")
