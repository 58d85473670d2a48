"""Spelling variants against all pairs of words. All words are made up."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from layerflow.llm import spelling
from tests.llm.support import docs_table


def one_edit(a, b):
    """Whether one inserted, deleted or replaced code point tells two words apart."""
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_groups(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return rows


def close_words(rng, n):
    """Random words and words a few edits from them, so that many pairs are near."""
    words = {"aaaaaaa", "aaaaaaaa", "aaaaaaab", "baaaaaaa", "a" * 3000, "a" * 2999 + "b", "a" * 2999, "éàüöñçß", "éàüöñçßé"}
    while len(words) < n:
        word = list(rng.choice(sorted(words)) if rng.random() < 0.7 else "".join(rng.choices("abé", k=rng.randint(7, 12))))
        at = rng.randrange(len(word))
        word[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
        if 7 <= len(word) < 40:
            words.add("".join(word))
    return words


def test_acceptor_is_minimal_and_finds_each_pair_once():
    rng = random.Random(6)
    for n in (0, 1, 2, 40, 150):
        words = set(rng.sample(sorted(close_words(rng, n + 10)), n))
        acceptor = spelling.Acceptor(words)
        pairs = Counter(frozenset(p) for p in acceptor.one_edit_apart())
        assert set(pairs.values()) <= {1}
        assert set(pairs) == {frozenset((a, b)) for a in words for b in words if a < b and one_edit(a, b)}
    ends = [a + b for a in ("ka", "lo", "mi") for b in ("ting", "ted", "ter")]
    assert len(spelling.Acceptor(ends).arcs) < len({w[:i] for w in ends for i in range(len(w) + 1)})


@pytest.mark.parametrize("most", [1_000, 5])
def test_groups_equal_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(spelling, "MOST_WORDS", most)
    rng = random.Random(7)
    counts = {w: rng.choice([2, 3, 20, 30, 300, 300, 4000]) for w in sorted(close_words(rng, 500))}
    words = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    assert {r[0]: tuple(r[1:]) for r in spelling.group_variants(words).collect()} == plain_groups(counts)


def test_words_of_documents(spark, tmp_path):
    rng = random.Random(8)
    words = sorted(close_words(rng, 60))
    texts = [" ".join(w.upper() if rng.random() < 0.1 else w for w in rng.choices(words, k=60)) + "x1y" for _ in range(80)]
    texts += [None, "", "1234567 short", "ÀÉÎÕÜÑß ÀÉÎÕÜÑß"]
    counts = defaultdict(int)
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            code = zlib.crc32(f"{i * 2}:{run}".encode())
            counts[run if code % 31 else run[: code % len(run)] + run[code % len(run) + 1 :]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    docs_table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r[0]: tuple(r[1:]) for r in spelling.document_spellings(spark, str(tmp_path)).collect()} == plain_groups(counts)


def test_no_documents_have_no_words(spark, tmp_path):
    docs_table(spark, ["word"]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert spelling.document_spellings(spark, str(tmp_path)).count() == 0
