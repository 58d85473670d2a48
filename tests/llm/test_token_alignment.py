"""Token alignment against a plain version that walks over both token lists."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from layerflow.llm import token_alignment
from tests.llm.support import docs_table, made_up_texts

# Texts made up for the test.
FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    *made_up_texts(3, 20), "<|endoftext|> <s> </s> <unk> <0x41>", "a  b\t\tc \n", " ", "▁ under ▁", "ﬁ ① ½", "é é", "\x00\x01",
    "日本語 текст 😀😀", "don't we'll I'M", "x" * 5000, "0123456789" * 30,
]




def plain_version(texts):
    """What the alignment must return, text by text, from the libraries' own encodings."""
    a = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in visible]
    byte = {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(hidden)}
    rows, held = [], Counter()
    for text in texts:
        text = text or ""
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
            rows.append(([], [], [], []))
            continue
        owner_a = [k for k, s in enumerate(bytes_a) for _ in s]
        owner_b = [k for k, s in enumerate(bytes_b) for _ in s]
        links = sorted(set(zip(owner_a, owner_b, strict=True)))
        groups, group = [], (set(), set())
        for at, (i, j) in enumerate(zip(owner_a, owner_b, strict=True)):
            group[0].add(i), group[1].add(j)
            if at + 1 == len(owner_a) or (owner_a[at + 1] != i and owner_b[at + 1] != j):
                groups.append("|".join(",".join(str(ids[k]) for k in sorted(g)) for ids, g in zip((ids_a, ids_b), group, strict=True)))
                group = (set(), set())
        pairs = [(ids_a[i], ids_b[j]) for i, j in links]
        held.update(set(pairs))
        rows.append((ids_a, ids_b, groups, pairs))
    best = Counter()
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    return [
        (len(x), len(y), len(g), len(p), sum(held[q] == best[q[0]] for q in p), sum(held[q] for q in p),
         hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for x, y, g, p in rows
    ]


@pytest.fixture(scope="module")
def expected():
    return plain_version(TEXTS)


@pytest.mark.parametrize("at_once", [4_000_000, 300])
def test_alignment_equals_a_plain_walk(spark, tmp_path, monkeypatch, expected, at_once):
    """With few counts at once, they are looked up in several passes."""
    monkeypatch.setattr(token_alignment, "COUNTS_AT_ONCE", at_once)
    docs_table(spark, TEXTS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r[1:]) for r in token_alignment.document_alignment(spark, str(tmp_path)).collect()}
    assert got == {i * 2: row for i, row in enumerate(expected)}


def test_no_documents_give_no_rows(spark, tmp_path):
    docs_table(spark, TEXTS).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment.document_alignment(spark, str(tmp_path)).count() == 0


def test_parts_of_a_batch_and_clashing_columns_change_nothing(spark, monkeypatch):
    description, model = (token_alignment.read_file(f, None) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    rng = random.Random(4)
    texts = [rng.choice(TEXTS) for _ in range(40)]
    docs = spark.createDataFrame([(None, t, "kept", -1) for t in texts], "doc_id long, text string, kept string, n_a int")
    whole = token_alignment.with_alignment(docs, description, model).collect()
    assert all(r.kept.asDict() == {"doc_id": None, "kept": "kept", "n_a": -1} for r in whole)
    own = token_alignment.Aligner(description, model)
    assert [r.n_links for r in whole] == [own.align([t])[3][0].as_py() if t else 0 for t in texts]
