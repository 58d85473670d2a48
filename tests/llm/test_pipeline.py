"""The corpus pipeline stage by stage. Texts and the token in them are made up for the test."""

import random

import pytest
import sentencepiece

import corpus_pipeline
from layerflow.llm import pieces
from layerflow.llm.quality import RULES, base_fails, text_counts

TOKEN = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
CLASHING = ["n_words", "kept", "_text_key", "text_key", "near_group", "secrets", "n_candidates", "size", "ids", "document"]


def texts():
    rng = random.Random(12)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(900)]
    out = [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(40)]
    out += [out[0], out[1] + " more", " ".join(words[:20]), "same words " * 60, None, "", out[2] + f' token = "{TOKEN}"']
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, None, *["mine"] * len(CLASHING)) for i, t in enumerate(texts())]
    names = "".join(f", `{c}` string" for c in CLASHING)
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long{names}")


def runs_of(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_stages_keep_columns_and_do_their_work(spark, docs):
    given = {i: t for i, t in enumerate(texts())}
    good = {}
    for i, text in given.items():
        words = (text or "").split()
        if not base_fails(text_counts(text or "", words)) and not any(rule(text or "", words) for rule in RULES):
            good[i] = text
    kept = dict(good)
    for i, text in good.items():
        for j in [j for j in kept if j < i]:
            a, b = runs_of(text), runs_of(good[j])
            if i in kept and len(a & b) >= 0.8 * len(a | b):
                del kept[i]
    assert {0, 1, 2} <= set(kept) and 40 not in kept and 41 not in kept and 42 not in good
    clean = {i: t.replace(TOKEN, "[SECRET]") for i, t in kept.items()}

    now = docs
    for (name, stage), want in zip(corpus_pipeline.STAGES[:3], (good, kept, clean), strict=False):
        now = stage(spark, now, "").checkpoint()
        assert now.columns == docs.columns, name
        assert {r.doc_id: r.text for r in now.collect()} == want, name
        assert all(r[c] == "mine" for r in now.collect() for c in CLASHING), name
    mixed = corpus_pipeline.mixed(spark, now, "").checkpoint()
    assert mixed.columns == docs.columns
    assert {(r.doc_id, r.text) for r in mixed.collect()} <= set(clean.items())

    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.model_bytes())
    for r in corpus_pipeline.encoded(spark, mixed, "").collect():
        ids = library.encode(clean[r.doc_id], add_bos=True, add_eos=True)
        assert (bytes(r.ids), r.n_tokens) == (b"".join(i.to_bytes(4, "little") for i in ids), len(ids))


def test_empty_tables_pass_all_stages(spark, docs, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
