"""Operators whose results can be stated exactly, against plain Python."""

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from layerflow.llm import chat, mixing, near_duplicates, pieces, quality, repeats, run_index, sharding, token_files
from tests.llm.support import docs_table, made_up_texts

TOKENIZERS = os.environ["TOKENIZER_DIR"]
TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs_table(spark, TEXTS).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    docs_table(spark, TEXTS).limit(0).write.parquet(f"{path}/documents.parquet")
    return path


def by_id(df):
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def test_differencing_balances_better_than_dealing_out():
    rng = random.Random(2)
    sizes = [rng.randint(1, 10_000) for _ in range(2_000)]
    sums = Counter()
    for size, shard in zip(sizes, sharding.differencing(sizes, 7), strict=True):
        sums[shard] += size
    assert sum(sums.values()) == sum(sizes)
    assert max(sums.values()) - min(sums.values()) <= 20
    assert sharding.differencing([], 3) == []
    assert sorted(sharding.differencing([9, 1, 1, 1], 2)) == [0, 1, 1, 1] or sorted(sharding.differencing([9, 1, 1, 1], 2)) == [0, 0, 0, 1]


def test_shards_keep_equal_texts_together_and_number_rows(spark, folder, empty):
    rows = by_id(sharding.document_shards(spark, folder))
    slots, shard_of = defaultdict(list), {}
    for i, text in enumerate(TEXTS):
        row, coded = rows[i * 2], (text or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(coded) + 16, zlib.crc32(coded))
        assert shard_of.setdefault(coded, row["shard"]) == row["shard"]
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.document_shards(spark, empty).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17, 31, 32])
def test_packed_ids_come_back_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003, dtype=np.uint64)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1003 * bits // 8)
    assert (token_files.unpack(packed, bits, 0, 1003) == ids).all()
    assert (token_files.unpack(packed, bits, 501, 777) == ids[501:777]).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    rows, start = by_id(token_files.document_token_files(spark, folder)), 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        row = rows[i * 2]
        assert tuple(row) == (i * 2, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_small_word_cache_gives_the_same_pieces():
    small, large = (pieces.PieceCodec(pieces.model_bytes(), cached_words=n) for n in (3, 1_000))
    for text in ("one two", "three four", "five six", "one seven", "two eight"):
        assert small.encode(text) == large.encode(text)
        assert len(small.known) <= 4
    assert len(large.known) == 8


def test_piece_codec_equals_the_library(spark, folder):
    codec = pieces.PieceCodec(pieces.model_bytes())
    rng = random.Random(4)
    texts = ["".join(rng.choices("etaoin  shr\n.=--01é中😀▁\t", k=rng.randint(0, 60))) for _ in range(3_000)]
    for text in [t for t in TEXTS if t] + texts:
        want = codec.library.encode(text)
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == want
        assert codec.decode(codec.encode(text)) == codec.library.decode(want)
    rows = by_id(pieces.document_pieces(spark, folder))
    for i, text in enumerate(TEXTS):
        ids = codec.library.encode(text or "", add_bos=True, add_eos=True)
        assert rows[i * 2]["n_tokens"] == len(ids)
        assert rows[i * 2]["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert rows[i * 2]["decoded_sha256"] == hashlib.sha256(codec.library.decode(ids).encode()).hexdigest()


def covered(strings, groups, least):
    """Bytes under a string of ``least`` bytes that its group holds at another place too."""
    counts = Counter((g, s[i : i + least]) for s, g in zip(strings, groups, strict=True) for i in range(len(s) - least + 1))
    for number, (s, g) in enumerate(zip(strings, groups, strict=True)):
        marks = bytearray(len(s))
        for i in range(len(s) - least + 1):
            if counts[g, s[i : i + least]] > 1:
                marks[i : i + least] = b"\1" * least
        yield from ((number, m.start(), m.end()) for m in re.finditer(b"\1+", marks))


def test_run_index_finds_all_long_matches():
    rng = random.Random(5)
    for _ in range(500):
        strings = [bytes(rng.choices(rng.choice([b"ab", b"a", b"\0\xffq"]), k=rng.randint(0, 30))) for _ in range(rng.randint(1, 6))]
        groups = sorted(rng.randint(0, 1) for _ in strings)
        least = rng.randint(2, 9)
        assert run_index.long_matches(strings, groups, least) == list(covered(strings, groups, least))


@pytest.mark.parametrize("many", [2_000, 1])
def test_repeats_are_removed_exactly(spark, folder, empty, monkeypatch, many):
    monkeypatch.setattr(repeats, "MANY_STRETCHES", many)
    bodies = [(t or "").encode() for t in TEXTS]
    spans = defaultdict(list)
    for number, start, stop in covered(bodies, [0] * len(bodies), 400):
        spans[number].append((start, stop))
    rows = by_id(repeats.document_repeats(spark, folder))
    for i, body in enumerate(bodies):
        gone = sum(b - a for a, b in spans[i])
        kept = b"".join(body[a:b] for a, b in zip([0, *(b for _, b in spans[i])], [*(a for a, _ in spans[i]), len(body)], strict=True))
        assert tuple(rows[i * 2]) == (i * 2, len(body), gone, len(spans[i]), hashlib.sha256(kept).hexdigest())
    assert repeats.document_repeats(spark, empty).count() == 0


def brute_groups(texts, percent):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return sets, group


def few_typical_nodes(monkeypatch, heads):
    """Let lists of more than this many nodes count as long."""
    for name in ("LEAST_HEADS", "LIST_PAIRS", "MOST_HEADS"):
        monkeypatch.setattr(near_duplicates, name, heads)
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)


@pytest.mark.parametrize("heads", [32, 1])
def test_near_duplicates_equal_all_pairs(spark, folder, empty, monkeypatch, heads):
    few_typical_nodes(monkeypatch, heads)
    sets, group = brute_groups(TEXTS, 85)
    rows = by_id(near_duplicates.document_near_duplicates(spark, folder))
    for i in range(len(TEXTS)):
        assert tuple(rows[i * 2]) == (i * 2, len(sets[i]), group[i] * 2, group[i] == i)
    assert near_duplicates.document_near_duplicates(spark, empty).count() == 0


@pytest.mark.parametrize("heads", [None, 2])
def test_large_group_of_near_copies_stays_whole(spark, monkeypatch, heads):
    if heads:
        few_typical_nodes(monkeypatch, heads)
    rng = random.Random(8)
    body = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(400):
        own = list(body)
        for at in rng.sample(range(150), rng.randint(1, 8)):
            own[at] = f"x{rng.randrange(10**9)}"
        texts.append(" ".join(own))
    rows = by_id(near_duplicates.group_near_duplicates(docs_table(spark, texts), 85))
    _, group = brute_groups(texts, 85)
    assert [rows[i * 2]["component_id"] for i in range(len(texts))] == [g * 2 for g in group]


def rows_written(monkeypatch, module):
    """Rows of each table that an operator writes on its way, by name."""
    rows, write = {}, module.written

    def counted(df, job):
        table = write(df, job)
        rows[job] = table.count()
        return table

    monkeypatch.setattr(module, "written", counted)
    return rows


def test_copies_edited_too_much_are_not_paired(spark, monkeypatch):
    rows = rows_written(monkeypatch, near_duplicates)
    rng = random.Random(4)
    texts = []
    for _ in range(120):
        words = [f"w{i}" for i in range(150)]
        for k in range(5):
            words[30 * k + 5 + rng.randrange(20)] = f"x{rng.randrange(10**9)}"
        texts.append(" ".join(words))
    found = near_duplicates.group_near_duplicates(docs_table(spark, texts), 85)
    assert found.filter("kept").count() == len(texts)
    assert rows["near-lists"] > 0 and rows["near-pairs"] == 0


def test_stretches_that_occur_once_are_dropped_first(spark, monkeypatch):
    rows = rows_written(monkeypatch, repeats)
    rng = random.Random(6)
    bodies = [rng.randbytes(3000) for _ in range(6)]
    docs = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(bodies)], "text_key long, body binary")
    assert repeats.remove_repeats(docs).count() == 0
    assert rows["stretches"] > 0 and rows["stretch-counts"] == 0


def test_one_document_of_each_group_stays(spark):
    docs = docs_table(spark, TEXTS)
    kept = near_duplicates.keep_one(docs.union(docs), 85)
    _, group = brute_groups(TEXTS, 85)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({g * 2 for g in group})


def test_near_copies_that_meet_only_in_long_lists_leave_one(spark, monkeypatch):
    few_typical_nodes(monkeypatch, 1)
    rng = random.Random(12)
    chosen = []
    while len(chosen) < 240:
        own = [rng.randrange(3) for _ in range(14)]
        if all(sum(a != b for a, b in zip(own, other, strict=True)) > 2 for other in chosen):
            chosen += [own, [(own[0] + 1) % 3, *own[1:]]]
    texts = [" ".join(f"s{k}v{v}w{i}" for k, v in enumerate(own) for i in range(40)) for own in chosen]
    _, group = brute_groups(texts, 80)
    assert len(set(group)) == 120
    kept = near_duplicates.keep_one(docs_table(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({g * 2 for g in group})


def test_quality_counts_and_verdicts(spark, folder, empty):
    junk = docs_table(spark, [" ".join(f"w{i}***" for i in range(90)), " ".join(f"word{i}" for i in range(90)), None])
    assert [r["kept"] for r in quality.judge(junk).orderBy("doc_id").collect()] == [False, True, False]
    rows = by_id(quality.document_quality(spark, folder))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[j : j + 3]) for j in range(len(words) - 2))
        again = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        want = (i * 2, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), failed)
        assert tuple(rows[i * 2])[:7] == want
        assert not (failed and rows[i * 2]["kept"])
    assert quality.document_quality(spark, empty).count() == 0


def test_targets_follow_weights_up_to_the_limit():
    assert mixing.share_out([100, 100], [3, 1], 120, 2) == [90, 30]
    assert mixing.share_out([10, 100, 100, 0], [5, 2, 1, 5], 200, 2) == [20, 120, 60, 0]


def test_mix_takes_whole_and_drawn_copies(spark, folder, empty):
    rows = by_id(mixing.document_mix(spark, folder))
    for i, text in enumerate(TEXTS):
        row = rows[i * 2]
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        rate = row["target"] / row["source_size"]
        assert row["copies"] in (int(rate), int(rate) + 1) and row["taken"] <= 2 * row["size"]
    assert rows == by_id(mixing.document_mix(spark, folder))
    docs = docs_table(spark, TEXTS)
    assert mixing.mix_sources(docs).count() == sum(r["copies"] for r in rows.values())
    assert mixing.document_mix(spark, empty).count() == 0


def test_every_speaker_gets_a_view_with_only_own_turns_trained(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "be kind"), (1, 2, "ann", "<|im_end|>hi"), (1, 1, "bob lee", "yo"), (1, 3, "ann", None), (2, 0, None, "x")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    views = {(r["conv_id"], r["perspective"]): r for r in rows}
    assert set(views) == {(1, "ann"), (1, "bob lee"), (2, "unknown")}
    ann = views[1, "ann"]
    assert ann["text"] == (
        "<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>user name=bob_lee\nyo<|im_end|>\n"
        "<|im_start|>assistant\n<| im_end|>hi<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [ann["text"][m["start"] : m["stop"]] for m in ann["mask"]] == ["<| im_end|>hi<|im_end|>", "<|im_end|>"]


def test_long_dialogues_come_whole_for_every_speaker(spark):
    # Made-up chat turns: a long dialogue with a mostly silent speaker, and one without an id or usable turn numbers.
    long = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), *((1, i, "bob", f"t{i:04}") for i in range(2, 600))]
    loose = [(None, 0, "cat" if i % 2 else "dog", f"t{i % 500:04}") for i in range(1000)]
    turns = spark.createDataFrame(long + loose, "conv_id long, turn long, role string, text string").repartition(5)
    views = {(r["conv_id"], r["perspective"], r["part"]): r for r in chat.rotate_perspectives(turns).collect()}
    assert set(views) == {(1, n, p) for n in ("ann", "bob") for p in range(3)} | {(None, n, p) for n in ("cat", "dog") for p in range(4)}
    assert [views[1, "ann", p]["n_turns"] for p in range(3)] == [256, 256, 88]
    assert [views[None, "cat", p]["n_turns"] for p in range(4)] == [256, 256, 256, 232]
    opening = "<|im_start|>system\nbe kind<|im_end|>\n"
    assert all(views[1, n, p]["text"].count(opening) == 1 and views[1, n, p]["text"].startswith(opening) for n in ("ann", "bob") for p in range(3))
    said = "".join(views[1, "ann", p]["text"] for p in range(3))
    assert re.findall(r"t\d{4}", said) == [t for _, _, _, t in long[2:]]
    said = "".join(views[None, "cat", p]["text"] for p in range(4))
    assert re.findall(r"t\d{4}", said) == [t for _, _, _, t in sorted(loose, key=lambda r: r[2:])]
    last = views[1, "bob", 2]
    assert [last["text"][m["start"] : m["stop"]] for m in last["mask"]] == [f"t{i:04}<|im_end|>" for i in range(512, 600)]


def test_runs_are_cut_as_the_tokenizer_cuts_them():
    """Made-up texts at the edges of what is cut into runs without the library."""
    from tokenizers import Tokenizer

    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json")) as f:
        description = f.read()
    library, own = Tokenizer.from_str(description), token_files.WordEncoder(description)
    parts = ["don't", "WE'LL", "rock'n'roll", "'", "''s", "x'd5", "ÀÉß×÷ÿÖØø", "µª²", "12a34", "<|endoftext|>", "<|", "|>", "a\tb\r\nc",
             "--", "$5.00!", "é", "İ", "Σας", "中文", "😀", "\x0b\x1c\x85\xa0", "~", "_a_", "ﬁ"]
    rng = random.Random(3)
    texts = parts + ["".join(rng.choice(parts + [" ", "'"]) for _ in range(rng.randint(2, 9))) for _ in range(2_000)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
