"""Operators whose results are estimates: properties and held-out accuracy."""

import hashlib
import random

from pyspark.sql import functions as F

from layerflow.llm import order_minhash, secrets
from tests.llm.support import docs_table, made_up_texts


def test_fingerprints_follow_edits_and_order(spark, tmp_path):
    texts = made_up_texts(seed=3)
    docs_table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in order_minhash.document_fingerprints(spark, str(tmp_path)).collect()}
    prints = {}
    for i, text in enumerate(texts):
        row, text, following = rows[i * 2], text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        assert 0 <= row["near_next"] <= 1
    long = [r for i, r in enumerate(rows[k] for k in sorted(rows)) if i < 60 and i % 5 in (2, 3)]
    assert sum(r["near_edited"] for r in long) > sum(r["near_next"] for r in long)


def test_shuffled_lines_are_less_alike_than_small_edits(spark):
    rng = random.Random(6)
    words = [f"w{rng.randrange(10**6)}" for _ in range(600)]
    edited = [w if i % 60 else "new" for i, w in enumerate(words)]
    blocks = [words[i : i + 30] for i in range(0, 600, 30)]
    rng.shuffle(blocks)
    moved = [w for b in blocks for w in b]
    row = spark.createDataFrame([(" ".join(words), " ".join(edited), " ".join(moved))], "a string, b string, c string")
    a, b, c = (order_minhash.fingerprint(F.col(x)) for x in "abc")
    small, large = row.select(order_minhash.likeness(a, b), order_minhash.likeness(a, c)).first()
    assert small > large > 0


def made_up_findings(seed):
    """Random strings, none of them a real credential, in telling and in harmless surroundings."""
    rng = random.Random(seed)
    texts = []
    for i in range(300):
        value = "".join(rng.choices("0123456789abcdef", k=40))
        texts.append((f'set token = "{value}" here', value, True) if i % 3 == 0 else
                     (f"commit sha1 {value} was fine", value, False) if i % 3 == 1 else
                     (f"see files/{'internationalization' * 2} there", "internationalization" * 2, False))
    return texts


def test_forest_tells_secrets_from_false_positives_on_held_out_findings(spark):
    train, held_out = made_up_findings(1), made_up_findings(2)
    words, forest = secrets.learn(docs_table(spark, [t for t, _, _ in train]))
    found = secrets.scan(docs_table(spark, [t for t, _, _ in held_out] + [None, ""]), words, forest).orderBy("doc_id")
    clean = found.select("secrets", secrets.without_secrets(F.col("text"), F.col("secrets")).alias("clean")).collect()
    right = sum((value in row["secrets"]) == real for row, (_, value, real) in zip(clean, held_out, strict=False))
    assert right >= 0.98 * len(held_out)
    assert all((value in row["clean"]) != real for row, (_, value, real) in zip(clean[:30], held_out, strict=False))
    assert [r["secrets"] for r in clean[-2:]] == [[], []]


def test_assigned_values_are_whole_candidates(spark):
    # Made-up values, none of them a real credential.
    run, dotted = "0123456789abcdef" * 3, "ab12cd34.ef56-gh78_ij90.kl12mn34op56qr78"
    cases = {
        f"DB_TOKEN={run}\nX=1": run, f"token={run}": run, f"AWS_SECRET_ACCESS_KEY={run}==": f"{run}==",
        f'token = "{dotted}"': dotted, f"token: {dotted}.": dotted, f"secret='{run * 3}'": run * 3,
        f"https://host/?api_key={run}&page=2": run, "password=p4ss;w@rd=1! ok": "p4ss;w@rd=1!", "pwd='ab 12 cd'": "ab 12 cd",
        "password=x7k2": "x7k2", "TOKEN=\nNEXT=ab12cd34": None,
    }
    docs = docs_table(spark, list(cases))
    found = docs.select("text", F.explode(secrets.findings(F.col("text"), [])).alias("f")).select("text", "f.*").filter("assigned = 1")
    values = {}
    for row in found.collect():
        values.setdefault(row["text"], []).append(row["value"])
    assert values == {text: [value] for text, value in cases.items() if value}
    short = docs.limit(1).select(secrets.without_secrets(F.lit("x7.k x7.kk x7ak"), F.array(F.lit("x7.k"))))
    assert short.first()[0] == "[SECRET] x7.kk x7ak"


def test_any_occurrence_can_give_a_secret_away(spark):
    # Made-up values, none of them a real credential.
    words, forest = secrets.learn(docs_table(spark, [t for t, _, _ in made_up_findings(1)]))
    value, other = "0123456789abcdef0123456789abcdef01234567", "fedcba9876543210fedcba9876543210fedcba98"
    filler = "and so on " * 10
    text = f'commit sha1 {value} was fine {filler} set token = "{value}" here {filler} commit sha1 {other} was fine'
    row = secrets.scan(docs_table(spark, [text]), words, forest).first()
    assert (row["n_candidates"], row["secrets"]) == (2, [value])


def test_surroundings_are_those_of_each_occurrence(spark):
    text = "key=a1 key=b2 " * 12 + "é😀 'quoted-value' " + "x" * 20 + " end " + "y" * 50 + "/" + "z" * 30
    rows = docs_table(spark, [text]).select(F.inline(secrets._occurrences(F.col("text")))).collect()
    at = 0
    for row in rows:
        at = text.index(row["value"], at)
        stop = at + len(row["value"])
        assert (row["before"], row["after"]) == (text[max(at - 40, 0) : at], text[stop : stop + 40])
        at = stop
    assert len(rows) == 27


def test_rare_secrets_are_learned_from_large_tables(spark):
    # Made-up values, none of them a real credential.
    value = "0123456789abcdef0123456789abcdef01234567"
    texts = F.when(F.col("id") == 77_777, f'set token = "{value}" here').otherwise(
        F.concat(F.lit("commit sha1 "), F.sha1(F.col("id").cast("string").cast("binary")), F.lit(" was fine")))
    docs = spark.range(0, 100_000, 1, 4).select(F.col("id").alias("doc_id"), texts.alias("text"))
    found = secrets.scan(docs, *secrets.learn(docs)).filter(F.size("secrets") > 0).collect()
    assert [(r["doc_id"], r["secrets"]) for r in found] == [(77_777, [value])]


def test_nothing_to_learn_from(spark):
    docs = docs_table(spark, ["no candidates here", None])
    assert [r["n_candidates"] for r in secrets.scan(docs, *secrets.learn(docs)).collect()] == [0, 0]
