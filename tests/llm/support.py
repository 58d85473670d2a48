"""Small made-up tables for the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(seed: int = 1, n: int = 60) -> list[str | None]:
    """Random texts with exact copies, near copies, shared passages and odd cases."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=120))
    texts: list[str | None] = []
    for i in range(n):
        own = rng.choices(words, k=rng.randint(60, 250))
        if i % 5 == 1:
            own = texts[i - 1].split(" ")
            own[rng.randrange(len(own))] = "changed"
        if i % 5 == 3:
            own = own + passage.split(" ") + rng.choices(words, k=5)
        texts.append(" ".join(own))
        if i % 5 == 4:
            texts[-1] = texts[i - 2]
    return [*texts, None, "", " \n\t ", "one", "One", "two words", "a" * 3000, "é中😀 " * 300, "x\ny\nx\ny"]


def docs_table(spark, texts):
    """A documents table of the texts, with a hot source, a null source and an id gap."""
    rows = [(i * 2, t, None, None if i % 7 == 0 else "hot" if i % 3 else f"s{i % 5}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
