"""Secret scan: candidates by pattern, false positives removed by a random forest.

Candidates are the whole values assigned to telling names, quoted values and long
runs of key characters. Length, changes
between kinds of characters, coverage by common words, being part of a path, and
the words around decide which are secrets. The forest is trained from labelled
findings and then applied as one SQL expression, next to the text it judges.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.common import documents, written

# A telling name and what assigns to it, up to the value. Bounded, so that it can stand in a lookbehind.
_ASSIGNING = (
    r"""(?i:token|secret|passw\w{0,12}|pwd|key|credentials?|auth\w{0,12})["']?\s{0,8}(?:=>|:=|=|:)"""
    r"""(?:\s{0,8}["']|[ \t]{0,8})"""
)
# Unquoted values end at a blank, a quote, closing marks before those, or where the next name=value begins.
_CLOSING = r"""(?![&,;.:)\]}>]*+(?:[\s"']|$))"""
_UNQUOTED = rf"""(?![=>])(?:[^\s"'&,;.:)\]}}>]|(?![&,;][\w.-]{{1,40}}=){_CLOSING}[&,;.:)\]}}>])++"""
CANDIDATE = "|".join([
    rf"""(?<![^\s=:>"'])(?<=[=:>]\s{{0,8}}["']?)(?<={_ASSIGNING})(?:(?<=")[^"\r\n]++(?=")|(?<=')[^'\r\n]++(?=')|{_UNQUOTED})""",
    r"""(?<=["'])[^\s"']{8,}+(?=["'])""",
    r"""(?<![\w+/-])[\w+/-]{16,}+(?:={1,2}(?![\w+/="'-]))?""",
])
PLACEHOLDER = "[SECRET]"
AROUND = 40
# So many candidates and the text between them always fill the surroundings.
NEIGHBOURS = 10
# Shorter secrets are replaced only where they stand alone, not inside other words.
SHORT = 8
# Names that announce a secret, and words that tell of examples and checksums.
NAMED = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth)"
HARMLESS = r"(?i)(example|sample|dummy|placeholder|changeme|your[_-]|sha\d|md5|digest|checksum|commit|uuid)"
ASSIGNED = f"{_ASSIGNING}$"

# The forest is learned from about this many findings of each label, whatever the table's size.
SAMPLE_FINDINGS = 20_000
COMMON_WORDS = 300
FEATURES = ("length", "digits", "capitals", "changes", "vowels", "common", "in_path", "named", "harmless", "assigned")


def common_words(texts: DataFrame) -> list[str]:
    """The most frequent words of four letters or more, most frequent first, ties by spelling."""
    words = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b\p{L}{4,12}\b"), 0)).alias("word"))
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(COMMON_WORDS).collect()]


def _occurrences(text: Column) -> Column:
    """All candidates of a text in order, each with the ``AROUND`` characters before and after it.

    The surroundings are put together from the pieces between candidates, so a
    text with many candidates is not searched again for each.
    """
    def first(s: Column) -> Column:
        return F.left(s, F.lit(AROUND))

    def last(s: Column) -> Column:
        return F.right(s, F.lit(AROUND))

    def placed(t: Column) -> Column:
        values, between = t["values"], t["between"]
        ends = F.transform(values, lambda v, i: F.concat(last(between[i]), last(v)))
        starts = F.transform(values, lambda v, i: F.concat(first(v), first(between[i + 1])))
        return F.struct(values.alias("values"), between.alias("between"), ends.alias("ends"), starts.alias("starts"))

    def surrounded(t: Column) -> Column:
        def one(v: Column, i: Column) -> Column:
            earlier = F.slice(t["ends"], F.greatest(i - NEIGHBOURS + 1, F.lit(1)), F.least(i, F.lit(NEIGHBOURS)))
            later = F.slice(t["starts"], i + 2, F.lit(NEIGHBOURS))
            before = last(F.concat(F.array_join(earlier, ""), last(t["between"][i])))
            after = first(F.concat(first(t["between"][i + 1]), F.array_join(later, "")))
            return F.struct(v.alias("value"), before.alias("before"), after.alias("after"))

        return F.transform(t["values"], one)

    parts = F.struct(F.regexp_extract_all(text, F.lit(CANDIDATE), 0).alias("values"), F.split(text, CANDIDATE, -1).alias("between"))
    return F.transform(F.transform(F.array(parts), placed), surrounded)[0]


def findings(text: Column, words: list[str]) -> Column:
    """Every occurrence of a candidate in a text, with features of the value and its surroundings; null text has none."""
    known = "|".join(sorted(words, key=len, reverse=True)) or "(?!)"

    def share(value: Column, pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / F.length(value)

    def described(o: Column) -> Column:
        value, before, after = o["value"], o["before"], o["after"]
        near = F.concat(before, F.lit(" "), after)
        features = [
            F.length(value), share(value, "[0-9]"), share(value, r"\p{Lu}"),
            share(value, r"\p{L}(?=[^\p{L}])|[^\p{L}](?=\p{L})|\p{Ll}(?=\p{Lu})"), share(value, "(?i)[aeiouy]"),
            1 - F.length(F.regexp_replace(F.lower(value), known, "")) / F.length(value),
            before.rlike(r"[/\\][^\s]*$") | after.rlike(r"^[^\s]*[/\\]"), near.rlike(NAMED), near.rlike(HARMLESS), before.rlike(ASSIGNED),
        ]
        return F.struct(value.alias("value"), *[f.cast("double").alias(n) for n, f in zip(FEATURES, features, strict=True)])

    return F.coalesce(F.transform(_occurrences(text), described), F.array())


def weak_labels(finding: Column) -> Column:
    """Label findings where nobody has: secrets are assigned to a telling name and are no words or examples.

    Short values must mix letters with other characters, as plain numbers are
    mostly counts and years; below four characters they are variables.
    """
    real = (finding["assigned"] == 1) & (finding["harmless"] == 0) & (finding["common"] < 0.4) & (finding["digits"] > 0.05)
    long_enough = (finding["length"] >= SHORT) | ((finding["length"] >= 4) & (finding["changes"] > 0))
    return (real & long_enough).cast("double")


def train_forest(labelled: DataFrame, trees: int = 15, depth: int = 5) -> Callable[[Column], Column]:
    """Fit a random forest to findings with a ``label`` of 0 or 1; returns the share of trees that say secret.

    Both labels weigh the same in all, however rare one is. With one kind of label
    only, the result is that label for every finding.
    """
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return lambda finding: F.lit(next(iter(sizes), 0.0))
    weight = F.when(F.col("label") == 1, max(sizes.values()) / sizes[1.0]).otherwise(max(sizes.values()) / sizes[0.0])
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(labelled.withColumn("weight", weight))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, weightCol="weight", seed=3).fit(vectors)
    grown = [_as_rules(tree.toDebugString) for tree in forest.trees]

    def vote(finding: Column) -> Column:
        return sum((tree(finding) for tree in grown), F.lit(0.0)) / len(grown)

    return vote


def _as_rules(described: str) -> Callable[[Column], Column]:
    """A decision tree, given by its description, as nested conditions."""
    lines = iter([line.strip() for line in described.splitlines()[1:] if line.strip()])

    def node() -> Callable[[Column], Column]:
        line = next(lines)
        if line.startswith("Predict"):
            value = float(line.split()[-1])
            return lambda finding: F.lit(value)
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        next(lines)
        high = node()
        name, at = FEATURES[int(feature)], float(limit)
        return lambda finding: F.when(finding[name] <= at, low(finding)).otherwise(high(finding))

    return node()


def learn(docs: DataFrame) -> tuple[list[str], Callable[[Column], Column]]:
    """Common words of a table and a forest from its findings, with weak labels.

    All texts are searched, so that rare secrets are learned too; of each label a
    bounded sample trains the forest.
    """
    words = common_words(docs)
    found = docs.select(F.explode(findings(F.col("text"), words)).alias("f"))
    labelled = written(found.select(*[F.col("f")[n].alias(n) for n in FEATURES], weak_labels(F.col("f")).alias("label")), "secret-findings")
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    shares = {label: min(1.0, SAMPLE_FINDINGS / n) for label, n in sizes.items()}
    return words, train_forest(written(labelled.sampleBy("label", shares, seed=9), "secret-sample"))


def scan(docs: DataFrame, words: list[str], forest: Callable[[Column], Column]) -> DataFrame:
    """Add ``n_candidates``, how many different candidates a text has, and ``secrets``, those taken for secrets.

    A candidate is a secret if most trees say so at any of its occurrences. Null and empty texts have none. All rows and columns stay, but for older
    columns under the two new names.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_candidates", "secrets")]
    found = docs.select(*kept, F.array(findings(F.col("text"), words)).alias("_found"))
    secret = F.array_distinct(F.transform(F.filter(F.col("_found")[0], lambda f: forest(f) > 0.5), lambda f: f["value"]))
    return found.select(*kept, F.size(F.array_distinct(F.col("_found")[0]["value"])).alias("n_candidates"), secret.alias("secrets"))


def without_secrets(text: Column, secrets: Column) -> Column:
    """The text with its secrets replaced by ``[SECRET]`` wherever they occur, longest secret first."""
    ordered = F.reverse(F.array_sort(F.transform(secrets, lambda s: F.struct(F.length(s).alias("n"), s.alias("s")))))

    def replaced(t: Column, s: Column) -> Column:
        literal = F.regexp_replace(s["s"], r"([^\p{L}\p{N}\s])", r"\\$1")
        alone = F.regexp_replace(t, F.concat(F.lit(r"(?<!\w)"), literal, F.lit(r"(?!\w)")), F.lit(PLACEHOLDER))
        return F.when(s["n"] < SHORT, alone).otherwise(F.replace(t, s["s"], F.lit(PLACEHOLDER)))

    return F.aggregate(ordered, text, replaced)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates and secrets of every document, with a digest of the text without them."""
    docs = documents(spark, data_dir, "doc_id", "text")
    clean = without_secrets(F.col("text"), F.col("secrets"))
    return scan(docs, *learn(docs)).select(
        "doc_id", "n_candidates", F.size("secrets").alias("n_secrets"),
        F.transform("secrets", lambda s: F.sha2(s.cast("binary"), 256)).alias("secrets_sha256"),
        F.sha2(clean.cast("binary"), 256).alias("clean_sha256"),
    )
