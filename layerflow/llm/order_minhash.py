"""Order MinHash fingerprints, sensitive to edit distance, in SQL functions only.

Runs of three words, numbered by occurrence, get one random order. For each of
``TUPLES`` start points in that order, the next two runs are put back into text
order and hashed together. A start point is a rotation of the order, so each
tuple picks the smallest runs of an order of its own, without hashing every run
once for each tuple.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from layerflow.llm.common import documents, whole_text

RUN, PICKED, TUPLES = 3, 2, 64
# A run's place takes the low bits of a number and its hash the others.
PLACE_BITS = 24
PLACES = (1 << PLACE_BITS) - 1
SEPARATORS = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute a value once and use it several times."""
    return F.transform(F.array(value), body)[0]


def _halving(count: Column) -> Column:
    """Powers of two up to a count, largest first: the steps of a binary search."""
    return F.filter(F.array(*[F.lit(1 << i) for i in range(PLACE_BITS, -1, -1)]), lambda p: p <= count)


def _below(ordered: Column, steps: Column, value: Column) -> Column:
    """How many numbers of an ordered array are smaller than a value."""
    return F.aggregate(steps, F.lit(0), lambda n, p: F.when(F.get(ordered, n + p - 1) < value, n + p).otherwise(n))


def fingerprint(text: Column) -> Column:
    """The ``TUPLES`` tuple hashes of a text, 16 bits each.

    A text of one or two words is one run, and one without words has tuples of
    nothing, so all such texts are alike. Beyond 16 million words, places tie.
    """

    def runs(words: Column) -> Column:
        hashes = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, RUN)]))
        some = F.slice(hashes, 1, F.greatest(F.size(words) - (RUN - 1), F.least(F.size(words), F.lit(1))))
        return F.sort_array(F.transform(some, lambda h, i: h.bitwiseAND(F.lit(~PLACES)) + F.least(i, F.lit(PLACES))))

    def numbered(ordered: Column) -> Column:
        def kind(v: Column) -> Column:
            return F.shiftright(v, PLACE_BITS)

        def random_place(v: Column, i: Column) -> Column:
            earlier = F.aggregate(
                _halving(i), F.lit(0),
                lambda n, p: F.when(kind(F.get(ordered, i - n - p)) == kind(v), n + p).otherwise(n),
            )
            occurrence = F.when(kind(F.get(ordered, i - 1)) == kind(v), earlier).otherwise(0)
            return F.xxhash64(kind(v), occurrence).bitwiseAND(F.lit(~PLACES)) + v.bitwiseAND(F.lit(PLACES))

        return F.sort_array(F.transform(ordered, random_place))

    starts = F.array(*[F.lit((i << 64) // TUPLES - (1 << 63)) for i in range(TUPLES)])

    def tuples(drawn: Column, steps: Column) -> Column:
        def hashed(start: Column) -> Column:
            first = _below(drawn, steps, start)
            picked = [F.get(drawn, (first + k) % F.size(drawn)) for k in range(PICKED)]

            def in_text_order(a: Column, b: Column) -> Column:
                swap = a.bitwiseAND(F.lit(PLACES)) > b.bitwiseAND(F.lit(PLACES))
                a, b = F.shiftright(a, PLACE_BITS), F.shiftright(b, PLACE_BITS)
                return F.when(swap, F.xxhash64(b, a)).otherwise(F.xxhash64(a, b))

            return in_text_order(*picked).bitwiseAND(F.lit(0xFFFF)).cast("int")

        return F.transform(starts, hashed)

    words = F.array_remove(F.split(text, SEPARATORS), "")
    return _let(words, lambda w: _let(runs(w), lambda o: _let(numbered(o), lambda d: _let(
        _halving(F.size(d)), lambda steps: F.when(F.size(d) > 0, tuples(d, steps)).otherwise(
            F.array_repeat(F.lit(0), TUPLES))))))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal tuples of two fingerprints, 0 to 1."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, e: n + e) / F.lit(float(TUPLES))


def as_hex(prints: Column) -> Column:
    """A fingerprint as text, four digits for each tuple."""
    return F.array_join(F.transform(prints, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")


def with_next(docs: DataFrame, *columns: str) -> DataFrame:
    """Add each row's successor by ``doc_id`` as columns ``next_<name>``; the last row's is the first row.

    Null ids come first, and rows with equal ids go by the first of the columns.
    Rows are dealt into ranges of ids, and each range also gets the first row of
    the next, so every successor is found inside its range.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    pieces = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(key, [i / pieces for i in range(1, pieces)] or [0.5], 10_000)).first()[0] or []
    cuts = sorted(set(cuts))
    bounds = F.array(*[F.lit(c) for c in cuts]).cast("array<long>")
    piece = _below(bounds, _halving(F.lit(len(cuts))), key)
    firsts = sorted((r[0], r[1]) for r in docs.groupBy(piece.alias("p")).agg(F.min(key)).collect())
    before = {p: (first, firsts[i - 1][0]) for i, (p, first) in enumerate(firsts)}
    first_of = F.array(*[F.lit(before.get(p, (None, None))[0]) for p in range(len(cuts) + 1)]).cast("array<long>")
    sent_to = F.array(*[F.lit(before.get(p, (None, None))[1]) for p in range(len(cuts) + 1)]).cast("array<int>")

    def place(p: Column, guest: bool) -> Column:
        return F.struct(p.cast("int").alias("piece"), F.lit(guest).alias("guest"))

    placed = docs.withColumn("_key", key).withColumn("_piece", piece)
    places = F.when(
        F.get(first_of, F.col("_piece")) == F.col("_key"),
        F.array(place(F.col("_piece"), False), place(F.get(sent_to, F.col("_piece")), True)),
    ).otherwise(F.array(place(F.col("_piece"), False)))
    line = Window.partitionBy("_at.piece").orderBy("_at.guest", "_key", columns[0])
    return (
        placed.withColumn("_at", F.explode(places))
        .select("*", *[F.lead(c).over(line).alias(f"next_{c}") for c in columns])
        .filter(~F.col("_at.guest")).drop("_at", "_key", "_piece")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likeness.

    A text is edited by replacing its second half with as much of the next
    document's beginning.
    """
    docs = documents(spark, data_dir, "doc_id", "text").select("doc_id", whole_text().alias("text"))
    printed = docs.withColumn("prints", fingerprint(F.col("text")))
    both = with_next(printed, "text", "prints")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)
    )
    return (
        both.select("doc_id", F.length("text").cast("long").alias("n_chars"), "prints", "next_prints", edited.alias("edited"))
        .withColumn("edited_prints", fingerprint(F.col("edited")))
        .select(
            "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            as_hex(F.col("prints")).alias("fingerprint"), as_hex(F.col("edited_prints")).alias("edited_fingerprint"),
            likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
            likeness(F.col("prints"), F.col("next_prints")).alias("near_next"),
        )
    )
