"""Chat samples from every participant's point of view.

A dialogue is rendered once for each of its speakers. That speaker's turns are
the assistant's and count in the loss; all other speakers are named users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from layerflow.llm.common import written
from layerflow.session import read_table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# A dialogue is rendered in parts of this many turns, so that no row grows without bound.
PART_TURNS = 256
INSTRUCTIONS = "system"


def _escaped(text: Column) -> Column:
    """Keep a text from opening or closing a message: its markers get a space inside."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|im_", "<| im_")


def _same(*columns: str) -> Column:
    """Whether the rows ``a`` and ``b`` of a join agree in these columns; null agrees with null."""
    return F.expr(" AND ".join(f"a.{c} <=> b.{c}" for c in columns))


def _ordered(turns: DataFrame) -> DataFrame:
    """All turns with ``at``, a number that rises in the order of each dialogue, and the ``piece`` of the table they lie in.

    Turns are dealt by range, so that a dialogue of any length spreads over many tasks.
    """
    order = ["conv_id", "turn", "name", "text", "tie"]
    named = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("name"), _escaped(F.col("text")).alias("text"),
        F.monotonically_increasing_id().alias("tie"),
    )
    dealt = named.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = dealt.select("conv_id", "name", "text", F.monotonically_increasing_id().alias("at"))
    return written(numbered, "chat-turns").withColumn("piece", F.shiftright("at", 33))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render each dialogue once for every participant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.
    Returns ``conv_id``, ``part``, ``perspective``, ``n_turns``, ``text`` and
    ``mask``, the character spans (``start``, ``stop`` past the end) that the
    perspective's speaker said, end marker included; nothing else is trained on.

    Turns go in the order of their number, null first, ties by speaker and text;
    repeated rows stay. System turns keep their role and have no perspective. A
    null speaker is named ``unknown``, a null text is empty, and rows without
    ``conv_id`` form one dialogue. Dialogues of over 256 turns come in several
    parts, and every participant gets all of them. Parts after the dialogue's first
    system turn begin with that turn again, which ``n_turns`` doesn't count.
    """
    ordered = _ordered(turns)
    instructions = F.when(F.col("name") == INSTRUCTIONS, F.struct("at", "name", "text"))
    pieces = ordered.groupBy("conv_id", "piece").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"), F.min(instructions).alias("opening")
    )
    earlier = F.sum("n").over(Window.partitionBy("conv_id").orderBy("piece")) - F.col("n")
    # A turn's place in its dialogue is its number less this.
    pieces = pieces.withColumn("shift", F.col("first") - earlier)

    def part(at: Column) -> Column:
        return F.floor((at - F.col("shift")) / PART_TURNS)

    parts = (
        ordered.alias("a").join(pieces.alias("b"), _same("conv_id", "piece"))
        .select("a.conv_id", part(F.col("at")).alias("part"), F.struct("at", "name", "text").alias("m"))
        .groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("m")).alias("ms"))
    )
    opened = F.when(F.col("opening").isNotNull(), F.struct(part(F.col("opening.at")).alias("part"), "opening"))
    dialogues = pieces.groupBy("conv_id").agg(F.sum("n").alias("size"), F.min(opened).alias("opened"))
    speakers = ordered.filter(F.col("name") != INSTRUCTIONS).select("conv_id", "name").distinct()
    numbers = F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / PART_TURNS))
    wanted = (
        speakers.alias("a").join(dialogues.alias("b"), _same("conv_id"))
        .select("a.conv_id", F.col("name").alias("perspective"), "opened", F.explode(numbers).alias("part"))
    )
    again = F.when(F.col("opened.part") < F.col("a.part"), F.array("opened.opening"))
    views = wanted.alias("a").join(parts.alias("b"), _same("conv_id", "part")).select(
        "a.conv_id", "a.part", "perspective", F.size("ms").alias("n_turns"),
        F.coalesce(F.concat(again, F.col("ms")), F.col("ms")).alias("ms"),
    )

    def rendered(m: Column) -> Column:
        own = m["name"] == F.col("perspective")
        head = (
            F.when(own, F.lit("assistant")).when(m["name"] == INSTRUCTIONS, F.lit(INSTRUCTIONS))
            .otherwise(F.concat(F.lit("user name="), F.regexp_replace(m["name"], r"\s+|<\|", "_")))
        )
        head = F.concat(F.lit(OPEN), head, F.lit("\n"))
        said = F.concat(m["text"], F.lit(CLOSE))
        return F.struct(own.alias("own"), F.length(head).alias("head"), F.length(said).alias("said"),
                        F.concat(head, said, F.lit("\n")).alias("text"))

    shown = views.withColumn("ms", F.transform("ms", rendered))
    zero = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,stop:long>>").alias("mask"))

    def step(a: Column, m: Column) -> Column:
        start = a["at"] + m["head"]
        stop = start + m["said"]
        span = F.struct(start.alias("start"), stop.alias("stop"))
        mask = F.when(m["own"], F.concat(a["mask"], F.array(span))).otherwise(a["mask"])
        return F.struct((stop + 1).alias("at"), mask.alias("mask"))

    return shown.select(
        "conv_id", "part", "perspective", "n_turns",
        F.array_join(F.transform("ms", lambda m: m["text"]), "").alias("text"),
        F.aggregate("ms", zero, step, lambda a: a["mask"]).alias("mask"),
    )


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered from each speaker's point of view, with loss masks."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))
