"""Training texts from multi-party dialogues: one rendering per participant.

In each rendering one speaker is the assistant, the others are named users,
and the spans to train on are those that the assistant speaks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from promolift.sinks.tables import cut_lineage
from promolift.sources.tables import broadcast_bounded

#: Characters from which on a dialogue goes on in another row.
PART_CHARS = 1 << 24
#: Turn numbers that always stay in one part.
BLOCK_TURNS = 256
#: Characters that markers and names add to a turn, roughly.
MARKUP = 64
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
ASSISTANT = f"{OPEN}assistant\n"


def escaped_text(text: Column) -> Column:
    """A text in which no marker can be read; taking one backslash out of each ``<\\|im_`` gives it back."""
    return F.regexp_replace(text, r"<(\\*)\|im_(start|end)\|>", r"<\\$1|im_$2|>")


def escaped_name(name: Column) -> Column:
    """A name without blanks, line breaks and marker signs, which become ``%`` codes; different names stay different."""
    return reduce(lambda done, sign: F.replace(done, F.lit(sign), F.lit(f"%{ord(sign):02X}")), "% \t\n\v\f\r<>|", name)


def _long_dialogue_parts(said: DataFrame, part_chars: int) -> DataFrame:
    """The blocks of very long dialogues that belong to a later part than the first."""
    keys = ["conversation", "alone", "numbered", "block"]
    sizes = said.groupBy(*keys).agg(F.sum(F.length("text") + MARKUP).alias("chars"))
    before = Window.partitionBy("conversation", "alone").orderBy("numbered", "block").rowsBetween(Window.unboundedPreceding, -1)
    part = F.floor(F.coalesce(F.sum("chars").over(before), F.lit(0)) / part_chars)
    return sizes.select(*keys, part.alias("part")).filter("part > 0")


def chat_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    narrators: tuple[str, ...] = ("system",),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render every dialogue once for each participant.

    ``train_spans`` are character ranges [start, end) of ``text``, end marker
    included. Narrators keep their role and get no rendering of their own.
    Markers inside a text are escaped, so no text can forge a turn.

    A dialogue is one row per participant, ``part`` 0, unless it has more than
    about ``part_chars`` characters: then it goes on in further parts, so that
    an endless conversation spreads over many tasks. Participants get the parts
    in which they speak.

    A repeated row counts once; equal turn numbers are ordered by speaker and
    text; turns without a number come first, in an order of their own. A missing
    speaker is ``unknown``, a missing text is empty, and a row without a
    conversation is a dialogue by itself. Other columns are ignored, and no
    rows give no rows.
    """
    said = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumns({
        "alone": F.when(F.col("conversation").isNull(), F.xxhash64("turn", "speaker", "text")).otherwise(0),
        "numbered": F.col("turn").isNotNull(),
        # Turns without a number are dealt by hash, as there may be very many.
        "block": F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.pmod(F.xxhash64("speaker", "text"), F.lit(4096))).cast("long"),
    })
    later = broadcast_bounded(cut_lineage(_long_dialogue_parts(said, part_chars)))
    order = ["numbered", "block", "turn", "speaker", "text"]
    group = ["conversation", "alone", "part"]
    placed = (
        said.join(later, ["conversation", "alone", "numbered", "block"], "left")
        .withColumn("part", F.coalesce("part", F.lit(0)).cast("long"))
        # One shuffle serves the removal of repeated rows, the running length and the grouping.
        .repartition(*group)
        .dropDuplicates([*group, *order])
    )
    header = F.when(F.col("speaker").isin(*narrators), F.concat(F.lit(OPEN), "speaker", F.lit("\n"))).otherwise(
        F.concat(F.lit(f"{OPEN}user name="), escaped_name(F.col("speaker")), F.lit("\n"))
    )
    before = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    written = placed.withColumns({"header": header, "body": F.concat(escaped_text(F.col("text")), F.lit(f"{CLOSE}\n"))}).withColumn(
        "at", F.coalesce(F.sum(F.length("header") + F.length("body")).over(before), F.lit(0)).cast("int")
    )
    dialogues = written.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("at", "speaker", "header", "body"))).alias("turns"))
    speakers = F.filter(F.array_distinct(F.col("turns.speaker")), lambda s: ~s.isin(*narrators))
    each = dialogues.select(*group, "turns", F.explode(speakers).alias("participant"))

    def speaks(t: Column) -> Column:
        return t["speaker"] == F.col("participant")

    def span(t: Column, earlier: Column) -> Column:
        # ``at`` counts the header of a named user; each own turn before has that of the assistant instead.
        start = t["at"] + earlier * (len(ASSISTANT) - F.length(t["header"])) + len(ASSISTANT)
        return F.struct(start.alias("start"), (start + F.length(t["body"]) - 1).alias("end"))

    rendered = F.transform("turns", lambda t: F.concat(F.when(speaks(t), F.lit(ASSISTANT)).otherwise(t["header"]), t["body"]))
    return each.select(
        F.col("conversation").alias(conversation),
        "participant",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        F.transform(F.filter("turns", speaks), span).alias("train_spans"),
    )


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as seen by each of its speakers."""
    return chat_perspectives(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
