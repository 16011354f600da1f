"""Formatting conversations as training windows of whole turns.

Running sums of turn tokens cut a conversation at turn boundaries into windows
of bounded size. Every window starts with the conversation's system turn,
repeats the last few turns before it as far as they fit, and then has its new
turns. Only the texts of new assistant turns are targets: each is under the
loss mask of exactly one window.

Template marks inside roles and texts are escaped, and the escape can be
undone. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The template's own marks: before a role, before a text, after a text.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Marks of this and other common chat templates that no text may bring in.
CONTROL = r"(\|[a-z_]+\|>|/?s>|/?SYS>>|/?INST\])"
#: Stands after the first character of an escaped mark. It is an invisible character.
GUARD = "⁠"


def escaped(text: Column) -> Column:
    """The text with every control mark broken by one guard more than it has."""
    return F.regexp_replace(text, f"([<\\[])({GUARD}*){CONTROL}", f"$1$2{GUARD}$3")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, f"([<\\[])({GUARD}*){GUARD}{CONTROL}", "$1$2$3")


def token_estimate(text: Column) -> Column:
    """A token for every four bytes, and one at least."""
    return F.greatest(F.ceil(F.octet_length(text) / 4), F.lit(1))


def training_windows(turns: DataFrame, budget: int = 2048, history: int = 2, tokens=token_estimate) -> DataFrame:
    """Format conversations given by ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``window`` (from 0), ``formatted``, ``loss``
    (``start`` and ``end`` offsets in characters of the texts to learn from)
    and ``context_turns``, the number of leading turns that an earlier window
    has had. New turns of a window start within half of ``budget`` tokens, so
    they fit it unless one of them exceeds the other half by itself. Up to
    ``history`` earlier turns are repeated, the nearest first, while the whole
    window stays within ``budget``.

    Turns go by number, NULL first; ties go by role and text, and a row that
    occurs twice is two turns. A NULL role or text is an empty one. Other
    columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.withColumns(
        {
            "at": F.row_number().over(order),
            "sum": F.sum(tokens(F.col("text"))).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "opening": F.first(F.struct("role", "text")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        }
    ).withColumn("stretch", F.floor((F.col("sum") - tokens(F.col("text"))) / (budget // 2)))
    # Stretches that one long turn fills leave gaps in the numbering; windows have none.
    begins = F.when(F.col("stretch") == F.lag("stretch").over(order), 0).otherwise(1)
    rows = rows.withColumn("begins", begins).withColumn(
        "window", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int") - 1
    )
    # A turn is repeated in the windows that begin within the next few turns.
    ahead = F.array_compact(F.array(*[F.lead("window", k).over(order) for k in range(1, history + 1)])) if history else F.array().cast("array<int>")
    places = F.array_distinct(F.concat(F.array("window"), ahead))
    is_system = (F.col("at") == 1) & (F.col("role") == "system")
    rows = rows.withColumn("places", F.when(is_system, F.array("window")).otherwise(places)).select(
        "conv_id", "at", "sum", "role", "text", "opening", F.col("window").alias("own"), F.explode("places").alias("window")
    )

    part = F.struct(
        "at",
        (F.col("own") == F.col("window")).alias("new"),
        (F.col("role") == "assistant").alias("answer"),
        F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT)).alias("head"),
        escaped(F.col("text")).alias("body"),
        (F.col("sum") - tokens(F.col("text"))).alias("before"),
        F.col("sum").alias("until"),
    )
    grouped = rows.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(part)).alias("parts"), F.first("opening").alias("opening"))
    system = F.struct(
        F.lit(0).alias("at"),
        F.lit(False).alias("new"),
        F.lit(False).alias("answer"),
        F.concat(F.lit(TURN), escaped(F.col("opening.role")), F.lit(TEXT)).alias("head"),
        escaped(F.col("opening.text")).alias("body"),
        F.lit(0).cast("long").alias("before"),
        tokens(F.col("opening.text")).alias("until"),
    )
    retained = (F.col("window") > 0) & (F.col("opening.role") == "system")
    # Turns follow one another, so all from a repeated one to the window's last take the difference of two sums.
    room = budget - F.when(retained, tokens(F.col("opening.text"))).otherwise(0)
    fits = lambda p: p["new"] | (F.element_at("parts", -1)["until"] - p["before"] <= room)
    grouped = grouped.withColumn("parts", F.filter("parts", fits))
    grouped = grouped.withColumn("parts", F.when(retained, F.concat(F.array(system), "parts")).otherwise(F.col("parts")))

    def place(a: Column, p: Column) -> Column:
        start = a["length"] + F.char_length(p["head"])
        end = start + F.char_length(p["body"])
        target = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + len(END)).alias("length"), F.when(p["new"] & p["answer"], F.concat(a["loss"], target)).otherwise(a["loss"]).alias("loss")
        )

    first = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    return grouped.select(
        "conv_id",
        "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("parts", first, place)["loss"].alias("loss"),
        F.size(F.filter("parts", lambda p: ~p["new"])).alias("context_turns"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted window: an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        role_text = F.split(F.substring(piece, F.lit(len(TURN) + 1), F.char_length(piece)), r"<\|text\|>", 2)
        return F.struct(unescaped(role_text[0]).alias("role"), unescaped(role_text[1]).alias("text"))

    return F.transform(pieces, turn)


def read_conversations(windows: DataFrame) -> DataFrame:
    """Conversations put together again from their windows.

    Returns ``conv_id``, ``turns`` (array of ``role`` and ``text``), ``targets``
    (all text under the loss masks, in order) and ``formatted_chars``.
    """
    new = F.filter(read_turns(F.col("formatted")), lambda t, i: i >= F.col("context_turns"))
    masked = F.transform("loss", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    part = F.struct("window", new.alias("turns"), F.array_join(masked, "").alias("targets"), F.char_length("formatted").cast("long").alias("chars"))
    whole = windows.groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return whole.select(
        "conv_id",
        F.flatten("parts.turns").alias("turns"),
        F.array_join("parts.targets", "").alias("targets"),
        F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["chars"]).alias("formatted_chars"),
    )
