"""Areas that arrive under a name the history doesn't know.

Names within three edits are found without comparing all of them: cut a known name in
two, and three edits leave one part with at most one. So a name that is near starts or
ends with that part but for one edit, and two texts are one edit apart where dropping a
character makes them equal. Shortened parts are matched by a plain equality join, and
only pairs that share one are compared.

Many names may start or end alike ("... County"). Each known name is therefore cut where
the fewest others share its parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names further apart than this are different names.
MOST_EDITS = 3
#: Known names are cut after two to six eighths of their length.
_EIGHTHS = range(2, 7)
#: Parts that no more names than this share are all equally good.
_FEW = 20


def _start(name: Column, size: Column) -> Column:
    return F.substring(name, F.lit(1), size)


def _end(name: Column, size: Column) -> Column:
    return F.substring(name, F.char_length(name) - size + 1, size)


def _shortened(text: Column, side: str) -> Column:
    """A part whole (``dropped`` 0) and without each of its characters, as hashed keys."""

    def without(i: Column) -> Column:
        rest = F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))
        return F.struct(F.xxhash64(F.lit(side), rest).alias("key"), i.alias("dropped"), F.substring(text, i, F.lit(1)).alias("character"))

    return F.transform(F.sequence(F.lit(0), F.char_length(text)), without)


def _cut_names(known: DataFrame) -> DataFrame:
    """Each name of ``known`` once, with the length ``at`` after which to cut it."""
    length, at = F.char_length("known"), F.col("at")
    places = F.array_distinct(F.array(*[F.ceil(length * i / 8).cast("int") for i in _EIGHTHS]))
    cuts = known.select("known", F.explode(places).alias("at")).select(
        "known",
        "at",
        F.xxhash64(F.lit("start"), _start(F.col("known"), at)).alias("start"),
        F.xxhash64(F.lit("end"), _end(F.col("known"), length - at)).alias("end"),
    )
    shared = cuts.select(F.explode(F.array("start", "end")).alias("part")).groupBy("part").agg(F.count("*").alias("names"))
    shared = shared.where(F.col("names") > _FEW)
    for side in ("start", "end"):
        cuts = cuts.join(shared.select(F.col("part").alias(side), F.col("names").alias(f"same_{side}")), side, "left")
    alike = F.coalesce("same_start", F.lit(0)) + F.coalesce("same_end", F.lit(0))
    best = F.min(F.struct(alike.alias("alike"), F.abs(at * 2 - length).alias("off_centre"), "at"))
    return cuts.groupBy("known").agg(best.alias("best")).select("known", "best.at")


def near_pairs(names: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of ``entity`` and ``known`` name worth comparing, with all that are within reach."""
    size, at = F.char_length("known"), F.col("at")
    parts = F.concat(_shortened(_start(F.col("known"), at), "start"), _shortened(_end(F.col("known"), size - at), "end"))
    right = _cut_names(known.select(F.col("entity").alias("known"))).select("known", F.explode(parts).alias("k"))

    # Part sizes of any known name within reach, give or take the one edit.
    name, length = F.col("entity"), F.char_length("entity")
    least = F.greatest(F.floor((length - MOST_EDITS) / 4).cast("int") - 1, F.lit(0))
    most = F.least(F.ceil((length + MOST_EDITS) * 3 / 4).cast("int") + 1, length)
    of_size = F.transform(
        F.sequence(least, most), lambda n: F.concat(_shortened(_start(name, n), "start"), _shortened(_end(name, n), "end"))
    )
    left = names.select("entity", F.explode(F.flatten(of_size)).alias("n"))

    # Equal parts meet whole only, not once more for each character dropped from both.
    replaced = (F.col("n.dropped") == F.col("k.dropped")) & (F.col("n.character") != F.col("k.character"))
    one_edit = (F.col("n.dropped") == 0) | (F.col("k.dropped") == 0) | replaced
    # Few names have many parts: too many to broadcast, though Spark would judge by the names.
    return left.join(right.hint("merge"), (F.col("n.key") == F.col("k.key")) & one_edit).select("entity", "known")


def nearest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """``entity``, its nearest known name within reach (``name_match``) and their ``distance``.

    Both tables hold distinct names in ``entity``. Ties go to the smallest text;
    names without a match are left out.
    """
    edits = F.levenshtein("entity", "known", MOST_EDITS)
    best = near_pairs(names, known).select("entity", F.struct(edits.alias("distance"), "known").alias("found")).where("found.distance >= 0")
    return best.groupBy("entity").agg(F.min("found").alias("found")).select(
        "entity", F.col("found.known").alias("name_match"), F.col("found.distance").alias("distance")
    )


def resolve_names(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Trace landed areas that the history doesn't know by name.

    One row per distinct ``entity`` and ``code`` of such rows, with the number of
    ``rows``. ``name_match`` is the nearest known name within three edits and
    ``distance`` how far it is; ``code_match`` is a known area with the same code, of
    several the nearest by name. ``known_entity`` is the match by code or, without
    one, by name. What isn't found is NULL.
    """
    known = history.select("entity").distinct()
    unknown = raw.groupBy("entity", "code").agg(F.count("*").alias("rows")).join(known, "entity", "left_anti")
    by_name = nearest_names(unknown.select("entity").where("entity IS NOT NULL").distinct(), known)
    codes = history.where("code IS NOT NULL").select("code", F.col("entity").alias("known")).distinct()
    edits = F.coalesce(F.levenshtein("entity", "known"), F.lit(0))
    by_code = (
        unknown.join(codes, "code", "left")
        .groupBy("entity", "code", "rows")
        .agg(F.min(F.when(F.col("known").isNotNull(), F.struct(edits.alias("edits"), "known"))).alias("found"))
    )
    return by_code.join(by_name, "entity", "left").select(
        "entity", "code", "rows", "name_match", "distance", F.col("found.known").alias("code_match"), F.coalesce("found.known", "name_match").alias("known_entity")
    )
