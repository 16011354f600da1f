"""Document fingerprints from closed syncmers over words.

Scripts that put no spaces between words count by character: every unbroken
stretch that is too long for a word is taken apart.

A run of words is chosen as an anchor when the lowest hash among the shorter
runs inside it lies at its first or last place. The choice depends on those
words alone, so an anchor survives any edit elsewhere, and every stretch of
text has one every few words. Each anchor is joined with its distance to the next
one, so texts match where the same anchors follow each other at the same
distance, wherever in the text that is.

Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words in an anchor. The shorter runs inside it have two words.
ANCHOR_WORDS = 8
#: A text with fewer words may have no anchor left after an edit, so all its words count.
SHORT_TEXT_WORDS = 24
#: A word of up to 24 characters between white space, or else one character of a longer stretch.
WORD = r"(?U)(?<!\S)\S{1,24}(?!\S)|\S"


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.element_at(F.transform(F.array(value), use), 1)


def anchors(text: Column, anchor_words: int = ANCHOR_WORDS) -> Column:
    """The fingerprint of a text: an array of 64-bit values in text order.

    Words are what :data:`WORD` matches. A text with under
    :data:`SHORT_TEXT_WORDS` words gets one value for each word. NULL counts as empty: no values.
    """
    runs = anchor_words - 1  # two-word runs inside an anchor

    def choose(h: Column) -> Column:
        """``h``: hashes of all two-word runs."""

        def anchor(x: Column, i: Column) -> Column:
            last = F.get(h, i + (runs - 1))
            inner = F.least(*[F.get(h, i + k) for k in range(1, runs - 1)])
            chosen = F.least(x, last) <= inner
            return F.when(chosen & last.isNotNull(), F.struct(i.alias("at"), F.xxhash64(x, F.get(h, i + 2), F.get(h, i + 4), last).alias("hash")))

        return _once(F.array_compact(F.transform(h, anchor)), with_distance)

    def with_distance(found: Column) -> Column:
        return F.transform(found, lambda a, i: F.xxhash64(a["hash"], F.coalesce(F.get(found, i + 1)["at"] - a["at"], F.lit(0))))

    def from_words(words: Column) -> Column:
        following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
        pairs = F.slice(F.zip_with(words, following, lambda a, b: F.xxhash64(a, b)), F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
        return F.when(F.size(words) >= max(anchor_words, SHORT_TEXT_WORDS), _once(pairs, choose)).otherwise(F.transform(words, lambda w: F.xxhash64(w)))

    whole = F.coalesce(text, F.lit(""))
    return F.when(whole == "", F.array().cast("array<bigint>")).otherwise(_once(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), from_words))


def as_text(values: Column) -> Column:
    """A fingerprint as text: eight hex digits a value."""
    return F.array_join(F.transform(values, lambda v: F.lpad(F.hex(v.bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the two fingerprints' distinct values that both have, from 0 to 1.

    Two empty fingerprints are alike (1); an empty and a filled one are not (0).
    """

    def compare(s: Column) -> Column:
        either = s["a"] + s["b"]
        return F.when(either == 0, 1.0).otherwise(2 * s["both"] / either)

    sizes = F.struct(
        F.size(F.array_distinct(a)).alias("a"), F.size(F.array_distinct(b)).alias("b"), F.size(F.array_intersect(a, b)).alias("both")
    )
    return _once(sizes, compare)
