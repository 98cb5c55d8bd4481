"""Pairs of titles that a few typing errors turn into each other.

A title is cut into one piece more than the errors allowed, so one piece at
least survives them, moved by no more places than there are errors. Joining
pieces of one side with the same places of the other finds every such pair;
only these candidates are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def comparable(title: Column) -> Column:
    """The title without spaces at its ends and with A to Z in lower case."""
    return F.translate(F.trim(title), _UPPER, _LOWER)


def _pieces(length: Column, n: int) -> Column:
    """``no, start, size`` of the ``n`` pieces of a text; the last ones are a character longer if they must be."""
    size = F.floor(length / n).cast("int")
    longer = n - length % n

    def piece(no: Column) -> Column:
        start = no * size + F.greatest(no - longer, F.lit(0))
        return F.struct(no.alias("no"), start.alias("start"), (size + (no >= longer).cast("int")).alias("size"))

    return F.transform(F.array(*map(F.lit, range(n))), piece)


def _keys_of(text: Column, edits: int) -> Column:
    """The pieces of a text, each with the text's length and its number."""
    length = F.char_length(text)
    return F.transform(
        _pieces(length, edits + 1),
        lambda p: F.struct(length.alias("length"), p["no"].alias("no"), text.substr(p["start"] + 1, p["size"]).alias("piece")),
    )


def _keys_near(text: Column, edits: int) -> Column:
    """The keys that any text within ``edits`` of this one has at least one of."""
    length = F.char_length(text)

    def at_places(other: Column, p: Column) -> Column:
        places = F.sequence(F.greatest(p["start"] - edits, F.lit(0)), p["start"] + edits)
        return F.transform(
            F.filter(places, lambda at: at + p["size"] <= length),
            lambda at: F.struct(other.alias("length"), p["no"].alias("no"), text.substr(at + 1, p["size"]).alias("piece")),
        )

    lengths = F.sequence(F.greatest(length - edits, F.lit(0)), length + edits)
    keys = F.transform(lengths, lambda other: F.flatten(F.transform(_pieces(other, edits + 1), lambda p: at_places(other, p))))
    return F.array_distinct(F.flatten(keys))


def near_matches(few: DataFrame, many: DataFrame, edits: int = 2) -> DataFrame:
    """``a, b, distance`` for each pair of different or equal texts at most ``edits`` insertions, deletions or replacements apart.

    Both tables have one column of texts; repeats count once and nulls match
    nothing. ``few`` should be the smaller table, as it makes more keys.
    """
    a, b = few.toDF("a").dropna().distinct(), many.toDF("b").dropna().distinct()
    near = a.select("a", F.explode(_keys_near(F.col("a"), edits)).alias("key"))
    pieces = b.select("b", F.explode(_keys_of(F.col("b"), edits)).alias("key"))
    distance = F.levenshtein("a", "b", edits)
    return near.join(pieces, "key").select("a", "b", distance.alias("distance")).where("distance >= 0").distinct()
