"""Star-scale expressions: range tests, clamping and star classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinerank.schemas import STAR_MAX, STAR_MIN


def in_range(rating: Column, lo: int = STAR_MIN, hi: int = STAR_MAX) -> Column:
    """True for a whole-star rating inside [lo, hi]; null ratings give false."""
    return F.coalesce(rating.between(lo, hi), F.lit(False))


def clamp(p: Column, lo: float = STAR_MIN, hi: float = STAR_MAX) -> Column:
    """Limit a score to [lo, hi], keeping nulls null (unlike least/greatest)."""
    return (
        F.when(p > F.lit(hi), F.lit(float(hi)))
        .when(p < F.lit(lo), F.lit(float(lo)))
        .otherwise(p.cast("double"))
    )


def to_class(p: Column, mode: str = "trunc") -> Column:
    """Turn a clamped score into a whole-star class.

    ``trunc`` rounds down (4.99 is class 4); ``round`` rounds half up
    (2.5 is class 3).
    """
    if mode == "trunc":
        return F.floor(p).cast("int")
    if mode == "round":
        return F.floor(p + F.lit(0.5)).cast("int")
    raise ValueError(f"unknown class mode {mode!r}")

