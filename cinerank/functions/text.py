"""Line-cleaning expressions for raw text inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def drop_trailing_cr(line: Column) -> Column:
    """Remove exactly one carriage return at the very end of a line."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def line_core(line: Column) -> Column:
    """A line without one trailing carriage return and surrounding spaces and tabs."""
    return F.trim(drop_trailing_cr(line), F.lit(" \t"))


def all_digits(s: Column) -> Column:
    """True when ``s`` is one or more decimal digits (false for null)."""
    return F.coalesce(s.rlike(r"\A[0-9]+\z"), F.lit(False))
