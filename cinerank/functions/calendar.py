"""Locale- and time-zone-independent calendar columns for DATE values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English short weekday names, Monday first.
WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def day_no(d: Column) -> Column:
    """ISO day of week: 1 = Monday ... 7 = Sunday (null for a null date)."""
    return (F.weekday(d) + F.lit(1)).cast("int")


def weekday_name(d: Column) -> Column:
    """English short weekday name of a date, independent of the JVM locale."""
    return F.when(d.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), day_no(d)))


def month_no(d: Column) -> Column:
    return F.month(d).cast("int")


def month_name(d: Column) -> Column:
    """English month name of a date, independent of the JVM locale."""
    return F.when(d.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), month_no(d)))
