"""Gap-free row numbers in a stated total order, without a single-partition sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order keys and sorted within
each partition; each row's position inside its partition is recorded and
the table written once (range boundaries are sampled, so the partitioning
must be fixed before it is counted). Per-partition counts, a table with one
row per partition, give each partition's offset; a broadcast join adds it.
A random final sort key spreads a long run of ties over several
partitions; within the order they still take consecutive numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.joins import small_side
from cinerank.sources.store import TableStore, work_root

_POS_BITS = 33


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column],
    col: str = "row_no",
    num_partitions: int | None = None,
    store: TableStore | None = None,
) -> DataFrame:
    """``df`` plus ``col`` numbered 1..N in ``order_by`` order."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = store or TableStore(spark, work_root(spark, "row_index"))
    # A random last key lets the range partitioner split a run of rows that
    # tie on every order key (exact copies) over several partitions; ties may
    # take their consecutive numbers in any order, and the positions are
    # fixed by the write below.
    keys = [*order_by, F.col("_tie")]
    ranged = df.withColumn("_tie", F.rand(17)).repartitionByRange(n, *keys).sortWithinPartitions(*keys).drop("_tie")
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _POS_BITS)
    )
    store.write(tagged, "positioned_rows")
    fixed = store.read("positioned_rows")
    counts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = small_side(counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    numbered = fixed.join(offsets, "_pid").withColumn(
        col, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint")
    )
    return numbered.drop("_pid", "_local", "_offset")


def zip_rows(
    a: DataFrame, b: DataFrame, order_a: Sequence[Column], order_b: Sequence[Column], col: str = "row_no"
) -> DataFrame:
    """Pair row i of ``a`` with row i of ``b``, each numbered in its stated order."""
    return with_row_index(a, order_a, col).join(with_row_index(b, order_b, col), col)
