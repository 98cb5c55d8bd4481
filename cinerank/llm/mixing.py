"""Mix sources to target weights over the course of a training run.

Each source gets a word budget in proportion to its weight, at most a fixed
number of passes over its documents; what capped sources leave is shared
again by weight. A schedule says how a source's weight changes during the
run. Its integral is the source's cumulative demand: how many of its words
have been asked for by each point of the run. A source's documents queue in
a fixed shuffled order, and inverting the demand at a document's place in the
queue gives the position at which it is trained on. The mix is sorted by it.

Places in the queue come from per-bucket totals and a running sum inside each
bucket, so a source that holds most of the rows is spread over many tasks.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.text import row_key, word_count
from cinerank.sources.store import materialize

WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MAX_PASSES = 2
#: Buckets of each source's queue. A bucket is summed in one task.
BUCKETS = 4096

#: Relative weight of a source at the start and the end of the run; it changes evenly in between.
Schedule = tuple[float, float]
STEADY: Schedule = (1.0, 1.0)
#: Schedules that sources take in turn, as they take the weights: steady, coming in, fading out.
CURRICULUM: tuple[Schedule, ...] = (STEADY, (0.5, 1.5), (1.5, 0.5))


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, mix_share: float = MIX_SHARE, max_passes: int = MAX_PASSES
) -> DataFrame:
    """``source, source_size, target, turn`` from one row per source with ``source, source_size``.

    Sources take the weights in turn, in code point order with null last. The
    budget of ``mix_share`` times all sizes is shared by weight; a source never
    gets more than ``max_passes`` times its size. ``turn`` numbers the sources from 0.

    The table has one row per source, so ordering it takes one small task.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * F.lit(float(max_passes))
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod("turn", F.lit(len(weights))))
    weighed = sizes.withColumn("turn", turn).withColumn("weight", weight).withColumn("cap", cap)
    # Sources reach their caps in the order of cap / weight. Once those before a source
    # are full, the rest is shared by the weights from that source on; the source is
    # full too if its share is above its cap.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    budget = F.sum("source_size").over(everything) * F.lit(mix_share)
    level = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levelled = weighed.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("cap"))
    # Counting a source as full that isn't lowers the level, so the first open source has the highest.
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(shared * F.col("weight"))
    return levelled.select("source", "source_size", target.alias("target"), "turn")


def _position(share: Column, start: Column, end: Column) -> Column:
    """When a source with a linear weight schedule has been asked for ``share`` of its words.

    The integral of the weight up to t is ``start * t + (end - start) * t**2 / 2``;
    this solves it for t in a form that also holds for a steady weight.
    """
    asked = share * (start + end)
    return asked / (start + F.sqrt(F.greatest(start * start + (end - start) * asked, F.lit(0.0))))


def _keyed(df: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """``key, row, text, source``: the rows of ``df`` as the mix sees them."""
    return df.select(
        row_key(df, id_col, text_col, source_col).alias("key"),
        F.struct("*").alias("row"),
        F.col(text_col).alias("text"),
        F.col(source_col).alias("source"),
    )


def _plan(
    keyed: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    mix_share: float = MIX_SHARE,
    max_passes: int = MAX_PASSES,
    curriculum: Sequence[Schedule] = CURRICULUM,
    schedules: Mapping[str, Schedule] | None = None,
) -> DataFrame:
    """``key, size, source_size, target, taken, positions`` for every row; see ``mix``."""
    rows = materialize(
        keyed.select("key", "source", word_count(F.col("text")).alias("size"))
        .withColumn("turn", F.xxhash64("key", F.lit("queue")))
        .withColumn("bucket", F.pmod("turn", F.lit(BUCKETS)).cast("int")),
        "sizes",
    )
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    queue = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = materialize(buckets.withColumn("ahead", F.coalesce(F.sum("bucket_size").over(queue), F.lit(0))), "buckets")
    targets = source_targets(
        buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, mix_share, max_passes
    )
    pair = lambda schedule: F.array(*[F.lit(float(x)) for x in schedule])
    schedule = F.get(F.array(*map(pair, curriculum)), F.pmod("turn", F.lit(len(curriculum))))
    for name, own in (schedules or {}).items():
        schedule = F.when(F.col("source") == name, pair(own)).otherwise(schedule)
    plan = materialize(
        buckets.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .select("b.source", "bucket", "ahead", "source_size", "target", "turn")
        .withColumn("schedule", schedule),
        "plan",
    )
    inside = Window.partitionBy("source", "bucket").orderBy("turn", "key").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = placed.alias("r").join(
        plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.bucket") == F.col("p.bucket"))
    )
    middle = F.col("ahead") + F.col("within") + F.col("size") / 2
    places = F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda turn: middle + turn * F.col("source_size"))
    taken = F.filter(places, lambda place: (F.col("size") > 0) & (place < F.col("target")))
    positions = F.transform(
        taken, lambda place: _position(place / F.col("target"), F.col("schedule")[0], F.col("schedule")[1])
    )
    return joined.select(
        "key",
        "size",
        "source_size",
        "target",
        (F.size(taken) * F.col("size")).cast("long").alias("taken"),
        positions.alias("positions"),
    )


def mix(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **params) -> DataFrame:
    """``<id>, size, source_size, target, taken, positions`` for every row of ``df``.

    Sizes are in words. A document is taken whole, once for each entry of
    ``positions`` (its places in the run, 0 to 1): as often as its place in the
    source's queue falls before the source's target, rounded to the nearer end
    of the document. ``taken`` is its size times that number. A document without
    words is never taken. Equal rows may swap places; the result is the same on
    every run. Null ids and null sources are ordinary values.

    ``params``: ``weights``, ``mix_share``, ``max_passes`` and ``curriculum``
    replace this module's constants; ``schedules`` names the start and end
    weights of single sources, the others take those of ``curriculum`` in turn.
    """
    plan = _plan(_keyed(df, id_col, text_col, source_col), **params)
    return plan.select(F.col("key.id").alias(id_col), "size", "source_size", "target", "taken", "positions")


def in_training_order(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **params) -> DataFrame:
    """The rows of ``df`` that ``mix`` takes, as often as it takes them, sorted by position.

    Of rows with the same id, text and source, one stands for all and is taken
    as often as they are together. Rows without an id take part like others.
    """
    keyed = _keyed(df, id_col, text_col, source_col)
    places = _plan(keyed, **params).select("key", F.explode("positions").alias("at"))
    ordered = keyed.select("row", "key").dropDuplicates(["key"]).join(places, "key")
    return ordered.repartitionByRange("at", "key").sortWithinPartitions("at", "key").select("row.*")


def with_places(df: DataFrame, into: str = "place") -> DataFrame:
    """``df``, read from Parquet files that were written in order, plus each row's number in that order, from 0.

    A column that is already named ``into`` is replaced.
    Reading deals files out by size, so the order of the rows themselves is lost.
    The table of files has one row per file, so ordering it takes one small task.
    """
    files = df.select(F.col("_metadata.file_name").alias("file")).groupBy("file").agg(F.count("*").alias("n"))
    # Files are named by the number of the task that wrote them; a longer name has a higher one.
    earlier = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    ahead = materialize(files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead")), "files")
    kept = F.struct(*[df[f"`{c}`"] for c in df.columns if c.lower() != into.lower()])
    rows = df.select(kept.alias("row"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at"))
    return rows.join(F.broadcast(ahead), "file").select("row.*", (F.col("ahead") + F.col("at")).alias(into))
