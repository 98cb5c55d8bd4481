"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint holds one bit per bit position of the shingles' 64-bit hashes:
1 where over half of them have it set. Fingerprints link when they differ in
at most ``max_distance`` bits, and a document's group is everything that it
reaches over links.

Links are found with a pigeonring filter. The 64 bits form a ring of
``max_distance + 1`` segments. For two fingerprints within the distance some
segment starts a chain in which the first l segments differ in at most
``l * max_distance / segments`` bits, for every l. The first segment of that
chain is therefore equal in both, which gives an equi-join key; the longer
chains prune pairs before all bits are compared.

A segment value shared by very many different fingerprints (a large family
of near copies, or a very large corpus) would still make a quadratic number
of pairs. Such values are linked without pairs: fingerprints at most two
bits apart share a neighbour one flipped bit away, so each fingerprint is
joined to the smallest one that has the same neighbour. That costs a fixed
number of rows per fingerprint and finds the same groups.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.components import components
from cinerank.llm.text import map_column, row_key
from cinerank.sources.store import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Different fingerprints of one segment value up to which they are compared in pairs.
PAIRED_MEMBERS = 64
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased, words end at blanks, tabs and line breaks, and a text
    of fewer words than a shingle is one shingle. Repeated shingles count.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(size)))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), "<u8", len(words) - size + 1
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at : at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _segments(count: int) -> list[int]:
    """Bit masks of ``count`` neighbouring segments that cover 64 bits, as signed numbers."""
    edges = [64 * i // count for i in range(count + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _in_chain(differing: Column, start: int, masks: list[int], max_distance: int) -> Column:
    """Whether every chain of segments from ``start`` stays within its share of the distance."""
    holds, seen = F.lit(True), 0
    for length in range(1, len(masks) + 1):
        seen |= masks[(start + length - 1) % len(masks)]
        holds &= F.bit_count(differing.bitwiseAND(F.lit(seen))) <= length * max_distance // len(masks)
    return holds


def links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, paired_members: int = PAIRED_MEMBERS) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``fp`` within ``max_distance`` bits (0 to 2)."""
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    masks = _segments(max_distance + 1)
    if max_distance == 0:
        return fingerprints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    keyed = fingerprints.select(
        "fp",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
        ).alias("k"),
    ).select("fp", "k.part", "k.bits")
    crowded = materialize(keyed.groupBy("part", "bits").count().where(F.col("count") > paired_members), "crowded")
    few = keyed.join(crowded, ["part", "bits"], "left_anti")
    one, other = few.withColumnRenamed("fp", "a"), few.withColumnRenamed("fp", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    chained = F.lit(False)
    for i in range(len(masks)):
        chained |= (F.col("part") == i) & _in_chain(differing, i, masks, max_distance)
    pairs = one.join(other, ["part", "bits"]).where("a < b").where(chained).select("a", "b")

    many = keyed.join(crowded, ["part", "bits"], "left_semi").select("fp").distinct()
    flips = [0, *(1 << i for i in range(63)), -(1 << 63)]
    near = many.select("fp", F.explode(F.transform(F.array(*map(F.lit, flips)), lambda x: F.col("fp").bitwiseXOR(x))).alias("near"))
    if max_distance == 1:
        # One bit apart: one is itself a neighbour of the other.
        stars = near.join(many.select(F.col("fp").alias("near")), "near", "left_semi").select(F.col("fp").alias("a"), F.col("near").alias("b"))
    else:
        least = near.groupBy("near").agg(F.min("fp").alias("b"), F.collect_set("fp").alias("members"))
        stars = least.select(F.explode("members").alias("a"), "b")
    return pairs.union(stars.where("a <> b"))


def near_duplicates(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``<id>, fingerprint, component_id`` for every row of ``df``.

    ``fingerprint`` is 16 lower-case hex digits and ``component_id`` the
    smallest id of the document's group. Null and blank texts have fingerprint
    zero and form a group like any other. A row without an id still links
    others; its group's id is null when no member has one. Repeated rows stay.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = materialize(
        map_column(rows, "text", ["id"], "fp long", lambda: lambda text: (fingerprint(text, shingle_words),)),
        "fingerprints",
    )
    distinct = materialize(marked.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct_fingerprints")
    groups = components(links(distinct.select("fp"), max_distance)).withColumnRenamed("node", "fp")
    rooted = distinct.join(groups, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = materialize(rooted.join(smallest, "root").select("fp", "component_id"), "fingerprint_groups")
    return marked.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **params) -> DataFrame:
    """The rows of ``df``, exactly one from each group of near duplicates.

    The document with the group's smallest id stays, or one without an id where
    no member has one. Documents that share an id but not a group are all kept.
    """
    keyed = df.select(F.struct("*").alias("_row"), row_key(df, id_col, text_col).alias("_key"), F.col(text_col).alias("_text"))
    groups = near_duplicates(keyed, "_key", "_text", **params)
    kept = groups.where(F.col("_key") == F.col("component_id")).select("_key").distinct()
    return keyed.select("_row", "_key").join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*")
