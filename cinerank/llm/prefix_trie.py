"""The trie of conversations that start alike, with totals for each node.

Every conversation becomes a path of short codes, one for each turn, and the
paths are sorted over range partitions, the shards. Sorted neighbours share
their first nodes, so a shard finishes its nodes in one pass and holds no more
than its own part of the trie. Only nodes that a cut between shards runs
through are left over. They lie on the splitter paths: what the last
conversation before a cut and the first one after it share. Each shard has
these paths at its ends, so two depths for each cut describe the skeleton that
they form; this small list is broadcast. Shards return partial totals for
skeleton nodes. What counts once for a node, such as the node itself, is
counted by its first or last shard only, so that plain sums combine the parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cinerank.llm.text import SLICE_ROWS, map_column
from cinerank.operators.joins import small_side
from cinerank.sources.store import checkpoint_root, materialize

#: Bytes of a turn's code: a digest of its role and text, then the length of the text.
_DIGEST, _CODE = 16, 20
_EMITTED_ROWS = 8192
_PART = (
    "first int, depth long, parent_first int, parent_conv_id long, conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, shard int, ends string"
)


def turn_path(turns: Column) -> Column:
    """The codes of ``turns`` in a row; paths sort and share prefixes like the conversations."""

    def code(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
        return F.concat(F.substring(digest, 1, 2 * _DIGEST), F.lpad(F.hex(F.octet_length(text)), 2 * (_CODE - _DIGEST), "0"))

    return F.unhex(F.array_join(F.transform(turns, code), ""))


def shared_depth(a: bytes, b: bytes) -> int:
    """Number of turns that two paths have in common at their start."""
    low, high = 0, min(len(a), len(b)) // _CODE
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * _CODE] == b[: middle * _CODE] else (low, middle - 1)
    return low


class _Node:
    """Totals of an open node: what its shard has seen of it so far."""

    __slots__ = ("first", "length", "least", "n_convs", "n_children", "n_leaves", "saved", "childless", "ends", "waiting")

    def __init__(self, first: int, length: int):
        self.first, self.length, self.least = first, length, None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.childless, self.ends, self.waiting = True, [], []

    def join(self, least: int, n_convs: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.n_convs += n_convs


class _Shard:
    """Folds the sorted conversations of one shard into nodes.

    ``cuts`` has, for each shard in order, the depth it shares with the shard
    before it (-1 for none) and the depth that all of it shares.
    """

    def __init__(self, shard: int, cuts: list[tuple[int, int, int]]):
        self.shard = shard
        self.at = next(i for i, cut in enumerate(cuts) if cut[0] == shard)
        self.cuts = cuts
        self.shared_after = cuts[self.at + 1][1] if self.at + 1 < len(cuts) else -1
        self.open: list[_Node] = []
        self.path = b""
        self.out: list[tuple] = []

    def _first_shard(self, depth: int) -> int:
        """Where the node at ``depth`` of this shard's first path begins."""
        at = self.at
        while self.cuts[at][1] >= depth:
            at -= 1
            if self.cuts[at][2] < depth:
                break
        return at

    def add(self, path: bytes, conv_id: int) -> None:
        starting = not self.open
        depth = 0 if starting else shared_depth(self.path, path) + 1
        while len(self.open) > depth:
            self._close(False)
        for at in range(len(self.open), len(path) // _CODE + 1):
            length = int.from_bytes(path[at * _CODE - _CODE + _DIGEST : at * _CODE], "big") if at else 0
            self.open.append(_Node(self._first_shard(at) if starting else self.at, length))
        self.path = path
        self.open[-1].join(conv_id, 1)
        self.open[-1].ends.append(str(conv_id))

    def _close(self, ending: bool) -> None:
        depth = len(self.open) - 1
        node = self.open.pop()
        parent = self.open[-1] if self.open else None
        continues = ending and depth <= self.shared_after
        begins = node.first == self.at
        # Conversations that end at a node sort before those that go on, so its last shard sees whether any do.
        node.n_leaves += node.childless and not continues
        node.saved += (node.n_convs - begins) * node.length
        if parent:
            parent.join(node.least, node.n_convs)
            parent.n_children += begins
            parent.n_leaves += node.n_leaves
            parent.saved += node.saved
            parent.childless = False
        skeleton = continues or not begins
        ends = ",".join(node.ends)
        totals = (node.least, node.n_convs, node.n_children, node.n_leaves, node.saved)
        if skeleton:
            row = (node.first, depth, *totals, self.shard, ends)
        else:
            row = (None, depth, *totals, self.shard, hashlib.sha256(ends.encode()).hexdigest())
        for child in node.waiting:
            self._emit(child, node.first if skeleton else None, None if skeleton else node.least)
        # A node's row names its parent's smallest member, which is known when the parent is complete.
        if parent is None or parent.first < self.at:
            self._emit(row, parent and parent.first, None)
        else:
            parent.waiting.append(row)

    def _emit(self, row: tuple, parent_first: int | None, parent_conv_id: int | None) -> None:
        self.out.append((*row[:2], parent_first, parent_conv_id, *row[2:]))

    def finish(self) -> None:
        while self.open:
            self._close(True)


def _cut_depths(shards: DataFrame) -> list[tuple[int, int, int]]:
    """Shard, depth shared with the one before, and depth shared within it: one entry for each partition."""
    ends = shards.withColumn("shard", F.spark_partition_id()).groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    before = F.lag("last").over(Window.orderBy("shard"))
    paths = ends.select("shard", F.struct(before.alias("before"), "first", "last").alias("paths"))

    def make():
        return lambda p: (-1 if p["before"] is None else shared_depth(p["before"], p["first"]), shared_depth(p["first"], p["last"]))

    return sorted(tuple(r) for r in map_column(paths, "paths", ["shard"], "before int, within int", make).collect())


def _batches(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), schema.types)], schema.names)


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row for each distinct start of the conversations, given as ``turns.gather`` returns them.

    A node stands for the first ``depth`` turns (role and text; null counts as
    empty) of its members. ``conv_id`` is its smallest member and
    ``parent_conv_id`` its parent's. ``n_children`` counts the nodes one turn
    longer and ``n_leaves`` the childless nodes from here on. ``saved_tokens``
    is what a cache of shared starts saves from here on, in bytes of text.
    ``ends_sha256`` is a digest of the ids of the members that end here. The
    root has depth 0; without conversations there is no node. Ids are whole numbers.
    """
    spark = conversations.sparkSession
    checkpoint_root(spark)
    paths = conversations.select(F.col(id_col).cast("long").alias("conv_id"), turn_path(F.col("turns")).alias("path"))
    keys = ["path", "conv_id"]
    # Range bounds are sampled; the checkpoint fixes shards and their order.
    shards = paths.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint()
    cuts = _cut_depths(shards)

    schema = to_arrow_schema(T.StructType.fromDDL(_PART))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                shard = shard or _Shard(TaskContext.get().partitionId(), cuts)
                for conv_id, path in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    shard.add(path, conv_id)
                if len(shard.out) >= _EMITTED_ROWS:
                    yield _batches(shard.out, schema)
                    shard.out = []
        if shard:
            shard.finish()
            yield _batches(shard.out, schema)

    parts = materialize(shards.mapInArrow(fold, _PART), "trie_parts")
    skeleton = materialize(_combined(parts.where("first IS NOT NULL")), "trie_skeleton")
    nodes = parts.where("first IS NULL").drop("shard").union(skeleton)
    above = small_side(skeleton.select(F.col("first").alias("parent_first"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above")))
    return nodes.join(above, ["parent_first", "depth"], "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.col("ends").alias("ends_sha256"),
    )


def _combined(parts: DataFrame) -> DataFrame:
    """The skeleton nodes: sums of their shards' totals, and one digest of all ids that end there.

    The ids of a node stream through its task in order; they are never held together.
    """
    node = ["first", "depth"]
    totals = parts.groupBy(*node).agg(
        F.first("parent_first").alias("parent_first"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, found = None, hashlib.sha256()
        done = lambda: pa.RecordBatch.from_pydict({"first": pa.array([now[0]], pa.int32()), "depth": [now[1]], "ends": [found.hexdigest()]})
        for batch in batches:
            for at in range(batch.num_rows):
                first, depth, ends = (column[at].as_py() for column in batch.columns)
                if now != (first, depth):
                    if now:
                        yield done()
                    now, found = (first, depth), hashlib.sha256(ends.encode())
                elif ends:
                    # Members that end at a node come first, so the parts before this one have some too.
                    found.update(f",{ends}".encode())
        if now:
            yield done()

    ids = parts.select(*node, "shard", "ends").repartition(*node).sortWithinPartitions(*node, "shard")
    return totals.join(ids.select(*node, "ends").mapInArrow(digest, "first int, depth long, ends string"), node)
