"""Byte-level BPE encoding and decoding of whole texts.

Long texts are cut into overlapping chunks that are pre-tokenised in
parallel. A chunk that starts inside a word begins with wrong pre-tokens, but
soon finds the boundaries that the chunk before it has too. Neighbours are
stitched at the first boundary on which both agree, which leaves pieces that
start and end at pre-token boundaries of the whole text. The pieces are then
encoded on their own, and their ids in a row are those of the whole text.
Where an overlap has no common boundary (one pre-token fills it), the chunks
stay together as one piece. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.text import map_column
from cinerank.sources.store import materialize

#: The pre-token pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
#: How far the end of a chunk can change the pre-tokens before it: the longest fixed alternative and the next character.
_LOOKAHEAD = 4


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default ``RANK_FILE`` in the folder ``TOKENIZER_DIR``.

    It is a small vocabulary that the caller reads once and that travels with the job.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def load_encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "byte_bpe", pat_str=pattern, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
    )


def _starts(text: str, offset: int, pattern: str) -> list[int]:
    """Where pre-tokens start that do not follow white space, counted in the whole text."""
    found = (m.start() for m in regex.finditer(pattern, text))
    return [offset + at for at in found if at and not regex.match(r"\s", text[at - 1])]


def chunk_bounds(length: int, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[tuple[int, int]]:
    """Start and end of each chunk; neighbours share ``overlap`` characters."""
    return [(at, min(length, at + chunk + overlap)) for at in range(0, max(1, length), chunk)]


def _encode_long(long_texts: DataFrame, ranks: bytes, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """``id, row, ids`` of texts longer than a chunk; ``row`` tells apart rows with one id."""

    def cut() -> Callable[[str], tuple]:
        def chunks(text: str) -> tuple:
            bounds = chunk_bounds(len(text), chunk, overlap)
            return ([{"no": i, "start": a, "last": b == len(text), "text": text[a:b]} for i, (a, b) in enumerate(bounds)],)

        return chunks

    def scan() -> Callable[[dict], tuple]:
        def edges(part: dict) -> tuple:
            text, start = part["text"], part["start"]
            found = _starts(text, start, pattern)
            # The share with the chunk before, and the share with the next one up to where its end has no influence.
            head = [at for at in found if at < start + overlap] if part["no"] else []
            tail = [] if part["last"] else [at for at in found if start + chunk < at <= start + len(text) - _LOOKAHEAD]
            return head, tail

        return edges

    kind = "struct<no: int, start: long, last: boolean, text: string>"
    parts = map_column(long_texts, "text", ["id", "row"], f"parts array<{kind}>", cut)
    # Chunks are dealt out one by one, so that one huge text keeps many tasks busy.
    parts = parts.select("id", "row", F.explode("parts").alias("part")).repartition("row", "part.no")
    parts = materialize(parts, "chunks")
    edges = map_column(parts.select("row", "part", F.col("part.no").alias("no")), "part", ["row", "no"], "head array<long>, tail array<long>", scan)
    in_text = Window.partitionBy("row").orderBy("no")
    shared = F.array_min(F.array_intersect("head", F.lag("tail").over(in_text)))
    # A piece begins where two chunks agree. The first chunk's boundaries are true and so are those
    # after each joint; past a chunk that has none, the rest of the text continues the piece.
    earlier = in_text.rowsBetween(Window.unboundedPreceding, 0)
    joints = edges.select("row", "no", F.when(F.col("no") == 0, F.lit(0)).otherwise(shared).alias("begin"))
    joints = joints.withColumn("begin", F.when(F.bool_and(F.col("begin").isNotNull()).over(earlier), F.col("begin")))
    later = in_text.rowsBetween(1, Window.unboundedFollowing)
    joints = joints.select(
        "row",
        "no",
        F.last("begin", ignorenulls=True).over(earlier).alias("begin"),
        F.first("begin", ignorenulls=True).over(later).alias("end"),
    )

    def encode() -> Callable[[dict], tuple]:
        encoding = load_encoding(ranks, pattern)

        def piece(row: dict) -> tuple:
            text, at = [], row["begin"]
            for part in sorted(row["parts"], key=lambda p: p["start"]):
                text.append(part["text"][at - part["start"] :])
                at = part["start"] + len(part["text"])
            whole = "".join(text)
            return (encoding.encode_ordinary(whole if row["end"] is None else whole[: row["end"] - row["begin"]]),)

        return piece

    pieces = (
        parts.withColumn("no", F.col("part.no"))
        .join(joints, ["row", "no"])
        .groupBy("id", "row", "begin", "end")
        .agg(F.collect_list("part").alias("parts"))
        .select("id", "row", "begin", F.struct("begin", "end", "parts").alias("piece"))
    )
    encoded = map_column(pieces, "piece", ["id", "row", "begin"], "ids array<int>", encode)
    in_order = F.array_sort(F.collect_list(F.struct("begin", "ids")))
    return encoded.groupBy("id", "row").agg(in_order.alias("p")).select("id", F.flatten("p.ids").alias("ids"))


def encode(
    df: DataFrame,
    ranks: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = PATTERN,
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """``<id>, ids`` for every row of ``df``: the token ids of the whole text.

    A null or empty text has no tokens. Strings that look like special tokens
    are ordinary text. Rows with a null or repeated id are encoded like others.
    """

    def make() -> Callable[[str], tuple]:
        encoding = load_encoding(ranks, pattern)
        return lambda text: (encoding.encode_ordinary(text),)

    rows = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    is_long: Column = F.length("text") > chunk
    short = map_column(rows.where(~is_long), "text", ["id"], "ids array<int>", make)
    long_texts = rows.where(is_long).withColumn("row", F.monotonically_increasing_id())
    return short.union(_encode_long(long_texts, ranks, pattern, chunk, overlap)).withColumnRenamed("id", id_col)


def decode(df: DataFrame, ranks: bytes, ids_col: str = "ids", into: str = "bytes") -> DataFrame:
    """``df`` plus the bytes that its token ids stand for; null ids stand for no bytes.

    A column that is already named ``into`` is replaced.
    """

    def make() -> Callable[[list[int] | None], tuple]:
        encoding = load_encoding(ranks)
        return lambda ids: (encoding.decode_bytes(ids or []),)

    return map_column(df, ids_col, [c for c in df.columns if c.lower() != into.lower()], f"`{into}` binary", make)


def text_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)
