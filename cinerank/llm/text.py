"""Helpers shared by the text operators: words, and Python functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows that a worker turns into Python objects at once.
SLICE_ROWS = 512

#: Lower-cases A-Z, keeps digits and every byte of a non-ASCII character, blanks the rest.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words of ASCII letters and digits and any non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blank, tab and line breaks; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def row_key(df: DataFrame, id_col: str, *others: str) -> Column:
    """A key that only rows with the same id and the same ``others`` share.

    It tells rows apart that lack an id or repeat one. Keys sort by id, those without one last.
    """
    id_type = df.select(id_col).schema[0].dataType.simpleString()
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(*others).alias("content"))
    # Keys that were written and read again have nullable fields. With the same type here, joins
    # compare keys as they are and rows keep their partitions.
    return key.cast(f"struct<unnamed: boolean, id: {id_type}, content: bigint>")


def map_column(
    df: DataFrame, column: str, keep: Sequence[str], fields: str, make: Callable[[], Callable[[object], tuple]]
) -> DataFrame:
    """The columns ``keep`` of each row beside what a Python function makes of ``column``.

    ``make`` runs once per task and returns the function; ``fields`` is the
    schema of its tuples. Rows travel in Arrow batches, which Spark bounds in
    bytes, and become Python objects a slice at a time.
    """
    added = T.StructType.fromDDL(fields)
    types = [f.type for f in to_arrow_schema(added)]
    names = [*keep, *added.names]
    width = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = make()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                made = zip(*[fn(x) for x in part.column(width).to_pylist()])
                arrays = [pa.array(values, kind) for values, kind in zip(made, types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:width], *arrays], names)

    schema = T.StructType([*df.select(*keep).schema.fields, *added.fields])
    return df.select(*keep, F.col(column).alias("_value")).mapInArrow(run, schema)
