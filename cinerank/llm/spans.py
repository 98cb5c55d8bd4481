"""Marked places of a text, as ``kind, start, end`` in characters with the end exclusive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: int, end: int>>"


def sorted_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans by start, then by their kind's place in ``kinds``, then by end."""
    place = lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, kinds)), s["kind"]), s["end"], s["kind"].alias("kind"))
    return F.transform(
        F.array_sort(F.transform(spans, place)),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
