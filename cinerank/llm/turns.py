"""Conversations as one row each, with their turns in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gather(rows: DataFrame, id_col: str = "conv_id", keep: Column | None = None) -> DataFrame:
    """``<id>, turns`` for every conversation: an array of ``turn, role, text`` by turn, those without one first.

    Rows of one turn are ordered by role and text. Rows for which ``keep`` is
    not true are left out, yet their conversation stays, if need be without
    turns. Rows without an id belong to no conversation. A conversation is the
    unit of work here, so its texts must fit in a task.
    """
    turn = F.struct("turn", "role", "text")
    turns = F.collect_list(turn if keep is None else F.when(keep, turn))
    return rows.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.sort_array(turns).alias("turns"))
