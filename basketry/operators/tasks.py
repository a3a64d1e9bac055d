"""How many rows of a large table one task gets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def dealt_out(df: DataFrame, *keys: str, counted: DataFrame | None = None) -> DataFrame:
    """``df`` shuffled by ``keys`` so that a task gets about ``ROWS_PER_TASK`` rows, however large the table is.

    Left alone, Spark merges shuffled partitions by their compressed bytes.
    Narrow rows compress so well that millions end up in one task, which then
    needs gigabytes to sort or hash them.  This suits keys that no large part
    of the rows share.  Where one task could take all rows, Spark decides.

    The rows are counted first, those of ``counted`` if given: a table that
    is cheaper to count and has at least as many.
    """
    return df.repartition(*_tasks(df, counted), *keys)


def ranged_out(df: DataFrame, *keys: str, counted: DataFrame | None = None) -> DataFrame:
    """Like ``dealt_out``, but each task gets a range of ``keys``, as suits a write into folders by the first key."""
    return df.repartitionByRange(*_tasks(df, counted), *keys)


def _tasks(df: DataFrame, counted: DataFrame | None) -> list[int]:
    """The number of tasks, or nothing where Spark may choose it."""
    rows = (df if counted is None else counted).count()
    if rows <= ROWS_PER_TASK:
        return []
    return [max(math.ceil(rows / ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism)]
