"""Comparing two versions of a table row by row, repeated rows included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_diff(current: DataFrame, new: DataFrame, by: Sequence[str]) -> DataFrame:
    """How many rows `new` adds to, removes from and shares with `current`, per value of the `by` columns.

    Rows pair off one to one when all columns are equal, nulls included: a row
    found three times on one side and twice on the other is unchanged twice.
    Equal rows meet in one aggregation that counts them before the shuffle, so
    neither a join nor a hot row gathers copies in one place.
    """
    sides = current.withColumns({"in_current": F.lit(1), "in_new": F.lit(0)}).unionByName(
        new.select(*current.columns).withColumns({"in_current": F.lit(0), "in_new": F.lit(1)})
    )
    rows = sides.groupBy(*current.columns).agg(
        F.sum("in_current").alias("current_rows"), F.sum("in_new").alias("new_rows")
    )
    totals = rows.groupBy(*by).agg(
        F.sum("current_rows").alias("current_rows"), F.sum("new_rows").alias("new_rows"),
        F.sum(F.least("current_rows", "new_rows")).alias("unchanged_rows"),
    )
    return totals.withColumns({
        "removed_rows": F.col("current_rows") - F.col("unchanged_rows"),
        "added_rows": F.col("new_rows") - F.col("unchanged_rows"),
    })
