"""Places and running totals inside groups of any size: a large group is spread over many tasks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitflow.llm.shared_tables import written

#: Rows of a small table that are sent to every task, some 10 MB; a larger one is joined by key.
BROADCAST_ROWS = 100_000


def same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Whether two tables agree in all the columns; null equals null."""
    return reduce(lambda a, b: a & b, (left[c].eqNullSafe(right[c]) for c in columns))


def to_every_task(small: DataFrame) -> DataFrame:
    """``small`` marked for broadcasting if it has few rows; its rows must be short."""
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small


def running_totals(rows: DataFrame, group: Sequence[str], order: Sequence[str], value: Column, name: str) -> DataFrame:
    """``rows`` with a column ``name``: the sum of ``value`` over the rows before it in its group, by ``order`` (nulls first).

    Rows are dealt out by ranges of group and order.  Each task adds up its own stretch of a group, which then starts from the total of the
    stretches before it.  With a value of 1 the result is the place in the group, from 0.  Rows that tie in all of ``order`` come in any order.
    """
    dealt = rows.withColumn("__value", value.cast("bigint")).repartitionByRange(*group, *order).withColumn("__part", F.spark_partition_id())
    earlier = lambda window, column: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = written(dealt.withColumn("__inside", earlier(Window.partitionBy("__part", *group).orderBy(*order), "__value")), "running-totals")
    stretches = inside.groupBy("__part", *group).agg(F.sum("__value").alias("__total"))
    starts = stretches.withColumn("__start", earlier(Window.partitionBy(*group).orderBy("__part"), "__total")).drop("__total")
    starts = to_every_task(written(starts, "running-totals"))
    return inside.join(starts, same(inside, starts, ["__part", *group])).select(*(inside[c] for c in rows.columns), (F.col("__inside") + F.col("__start")).alias(name))
