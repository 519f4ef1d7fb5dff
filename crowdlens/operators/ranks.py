"""Exact running totals within groups of any size.

A window over a whole group passes it through one task. Here the rows are cut into
sampled ranges of (group, order) first, as many as the table needs. Each range adds up
its own rows; a second, small prefix sum adds what the ranges before it hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.session import shared_root

ROWS_PER_RANGE = 500_000


def running_total(rows: DataFrame, group: list[str], order: str, amount: str, name: str,
                  rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``rows`` with ``name``: the sum of ``amount`` over rows of the group that come earlier by ``order``.

    No two rows of a group may share the same ``order``. Null group values are a group
    like any other.
    """
    shared_root(rows.sparkSession)
    rows = rows.checkpoint()  # sampling and counting must see the same rows as the cut
    ranges = -(-rows.count() // rows_per_range) or 1
    # the cut is written too: a repeated task could otherwise sample other borders
    cut = (rows.repartitionByRange(ranges, *group, order).withColumn("_range", F.spark_partition_id())
           .withColumn("_group", F.to_json(F.struct(*group))).checkpoint())
    earlier_ranges = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = cut.groupBy("_group", "_range").agg(F.sum(amount).alias("_sum")).select(
        "_group", "_range", F.coalesce(F.sum("_sum").over(earlier_ranges), F.lit(0)).alias("_before"))
    earlier_rows = Window.partitionBy("_group", "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return cut.join(before, ["_group", "_range"]).withColumn(
        name, F.col("_before") + F.coalesce(F.sum(amount).over(earlier_rows), F.lit(0))).drop("_group", "_range", "_before")
