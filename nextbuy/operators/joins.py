"""Positions in a total order without a one-task sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add a zero-based position in the total order ``order`` without one-task sorting.

    The rows are range-partitioned and sorted, checkpointed so the layout
    cannot change between passes, then each row's position is its
    partition's starting offset plus its index inside the partition. Only
    one count per partition reaches a single task.
    """
    # Persist first so the reliable checkpoint writes the sorted rows
    # without sorting them a second time.
    sorted_rows = df.orderBy(*order).persist()
    ordered = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(rank_col, (F.col("_offset") + F.col("_idx")).cast("bigint"))
    return out.drop("_pid", "_idx", "_offset")
