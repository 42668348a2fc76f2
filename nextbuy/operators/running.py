"""Running counts and medians from stored daily summaries.

A summary holds exact line counts and mergeable sketches of a day's customers, orders
and amounts. A new load of lines adds summaries of its own; the running profile merges
what is stored and reads no line again. Late lines add to the day they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sketch sizes: distinct counts within about 2% and medians within about half a percent of the ranks.
DISTINCT_BITS = 14
QUANTILE_SIZE = 800


def day_summaries(lines: DataFrame) -> DataFrame:
    """One row per day of canonical lines. Summaries of several loads can be put in one table."""
    return lines.groupBy(F.col("date_order_day").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("amount").alias("amounts"),
        F.hll_sketch_agg("customer_id", DISTINCT_BITS).alias("customers"),
        F.hll_sketch_agg("order_id", DISTINCT_BITS).alias("orders"),
        F.kll_sketch_agg_bigint("amount", QUANTILE_SIZE).alias("amount_ranks"),
    )


def running_profile(summaries: DataFrame) -> DataFrame:
    """Per day: lines, distinct customers and orders, and the median amount of that and all earlier days.

    Null amounts don't count; the median is null while there are no others.
    """

    def merged(window=None) -> list:
        parts = {
            "lines": F.sum("lines"),
            "amounts": F.sum("amounts"),
            "customers": F.hll_union_agg("customers"),
            "orders": F.hll_union_agg("orders"),
            "amount_ranks": F.kll_merge_agg_bigint("amount_ranks"),
        }
        return [(part if window is None else part.over(window)).alias(name) for name, part in parts.items()]

    per_day = summaries.groupBy("day").agg(*merged())
    # One row per day of the whole span, however many lines there are.
    so_far = per_day.select("day", *merged(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)))
    median = F.when(F.col("amounts") > 0, F.kll_sketch_get_quantile_bigint("amount_ranks", F.lit(0.5)))
    return so_far.select(
        "day",
        "lines",
        F.hll_sketch_estimate("customers").alias("customers"),
        F.hll_sketch_estimate("orders").alias("orders"),
        median.cast("double").alias("median_amount"),
    )
