"""Time split and next-purchase labels.

History is ``start < day < cutoff`` (both strict) and future is
``day >= cutoff``. A customer's label is the number of days from their last
history purchase to their first future purchase; it is null when they never
came back and absent when they have no history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.config import DEFAULT, StudyConfig


def split_by_cutoff(lines: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Tag lines 'history' or 'future'; lines on or before the start are dropped."""
    day = F.col("date_order_day")
    period = F.when((day > F.lit(config.history_start)) & (day < F.lit(config.cutoff)), F.lit("history")).when(
        day >= F.lit(config.cutoff), F.lit("future")
    )
    return lines.withColumn("period", period).where(F.col("period").isNotNull())


def history_lines(lines: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    day = F.col("date_order_day")
    return lines.where((day > F.lit(config.history_start)) & (day < F.lit(config.cutoff)))


def history_customers(lines: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct customers with at least one history line."""
    return history_lines(lines, config).select("customer_id").distinct()


def purchase_bounds(lines: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Last history day and first future day, per customer with history.

    One aggregate over the split lines; the day filter reaches the scan.
    """
    split = split_by_cutoff(lines, config)
    hist = F.col("period") == "history"
    return (
        split.groupBy("customer_id")
        .agg(
            F.max(F.when(hist, F.col("date_order_day"))).alias("last_day"),
            F.min(F.when(~hist, F.col("date_order_day"))).alias("next_day"),
        )
        .where(F.col("last_day").isNotNull())
    )


def next_purchase_labels(lines: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Per customer with history: last_day, next_day and next_pur_day (>= 1 or null)."""
    return purchase_bounds(lines, config).withColumn(
        "next_pur_day", F.datediff("next_day", "last_day").cast("int")
    )


def labelled_customers(labels: DataFrame) -> DataFrame:
    """Customers who came back after the cutoff."""
    return labels.where(F.col("next_pur_day").isNotNull())


def churned_customers(labels: DataFrame, profile: DataFrame) -> DataFrame:
    """Customers with history who did not buy again after the cutoff.

    These are the customers the model never scores. ``censored_days`` counts
    the days from their last history purchase to the last order day in the
    data: their wait, if they ever return, is longer than that. ``profile``
    is the per-customer profile of all usable lines (see
    ``cleaning.customer_profile``); the last order day is the largest of its
    per-customer last days, one value to the driver. The customers
    themselves are never collected.
    """
    data_end = profile.agg(F.max("last_day")).first()[0]
    return labels.where(F.col("next_pur_day").isNull()).select(
        "customer_id",
        "last_day",
        F.datediff(F.lit(data_end), F.col("last_day")).cast("int").alias("censored_days"),
    )


def label_histogram(labelled: DataFrame, bin_width: int = 5) -> DataFrame:
    """Labels per bin of ``bin_width`` days; empty bins are absent."""
    start = (F.floor(F.col("next_pur_day") / bin_width) * bin_width).cast("int")
    return (
        labelled.groupBy(start.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .select("bin_start", (F.col("bin_start") + bin_width - 1).cast("int").alias("bin_end"), "customers")
    )


def monthly_retention(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: customers of that first month, and how many of them bought again.

    Lines are reduced to one row per customer and month before anything else.
    """
    months = lines.select("customer_id", F.trunc("date_order_day", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id")).alias("first_month")
    active = (
        months.select("month", first)
        .groupBy("first_month", F.months_between("month", "first_month").cast("int").alias("months_later"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    # Everyone is active in their first month.
    customers = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("first_month"))
    return active.withColumn("customers", customers).select(
        "first_month", "months_later", "customers", "active", (F.col("active") / F.col("customers")).alias("share")
    )
