"""Abnormal-buyer rules and line cleaning.

Each rule flags a whole customer from their usable lines over the whole
time span. All five rules are answered from one per-customer profile, built
in two pre-aggregated steps (orders and days, then customer), so a customer
with a huge share of the lines is reduced map-side before any shuffle.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nextbuy.config import DEFAULT, StudyConfig

RULES = ["single_day", "sustained_heavy", "high_order_rate", "bulk_line", "bulk_day"]


def daily_quantity(lines: DataFrame) -> DataFrame:
    """Units per customer and purchase day; null qty is skipped, all-null gives 0."""
    return lines.groupBy("customer_id", F.col("date_order_day").alias("day")).agg(
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("qty_total")
    )


def order_cells(lines: DataFrame) -> DataFrame:
    """Lines summed up per (customer, order, day), which is all that the rules read of them."""
    return lines.groupBy("customer_id", "order_id", "date_order_day").agg(
        F.sum("qty").alias("qty_sum"),
        F.max("qty").alias("max_line_qty"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def merge_cells(cells: DataFrame) -> DataFrame:
    """Cells of several loads of lines as if they had come in one."""
    return cells.groupBy("customer_id", "order_id", "date_order_day").agg(
        F.sum("qty_sum").alias("qty_sum"), F.max("max_line_qty").alias("max_line_qty"), F.sum("n_lines").alias("n_lines")
    )


def customer_profile(lines: DataFrame) -> DataFrame:
    """Per customer: orders, days, rate, largest line, largest day, line count.

    ``lines`` are canonical lines; repeated rows each count toward sums but
    never toward the distinct counts. The lines are read once and reduced
    map-side to one row per order and one per day of a customer, so a customer
    holding a large share of the lines is already collapsed before the shuffles.
    """
    of_day = F.grouping("date_order_day") == 0
    orders_and_days = lines.groupingSets(
        [["customer_id", "order_id"], ["customer_id", "date_order_day"]], "customer_id", "order_id", "date_order_day"
    ).agg(
        (~of_day).cast("int").alias("new_orders"),
        F.when(of_day, F.coalesce(F.sum("qty"), F.lit(0))).alias("qty_total"),
        F.max("qty").alias("max_line_qty"),
        F.when(of_day, F.count(F.lit(1))).alias("n_lines"),
    )
    return profile_of_days(orders_and_days)


def customer_days(cells: DataFrame) -> DataFrame:
    """``order_cells`` summed up per customer and day.

    Each order is counted on its first day (a window over one order's cells,
    i.e. over the days it spans), so days and distinct orders come out of one roll-up.
    """
    first_day = F.row_number().over(Window.partitionBy("customer_id", "order_id").orderBy("date_order_day")) == 1
    return (
        cells.withColumn("new_order", first_day.cast("int"))
        .groupBy("customer_id", "date_order_day")
        .agg(
            F.coalesce(F.sum("qty_sum"), F.lit(0)).alias("qty_total"),
            F.max("max_line_qty").alias("max_line_qty"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("new_order").alias("new_orders"),
        )
    )


def profile_of_days(days: DataFrame) -> DataFrame:
    """``customer_profile`` from ``customer_days``; rows without a ``qty_total`` hold orders only."""
    return (
        days.groupBy("customer_id")
        .agg(
            F.sum("new_orders").alias("orders"),
            F.count("qty_total").alias("days"),
            F.max("qty_total").alias("max_day_qty"),
            F.max("max_line_qty").alias("max_line_qty"),
            F.sum("n_lines").alias("lines"),
            F.max("date_order_day").alias("last_day"),
        )
        .select(
            "customer_id",
            "orders",
            "days",
            (F.col("orders") / F.col("days")).cast("double").alias("rate"),
            "max_line_qty",
            "max_day_qty",
            "lines",
            "last_day",
        )
    )


def customer_activity(lines: DataFrame) -> DataFrame:
    """Distinct orders, distinct purchase days and orders per day, per customer."""
    return customer_profile(lines).select("customer_id", "orders", "days", "rate")


def with_rule_flags(profile: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Add one boolean column per rule (named after ``RULES``) to a profile."""
    c = config
    return profile.select(
        "*",
        (F.col("days") < c.min_days).alias("single_day"),
        ((F.col("rate") > c.heavy_rate) & (F.col("days") > c.heavy_days)).alias("sustained_heavy"),
        (F.col("rate") > c.high_rate).alias("high_order_rate"),
        F.coalesce(F.col("max_line_qty") > c.max_line_qty, F.lit(False)).alias("bulk_line"),
        (F.col("max_day_qty") > c.max_day_qty).alias("bulk_day"),
    )


def flag_rule(lines: DataFrame, rule: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Customers flagged by one rule, one row each."""
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule}; expected one of {RULES}")
    return with_rule_flags(customer_profile(lines), config).where(F.col(rule)).select("customer_id")


# The rules below read less than a whole profile, so they shuffle less when asked for alone.


def flag_single_day(lines: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    days = lines.select("customer_id", "date_order_day").distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("days"))
    return days.where(F.col("days") < config.min_days).select("customer_id")


def flag_sustained_heavy(lines: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    return flag_rule(lines, "sustained_heavy", config)


def flag_high_order_rate(lines: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    return flag_rule(lines, "high_order_rate", config)


def flag_bulk_line(lines: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    return lines.where(F.col("qty") > config.max_line_qty).select("customer_id").distinct()


def flag_bulk_day(lines: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    return daily_quantity(lines).where(F.col("qty_total") > config.max_day_qty).select("customer_id").distinct()


def normal_customers(flagged_profile: DataFrame, rules: list[str] = RULES) -> DataFrame:
    """Customers flagged by none of ``rules``, with their line count."""
    keep = ~reduce(operator.or_, [F.col(r) for r in rules])
    return flagged_profile.where(keep).select("customer_id", "lines")


def clean_lines(
    lines: DataFrame, config: StudyConfig = DEFAULT, rules: list[str] = RULES, profile: DataFrame | None = None
) -> DataFrame:
    """Every line of customers flagged by none of ``rules``; repeats kept.

    Each rule reads one customer's lines only, so rule order cannot change
    the survivors.
    """
    flagged = with_rule_flags(profile if profile is not None else customer_profile(lines), config)
    keep = normal_customers(flagged, rules)
    return lines.join(keep, "customer_id", "left_semi").select(*lines.columns)


def cleaning_funnel(lines: DataFrame, config: StudyConfig = DEFAULT, profile: DataFrame | None = None) -> DataFrame:
    """Per rule: customers flagged, newly removed and remaining.

    Rule 1 runs on all customers, rules 2 and 3 both on rule 1's survivors,
    rule 4 on the survivors of rules 1-3 and rule 5 on those of rules 1-4.
    flagged and newly removed are reported separately, so customers caught
    by both rule 2 and rule 3 are not counted twice as removed.
    """
    f = with_rule_flags(profile if profile is not None else customer_profile(lines), config)
    s1, s2, s3, s4, s5 = (F.col(r) for r in RULES)
    after1 = ~s1
    after2 = after1 & ~s2
    after3 = after2 & ~s3
    after4 = after3 & ~s4
    after5 = after4 & ~s5
    counts = f.agg(
        F.count_if(s1).alias("f1"),
        F.count_if(s1).alias("n1"),
        F.count_if(after1).alias("r1"),
        F.count_if(after1 & s2).alias("f2"),
        F.count_if(after1 & s2).alias("n2"),
        F.count_if(after2).alias("r2"),
        F.count_if(after1 & s3).alias("f3"),
        F.count_if(after2 & s3).alias("n3"),
        F.count_if(after3).alias("r3"),
        F.count_if(after3 & s4).alias("f4"),
        F.count_if(after3 & s4).alias("n4"),
        F.count_if(after4).alias("r4"),
        F.count_if(after4 & s5).alias("f5"),
        F.count_if(after4 & s5).alias("n5"),
        F.count_if(after5).alias("r5"),
    )
    steps = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("step"),
                F.lit(rule).alias("rule"),
                F.col(f"f{i + 1}").alias("flagged"),
                F.col(f"n{i + 1}").alias("newly_removed"),
                F.col(f"r{i + 1}").alias("remaining"),
            )
            for i, rule in enumerate(RULES)
        ]
    )
    return counts.select(F.inline(steps)).select(
        F.col("step").cast("int"),
        "rule",
        F.col("flagged").cast("bigint"),
        F.col("newly_removed").cast("bigint"),
        F.col("remaining").cast("bigint"),
    )
