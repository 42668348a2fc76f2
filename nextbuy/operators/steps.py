"""Time steps and the sparse step panel.

A time step is a run of ``days_per_step`` *observed* purchase days of the
cohort's history, not a fixed number of calendar days, so quiet periods do
not produce empty steps. The calendar has one row per observed day, so its
size is bounded by the length of the history window whatever the data
volume; that bound is what makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nextbuy.config import DEFAULT, StudyConfig


def step_calendar(history: DataFrame, days_per_step: int = DEFAULT.days_per_step) -> DataFrame:
    """(day, step) for every observed purchase day of ``history``.

    step = floor((rank - 1) / days_per_step) + 1 with days ranked from 1. The
    ranking window is global but runs over distinct days only.
    """
    days = history.select(F.col("date_order_day").alias("day")).distinct()
    rank = F.row_number().over(Window.orderBy("day"))
    return days.select("day", (F.floor((rank - 1) / days_per_step) + 1).cast("int").alias("step"))


def assign_steps(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Tag each history line with the step of the latest calendar day on or before it.

    With the calendar built from the same lines this is an exact day match;
    with a saved calendar, unseen days fall into the step before them, and
    days before its start into the first step. The map from days to steps
    comes from the calendar alone, so the lines are read once; the calendar
    is read several times and should be a written table.
    """
    last = F.date_sub(F.lead("day").over(Window.orderBy("day")), 1)
    spans = calendar.select("day", "step", F.coalesce(last, "day").alias("last"))
    day_step = spans.select(F.explode(F.sequence("day", "last")).alias("_day"), "step")
    start, end = calendar.agg(F.min("day")).scalar(), calendar.agg(F.max("day")).scalar()
    within = history.withColumn("_day", F.greatest(start, F.least(end, "date_order_day")))
    return within.join(day_step, "_day", "left").select(*history.columns, "step")


def latest_calendar(lines: DataFrame, n_steps: int, days_per_step: int = DEFAULT.days_per_step) -> DataFrame:
    """(day, step) of the latest ``n_steps`` steps, counted backwards from the last purchase day.

    The newest step is ``n_steps`` and always full; earlier days are left out.
    """
    days = lines.select(F.col("date_order_day").alias("day")).distinct()
    back = F.floor((F.row_number().over(Window.orderBy(F.desc("day"))) - 1) / days_per_step)
    return days.select("day", (n_steps - back).cast("int").alias("step")).where("step >= 1")


def sparse_panel(stepped: DataFrame) -> DataFrame:
    """One row per (customer_id, step) with at least one line.

    revenue = net amount (negatives included, all-null gives 0); frequency =
    distinct purchase days; qty = units on paid lines (amount > 0), null qty
    counted as 0, null when the cell has no paid line; first_day = earliest
    purchase day in the cell. One aggregate computes all four.
    """
    paid = F.col("amount") > 0
    return stepped.groupBy("customer_id", "step").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("revenue"),
        F.count_distinct("date_order_day").alias("frequency"),
        F.sum(F.when(paid, F.coalesce(F.col("qty"), F.lit(0)))).cast("bigint").alias("qty"),
        F.min("date_order_day").alias("first_day"),
    )


def step_measures(panel: DataFrame) -> DataFrame:
    return panel.select("customer_id", "step", "revenue", "frequency", "qty")


def step_covariates(panel: DataFrame, series: DataFrame, measures=("confirmed", "active", "recovered")) -> DataFrame:
    """Case counts of each cell's first purchase day; null when that day has no report.

    ``series`` holds one row per report day (checked when it is read).
    """
    s = series.select(F.col("date_report").alias("first_day"), *measures)
    return panel.select("customer_id", "step", "first_day").join(s, "first_day", "left").select(
        "customer_id", "step", "first_day", *measures
    )


def with_covariates(panel: DataFrame, series: DataFrame, measures=("confirmed", "active", "recovered")) -> DataFrame:
    """The sparse panel with the first day's case counts attached."""
    s = series.select(F.col("date_report").alias("first_day"), *measures)
    return panel.join(s, "first_day", "left")


def history_for_steps(history: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    return history.where(
        (F.col("date_order_day") > F.lit(config.history_start)) & (F.col("date_order_day") < F.lit(config.cutoff))
    )
