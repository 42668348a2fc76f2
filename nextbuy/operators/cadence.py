"""Buying rhythm and the removal of strictly periodic buyers.

Customers who buy on a perfectly regular weekly rhythm are easy to predict
and would dominate the model, so the study leaves them out. The windows here
run over distinct (customer, week) pairs, so no window group can be larger
than the number of weeks in the data, however many lines a customer has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nextbuy.config import DEFAULT, StudyConfig
from nextbuy.functions.columns import week_index


def active_weeks(lines: DataFrame, week_mode: str = "study") -> DataFrame:
    """Distinct (customer_id, week_index) pairs.

    ``week_mode="study"`` is (year - smallest year) * 52 + ISO week, mixing
    calendar year with ISO week as the study does. ``"continuous"`` counts
    whole weeks since 1970 (Monday-based) and has no year-end jumps.
    """
    day = F.col("date_order_day")
    if week_mode == "study":
        min_year = lines.agg(F.min(F.year("date_order_day"))).scalar()
        idx = week_index(day, min_year)
    elif week_mode == "continuous":
        idx = F.floor((F.unix_date(day) + 3) / 7).cast("int")
    else:
        raise ValueError("week_mode must be 'study' or 'continuous'")
    return lines.select("customer_id", idx.alias("week_index")).distinct()


def week_gaps(weeks: DataFrame) -> DataFrame:
    """Gap to the customer's previous active week; null on the first."""
    w = Window.partitionBy("customer_id").orderBy("week_index")
    return weeks.select(
        "customer_id", "week_index", (F.col("week_index") - F.lag("week_index").over(w)).cast("int").alias("gap")
    )


def cadence_stats(gaps: DataFrame) -> DataFrame:
    """Active weeks and the sample standard deviation of the gaps, per customer."""
    return gaps.groupBy("customer_id").agg(
        F.count("week_index").alias("active_weeks"),
        F.stddev_samp("gap").alias("gap_std"),
    )


def flag_periodic(cadence: DataFrame, labelled: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Labelled customers with enough active weeks and a constant gap of any size."""
    regular = (F.col("active_weeks") >= config.periodic_min_weeks) & (
        F.col("gap_std") <= config.periodic_max_std + config.periodic_std_eps
    )
    return cadence.where(regular).select("customer_id").join(labelled.select("customer_id"), "customer_id", "left_semi")


def select_cohort(labelled: DataFrame, periodic: DataFrame) -> DataFrame:
    """Labelled customers that are not periodic buyers."""
    return labelled.join(periodic, "customer_id", "left_anti")


def _strongest_period(days: np.ndarray, shortest: int, longest: int) -> tuple[int | None, float | None]:
    """The lag at which purchase days repeat best, and the autocorrelation there."""
    days = np.sort(days) - days.min()
    span = int(days[-1]) + 1
    # A day early or late is still in rhythm.
    bought = np.zeros(span + 2)
    for shift in range(3):
        bought[days + shift] = 1
    centred = bought[1:-1] - bought[1:-1].mean()
    spread, lags = centred @ centred, range(shortest, min(longest, span // 2) + 1)
    if not len(lags) or spread < 1e-9:
        return None, None
    strength = np.array([centred[:-lag] @ centred[lag:] for lag in lags]) / spread
    return lags[int(np.argmax(strength >= strength.max() - 1e-9))], float(strength.max())


def purchase_rhythm(
    lines: DataFrame, cadence: DataFrame, least_weeks: int = DEFAULT.periodic_min_weeks, shortest: int = 7, longest: int = 45
) -> DataFrame:
    """(customer_id, days, period, strength) of customers with enough active weeks.

    ``period`` is the whole number of days after which a customer's purchases repeat most strongly, allowing for a day
    either way; it also shows alternating, monthly and slightly irregular rhythms. A customer has at most one
    row per calendar day, so their days fit in one array.
    """

    @F.pandas_udf("period int, strength double")
    def rhythm(days: pd.Series) -> pd.DataFrame:
        found = [_strongest_period(np.asarray(d), shortest, longest) for d in days]
        return pd.DataFrame(found, columns=["period", "strength"]).astype({"period": "Int32", "strength": "float64"})

    regulars = cadence.where(F.col("active_weeks") >= least_weeks)
    days = lines.groupBy("customer_id").agg(F.collect_set(F.unix_date("date_order_day")).alias("days"))
    found = days.join(regulars, "customer_id", "left_semi").withColumn("rhythm", rhythm("days"))
    return found.select("customer_id", F.size("days").cast("bigint").alias("days"), "rhythm.period", "rhythm.strength")
