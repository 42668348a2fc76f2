"""Chances to buy again within a number of days, learned also from customers who have not come back.

A discrete-time hazard model: time after a landmark day is cut into periods of a
few days, and for each period the model gives the chance of a purchase in it if
there was none before. A customer who has not come back counts for every period
that the data cover in full and then drops out (censoring), so waiting customers
are neither ignored nor taken for lost.

Customers are described by binned facts up to the landmark. The fit reads counts
per combination of bins and period, so its size does not grow with the customers,
and their chances come from a small table of one row per combination.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.sources.storage import cut

PERIOD_DAYS = 5
HORIZONS = (30, 60, 90)
PERIODS = max(HORIZONS) // PERIOD_DAYS

#: Lower edges of the bins of each fact; what lies below the first edge, or is unknown, is bin 0.
FACTS = {
    "recency": (7, 14, 30, 60, 120),  # days since the last purchase
    "visits": (2, 3, 5, 9, 17),  # purchase days so far
    "gap": (7, 14, 30, 60),  # usual days between them
    "overdue": (0.5, 1, 1.5, 2.5, 4),  # days since the last purchase, in usual gaps
}


def customer_facts(days: DataFrame, start: dt.date, landmark: dt.date, seed: int, folds: int) -> DataFrame:
    """(customer_id, last_day, fold, bins of FACTS) of customers with a purchase between ``start`` and ``landmark``.

    ``days`` holds distinct (customer_id, day) pairs.
    """
    before = days.where((F.col("day") > F.lit(start)) & (F.col("day") < F.lit(landmark)))
    seen = before.groupBy("customer_id").agg(
        F.max("day").alias("last_day"), F.min("day").alias("first_day"), F.count(F.lit(1)).alias("visits")
    )
    gap = F.datediff("last_day", "first_day") / F.nullif(F.col("visits") - 1, F.lit(0))
    recency = F.datediff(F.lit(landmark), "last_day")
    values = {"recency": recency, "visits": F.col("visits"), "gap": gap, "overdue": recency / gap}

    def binned(value: Column, edges: Sequence[float]) -> Column:
        return sum(F.coalesce((value >= edge).cast("int"), F.lit(0)) for edge in edges)

    return seen.select(
        "customer_id",
        "last_day",
        F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(folds)).cast("int").alias("fold"),
        *[binned(value, FACTS[fact]).alias(fact) for fact, value in values.items()],
    )


def exposure(facts: DataFrame, days: DataFrame, landmark: dt.date, data_end: dt.date, recent: bool) -> DataFrame:
    """Customers per combination of bins, fold and period: ``customers`` without a purchase before it, by ``event``.

    Only periods that lie within the data in full count.
    """
    periods = min(PERIODS, ((data_end - landmark).days + 1) // PERIOD_DAYS)
    after = days.where(F.col("day") >= F.lit(landmark)).groupBy("customer_id").agg(F.min("day").alias("next_day"))
    period = F.floor(F.datediff("next_day", F.lit(landmark)) / PERIOD_DAYS).cast("int")
    groups = ["fold", *FACTS]
    left = (
        facts.join(after, "customer_id", "left")
        .groupBy(*groups, F.when(period < periods, period).alias("back"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    last = F.coalesce("back", F.lit(periods - 1))
    return (
        left.where(F.lit(periods > 0))
        .select("*", F.explode(F.sequence(F.lit(0), last)).alias("period"))
        .groupBy(*groups, "period", F.coalesce(F.col("back") == F.col("period"), F.lit(False)).cast("int").alias("event"))
        .agg(F.sum("customers").alias("customers"))
        .withColumn("recent", F.lit(int(recent)))
    )


def _features() -> Column:
    """One 0/1 value per period and bin, and once more per bin of visits for the recent landmark."""
    flags = [F.col("period") == p for p in range(PERIODS)] + [F.col("recent") == 1]
    for fact, edges in FACTS.items():
        flags += [F.col(fact) == b for b in range(len(edges) + 1)]
    flags += [(F.col("recent") == 1) & (F.col("visits") == b) for b in range(len(FACTS["visits"]) + 1)]
    return array_to_vector(F.array(*[f.cast("double") for f in flags]))


def fit_hazard(exposed: DataFrame) -> LogisticRegressionModel:
    """The chance of a purchase per period from ``exposure`` rows, by maximum likelihood with a small ridge."""
    columns = [*FACTS, "period", "recent", "event", "customers"]
    # Half a customer with and half a customer without a purchase, in no bin: both outcomes exist, whatever the data.
    prior = exposed.sparkSession.range(2).select(
        *[F.lit(-1).alias(c) for c in columns[:-2]], F.col("id").cast("int").alias("event"), F.lit(0.5).alias("customers")
    )
    rows = cut(exposed.select(columns).unionByName(prior).coalesce(1), "exposure")
    total = rows.agg(F.sum("customers")).first()[0]
    regression = LogisticRegression(labelCol="event", weightCol="customers", regParam=1 / total, standardization=False)
    return regression.fit(rows.select(_features().alias("features"), "event", F.col("customers").cast("double")))


@dataclass
class ReturnModel:
    """One hazard model per fold of customers, each fitted without that fold's recent purchases."""

    folds: list[LogisticRegressionModel]

    def save(self, path: str) -> None:
        for fold, fitted in enumerate(self.folds):
            fitted.write().save(f"{path}/fold-{fold}")

    @staticmethod
    def load(path: str, folds: int) -> ReturnModel:
        return ReturnModel([LogisticRegressionModel.load(f"{path}/fold-{fold}") for fold in range(folds)])

    def chances(self, facts: DataFrame) -> DataFrame:
        """(customer_id, last_day, back_30, back_60, back_90) of customers described at the recent landmark."""
        groups = ["fold", *FACTS]
        cells = cut(facts.select(groups).distinct(), "fact-cells").select(
            "*", F.lit(1).alias("recent"), F.explode(F.sequence(F.lit(0), F.lit(PERIODS - 1))).alias("period")
        )
        with_features = cells.withColumn("features", _features())
        hazard = F.least(vector_to_array("probability")[1], F.lit(1 - 1e-12))
        scored = reduce(
            DataFrame.unionByName,
            [
                fitted.transform(with_features.where(F.col("fold") == fold)).select(*groups, "period", hazard.alias("hazard"))
                for fold, fitted in enumerate(self.folds)
            ],
        )
        # Not back within some days: no purchase in any of their periods.
        away = {h: F.sum(F.when(F.col("period") < h // PERIOD_DAYS, F.log1p(-F.col("hazard")))) for h in HORIZONS}
        table = cut(scored.groupBy(*groups).agg(*[(1 - F.exp(a)).alias(f"back_{h}") for h, a in away.items()]), "chances")
        return facts.join(table, groups).select("customer_id", "last_day", *[f"back_{h}" for h in HORIZONS])


def fit_return_model(
    lines: DataFrame, start: dt.date, cutoff: dt.date, data_end: dt.date, seed: int = 42, folds: int = 3
) -> tuple[ReturnModel, DataFrame]:
    """Fit on ``lines`` (customer_id, date_order_day); returns the model and the customers' facts at the cutoff.

    Two landmarks are learned from: the cutoff, followed as far as the data go, and the day one longest horizon before
    it, followed up to the cutoff, which shows how purchases spread over the later periods. A customer's own purchases
    from the cutoff on are left out of the model that gives their chances.
    """
    days = cut(lines.select("customer_id", F.col("date_order_day").alias("day")).distinct(), "customer-days")
    earlier = cutoff - dt.timedelta(days=max(HORIZONS))
    facts = cut(customer_facts(days, start, cutoff, seed, folds), "customer-facts")
    old_facts = customer_facts(days, start, earlier, seed, folds)
    old_days = days.where(F.col("day") < F.lit(cutoff))
    exposed = cut(
        exposure(facts, days, cutoff, data_end, True).unionByName(
            exposure(old_facts, old_days, earlier, cutoff - dt.timedelta(days=1), False)
        ),
        "exposure-cells",
    )
    others = [exposed.where((F.col("recent") == 0) | (F.col("fold") != fold)) for fold in range(folds)]
    return ReturnModel([fit_hazard(rows) for rows in others]), facts
