"""Chances to come back, on made-up customers with known habits and on the given tables."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from nextbuy.operators import returns
from nextbuy.plans import jobs

START, CUTOFF = dt.date(2019, 5, 1), dt.date(2020, 3, 1)


def simulated(rng, customers, end):
    """Purchase days of customers who each buy on any day with a chance of their own, some of whom stop for good."""
    rows = []
    for c in range(customers):
        chance = rng.choice([0.01, 0.04, 0.15])
        stop = START + dt.timedelta(days=int(rng.integers(30, 800)))
        day = START + dt.timedelta(days=int(rng.geometric(chance)))
        while day <= min(stop, end):
            rows.append((c, day))
            day += dt.timedelta(days=int(rng.geometric(chance)))
    return rows


def chances(spark, rows, end, **options):
    lines = spark.createDataFrame(rows, "customer_id bigint, date_order_day date")
    fitted, facts = returns.fit_return_model(lines, START, CUTOFF, end, **options)
    return fitted, facts, {r["customer_id"]: tuple(r)[2:] for r in fitted.chances(facts).collect()}


def test_chances_are_right_beyond_the_last_day_of_the_data(spark):
    rng, later = np.random.default_rng(6), CUTOFF + dt.timedelta(days=120)
    rows = simulated(rng, 3000, later)
    end = CUTOFF + dt.timedelta(days=40)
    _, _, found = chances(spark, [r for r in rows if r[1] <= end], end)
    next_day = {}
    for c, day in rows:
        if day >= CUTOFF:
            next_day[c] = min(day, next_day.get(c, day))
    for k, horizon in enumerate(returns.HORIZONS):
        came = np.array([c in next_day and (next_day[c] - CUTOFF).days < horizon for c in found])
        chance = np.array([p[k] for p in found.values()])
        assert abs(chance.mean() - came.mean()) < 0.04
        assert ((chance - came) ** 2).mean() < 0.7 * came.var()
    assert all(0 <= a <= b <= c <= 1 for a, b, c in found.values())


def test_own_later_purchases_change_nothing(spark, scratch):
    end = CUTOFF + dt.timedelta(days=50)
    rows = simulated(np.random.default_rng(7), 300, end)
    fitted, facts, before = chances(spark, rows, end)
    one = min(c for c, day in rows if day >= CUTOFF and c in before)
    _, _, after = chances(spark, [r for r in rows if r[0] != one or r[1] < CUTOFF], end)
    assert np.allclose(after[one], before[one], atol=1e-6)
    fitted.save(f"{scratch}/model")
    again = returns.ReturnModel.load(f"{scratch}/model", len(fitted.folds)).chances(facts)
    assert {r["customer_id"]: tuple(r)[2:] for r in again.collect()} == before


def test_no_customers_and_no_days_after_the_cutoff(spark):
    assert chances(spark, [], CUTOFF)[2] == {}
    found = chances(spark, [(1, dt.date(2020, 1, 5)), (2, dt.date(2020, 2, 5))], dt.date(2020, 2, 5))[2]
    assert len(found) == 2 and all(0 <= p <= 1 for row in found.values() for p in row)


def test_chances_beat_the_mean_on_the_given_tables(spark, data_root):
    tables = f"{data_root}/sf0.01"
    came = F.coalesce((F.col("next_day") < "2020-03-31").cast("double"), F.lit(0.0))
    labels = jobs.next_purchase_labels(spark, tables).select("customer_id", came.alias("came"))
    rows = jobs.return_chances(spark, tables).join(labels, "customer_id", "full").collect()
    chance, true = np.array([r["back_30"] for r in rows], float), np.array([r["came"] for r in rows], float)
    assert len(rows) >= 1000 and abs(chance.mean() - true.mean()) < 0.05
    assert ((chance - true) ** 2).mean() < 0.6 * true.var()
