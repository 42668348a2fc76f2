"""Rhythms, error bars, ranges, running counts and contact lists against plain computations."""

import datetime as dt

import numpy as np
import pytest
from helpers import duck, line, lines_df
from pyspark.sql import functions as F

from nextbuy.config import DEFAULT
from nextbuy.operators import cadence, evaluation, intervals, refunds, running
from nextbuy.plans import jobs, study
from nextbuy.sources.order_lines_sql import USABLE_LINES


def plain_rhythm(days):
    """(period, strength) by sums over all days, one lag after another."""
    n = max(days) - min(days) + 1
    x = {t: float(any(t + s + min(days) - 1 in days for s in (-1, 0, 1))) for t in range(1, n + 1)}
    mean = sum(x.values()) / n
    spread = sum((v - mean) ** 2 for v in x.values())
    r = {p: sum((x[t] - mean) * (x[t + p] - mean) for t in range(1, n - p + 1)) / spread for p in range(7, min(45, n // 2) + 1) if spread > 1e-9}
    return (min(p for p in r if r[p] >= max(r.values()) - 1e-9), max(r.values())) if r else (None, None)


def test_rhythms_match_plain_autocorrelation(spark):
    rng, start = np.random.default_rng(5), dt.date(2019, 6, 3)
    habits = {
        1: np.cumsum([7, 14] * 9),  # alternating
        2: np.array([0, 30, 61, 91, 122, 152]),  # monthly
        3: np.arange(12) * 14 + rng.integers(-1, 2, 12) + 1,  # fortnightly, a day early or late
        4: np.arange(40),  # every day
        5: np.array([0, 3, 8, 12, 13]),  # too short for any lag
        6: np.array([0, 50]),  # too few weeks
    } | {k: np.unique(rng.integers(0, 200, 15)) for k in range(10, 20)}
    rows = [line(c, start + dt.timedelta(days=int(d)), int(d)) for c, days in habits.items() for d in [*days, days[0]]]
    lines = lines_df(spark, rows)
    stats = cadence.cadence_stats(cadence.week_gaps(cadence.active_weeks(lines)))
    found = {r["customer_id"]: r for r in cadence.purchase_rhythm(lines, stats).collect()}
    weeks = {r["customer_id"]: r["active_weeks"] for r in stats.collect()}
    assert set(found) == {c for c in habits if weeks[c] >= 4} and 6 not in found
    for c, r in found.items():
        period, strength = plain_rhythm({int(d) for d in habits[c]})
        assert r["days"] == len(set(habits[c])) and r["period"] == period
        assert r["strength"] == (None if strength is None else pytest.approx(strength))
    assert (found[1]["period"], found[2]["period"]) == (21, 30) and found[3]["strength"] > 0.5


def test_error_bars_match_a_plain_bootstrap(spark):
    bands, rng = {5: (90, 30), 4: (10, 10), 3: (7, 0), 1: (3, 1)}, np.random.default_rng(0)
    report = spark.createDataFrame(
        [(b, h, n, h / n) for b, (n, h) in bands.items()], "next_pur_range int, hits bigint, support bigint, hit_rate double"
    )
    found = {r["next_pur_range"]: r for r in evaluation.hit_rate_ranges(report).collect()}
    band = np.concatenate([[b] * n for b, (n, _) in bands.items()])
    hit = np.concatenate([[1] * h + [0] * (n - h) for n, h in bands.values()])
    draws = rng.integers(0, len(band), (20_000, len(band)))
    for b in [0, *bands]:
        inside = (band[draws] == b) | (b == 0)
        count = inside.sum(1)
        rates = (hit[draws] * inside).sum(1)[count > 0] / count[count > 0]
        low, high = np.percentile(rates, [2.5, 97.5])
        assert found[b]["low"] == pytest.approx(low, abs=0.1 * (high - low) + 1 / found[b]["support"])
        assert found[b]["high"] == pytest.approx(high, abs=0.1 * (high - low) + 1 / found[b]["support"])
    assert (found[4]["low"], found[4]["high"], found[3]["high"]) == (1, 1, 0)
    assert evaluation.hit_rate_ranges(report.limit(0)).count() == 0


def test_ranges_hold_nine_of_ten_true_waits(spark):
    rng = np.random.default_rng(1)

    def scored(n):
        y = rng.gamma(1.2, 30, n)
        wait = np.maximum(1, y * rng.lognormal(0, 0.6, n)).astype(int)
        return spark.createDataFrame(list(zip(range(n), wait.tolist(), y.tolist())), "customer_id int, next_pur_day int, y_pred double")

    widths = intervals.fit_range_widths(scored(4000))
    held = intervals.with_ranges(scored(4000), widths).withColumn("held", F.col("next_pur_day").between(F.col("low"), F.col("high")))
    shares = held.groupBy("pred_range").agg(F.avg(F.col("held").cast("int")).alias("share"), F.count("*").alias("n")).collect()
    assert len(shares) == 5 and all(abs(r["share"] - 0.9) < 0.02 + 1.5 / r["n"] ** 0.5 for r in shares)
    few = intervals.with_ranges(scored(20), intervals.fit_range_widths(scored(0))).collect()
    assert len(few) == 20 and all(r["high"] - r["low"] == pytest.approx(2 * DEFAULT.tolerance) for r in few)


def test_running_profile_is_close_to_exact_counts(spark, data_root):
    tables = f"{data_root}/sf0.01"
    exact = duck(tables).execute(f"""WITH lines AS ({USABLE_LINES}), days AS (SELECT DISTINCT date_order_day AS day FROM lines)
        SELECT day, (SELECT count(*) FROM lines WHERE date_order_day <= day), (SELECT count(DISTINCT customer_id) FROM lines WHERE date_order_day <= day),
               (SELECT count(DISTINCT order_id) FROM lines WHERE date_order_day <= day) FROM days""").fetchall()
    found = {r["day"]: r for r in jobs.running_profile(spark, tables).collect()}
    amounts = np.array(duck(tables).execute(f"SELECT amount FROM ({USABLE_LINES}) WHERE amount IS NOT NULL").fetchall())
    assert len(found) == len(exact)
    for day, lines, customers, orders in exact:
        r = found[day]
        assert r["lines"] == lines and abs(r["customers"] - customers) <= 0.05 * customers and abs(r["orders"] - orders) <= 0.05 * orders
    median = found[max(found)]["median_amount"]
    assert (amounts < median).mean() <= 0.52 and (amounts <= median).mean() >= 0.48


def test_summaries_of_later_loads_add_to_their_days(spark):
    old = [line(1, "2020-01-02", 1), line(2, "2020-01-05", 2, amount=None)]
    late = [line(3, "2020-01-02", 3, amount=30), line(3, "2020-01-01", 4, amount=None)]
    stored = running.day_summaries(lines_df(spark, old)).unionByName(running.day_summaries(lines_df(spark, late)))
    found = [tuple(r)[1:4] for r in running.running_profile(stored).orderBy("day").collect()]
    assert found == [(1, 1, 1), (3, 2, 3), (4, 3, 4)]
    assert running.running_profile(stored).orderBy("day").first()["median_amount"] is None


def test_refunds_find_the_latest_earlier_purchase_at_the_same_price(spark):
    def at(customer, when, order, qty, amount):
        t = dt.datetime.fromisoformat(when)
        return (customer, "S", order, t, t.date(), qty, amount)

    rows = [
        at(1, "2020-01-01 10:00:00", 9, 3, 10), at(1, "2020-01-01 10:00:00", 8, 6, 20), at(1, "2020-01-03 10:00:00", 7, 1, 3),
        at(1, "2020-01-05 09:00:00", 6, 3, -10), at(1, "2020-01-05 09:00:00", 6, 3, -10), at(1, "2020-01-05 09:00:00", 5, 3, 10),
        at(1, "2020-01-05 09:00:01", 4, 30, -100), at(1, "2020-01-06 09:00:00", 3, 0, -10), at(2, "2020-01-06 09:00:00", 2, 3, -10),
    ]
    found = sorted((r["order_id"], r["bought_order_id"], r["days_kept"]) for r in refunds.refund_sources(lines_df(spark, rows)).collect())
    assert found == [(2, None, None), (3, None, None), (4, 5, 0), (6, 8, 4), (6, 8, 4)]


def test_contact_lists_hold_everyone_due_next_week_once(spark, scratch):
    rows = [
        line(1, "2020-04-01", 1, amount=5, store=" hcm-1 | note"), line(1, "2020-04-03", 2, amount=None, store=None),
        line(2, "2020-04-02", 3, amount=50, store="HCM-1"), line(3, "2020-04-01", 4, store=" "), line(4, "2020-04-10", 5, store="0123"),
        line(5, "2020-04-10", 6, amount=50, store="HCM-2"), line(5, "2020-04-10", 6, amount=0, store="HCM-1"),
    ]
    due = {1: "2020-04-11", 2: "2020-04-17", 3: "2020-04-12", 4: "2020-04-18", 5: "2020-04-13", 6: "2020-04-10"}
    forecast = spark.createDataFrame(
        [(c, dt.date(2020, 4, 1), 1.0, dt.date.fromisoformat(d)) for c, d in due.items()], "customer_id bigint, last_day date, y_pred double, due_day date"
    )
    found = study.weekly_contact_lists(lines_df(spark, rows), forecast, f"{scratch}/lists").collect()
    assert sorted((r["outlet"] or "", r["position"], r["customer_id"], r["spent"]) for r in found) == [
        ("", 1, 3, 10), ("HCM-1", 1, 2, 50), ("HCM-1", 2, 5, 50), ("HCM-1", 3, 1, 5),
    ]
