"""A cohort kept load by load equals one built anew from all lines so far."""

import datetime as dt

import numpy as np
from helpers import line, lines_df

from nextbuy.config import DEFAULT
from nextbuy.operators import cleaning
from nextbuy.plans import study
from nextbuy.plans.cohort_upkeep import CohortKeeper, judge_customers
from nextbuy.sources.storage import StageStore, write_table


def whole_cohort(spark, rows):
    data = study.StudyData(spark, "unused", config=DEFAULT)
    data.__dict__["lines"] = lines_df(spark, rows)
    return {r["customer_id"]: tuple(r)[1:] for r in data.cohort_plan.collect()}


def random_lines(rng, n, customers, first, days):
    start = dt.date.fromisoformat(first)
    return [
        line(int(rng.integers(1, customers)), start + dt.timedelta(days=int(rng.integers(days))), int(rng.integers(1, 400)), int(rng.choice([1, 2, 3, 26], p=[0.6, 0.2, 0.19, 0.01])))
        for _ in range(n)
    ]


def test_each_load_gives_the_cohort_of_all_lines(spark, scratch):
    rng = np.random.default_rng(8)
    weekly = [line(90, dt.date(2019, 6, 3) + dt.timedelta(days=7 * k), 1000 + k) for k in range(5)]
    loads = [
        random_lines(rng, 300, 60, "2019-12-01", 91) + weekly + [line(91, "2020-01-05", 2000), line(91, "2020-01-20", 2001)],
        random_lines(rng, 40, 60, "2020-03-01", 7) + [line(90, "2020-03-02", 1010), line(91, "2020-03-02", 2002)],
        [],
        # Late lines from before the cutoff, a repeated line, and a customer who turns out to buy in bulk.
        random_lines(rng, 40, 70, "2020-02-01", 60) + [line(90, "2020-02-20", 1011)] * 2 + [line(91, "2020-03-12", 2003, 26)],
    ]
    keeper, current, seen = CohortKeeper(spark, f"{scratch}/cohort"), {}, set()
    for k, rows in enumerate(loads):
        changes = keeper.apply(k, lines_df(spark, rows)).collect()
        expected = whole_cohort(spark, [r for load in loads[: k + 1] for r in load])
        assert {r["customer_id"]: tuple(r)[1:] for r in keeper.cohort(k).collect()} == expected
        assert len(changes) == len({r["customer_id"] for r in changes}) <= len({r[0] for r in rows})
        for r in changes:
            kind = "left" if r["last_day"] is None else "relabelled" if r["customer_id"] in current else "joined"
            assert r["change"] == kind and current.get(r["customer_id"]) != tuple(r)[2:]
            current[r["customer_id"]] = tuple(r)[2:]
            seen.add(kind)
        current = {c: row for c, row in current.items() if row[0] is not None}
        assert current == expected
    assert seen == {"joined", "left", "relabelled"}


def test_a_stopped_load_goes_on(spark, scratch, monkeypatch):
    rows = random_lines(np.random.default_rng(2), 300, 50, "2020-01-15", 80)
    mark = StageStore.mark

    def mark_and_stop(self, name, path):
        mark(self, name, path)
        raise KeyboardInterrupt

    monkeypatch.setattr(StageStore, "mark", mark_and_stop)
    keeper, stops = CohortKeeper(spark, f"{scratch}/cohort"), 0
    while True:
        try:
            changes = keeper.apply(0, lines_df(spark, rows))
            break
        except KeyboardInterrupt:
            stops += 1
    assert stops == 4
    assert {r["customer_id"]: tuple(r)[2:] for r in changes.collect()} == whole_cohort(spark, rows)


def test_cells_are_gone_through_once(spark, scratch):
    rows = random_lines(np.random.default_rng(5), 300, 50, "2020-01-15", 80)
    cells = write_table(cleaning.order_cells(lines_df(spark, rows)), f"{scratch}/cells")
    judged = judge_customers(cells)
    assert judged.inputFiles() and not set(judged.inputFiles()) & set(cells.inputFiles())
    assert {r["customer_id"]: tuple(r)[1:] for r in judged.collect()} == whole_cohort(spark, rows)
