"""Inputs and interruptions that long-running jobs meet."""

import os

from pyspark.sql import functions as F

from nextbuy.functions.columns import parse_order_time
from nextbuy.operators.scoring import fit_step_scorers
from nextbuy.operators.steps import assign_steps
from nextbuy.sources.storage import StageStore


def test_order_time_must_end_with_its_seconds(spark):
    times = ["2019-06-01 10:00:00", "2019-06-01 10:00:00\n", "2019-06-01 10:00:00 ", "0000-00-00 00:00:00"]
    found = spark.createDataFrame([(t,) for t in times], "t string").select(parse_order_time("t").isNotNull()).collect()
    assert [r[0] for r in found] == [True, False, False, False]


def test_days_outside_a_saved_calendar_have_a_step(spark):
    calendar = spark.sql("SELECT DATE'2019-06-10' AS day, 1 AS step UNION ALL SELECT DATE'2019-06-20', 2")
    lines = spark.sql("SELECT explode(array(DATE'2019-06-01', DATE'2019-06-10', DATE'2019-06-15', DATE'2019-07-01')) AS date_order_day")
    assert [r["step"] for r in assign_steps(lines, calendar).orderBy("date_order_day").collect()] == [1, 1, 1, 2]


def test_scorers_settle_on_heavy_tailed_values(spark):
    panel = spark.range(3000).select(F.expr("CAST(1000000 / (id + 1) AS BIGINT)").alias("revenue"))
    scorers = fit_step_scorers(panel, {"revenue": 4}).orderBy("score").collect()
    assert len(scorers) == 4 and sum(r["cells"] for r in scorers) == 3000
    # Every value lies nearest to the centre of its own cluster.
    for below, above in zip(scorers, scorers[1:]):
        middle = (below["centre"] + above["centre"]) / 2
        assert below["max_value"] <= middle <= above["min_value"]


def test_stage_survives_a_stop_while_its_marker_is_written(spark, scratch):
    store = StageStore(spark, scratch)
    os.makedirs(f"{scratch}/_finished/numbers/stopped/_temporary/0")
    assert store.finished("numbers") is None
    assert store.table("numbers", lambda: spark.range(3)).count() == 3
    assert store.table("numbers", lambda: spark.range(9)).count() == 3
