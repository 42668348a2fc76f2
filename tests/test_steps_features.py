import datetime as dt

from helpers import line, lines_df

from nextbuy.operators import features, scoring, steps

NATIONAL = ["confirmed", "active", "recovered"]


def _history(spark):
    rows = [
        line(1, "2020-01-01", 1, 2, 10),
        line(1, "2020-01-01", 1, 1, 0),
        line(1, "2020-01-03", 2, 1, 5),
        line(1, "2020-01-12", 3, 1, -4),
        line(2, "2020-01-02", 4, 3, 30),
        line(2, "2020-01-10", 5, 1, 10),
        line(2, "2020-01-11", 6, 1, 10),
        line(3, "2020-01-20", 7, 4, 40),
    ]
    return lines_df(spark, rows)


def _series(spark):
    return spark.createDataFrame(
        [(dt.date(2020, 1, 3), 7, 7, 0), (dt.date(2020, 1, 12), 9, 9, 0)],
        "date_report date, confirmed bigint, active bigint, recovered bigint",
    )


def test_steps_count_observed_days(spark):
    cal = steps.step_calendar(_history(spark), 5)
    got = {r["day"].isoformat(): r["step"] for r in cal.collect()}
    assert got["2020-01-11"] == 1 and got["2020-01-12"] == 2 and got["2020-01-20"] == 2
    assert len(got) == 7


def test_unseen_days_take_the_step_before_them(spark):
    hist = _history(spark)
    cal = steps.step_calendar(hist.where("date_order_day < '2020-01-15'"), 5)
    stepped = steps.assign_steps(hist, cal)
    assert {r["step"] for r in stepped.where("customer_id = 3").collect()} == {2}


def test_sparse_panel_and_first_day_covariates(spark):
    hist = _history(spark)
    panel = steps.sparse_panel(steps.assign_steps(hist, steps.step_calendar(hist, 5)))
    cov = steps.with_covariates(panel, _series(spark), NATIONAL)
    got = {
        (r["customer_id"], r["step"]): (r["revenue"], r["frequency"], r["qty"], r["confirmed"])
        for r in cov.collect()
    }
    assert got == {
        (1, 1): (15, 2, 3, None),
        (1, 2): (-4, 1, None, 9),
        (2, 1): (50, 3, 5, None),
        (3, 2): (40, 1, 4, None),
    }


def test_dense_panel_and_sequences(spark):
    hist = _history(spark)
    panel = steps.sparse_panel(steps.assign_steps(hist, steps.step_calendar(hist, 5)))
    scorers = scoring.fit_step_scorers(panel, {"revenue": 2, "frequency": 2, "qty": 2})
    scored = scoring.apply_scorers(steps.with_covariates(panel, _series(spark), NATIONAL), scorers, keep=NATIONAL)
    cohort = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, 40)], "customer_id bigint, next_pur_day int")
    seqs = features.sequences(scored, cohort, 2)
    dense = features.assemble_features(seqs)
    assert dense.count() == 4 * 2
    assert dense.where("m_score is null or confirmed is null").count() == 0
    by_key = {(r["customer_id"], r["step"]): r for r in dense.collect()}
    assert by_key[(1, 2)]["confirmed"] == 9 and by_key[(1, 1)]["confirmed"] == 0
    assert by_key[(1, 2)]["qty_score"] == 0
    assert all(v == 0 for k, r in by_key.items() if k[0] == 4 for v in list(r)[2:])
    assert all(len(r["sequence"]) == 2 and len(r["sequence"][0]) == 6 for r in seqs.collect())


def test_wide_round_trip(spark):
    hist = _history(spark)
    panel = steps.sparse_panel(steps.assign_steps(hist, steps.step_calendar(hist, 5)))
    customers = panel.select("customer_id").distinct()
    wide = features.to_wide(panel, customers, "revenue", 2)
    assert wide.columns == ["customer_id", "step_1", "step_2"]
    long = features.to_long(wide, "revenue")
    got = {(r["customer_id"], r["step"]): r["revenue"] for r in long.collect()}
    assert got[(1, 2)] == -4 and got[(2, 2)] == 0 and len(got) == 6


def test_feature_profile_counts_and_maxima(spark):
    rows = [(1, 1, 4, None, 2, 10, 5, 5), (1, 2, 1, 3, None, 30, 7, 23), (2, 1, 0, 0, 0, 0, 0, 0)]
    panel = spark.createDataFrame(rows, "customer_id bigint, step int, " + ", ".join(f"{c} bigint" for c in features.CHANNELS))
    found = {r["feature"]: (r["non_null"], r["max_value"]) for r in features.feature_profile(panel).collect()}
    assert found == {"m_score": (3, 4), "f_score": (2, 3), "qty_score": (2, 2), "confirmed": (3, 30), "active": (3, 7), "recovered": (3, 23)}
