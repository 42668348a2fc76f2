from helpers import line, lines_df

from nextbuy.config import DEFAULT
from nextbuy.operators import cadence, cleaning, labels


def test_labels_use_last_history_and_first_future_purchase(spark):
    days = {
        1: ["2020-02-29", "2020-03-01"],
        2: ["2019-12-01", "2020-02-20", "2020-03-10", "2020-04-01"],
        3: ["2020-01-05", "2020-02-05"],
        4: ["2019-05-01", "2020-03-05"],
        5: ["2020-03-02", "2020-03-09"],
    }
    rows = [line(c, d, c * 100 + i) for c, ds in days.items() for i, d in enumerate(ds)]
    got = {r["customer_id"]: r["next_pur_day"] for r in labels.next_purchase_labels(lines_df(spark, rows), DEFAULT).collect()}
    assert got == {1: 1, 2: 19, 3: None}


def test_churned_customers_are_the_unlabelled_history_customers(spark):
    days = {
        1: ["2020-02-29", "2020-03-01"],
        3: ["2020-01-05", "2020-02-05", "2020-02-05"],
        4: ["2019-05-01", "2020-03-05"],
        6: ["2019-05-02"],
        7: ["2020-04-01"],
    }
    rows = [line(c, d, c * 100 + i) for c, ds in days.items() for i, d in enumerate(ds)]
    lines = lines_df(spark, rows)
    churned = labels.churned_customers(labels.next_purchase_labels(lines, DEFAULT), cleaning.customer_profile(lines))
    got = {r["customer_id"]: (str(r["last_day"]), r["censored_days"]) for r in churned.collect()}
    assert got == {3: ("2020-02-05", 56), 6: ("2019-05-02", 335)}


def _weeks_fixture(spark):
    days = {
        1: ["2019-06-03", "2019-06-10", "2019-06-17", "2019-06-24"],
        2: ["2019-06-03", "2019-06-17", "2019-07-01", "2019-07-15"],
        3: ["2019-06-03", "2019-06-10", "2019-06-17"],
        4: ["2019-12-16", "2019-12-23", "2019-12-30", "2020-01-06"],
    }
    rows = [line(c, d, c * 100 + i) for c, ds in days.items() for i, d in enumerate(ds)]
    return lines_df(spark, rows)


def test_study_week_index_mixes_calendar_year_and_iso_week(spark):
    weeks = cadence.active_weeks(_weeks_fixture(spark), "study")
    got = sorted(r["week_index"] for r in weeks.where("customer_id = 4").collect())
    assert got == [1, 51, 52, 54]


def test_periodic_buyers_by_week_mode(spark):
    lines = _weeks_fixture(spark)
    labelled = lines.select("customer_id").distinct()
    for mode, expected in (("study", [1, 2]), ("continuous", [1, 2, 4])):
        stats = cadence.cadence_stats(cadence.week_gaps(cadence.active_weeks(lines, mode)))
        periodic = sorted(r[0] for r in cadence.flag_periodic(stats, labelled, DEFAULT).collect())
        assert periodic == expected, mode


def test_single_gap_has_no_spread(spark):
    rows = [line(1, "2019-06-03", 1), line(1, "2019-06-10", 2)]
    stats = cadence.cadence_stats(cadence.week_gaps(cadence.active_weeks(lines_df(spark, rows)))).first()
    assert stats["active_weeks"] == 2 and stats["gap_std"] is None
