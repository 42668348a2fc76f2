import csv
import datetime as dt
import glob

from helpers import lines_df

from nextbuy.config import DEFAULT
from nextbuy.operators import evaluation
from nextbuy.plans import study

CASES = [
    # label, prediction, true band, predicted band, tolerance hit, rounded hit
    (10, 15.0, 5, 5, 1, 1),
    (10, 15.4, 5, 4, 0, 1),
    (11, 16.5, 5, 4, 0, 1),
    (2, -1.0, 5, 4, 1, 1),
    (30, 36.0, 4, 3, 0, 0),
    (60, 58.0, 3, 3, 1, 1),
    (90, 91.0, 2, 1, 1, 1),
    (91, 90.0, 1, 2, 0, 1),
    (200, 95.0, 1, 1, 1, 0),
]


def _scored(spark):
    return spark.createDataFrame(
        [(i, y, p) for i, (y, p, *_) in enumerate(CASES)], "customer_id bigint, next_pur_day int, y_pred double"
    )


def test_bands_and_hits(spark):
    scored = _scored(spark)
    bands = {r["customer_id"]: (r["next_pur_range"], r["pred_range"]) for r in evaluation.prediction_bands(scored).collect()}
    hits = {r["customer_id"]: r["hit"] for r in evaluation.tolerance_hits(scored).collect()}
    rounded = {r["customer_id"]: r["hit"] for r in evaluation.rounded_hits(scored).collect()}
    for i, (_, _, tb, pb, th, rh) in enumerate(CASES):
        assert bands[i] == (tb, pb), i
        assert hits[i] == th, i
        assert rounded[i] == rh, i


def test_half_rounds_to_even(spark):
    scored = _scored(spark)
    r = {x["customer_id"]: x["y_pred_round"] for x in evaluation.rounded_hits(scored).collect()}
    assert r[2] == 16


def test_accuracy_metrics_and_report(spark):
    scored = _scored(spark)
    acc = evaluation.overall_accuracy(scored).first()
    assert (acc["hits"], acc["scored"]) == (5, 9)
    m = evaluation.regression_metrics(scored).first()
    assert abs(m["mae"] - 133.9 / 9) < 1e-9
    assert m["mse"] >= m["mae"] ** 2
    report = {r["next_pur_range"]: (r["hits"], r["support"]) for r in evaluation.band_report(scored).collect()}
    assert report == {5: (2, 4), 4: (0, 1), 3: (1, 1), 2: (1, 1), 1: (1, 2)}


def test_confusion_matrix_has_zero_cells(spark):
    cm = evaluation.confusion_matrix(_scored(spark), DEFAULT).collect()
    assert len(cm) == 25
    assert sum(r["customers"] for r in cm) == len(CASES)
    assert {(r["true_band"], r["pred_band"]): r["customers"] for r in cm}[(5, 4)] == 3


def test_ranked_predictions_match_a_plain_sort(spark):
    scored = _scored(spark).repartition(4)
    ranked = evaluation.ranked_predictions(scored).orderBy("rank").collect()
    expected = sorted(((y, i) for i, (y, *_) in enumerate(CASES)))
    assert [r["rank"] for r in ranked] == list(range(len(CASES)))
    assert [(r["next_pur_day"], r["customer_id"]) for r in ranked] == expected


def test_last_history_outlet_normalises_codes_and_breaks_ties(spark):
    def row(customer, when, store):
        t = dt.datetime.fromisoformat(when)
        return (customer, store, 1, t, t.date(), 1, 10)

    rows = [
        # Latest line wins; its code is written in lower case with spaces.
        row(1, "2020-01-01 09:00:00", "HCM-0001"),
        row(1, "2020-01-03 08:00:00", "  hni-0002 "),
        # Same time on two outlets: the smaller code; a note after '|' is dropped.
        row(2, "2020-02-01 10:00:00", "HPG-0009 | note"),
        row(2, "2020-02-01 10:00:00", "BDG-0005 | GHI CHU: made-up test note"),
        # Same time, one outlet missing: the missing code comes first.
        row(3, "2020-02-02 10:00:00", "CTO-0001"),
        row(3, "2020-02-02 10:00:00", None),
        # A later second on the same day beats an earlier one.
        row(4, "2020-02-02 10:00:01", "DNI-0002"),
        row(4, "2020-02-02 10:00:00", "DNI-0001"),
        # Only a blank outlet: no code.
        row(5, "2020-02-02 10:00:00", "   "),
    ]
    got = {r["customer_id"]: r["store_id"] for r in evaluation.last_history_outlet(lines_df(spark, rows)).collect()}
    assert got == {1: "HNI-0002", 2: "BDG-0005", 3: None, 4: "DNI-0002", 5: None}

    scored = spark.createDataFrame(
        [(1, 10, 12.0), (2, 10, 30.0), (4, 100, 95.0), (6, 20, 21.0)], "customer_id bigint, next_pur_day int, y_pred double"
    )
    outlets = evaluation.last_history_outlet(lines_df(spark, rows))
    report = {
        (r["store_id"], r["next_pur_range"]): (r["hits"], r["support"])
        for r in evaluation.band_report_by_outlet(scored, outlets, DEFAULT).collect()
    }
    assert report == {("HNI-0002", 5): (1, 1), ("BDG-0005", 5): (0, 1), ("DNI-0002", 1): (1, 1), (None, 4): (1, 1)}


def test_exported_report_reads_as_a_csv_file(spark, scratch):
    report = spark.createDataFrame([(5, 3, 4, 0.75), (1, 0, 2, 0.0)], "next_pur_range int, hits bigint, support bigint, hit_rate double")
    table = study.write_band_report(report, scratch)
    files = glob.glob(f"{scratch}/band_report_csv/*.csv")
    assert len(files) == 1
    with open(files[0], newline="") as file:
        lines = list(csv.DictReader(file))
    assert sorted((int(r["next_pur_range"]), int(r["hits"]), int(r["support"]), float(r["hit_rate"])) for r in lines) == sorted(map(tuple, table.collect()))
