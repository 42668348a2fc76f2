"""The whole study: laws of the end-to-end outputs and resuming after a stop."""

import datetime as dt
import math

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from nextbuy.config import DEFAULT, StudyConfig
from nextbuy.operators import features
from nextbuy.plans import jobs, study
from nextbuy.sources.order_lines import read_raw_order_lines
from nextbuy.sources.series import read_daily_series
from nextbuy.sources.storage import StageStore


def test_study_resumes_from_finished_stages(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    root = f"{scratch}/study"
    args = (spark, f"{tables}/order_lines.parquet", f"{tables}/national_cases.parquet", root, DEFAULT)
    first = rows_of(study.next_purchase_study(*args).collect())
    store = StageStore(spark, root)
    model_path = store.path("model")
    cohort = spark.read.parquet(store.path("cohort")).count()
    assert sum(int(r[2]) for r in first) == math.ceil(DEFAULT.test_fraction * cohort)
    # A second run reuses every finished stage and gives the same report.
    again = rows_of(study.next_purchase_study(*args).collect())
    assert again == first and store.path("model") == model_path


def test_saved_state_scores_like_the_trained_model(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    data = study.StudyData(spark, f"{tables}/order_lines.parquet", f"{tables}/national_cases.parquet", DEFAULT)
    study.build_cohort(data, f"{scratch}/cohort")
    feats = study.build_features(data, f"{scratch}/features")
    seqs = feats.sequences
    assert seqs.select(F.size("sequence")).distinct().collect()[0][0] == data.n_steps
    result = study.train_and_evaluate(seqs, f"{scratch}/model", DEFAULT)
    scored = study.score_with_saved_state(data, feats.state_path, result.model_path)
    assert scored.count() == data.cohort.count()
    waiting = study.score_waiting_customers(data, feats.state_path, result.model_path)
    assert waiting.count() == data.labels.count() and waiting.where("next_day IS NULL").count() > 0
    assert waiting.where("y_pred IS NULL OR isnan(y_pred)").isEmpty()
    assert waiting.select("customer_id", "y_pred").join(data.cohort, "customer_id", "left_semi").exceptAll(scored).isEmpty()
    forecast = study.forecast_next_purchases(data, feats.state_path, result.model_path)
    assert forecast.where("y_pred IS NULL OR due_day IS NULL").isEmpty()
    assert forecast.count() == data.clean.where("date_order_day > '2019-05-01'").select("customer_id").distinct().count()
    test_preds = {r["customer_id"]: r["y_pred"] for r in result.predictions.collect()}
    for r in scored.collect():
        if r["customer_id"] in test_preds:
            assert r["y_pred"] == test_preds[r["customer_id"]]


def test_study_goes_on_after_a_stop_behind_any_stage(spark, data_root, scratch, monkeypatch):
    tables = f"{data_root}/sf0.001"
    config = StudyConfig(max_iter=3)
    args = (spark, f"{tables}/order_lines.parquet", f"{tables}/national_cases.parquet")
    expected = rows_of(study.next_purchase_study(*args, f"{scratch}/whole", config).collect())
    mark, stages = StageStore.mark, []

    def mark_and_stop(self, name, path):
        mark(self, name, path)
        stages.append(name)
        raise KeyboardInterrupt

    monkeypatch.setattr(StageStore, "mark", mark_and_stop)
    while True:
        try:
            found = study.next_purchase_study(*args, f"{scratch}/stopped", config)
            break
        except KeyboardInterrupt:
            continue
    assert rows_of(found.collect()) == expected
    assert len(stages) == len(set(stages)) == 16
    assert {"profile", "clean_lines", "confusion_matrix"} < set(stages)


def test_csv_lines_and_series_equal_the_tables(spark, scratch):
    # Made-up lines with commas, quotes and a line break in the outlet text.
    with open(f"{scratch}/lines.csv", "w", newline="") as f:
        f.write('date,partner_id,order_id,seito_outlet_id,rev,quantity\n')
        f.write('2019-06-01 10:00:00,5.0,7," hcm-1, ""x""\nnote ",10,-2.0\n2019-06-02 10:00:00,6.0,8,"",,\n')
    with open(f"{scratch}/cases.csv", "w") as f:
        f.write("confirmed,date_report\n3.0,2/7/2020\n")
    rows = read_raw_order_lines(spark, f"{scratch}/lines.csv", "csv").orderBy("order_id").collect()
    assert [tuple(r) for r in rows] == [
        (5, ' hcm-1, "x"\nnote ', 7, "2019-06-01 10:00:00", -2, 10),
        (6, None, 8, "2019-06-02 10:00:00", None, None),
    ]
    assert read_daily_series(spark, f"{scratch}/cases.csv", ["confirmed"], fmt="csv").first()["confirmed"] == 3


def test_study_parses_csv_lines_once(spark, data_root, scratch, monkeypatch):
    tables, config = f"{data_root}/sf0.001", StudyConfig(max_iter=3)
    for name in ("order_lines", "national_cases"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.csv(f"{scratch}/{name}", header=True, quote='"', escape='"')
    mark = StageStore.mark

    def mark_and_stop(self, name, path):
        mark(self, name, path)
        raise KeyboardInterrupt

    def run(lines):
        return study.next_purchase_study(spark, lines, f"{scratch}/national_cases", f"{scratch}/study", config, "csv")

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(StageStore, "mark", mark_and_stop)
        run(f"{scratch}/order_lines")
    # Once the lines are stored as a table, their text is not read again.
    assert run(f"{scratch}/no_such_lines").count() > 0


def _small_study(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    data = study.StudyData(spark, f"{tables}/order_lines.parquet", f"{tables}/national_cases.parquet", StudyConfig(max_iter=3))
    study.build_cohort(data, f"{scratch}/cohort")
    return data


def test_wide_measures_hold_every_cell_and_score(spark, data_root, scratch):
    data = _small_study(spark, data_root, scratch)
    study.build_features(data, f"{scratch}/features")
    cells = {(r["customer_id"], r["step"]): r for r in data.panel.collect()}
    sequences = {r["customer_id"]: r["sequence"] for r in data.sequences.collect()}
    rows = study.write_wide_measures(data, f"{scratch}/wide").collect()
    assert {r["customer_id"] for r in rows} == set(sequences)
    for r in rows:
        own = [cells.get((r["customer_id"], step)) for step in range(1, data.n_steps + 1)]
        assert r["frequency"] == [c["frequency"] if c else 0 for c in own]
        assert r["qty"] == [(c["qty"] or 0) if c else 0 for c in own]
        assert [list(step) for step in zip(*[r[c] for c in features.CHANNELS])] == sequences[r["customer_id"]]


def test_wide_measures_are_joined_in_parts_however_small_their_files(spark, scratch, capsys):
    data = study.StudyData(spark, "unused")
    data.__dict__.update(
        n_steps=2,
        cohort=spark.createDataFrame([(1,), (2,)], "customer_id bigint"),
        panel=spark.createDataFrame([(1, 2, 3, 4)], "customer_id bigint, step int, frequency bigint, qty bigint"),
        sequences=spark.createDataFrame([(c, [[0.0] * 6] * 2) for c in (1, 2)], "customer_id bigint, sequence array<array<double>>"),
    )
    rows = study.write_wide_measures(data, f"{scratch}/wide")
    rows.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {r["customer_id"]: r["qty"] for r in rows.collect()} == {1: [0, 4], 2: [0, 0]}


def test_case_count_effect_scores_the_same_customers_three_times(spark, data_root, scratch):
    data = _small_study(spark, data_root, scratch)
    study.build_features(data, f"{scratch}/features")
    rows = {r["predictor"]: r for r in study.case_count_effect(data, f"{scratch}/runs").collect()}
    tested = math.ceil(data.config.test_fraction * data.cohort.count())
    assert set(rows) == {"with_cases", "without_cases", "rhythm"} and all(r["scored"] == tested for r in rows.values())
    split = spark.read.parquet(f"{scratch}/runs/split").where("split = 'test'")
    rhythm = [(r["y_pred"], r["next_pur_day"]) for r in data.aligned.join(split, "customer_id", "left_semi").collect()]
    assert abs(rows["rhythm"]["mae"] - sum(abs(p - y) for p, y in rhythm) / tested) < 1e-9


def test_backtest_repeats_the_study_at_each_cutoff(spark, data_root, scratch):
    data = _small_study(spark, data_root, scratch)
    cutoffs = [dt.date(2019, 12, 1), dt.date(2020, 3, 1), dt.date(2030, 1, 1)]
    rows = {r["cutoff"]: r for r in study.cutoff_backtest(data, f"{scratch}/backtest", cutoffs).collect()}
    assert rows[cutoffs[1]]["customers"] == data.cohort.count() and rows[cutoffs[1]]["steps"] == data.n_steps
    assert (rows[cutoffs[2]]["customers"], rows[cutoffs[2]]["hits"], rows[cutoffs[2]]["mae"]) == (0, None, None)
    for cutoff in cutoffs[:2]:
        found = spark.read.parquet(f"{scratch}/backtest/{cutoff}/model_run/test_predictions").collect()
        assert len(found) == rows[cutoff]["tested"]
        assert abs(rows[cutoff]["mae"] - sum(abs(r["y_pred"] - r["next_pur_day"]) for r in found) / len(found)) < 1e-9


def test_approximate_counts_are_close_to_exact_ones(spark, data_root):
    tables = f"{data_root}/sf0.01"
    exact, near = (query(spark, tables).collect() for query in (jobs.profile_distinct, jobs.approx_profile_distinct))
    assert exact and len(exact) == len(near)
    for a, b in zip(sorted(exact), sorted(near)):
        assert a[0] == b[0] and abs(a[1] - b[1]) <= 0.1 * a[1]
