"""One runnable job per named query.

Each job takes a session and the folder holding the input tables
(``order_lines.parquet``, ``national_cases.parquet``,
``world_cases.parquet``) and returns the query's result as a DataFrame.
Jobs whose purpose includes writing (tables, saved state, reports) write
into a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import DEFAULT
from nextbuy.operators import (
    cadence, cleaning, evaluation, features, intervals, labels, leakage, model, profiling, recurrent, refunds, returns, running,
    scoring, steps,
)
from nextbuy.plans import customer_tables as by_customer
from nextbuy.plans import study
from nextbuy.sources.series import read_daily_series
from nextbuy.sources.storage import fresh_dir, work_dir, write_table
from nextbuy.streaming import ingest

SPOT_CHECK_CUSTOMER = 1000001


def _data(spark: SparkSession, tables_dir: str) -> study.StudyData:
    return study.StudyData(spark, f"{tables_dir}/order_lines.parquet", f"{tables_dir}/national_cases.parquet", DEFAULT)


def _out(spark: SparkSession, name: str) -> str:
    return fresh_dir(work_dir(spark), name)


# --- loading and first looks ------------------------------------------------


def load_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical usable lines, written next to a quarantine of rejected raw lines."""
    d, out = _data(spark, tables_dir), _out(spark, "load_order_lines")
    write_table(d.rejects, f"{out}/rejected_lines")
    return write_table(d.lines, f"{out}/order_lines")


def order_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _data(spark, tables_dir).rejects


def load_national_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_daily_series(spark, f"{tables_dir}/national_cases.parquet", ["confirmed", "active", "recovered"])


def load_world_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_daily_series(spark, f"{tables_dir}/world_cases.parquet", ["confirmed"])


def profile_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_distinct(_data(spark, tables_dir).raw)


def approx_profile_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_profile_distinct(_data(spark, tables_dir).raw)


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.date_range(_data(spark, tables_dir).lines)


def preview_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.preview(_data(spark, tables_dir).lines, 5)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.customer_history(_data(spark, tables_dir).lines, SPOT_CHECK_CUSTOMER)


def enrich_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _data(spark, tables_dir)
    return profiling.enrich_daily(d.lines, d.national)


def running_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts and median amount per day, from one stored summary per day."""
    path = f"{_out(spark, 'running_profile')}/day_summaries"
    return running.running_profile(write_table(running.day_summaries(_data(spark, tables_dir).lines), path))


def refund_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each refunded line with the purchase that it most likely undoes."""
    return refunds.refund_sources(_data(spark, tables_dir).lines)


def monthly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By month of first purchase, the share of customers who buy again in each later month."""
    return labels.monthly_retention(_data(spark, tables_dir).lines)


# --- cleaning ------------------------------------------------------------------


def customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.customer_activity(_data(spark, tables_dir).lines)


def daily_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.daily_quantity(_data(spark, tables_dir).lines)


def flag_single_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.flag_single_day(_data(spark, tables_dir).lines)


def flag_sustained_heavy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.flag_sustained_heavy(_data(spark, tables_dir).lines)


def flag_high_order_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.flag_high_order_rate(_data(spark, tables_dir).lines)


def flag_bulk_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.flag_bulk_line(_data(spark, tables_dir).lines)


def flag_bulk_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.flag_bulk_day(_data(spark, tables_dir).lines)


def clean_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of normal buyers, written as the clean line table."""
    return write_table(_data(spark, tables_dir).clean_plan, f"{_out(spark, 'clean_order_lines')}/clean_lines")


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _data(spark, tables_dir).funnel


# --- labels and cadence --------------------------------------------------------


def split_by_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.split_by_cutoff(_data(spark, tables_dir).clean, DEFAULT)


def history_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.history_customers(_data(spark, tables_dir).clean, DEFAULT)


def purchase_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.purchase_bounds(_data(spark, tables_dir).clean, DEFAULT)


def next_purchase_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of every customer with history, written as the label table."""
    return write_table(_data(spark, tables_dir).labels, f"{_out(spark, 'next_purchase_labels')}/labels")


def labelled_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _data(spark, tables_dir).labelled


def churn_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with history who never came back, with how long they have been away."""
    d = _data(spark, tables_dir)
    return labels.churned_customers(d.labels, d.profile)


def return_chances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's chance to buy within 30, 60 and 90 days of the cutoff; the model is saved beside the table."""
    d, out, config = _data(spark, tables_dir), _out(spark, "return_chances"), DEFAULT
    data_end = d.profile.agg(F.max("last_day")).first()[0] or config.cutoff
    fitted, facts = returns.fit_return_model(d.clean, config.history_start, config.cutoff, data_end, config.seed)
    fitted.save(f"{out}/model")
    return write_table(fitted.chances(facts), f"{out}/chances")


def customer_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines, history and step measures stored by customer, with an overview per customer taken from them."""
    tables = by_customer.store_customer_tables(_data(spark, tables_dir), _out(spark, "customer_tables"))
    return by_customer.customer_overview(tables, DEFAULT)


def label_leakage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers kept at each stage with whole-span versus history-only cleaning and cadence rules."""
    return leakage.label_leakage_check(_data(spark, tables_dir).lines, DEFAULT)


def label_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.label_histogram(_data(spark, tables_dir).labelled, DEFAULT.label_bin_width)


def active_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _data(spark, tables_dir).weeks


def week_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _data(spark, tables_dir).gaps


def cadence_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _data(spark, tables_dir).cadence


def flag_periodic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _data(spark, tables_dir).periodic


def purchase_rhythm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each regular customer's strongest buying rhythm in days."""
    d = _data(spark, tables_dir)
    return cadence.purchase_rhythm(d.clean, d.cadence)


def build_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole labelling job; writes quarantine, funnel, cohort and cohort history."""
    return study.build_cohort(_data(spark, tables_dir), _out(spark, "build_cohort")).cohort


def cohort_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _data(spark, tables_dir).history


# --- steps and features -----------------------------------------------------------


def _with_cohort(spark: SparkSession, tables_dir: str, name: str) -> tuple[study.StudyData, str]:
    """Study data whose cohort and history are written once and read back."""
    d, out = _data(spark, tables_dir), _out(spark, name)
    study.build_cohort(d, f"{out}/cohort")
    return d, out


def step_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The step calendar, saved for later scoring."""
    d, out = _with_cohort(spark, tables_dir, "step_calendar")
    return write_table(d.calendar, f"{out}/calendar")


def assign_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _data(spark, tables_dir).stepped


def step_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _data(spark, tables_dir).panel.select("customer_id", "step", "revenue")


def step_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _data(spark, tables_dir).panel.select("customer_id", "step", "frequency")


def step_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _data(spark, tables_dir).panel.select("customer_id", "step", "qty")


def step_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sparse panel, written for reuse."""
    d, out = _with_cohort(spark, tables_dir, "step_measures")
    return write_table(steps.step_measures(steps.sparse_panel(d.stepped)), f"{out}/sparse_panel")


def step_covariates(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _data(spark, tables_dir)
    return steps.step_covariates(d.panel, d.national)


def revenue_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step revenue with one zero-filled column per step, per cohort customer."""
    d, _ = _with_cohort(spark, tables_dir, "revenue_wide")
    return features.to_wide(d.panel, d.cohort, "revenue", d.n_steps)


def wide_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue-wide panel turned back into (customer_id, step, revenue) rows."""
    d, _ = _with_cohort(spark, tables_dir, "wide_to_long")
    return features.to_long(features.to_wide(d.panel, d.cohort, "revenue", d.n_steps), "revenue")


def measures_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All step measures and scores exported as wide tables, read back as one list per customer and measure."""
    d, out = _with_features(spark, tables_dir, "measures_wide")
    return study.write_wide_measures(d, f"{out}/wide")


def _with_panel(spark: SparkSession, tables_dir: str, name: str) -> tuple[study.StudyData, str]:
    d, out = _with_cohort(spark, tables_dir, name)
    d.__dict__["panel"] = write_table(steps.sparse_panel(d.stepped), f"{out}/sparse_panel")
    return d, out


def fit_step_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted scorers, saved with their score order and the step calendar."""
    d, out = _with_panel(spark, tables_dir, "fit_step_scorers")
    scoring.save_scorers(d.scorers, d.calendar, f"{out}/state")
    return scoring.load_scorers(spark, f"{out}/state")[0]


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, _ = _with_panel(spark, tables_dir, "cluster_summary")
    return scoring.cluster_summary(d.panel, d.scorers)


def apply_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, _ = _with_panel(spark, tables_dir, "apply_scorers")
    return scoring.apply_scorers(d.panel, d.scorers)


def persist_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorers and calendar written and read back unchanged."""
    d, out = _with_panel(spark, tables_dir, "persist_scorers")
    fitted = d.scorers
    scoring.save_scorers(fitted, d.calendar, f"{out}/state")
    scorers, calendar = scoring.load_scorers(spark, f"{out}/state")
    if sorted(scorers.collect()) != sorted(fitted.collect()):
        raise AssertionError("scorers read back differ from the fitted scorers")
    if calendar.exceptAll(d.calendar).count() or d.calendar.exceptAll(calendar).count():
        raise AssertionError("step calendar read back differs from the saved one")
    return scorers


def _with_features(spark: SparkSession, tables_dir: str, name: str) -> tuple[study.StudyData, str]:
    d, out = _with_cohort(spark, tables_dir, name)
    study.build_features(d, f"{out}/features")
    return d, out


def densify_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, _ = _with_features(spark, tables_dir, "densify_features")
    return features.densify_features(d.sequences)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, _ = _with_features(spark, tables_dir, "assemble_features")
    return features.assemble_features(d.sequences)


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, _ = _with_features(spark, tables_dir, "feature_profile")
    return features.feature_profile(features.assemble_features(d.sequences))


def to_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, _ = _with_features(spark, tables_dir, "to_sequences")
    return d.sequences


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feature job; saves calendar and scorers, writes panel and sequences."""
    d, out = _with_cohort(spark, tables_dir, "build_features")
    return study.build_features(d, f"{out}/features").sequences


# --- evaluation with the rhythm baseline ------------------------------------------


def baseline_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _data(spark, tables_dir).baseline


def align_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _data(spark, tables_dir).aligned


def prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.prediction_errors(_data(spark, tables_dir).aligned)


def prediction_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.prediction_bands(_data(spark, tables_dir).aligned, DEFAULT)


def tolerance_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.tolerance_hits(_data(spark, tables_dir).aligned, DEFAULT)


def rounded_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.rounded_hits(_data(spark, tables_dir).aligned, DEFAULT)


def band_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.band_report(_data(spark, tables_dir).aligned, DEFAULT)


def hit_rate_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The band report with error bars, and a row for all customers together."""
    return evaluation.hit_rate_ranges(band_report(spark, tables_dir), DEFAULT.seed)


def band_report_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band report split by the outlet of each customer's last history purchase."""
    d = _data(spark, tables_dir)
    return evaluation.band_report_by_outlet(d.aligned, evaluation.last_history_outlet(d.history), DEFAULT)


def outlet_return_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each outlet's customers came back after the cutoff, and how long they waited."""
    d = _data(spark, tables_dir)
    return evaluation.outlet_returns(labels.history_lines(d.clean, DEFAULT), d.labels)


def overall_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.overall_accuracy(_data(spark, tables_dir).aligned, DEFAULT)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_data(spark, tables_dir).aligned, DEFAULT)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.regression_metrics(_data(spark, tables_dir).aligned)


def ranked_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.ranked_predictions(_data(spark, tables_dir).aligned, DEFAULT)


def write_band_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The band report written as a table and a CSV file, returned as read back."""
    report = evaluation.band_report(_data(spark, tables_dir).aligned, DEFAULT)
    return study.write_band_report(report, _out(spark, "write_band_report"))


# --- modelling ---------------------------------------------------------------


def _sequences(spark: SparkSession, tables_dir: str, name: str) -> tuple[study.StudyData, str, DataFrame]:
    d, out = _with_features(spark, tables_dir, name)
    return d, out, d.sequences


def split_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, seqs = _sequences(spark, tables_dir, "split_customers")
    return model.split_customers(seqs, DEFAULT.test_fraction, DEFAULT.seed)


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, out, seqs = _sequences(spark, tables_dir, "learning_curve")
    run = model.train_with_early_stopping(seqs, DEFAULT)
    return write_table(run.curve.coalesce(1), f"{out}/learning_curve")


def early_stop_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, seqs = _sequences(spark, tables_dir, "early_stop_choice")
    run = model.train_with_early_stopping(seqs, DEFAULT)
    return spark.createDataFrame([(run.kept_iteration, run.best_iteration)], "kept_iteration int, best_iteration int")


def fit_next_purchase_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample predictions of the early-stopped model on the training customers."""
    _, _, seqs = _sequences(spark, tables_dir, "fit_next_purchase_model")
    run = model.train_with_early_stopping(seqs, DEFAULT)
    train = seqs.join(run.split.where(F.col("split") == "train"), "customer_id", "left_semi")
    return run.model.predict(train, "next_pur_day")


def predict_next_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-customer predictions of the model just trained, written as a table."""
    _, out, seqs = _sequences(spark, tables_dir, "predict_next_purchase")
    run = model.train_with_early_stopping(seqs, DEFAULT)
    return write_table(model.predict_test(run, seqs), f"{out}/test_predictions")


def prediction_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test predictions with ranges that hold the true wait nine times in ten; their widths are saved with the model."""
    _, out, seqs = _sequences(spark, tables_dir, "prediction_ranges")
    run = model.train_with_early_stopping(seqs, DEFAULT)
    run.model.save(f"{out}/model")
    widths = intervals.fit_range_widths(run.model.predict(run.validation, "next_pur_day"), DEFAULT)
    widths = write_table(widths.coalesce(1), f"{out}/model/range_widths")
    return write_table(intervals.with_ranges(model.predict_test(run, seqs), widths, DEFAULT), f"{out}/prediction_ranges")


def recurrent_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-customer predictions of a recurrent network; the network and its error per pass are saved."""
    _, out, seqs = _sequences(spark, tables_dir, "recurrent_predictions")
    split = write_table(model.split_customers(seqs, DEFAULT.test_fraction, DEFAULT.seed), f"{out}/split")
    part = {name: seqs.join(split.where(F.col("split") == name), "customer_id", "left_semi") for name in ("train", "test")}
    fitted, curve = recurrent.train_recurrent(part["train"], DEFAULT)
    fitted.save(spark, f"{out}/model")
    write_table(curve.coalesce(1), f"{out}/learning_curve")
    saved = recurrent.RecurrentModel.load(spark, f"{out}/model")
    return write_table(saved.predict(part["test"], "next_pur_day"), f"{out}/test_predictions")


def save_load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test predictions of the trained model next to those of its saved-and-reloaded copy."""
    _, out, seqs = _sequences(spark, tables_dir, "save_load_model")
    run = model.train_with_early_stopping(seqs, DEFAULT)
    run.model.save(f"{out}/model")
    reloaded = model.TrainedModel.load(spark, f"{out}/model")
    test = seqs.join(run.split.where(F.col("split") == "test"), "customer_id", "left_semi")
    before = run.model.predict(test)
    after = reloaded.predict(test).withColumnRenamed("y_pred", "y_pred_reloaded")
    return before.join(after, "customer_id")


def _score(
    spark: SparkSession, tables_dir: str, name: str, score: Callable[[study.StudyData, str, str], DataFrame]
) -> DataFrame:
    """Train and save a model, then write what ``score`` predicts from the saved state only."""
    d, out = _with_cohort(spark, tables_dir, name)
    feats = study.build_features(d, f"{out}/features")
    result = study.train_and_evaluate(feats.sequences, f"{out}/model_run", DEFAULT)
    return write_table(score(d, feats.state_path, result.model_path), f"{out}/predictions")


def score_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cohort customer scored from saved state."""
    return _score(spark, tables_dir, "score_customers", study.score_with_saved_state)


def score_waiting_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean customer with history scored from saved state, also those who have not come back."""
    return _score(spark, tables_dir, "score_waiting_customers", study.score_waiting_customers)


def forecast_next_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each clean customer will buy next, counted from the latest data."""
    return _score(spark, tables_dir, "forecast_next_purchases", study.forecast_next_purchases)


def weekly_contact_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet, its customers forecast to buy in the coming week, biggest spenders first."""

    def contact(d: study.StudyData, state_path: str, model_path: str) -> DataFrame:
        lines = d.clean.where(F.col("date_order_day") > F.lit(DEFAULT.history_start))
        forecast = study.forecast_next_purchases(d, state_path, model_path)
        return study.weekly_contact_lists(lines, forecast, f"{_out(spark, 'weekly_contact_list')}/outlets")

    return _score(spark, tables_dir, "weekly_contact_list", contact)


def case_count_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the case counts improve the prediction."""
    d, out = _with_features(spark, tables_dir, "case_count_effect")
    return study.case_count_effect(d, f"{out}/runs")


def cutoff_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study at three cutoff days, to see whether its accuracy holds over time."""
    cutoffs = [dt.date(2019, 9, 22), dt.date(2019, 12, 1), dt.date(2020, 3, 1)]
    return study.cutoff_backtest(_data(spark, tables_dir), _out(spark, "cutoff_backtest"), cutoffs)


def predict_external(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all cohort sequences with a linear sequence model supplied as a NumPy function.

    The model stands for one trained outside this library: a least-squares
    fit on the training customers, handed over as plain weights and applied
    to (batch, steps, 6) tensors in Arrow batches.
    """
    _, _, seqs = _sequences(spark, tables_dir, "predict_external")
    n_steps = model.sequence_length(seqs)
    split = model.split_customers(seqs, DEFAULT.test_fraction, DEFAULT.seed)
    train = model.with_features(seqs.join(split.where(F.col("split") == "train"), "customer_id", "left_semi"))
    lr = LinearRegression(featuresCol="features", labelCol="next_pur_day", regParam=0.1).fit(train)
    weights = np.asarray(lr.coefficients.toArray(), dtype=np.float64)
    bias = float(lr.intercept)

    def make_predict_fn():
        def predict(x: np.ndarray) -> np.ndarray:
            return x.reshape(x.shape[0], -1) @ weights + bias

        return predict

    return model.predict_external(seqs, make_predict_fn, n_steps)


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split, train with early stopping, predict the test customers and report by band."""
    d, out = _with_features(spark, tables_dir, "train_and_evaluate")
    return study.train_and_evaluate(d.sequences, f"{out}/model_run", DEFAULT).report


def next_purchase_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resumable end-to-end study, in a fresh folder for this run."""
    return study.next_purchase_study(
        spark,
        f"{tables_dir}/order_lines.parquet",
        f"{tables_dir}/national_cases.parquet",
        _out(spark, "next_purchase_study"),
        DEFAULT,
    )


# --- streaming ---------------------------------------------------------------


def stream_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the order-line files as a stream until all have arrived; return the line table."""
    return ingest.stream_order_lines(spark, f"{tables_dir}/order_line[s].parquet", _out(spark, "stream_order_lines"))


def stream_customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep per-customer activity current from a stream of order-line files; return the result table."""
    return ingest.stream_customer_activity(
        spark, f"{tables_dir}/order_line[s].parquet", _out(spark, "stream_customer_activity")
    )


def overdue_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who have waited longer than usual for their next purchase, from a stream of order-line files."""
    return ingest.stream_overdue_customers(spark, f"{tables_dir}/order_line[s].parquet", _out(spark, "overdue_customers"))
