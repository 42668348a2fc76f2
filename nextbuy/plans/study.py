"""The study's derived tables and its whole jobs.

``StudyData`` derives every intermediate table lazily from the raw inputs,
so a single query only computes what it needs. The whole jobs write each
stage's output to storage before the next stage reads it: that cuts the
lineage of the iterative steps (clustering, boosting) and lets a stopped
study resume from its last finished stage.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextbuy.config import DEFAULT, StudyConfig
from nextbuy.functions.columns import outlet_code
from nextbuy.operators import cadence, cleaning, evaluation, features, labels, model, scoring, steps
from nextbuy.sources.order_lines import canonical_lines, read_raw_order_lines, rejected_lines
from nextbuy.sources.series import read_daily_series
from nextbuy.sources.storage import StageStore, cut, write_csv, write_table

NATIONAL_MEASURES = ["confirmed", "active", "recovered"]


class StudyData:
    """Lazily derived tables of one study over raw order lines and a national series."""

    def __init__(
        self,
        spark: SparkSession,
        order_lines_path: str,
        national_path: str | None = None,
        config: StudyConfig = DEFAULT,
        fmt: str = "parquet",
    ):
        self.spark = spark
        self.order_lines_path = order_lines_path
        self.national_path = national_path
        self.config = config
        self.fmt = fmt

    # --- cohort -----------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        return read_raw_order_lines(self.spark, self.order_lines_path, self.fmt)

    @cached_property
    def lines(self) -> DataFrame:
        return canonical_lines(self.raw)

    @cached_property
    def rejects(self) -> DataFrame:
        return rejected_lines(self.raw)

    def _cut(self, df: DataFrame, label: str) -> DataFrame:
        """Materialise a table reused by several stages in the shared checkpoint folder.

        Later stages plan against the written rows instead of re-deriving
        them, and a lost executor does not send them back to the raw scan.
        """
        return cut(df, label)

    @cached_property
    def profile(self) -> DataFrame:
        return self._cut(cleaning.customer_profile(self.lines), "profile")

    @property
    def clean_plan(self) -> DataFrame:
        return cleaning.clean_lines(self.lines, self.config, profile=self.profile)

    @cached_property
    def clean(self) -> DataFrame:
        return self._cut(self.clean_plan, "clean_lines")

    @cached_property
    def funnel(self) -> DataFrame:
        return cleaning.cleaning_funnel(self.lines, self.config, profile=self.profile)

    @cached_property
    def labels(self) -> DataFrame:
        return labels.next_purchase_labels(self.clean, self.config)

    @cached_property
    def labelled(self) -> DataFrame:
        return labels.labelled_customers(self.labels)

    @cached_property
    def weeks(self) -> DataFrame:
        return cadence.active_weeks(self.clean)

    @cached_property
    def gaps(self) -> DataFrame:
        return cadence.week_gaps(self.weeks)

    @cached_property
    def cadence(self) -> DataFrame:
        return cadence.cadence_stats(self.gaps)

    @cached_property
    def periodic(self) -> DataFrame:
        return cadence.flag_periodic(self.cadence, self.labelled, self.config)

    @property
    def cohort_plan(self) -> DataFrame:
        return cadence.select_cohort(self.labelled, self.periodic)

    @property
    def history_plan(self) -> DataFrame:
        hist = labels.history_lines(self.clean, self.config)
        return hist.join(self.cohort, "customer_id", "left_semi").select(*hist.columns)

    @cached_property
    def cohort(self) -> DataFrame:
        return self._cut(self.cohort_plan, "cohort")

    @cached_property
    def history(self) -> DataFrame:
        """History lines of cohort customers."""
        return self._cut(self.history_plan, "cohort_history")

    # --- features ---------------------------------------------------------
    @cached_property
    def national(self) -> DataFrame:
        if self.national_path is None:
            raise ValueError("this step needs the national case series")
        return read_daily_series(self.spark, self.national_path, NATIONAL_MEASURES, fmt=self.fmt)

    @cached_property
    def calendar(self) -> DataFrame:
        return self._cut(steps.step_calendar(self.history, self.config.days_per_step), "calendar")

    @cached_property
    def n_steps(self) -> int:
        return int(self.calendar.agg(F.max("step")).first()[0] or 0)

    @cached_property
    def stepped(self) -> DataFrame:
        return steps.assign_steps(self.history, self.calendar)

    @cached_property
    def panel(self) -> DataFrame:
        return self._cut(steps.sparse_panel(self.stepped), "sparse_panel")

    @cached_property
    def scorers(self) -> DataFrame:
        return scoring.fit_step_scorers(self.panel, self.config.measure_ks())

    @cached_property
    def scored(self) -> DataFrame:
        cov = steps.with_covariates(self.panel, self.national, NATIONAL_MEASURES)
        return scoring.apply_scorers(cov, self.scorers, keep=NATIONAL_MEASURES)

    @cached_property
    def sequences(self) -> DataFrame:
        return features.sequences(self.scored, self.cohort, self.n_steps)

    # --- evaluation with the rhythm baseline --------------------------------
    @cached_property
    def baseline(self) -> DataFrame:
        return evaluation.baseline_predictions(self.history, self.config.cutoff)

    @cached_property
    def aligned(self) -> DataFrame:
        return evaluation.align_predictions(self.cohort, self.baseline)


@dataclass
class CohortResult:
    cohort: DataFrame
    history: DataFrame
    funnel: DataFrame
    rejects: DataFrame


def build_cohort(data: StudyData, out: str) -> CohortResult:
    """Raw lines to the labelled, clean, non-periodic cohort; writes each output under ``out``."""
    rejects = write_table(data.rejects, f"{out}/rejected_lines")
    funnel = write_table(data.funnel.coalesce(1), f"{out}/cleaning_funnel")
    # Later stages read the written cohort and history, not their lineage.
    cohort = write_table(data.cohort_plan, f"{out}/cohort")
    data.__dict__["cohort"] = cohort
    history = write_table(data.history_plan, f"{out}/cohort_history")
    data.__dict__["history"] = history
    return CohortResult(cohort, history, funnel, rejects)


@dataclass
class FeatureResult:
    calendar: DataFrame
    panel: DataFrame
    scorers: DataFrame
    sequences: DataFrame
    state_path: str


def build_features(data: StudyData, out: str) -> FeatureResult:
    """Cohort history to one model-ready sequence per customer.

    Saves the step calendar and fitted scorers (the state needed to score
    new data), writes the sparse panel and the sequences.
    """
    calendar = write_table(data.calendar, f"{out}/state/calendar")
    data.__dict__["calendar"] = calendar
    panel = write_table(steps.sparse_panel(data.stepped), f"{out}/sparse_panel")
    data.__dict__["panel"] = panel
    scorers = write_table(data.scorers.coalesce(1), f"{out}/state/scorers")
    data.__dict__["scorers"] = scorers
    seqs = write_table(data.sequences, f"{out}/sequences")
    data.__dict__["sequences"] = seqs
    return FeatureResult(calendar, panel, scorers, seqs, f"{out}/state")


def score_with_saved_state(data: StudyData, state_path: str, model_path: str) -> DataFrame:
    """Score every cohort customer with a saved model, scorers and calendar (no refitting).

    Fails before writing anything when the sequence length differs from the
    one the model was trained on.
    """
    saved = _load_state(data.spark, state_path, model_path)
    return _predict_saved(data, data.history, data.cohort, saved)


def score_waiting_customers(data: StudyData, state_path: str, model_path: str) -> DataFrame:
    """(customer_id, last_day, next_day, y_pred) of every clean customer with history, back already or not."""
    saved = _load_state(data.spark, state_path, model_path)
    return _predict_saved(data, labels.history_lines(data.clean, data.config), data.labels, saved, "last_day", "next_day")


def forecast_next_purchases(data: StudyData, state_path: str, model_path: str) -> DataFrame:
    """(customer_id, last_day, y_pred, due_day) from the latest clean lines, whatever the cutoff.

    The model's steps are laid over the latest purchase days, so its last step
    ends on the last day in the data. Nothing is fitted again.
    """
    trained, scorers, _ = _load_state(data.spark, state_path, model_path)
    lines = data.clean.where(F.col("date_order_day") > F.lit(data.config.history_start))
    calendar = cut(steps.latest_calendar(lines, trained.n_steps, data.config.days_per_step), "latest_calendar")
    customers = lines.groupBy("customer_id").agg(F.max("date_order_day").alias("last_day"))
    due = F.date_add("last_day", F.rint("y_pred").cast("int")).alias("due_day")
    return _predict_saved(data, lines, customers, (trained, scorers, calendar), "last_day").select("*", due)


def weekly_contact_lists(lines: DataFrame, forecast: DataFrame, out: str) -> DataFrame:
    """Customers due in the week after the last line, as one list per outlet under ``out``, biggest spenders first.

    A customer belongs to the outlet of their latest line that names one; those without any form a list of their own.
    """
    newest = F.max_by(F.struct("date_order", "code"), F.struct("date_order")).alias("newest")
    coded = lines.select("customer_id", "date_order", outlet_code("store_id").alias("code")).where("code IS NOT NULL")
    latest = coded.groupBy("customer_id", "date_order").agg(F.min("code").alias("code")).groupBy("customer_id").agg(newest)
    spent = lines.groupBy("customer_id").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("spent"))
    today = lines.agg(F.max("date_order_day")).scalar()
    due = forecast.where(F.datediff("due_day", today).between(1, 7))
    order = Window.partitionBy("outlet").orderBy(F.desc("spent"), "customer_id")
    lists = (
        due.join(latest, "customer_id", "left").join(spent, "customer_id")
        .withColumn("outlet", F.col("newest.code"))
        .select("outlet", F.row_number().over(order).alias("position"), "customer_id", "last_day", "due_day", "spent")
    )
    lists.write.mode("errorifexists").partitionBy("outlet").parquet(out)
    return forecast.sparkSession.read.schema(lists.schema).parquet(out).select(lists.columns)


SavedState = tuple[model.TrainedModel, DataFrame, DataFrame]


def _load_state(spark: SparkSession, state_path: str, model_path: str) -> SavedState:
    trained = model.TrainedModel.load(spark, model_path)
    scorers, calendar = scoring.load_scorers(spark, state_path)
    n_steps = int(calendar.agg(F.max("step")).first()[0] or 0)
    if n_steps != trained.n_steps:
        raise ValueError(f"saved calendar has {n_steps} steps, the model expects {trained.n_steps}")
    return trained, scorers, calendar


def _predict_saved(data: StudyData, lines: DataFrame, customers: DataFrame, saved: SavedState, *keep: str) -> DataFrame:
    """Predictions for ``customers`` from their lines since the calendar's first day; without lines, from zeros."""
    trained, scorers, calendar = saved
    lines = lines.where(F.col("date_order_day") >= calendar.agg(F.min("day")).scalar())
    panel = steps.sparse_panel(steps.assign_steps(lines, calendar))
    cov = steps.with_covariates(panel, data.national, NATIONAL_MEASURES)
    scored = scoring.apply_scorers(cov, scorers, keep=NATIONAL_MEASURES)
    return trained.predict(features.sequences(scored, customers, trained.n_steps, keep), *keep)


#: Values of the wide tables that one task joins at a time.
WIDE_VALUES = 4_000_000


def write_wide_measures(data: StudyData, out: str) -> DataFrame:
    """Write one wide table per measure and score; return them read back, one list per customer and measure."""
    wide = {m: features.to_wide(data.panel, data.cohort, m, data.n_steps) for m in ("frequency", "qty")}
    wide |= {c: features.channel_wide(data.sequences, c, data.n_steps) for c in features.CHANNELS}
    # Files of mostly zeros are far smaller than their rows in memory, so Spark would send whole tables to every task
    # or join them in few large parts. The number of parts follows the number of values instead.
    parts = 1 + data.cohort.count() * data.n_steps * len(wide) // WIDE_VALUES
    result = data.cohort.select("customer_id").repartition(parts, "customer_id")
    for name, table in wide.items():
        kind = "int" if name in features.SCORES else "bigint"
        lists = features.wide_as_lists(write_table(table, f"{out}/{name}"), name, kind)
        result = result.join(lists.repartition(parts, "customer_id").hint("merge"), "customer_id")
    return result


@dataclass
class ModelResult:
    report: DataFrame
    predictions: DataFrame
    curve: DataFrame
    kept_iteration: int
    best_iteration: int
    model_path: str
    split: DataFrame


def train_and_evaluate(seqs: DataFrame, out: str, config: StudyConfig = DEFAULT) -> ModelResult:
    """Split, train with early stopping, predict the test customers, report by band."""
    run = model.train_with_early_stopping(seqs, config)
    model_path = f"{out}/model"
    run.model.save(model_path)
    curve = write_table(run.curve.coalesce(1), f"{out}/learning_curve")
    split = write_table(run.split, f"{out}/split")
    preds = write_table(model.predict_test(run, seqs), f"{out}/test_predictions")
    report = _write_reports(preds, config, lambda name, build: write_table(build(), f"{out}/{name}"))
    return ModelResult(report, preds, curve, run.kept_iteration, run.best_iteration, model_path, split)


def _write_reports(
    preds: DataFrame, config: StudyConfig, table: Callable[[str, Callable[[], DataFrame]], DataFrame]
) -> DataFrame:
    """Accuracy, confusion matrix and band report, each written by ``table``; returns the band report."""
    table("overall_accuracy", lambda: evaluation.overall_accuracy(preds, config).coalesce(1))
    table("confusion_matrix", lambda: evaluation.confusion_matrix(preds, config).coalesce(1))
    return table("band_report", lambda: evaluation.band_report(preds, config).coalesce(1))


def case_count_effect(data: StudyData, out: str) -> DataFrame:
    """Accuracy of the model with and without the case counts, and of the rhythm baseline, on the same customers."""
    config, seqs = data.config, data.sequences
    split = write_table(model.split_customers(seqs, config.test_fraction, config.seed), f"{out}/split")
    scores_only = F.transform("sequence", lambda step: F.slice(step, 1, len(features.SCORES)))
    scored = []
    for name, rows in (("with_cases", seqs), ("without_cases", seqs.withColumn("sequence", scores_only))):
        run = model.train_with_early_stopping(rows, config, split=split)
        run.model.save(f"{out}/{name}/model")
        scored.append((name, model.predict_test(run, rows)))
    test = split.where("split = 'test'")
    scored.append(("rhythm", data.aligned.join(test, "customer_id", "left_semi")))
    tables = [write_table(rows, f"{out}/{name}/predictions").withColumn("predictor", F.lit(name)) for name, rows in scored]
    report = evaluation.accuracy_by(reduce(DataFrame.unionByName, tables), "predictor", config)
    return report.select("predictor", "scored", "hits", "accuracy", "mae", "mse")


def cutoff_backtest(data: StudyData, out: str, cutoffs: Sequence[dt.date]) -> DataFrame:
    """The study repeated at other cutoff days: cohort size, steps and accuracy of each.

    Cleaning does not depend on the cutoff and is done once. A cutoff that leaves
    no customer to train on or to validate with has null results.
    """
    sizes, tables = [], []
    for cutoff in cutoffs:
        own = StudyData(data.spark, data.order_lines_path, data.national_path, replace(data.config, cutoff=cutoff), data.fmt)
        own.__dict__.update(profile=data.profile, clean=data.clean)
        customers = own.cohort.count()
        tested = math.ceil(own.config.test_fraction * customers)
        fitted = customers - tested - math.ceil(own.config.validation_fraction * (customers - tested))
        sizes.append((cutoff, customers, own.n_steps, tested))
        if fitted > 0:
            seqs = build_features(own, f"{out}/{cutoff}/features").sequences
            predictions = train_and_evaluate(seqs, f"{out}/{cutoff}/model_run", own.config).predictions
            tables.append(predictions.withColumn("cutoff", F.lit(cutoff)))
    report = data.spark.createDataFrame(sizes, "cutoff date, customers bigint, steps int, tested bigint")
    if not tables:
        return report.selectExpr("*", "CAST(NULL AS BIGINT) hits", "CAST(NULL AS DOUBLE) accuracy", "CAST(NULL AS DOUBLE) mae")
    results = evaluation.accuracy_by(reduce(DataFrame.unionByName, tables), "cutoff", data.config)
    return report.join(results.select("cutoff", "hits", "accuracy", "mae"), "cutoff", "left")


def write_band_report(report: DataFrame, out: str) -> DataFrame:
    """Write the band report as a Parquet table and a CSV file with a header; return the table."""
    table = write_table(report.coalesce(1), f"{out}/band_report")
    write_csv(table, f"{out}/band_report_csv")
    return table


def next_purchase_study(
    spark: SparkSession,
    order_lines_path: str,
    national_path: str,
    root: str,
    config: StudyConfig = DEFAULT,
    fmt: str = "parquet",
) -> DataFrame:
    """Raw files (``fmt`` parquet or csv) to the band report, resumable from the last finished stage under ``root``.

    Stages: rejected lines, customer profile, funnel, clean lines, cohort,
    cohort history, calendar, sparse panel, scorers, sequences, split, model,
    test predictions, accuracy, confusion matrix, band report. Each is
    written and marked finished before the next reads it; a rerun with the
    same ``root`` reuses finished stages. CSV lines are first stored as a table,
    as several stages read them and text is slow to parse.
    """
    store = StageStore(spark, root)
    data = StudyData(spark, order_lines_path, national_path, config, fmt)
    if fmt == "csv":
        data.__dict__["raw"] = store.table("raw_lines", lambda: read_raw_order_lines(spark, order_lines_path, fmt))
    store.table("rejected_lines", lambda: data.rejects)
    data.__dict__["profile"] = store.table("profile", lambda: cleaning.customer_profile(data.lines))
    store.table("cleaning_funnel", lambda: data.funnel.coalesce(1))
    data.__dict__["clean"] = store.table("clean_lines", lambda: data.clean_plan)
    data.__dict__["cohort"] = store.table("cohort", lambda: data.cohort_plan)
    data.__dict__["history"] = store.table("cohort_history", lambda: data.history_plan)
    data.__dict__["calendar"] = store.table("calendar", lambda: data.calendar)
    data.__dict__["panel"] = store.table("sparse_panel", lambda: steps.sparse_panel(data.stepped))
    data.__dict__["scorers"] = store.table("scorers", lambda: data.scorers.coalesce(1))
    seqs = store.table("sequences", lambda: data.sequences)

    split = store.table(
        "split", lambda: model.split_customers(seqs, config.test_fraction, config.seed)
    )

    def fit(path: str) -> None:
        run = model.train_with_early_stopping(seqs, config, split=split)
        run.model.save(path)
        write_table(run.curve.coalesce(1), f"{path}/learning_curve")

    model_path = store.folder("model", fit)

    def predictions() -> DataFrame:
        trained = model.TrainedModel.load(spark, model_path)
        test = seqs.join(split.where(F.col("split") == "test"), "customer_id", "left_semi")
        return trained.predict(test, "next_pur_day")

    return _write_reports(store.table("test_predictions", predictions), config, store.table)
