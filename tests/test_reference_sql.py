"""Each job with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest
from helpers import assert_same, duck

from nextbuy.operators import cleaning_sql, evaluation_sql, labels_sql, profiling_sql, refunds_sql, steps_sql
from nextbuy.plans import jobs
from nextbuy.sources import order_lines_sql

CHECKED = {
    "load_order_lines": order_lines_sql.LOAD_ORDER_LINES,
    "order_line_rejects": order_lines_sql.ORDER_LINE_REJECTS,
    "load_national_cases": order_lines_sql.LOAD_NATIONAL_CASES,
    "load_world_cases": order_lines_sql.LOAD_WORLD_CASES,
    "profile_distinct": profiling_sql.PROFILE_DISTINCT,
    "date_range": profiling_sql.DATE_RANGE,
    "preview_order_lines": profiling_sql.PREVIEW_ORDER_LINES,
    "customer_history": profiling_sql.CUSTOMER_HISTORY,
    "enrich_daily": profiling_sql.ENRICH_DAILY,
    "customer_activity": cleaning_sql.CUSTOMER_ACTIVITY,
    "daily_quantity": cleaning_sql.DAILY_QUANTITY,
    "flag_single_day": cleaning_sql.FLAG_SINGLE_DAY,
    "flag_sustained_heavy": cleaning_sql.FLAG_SUSTAINED_HEAVY,
    "flag_high_order_rate": cleaning_sql.FLAG_HIGH_ORDER_RATE,
    "flag_bulk_line": cleaning_sql.FLAG_BULK_LINE,
    "flag_bulk_day": cleaning_sql.FLAG_BULK_DAY,
    "clean_order_lines": cleaning_sql.CLEAN_ORDER_LINES,
    "cleaning_funnel": cleaning_sql.CLEANING_FUNNEL,
    "split_by_cutoff": labels_sql.SPLIT_BY_CUTOFF,
    "history_customers": labels_sql.HISTORY_CUSTOMERS,
    "purchase_bounds": labels_sql.PURCHASE_BOUNDS,
    "next_purchase_labels": labels_sql.NEXT_PURCHASE_LABELS,
    "labelled_customers": labels_sql.LABELLED_CUSTOMERS,
    "label_histogram": labels_sql.LABEL_HISTOGRAM,
    "churn_labels": labels_sql.CHURN_LABELS,
    "active_weeks": labels_sql.ACTIVE_WEEKS,
    "week_gaps": labels_sql.WEEK_GAPS,
    "cadence_stats": labels_sql.CADENCE_STATS,
    "flag_periodic": labels_sql.FLAG_PERIODIC,
    "build_cohort": labels_sql.BUILD_COHORT,
    "cohort_history": labels_sql.COHORT_HISTORY,
    "step_calendar": steps_sql.STEP_CALENDAR,
    "assign_steps": steps_sql.ASSIGN_STEPS,
    "step_revenue": steps_sql.STEP_REVENUE,
    "step_frequency": steps_sql.STEP_FREQUENCY,
    "step_quantity": steps_sql.STEP_QUANTITY,
    "step_measures": steps_sql.STEP_MEASURES,
    "step_covariates": steps_sql.STEP_COVARIATES,
    "baseline_predictions": evaluation_sql.BASELINE_PREDICTIONS,
    "align_predictions": evaluation_sql.ALIGN_PREDICTIONS,
    "prediction_errors": evaluation_sql.PREDICTION_ERRORS,
    "prediction_bands": evaluation_sql.PREDICTION_BANDS,
    "tolerance_hits": evaluation_sql.TOLERANCE_HITS,
    "rounded_hits": evaluation_sql.ROUNDED_HITS,
    "band_report": evaluation_sql.BAND_REPORT,
    "band_report_by_store": evaluation_sql.BAND_REPORT_BY_STORE,
    "overall_accuracy": evaluation_sql.OVERALL_ACCURACY,
    "confusion_matrix": evaluation_sql.CONFUSION_MATRIX,
    "regression_metrics": evaluation_sql.REGRESSION_METRICS,
    "ranked_predictions": evaluation_sql.RANKED_PREDICTIONS,
    "outlet_return_report": evaluation_sql.OUTLET_RETURN_REPORT,
    "write_band_report": evaluation_sql.WRITE_BAND_REPORT,
    "refund_sources": refunds_sql.REFUND_SOURCES,
    "monthly_retention": labels_sql.MONTHLY_RETENTION,
    "customer_tables": steps_sql.CUSTOMER_OVERVIEW,
}

ORDERED = {"preview_order_lines"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, tables), duck(tables), CHECKED[name], ordered=name in ORDERED)
