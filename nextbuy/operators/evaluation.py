"""Scoring predictions against next-purchase labels.

Scored rows carry customer_id, the label next_pur_day and a prediction
y_pred in days. Everything here is a column expression or a small
aggregate; the rank used for charting is computed without sorting all rows
in one task (see joins.with_global_rank).
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.config import DEFAULT, StudyConfig
from nextbuy.functions.columns import band, outlet_code
from nextbuy.operators.joins import with_global_rank


def baseline_predictions(history: DataFrame, cutoff: dt.date = DEFAULT.cutoff) -> DataFrame:
    """A stand-in predictor from each customer's own rhythm, for every customer in ``history``.

    With distinct history days d1 < ... < dn, y_pred = (dn - d1) / (n - 1);
    with one day, the days from d1 to the cutoff.
    """
    per = history.groupBy("customer_id").agg(
        F.min("date_order_day").alias("d1"),
        F.max("date_order_day").alias("dn"),
        F.count_distinct("date_order_day").alias("n"),
    )
    y = F.when(F.col("n") >= 2, F.datediff("dn", "d1") / (F.col("n") - 1)).otherwise(
        F.datediff(F.lit(cutoff), F.col("d1"))
    )
    return per.select("customer_id", y.cast("double").alias("y_pred"))


def align_predictions(cohort: DataFrame, predictions: DataFrame) -> DataFrame:
    """Pair each labelled customer's label with its prediction by customer id."""
    return cohort.select("customer_id", "next_pur_day").join(
        predictions.select("customer_id", "y_pred"), "customer_id", "left"
    )


def prediction_errors(scored: DataFrame) -> DataFrame:
    """Absolute error and that error as a fraction of the label."""
    err = F.abs(F.col("y_pred") - F.col("next_pur_day"))
    return scored.select(
        "customer_id",
        "next_pur_day",
        "y_pred",
        err.alias("y_error"),
        F.try_divide(err, F.col("next_pur_day")).alias("y_error_percent"),
    )


def prediction_bands(scored: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """True and predicted waiting-time bands (5 soonest .. 1 longest)."""
    return scored.select(
        "customer_id",
        "next_pur_day",
        "y_pred",
        band("next_pur_day", config.band_edges, config.negative_band).alias("next_pur_range"),
        band("y_pred", config.band_edges, config.negative_band).alias("pred_range"),
    )


def tolerance_hit(config: StudyConfig = DEFAULT):
    """hit: for waits over the tail, a prediction over the tail; else unrounded error within tolerance."""
    y, p = F.col("next_pur_day"), F.col("y_pred")
    hit = F.when(y > config.tail, p > config.tail).otherwise(F.abs(p - y) <= config.tolerance)
    return F.coalesce(hit, F.lit(False)).cast("int")


def tolerance_hits(scored: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    return scored.select("customer_id", "next_pur_day", "y_pred", tolerance_hit(config).alias("hit"))


def rounded_hits(scored: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Prediction rounded half-to-even, a hit when within the label +- tolerance."""
    r = F.bround("y_pred", 0).cast("bigint")
    y = F.col("next_pur_day")
    hit = F.coalesce(r.between(y - config.tolerance, y + config.tolerance), F.lit(False)).cast("int")
    return scored.select("customer_id", "next_pur_day", r.alias("y_pred_round"), hit.alias("hit"))


def band_report(scored: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Per true band: hits, support and hit rate; empty bands are absent."""
    b = band("next_pur_day", config.band_edges, config.negative_band)
    return (
        scored.where(F.col("next_pur_day").isNotNull())
        .groupBy(b.alias("next_pur_range"))
        .agg(F.sum(tolerance_hit(config)).cast("bigint").alias("hits"), F.count(F.lit(1)).alias("support"))
        .select("next_pur_range", "hits", "support", (F.col("hits") / F.col("support")).alias("hit_rate"))
    )


def hit_rate_ranges(report: DataFrame, seed: int = DEFAULT.seed, draws: int = 200_000) -> DataFrame:
    """``band_report`` rows, and one with band 0 for all together, with the 95% range of each hit rate.

    The range is what resampling the scored customers with replacement would give. How many customers of a band are drawn, and
    how many of them are hits, depends on the counts in the report alone, so the draws are made from these few rows.
    """
    rows = sorted((r["next_pur_range"], r["hits"], r["support"]) for r in report.collect())
    scored = sum(support for _, _, support in rows)
    out = []
    for range_, hits, support in [(0, sum(r[1] for r in rows), scored), *rows] if rows else []:
        rng = np.random.default_rng([seed, range_])
        drawn = rng.binomial(scored, support / scored, draws)
        drawn = drawn[drawn > 0]
        low, high = np.percentile(rng.binomial(drawn, hits / support) / drawn, [2.5, 97.5])
        out.append((range_, hits, support, hits / support, float(low), float(high)))
    schema = "next_pur_range int, hits bigint, support bigint, hit_rate double, low double, high double"
    return report.sparkSession.createDataFrame(out, schema)


def last_history_outlet(history: DataFrame) -> DataFrame:
    """The outlet code of each customer's latest history line.

    Ties on the time go to the null code first, then the smallest code. One
    aggregate of (negated time, code) pairs, combined map-side, so a
    customer holding a large share of the lines never lands whole in one
    task.
    """
    t = F.col("date_order")
    secs = F.unix_date(F.col("date_order_day")).cast("bigint") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    latest = F.min(F.struct((-secs).alias("neg_time"), outlet_code("store_id").alias("store_id")))
    return history.groupBy("customer_id").agg(latest.alias("_m")).select("customer_id", F.col("_m.store_id").alias("store_id"))


def band_report_by_outlet(scored: DataFrame, outlets: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Per outlet of the last history purchase and true band: hits, support and hit rate.

    ``outlets`` has one row per customer (see ``last_history_outlet``); the
    join is on customer id and the report has at most outlets x bands rows.
    """
    b = band("next_pur_day", config.band_edges, config.negative_band)
    return (
        scored.where(F.col("next_pur_day").isNotNull())
        .join(outlets.select("customer_id", "store_id"), "customer_id", "left")
        .groupBy("store_id", b.alias("next_pur_range"))
        .agg(F.sum(tolerance_hit(config)).cast("bigint").alias("hits"), F.count(F.lit(1)).alias("support"))
        .select("store_id", "next_pur_range", "hits", "support", (F.col("hits") / F.col("support")).alias("hit_rate"))
    )


def overall_accuracy(scored: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Hits over scored rows with a label."""
    labelled = scored.where(F.col("next_pur_day").isNotNull())
    return labelled.agg(
        F.sum(tolerance_hit(config)).cast("bigint").alias("hits"), F.count(F.lit(1)).alias("scored")
    ).select(F.coalesce("hits", F.lit(0)).alias("hits"), "scored", F.try_divide("hits", "scored").alias("accuracy"))


def confusion_matrix(scored: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """True band x predicted band counts, zeros included, over the bands seen on either side.

    The band grid has at most (number of bands)^2 cells; it is generated by
    exploding the set of seen bands twice, then left-joined to the counts.
    """
    banded = prediction_bands(scored, config).where(F.col("next_pur_range").isNotNull() & F.col("pred_range").isNotNull())
    counts = banded.groupBy(F.col("next_pur_range").alias("true_band"), F.col("pred_range").alias("pred_band")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    seen = counts.agg(F.array_union(F.collect_set("true_band"), F.collect_set("pred_band")).alias("b"))
    grid = seen.select(F.explode("b").alias("true_band"), "b").select("true_band", F.explode("b").alias("pred_band"))
    return grid.join(counts, ["true_band", "pred_band"], "left").select(
        F.col("true_band").cast("int"),
        F.col("pred_band").cast("int"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
    )


def regression_metrics(scored: DataFrame) -> DataFrame:
    """Mean absolute and mean squared error in days."""
    e = F.col("y_pred") - F.col("next_pur_day")
    valid = scored.where(F.col("next_pur_day").isNotNull() & F.col("y_pred").isNotNull())
    return valid.agg(F.count(F.lit(1)).alias("scored"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"))


def accuracy_by(scored: DataFrame, group: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """Rows, hits, accuracy and errors in days of labelled, predicted rows, per value of ``group``."""
    e = F.col("y_pred") - F.col("next_pur_day")
    return scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("scored"),
        F.sum(tolerance_hit(config)).cast("bigint").alias("hits"),
        F.avg(tolerance_hit(config)).alias("accuracy"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
    )


def outlet_returns(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Per outlet code: its history customers, how many of them came back anywhere, and their mean wait.

    Lines without a code form one row. Lines are reduced to (outlet, customer) pairs before any join.
    """
    pairs = history.select(outlet_code("store_id").alias("outlet"), "customer_id").distinct()
    return (
        pairs.join(labels.select("customer_id", "next_pur_day"), "customer_id", "left")
        .groupBy("outlet")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("next_pur_day").alias("returned"),
            (F.count("next_pur_day") / F.count(F.lit(1))).alias("return_rate"),
            F.avg("next_pur_day").alias("mean_wait"),
        )
    )


def ranked_predictions(scored: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Rows ordered by label then customer, with zero-based rank, rounded value, bounds and hit."""
    base = rounded_hits(scored, config).select(
        "customer_id",
        "next_pur_day",
        "y_pred_round",
        (F.col("next_pur_day") - config.tolerance).cast("int").alias("lower"),
        (F.col("next_pur_day") + config.tolerance).cast("int").alias("upper"),
        "hit",
    )
    ranked = with_global_rank(base, [F.col("next_pur_day").asc(), F.col("customer_id").asc()])
    return ranked.select("rank", "customer_id", "next_pur_day", "y_pred_round", "lower", "upper", "hit")
