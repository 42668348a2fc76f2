"""One-dimensional k-means scorers for step revenue, frequency and quantity.

Each measure's values (one per sparse cell, all steps pooled, unscaled) are
split into k value ranges by Lloyd's algorithm, and a cell's score is the
rank (1..k) of the range holding its value. The algorithm runs as repeated
aggregations over a (measure, value, count) table, from centres fitted on a
small summary of the values: each round assigns every
value to its nearest centre with a column expression and reduces to k rows
per measure, so only the centres ever reach the driver. Sums are exact
integers, so centres do not depend on partitioning.

Stopping rule: the centres no longer change, i.e. every centre is the mean
of its members and every value is nearest to its own centre. A cluster that
empties is re-seeded at the largest value of the widest cluster, so the
result always has min(k, distinct values) non-empty clusters.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window, WindowSpec

from nextbuy.sources.storage import cut

MEASURES = ("revenue", "frequency", "qty")
SCORE_COLUMNS = {"revenue": "m_score", "frequency": "f_score", "qty": "qty_score"}

SCORER_SCHEMA = T.StructType(
    [
        T.StructField("measure", T.StringType(), False),
        T.StructField("score", T.IntegerType(), False),
        T.StructField("centre", T.DoubleType(), False),
        T.StructField("min_value", T.DoubleType(), False),
        T.StructField("max_value", T.DoubleType(), False),
        T.StructField("cells", T.LongType(), False),
    ]
)


def measure_values(panel: DataFrame, measures=MEASURES) -> DataFrame:
    """(measure, value) per sparse cell and measure; null values are left out."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("value")) for m in measures])
    return panel.select(F.inline(pairs)).where(F.col("value").isNotNull())


def value_counts(panel: DataFrame, measures=MEASURES) -> DataFrame:
    """(measure, value, cnt): how many cells hold each value."""
    return measure_values(panel, measures).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("cnt"))


def _midpoints(centres: list[float]) -> list[float]:
    return [(a + b) / 2.0 for a, b in zip(centres, centres[1:])]


def score_column(value: Column, centres: list[float]) -> Column:
    """1 + the number of centre midpoints strictly below the value."""
    score = F.lit(1)
    for mid in _midpoints(centres):
        score = score + (value > F.lit(mid)).cast("int")
    return score.cast("int")


def _assignment(centres: Mapping[str, list[float]]) -> Column:
    expr = None
    for m, cs in centres.items():
        s = score_column(F.col("value"), cs)
        expr = F.when(F.col("measure") == m, s) if expr is None else expr.when(F.col("measure") == m, s)
    return expr


def _initial_centres(counts: DataFrame, ks: Mapping[str, int]) -> tuple[dict[str, list[float]], dict[str, int]]:
    """Start centres per measure, fitted on a summary of the values, and how many clusters the values allow.

    The summary has one row per half a percent of magnitude, a few thousand at most, so the driver fits it at once
    and few rounds over the values are left.
    """
    size = (F.floor(F.log1p(F.abs("value")) * 200) * F.signum(F.col("value"))).alias("size")
    rows = counts.groupBy("measure", size).agg(
        F.count(F.lit(1)).alias("distinct"),
        F.sum("cnt").alias("cells"),
        (F.sum(F.col("value") * F.col("cnt").cast("double")) / F.sum("cnt")).alias("mean"),
    )
    found: dict[str, list] = {m: [] for m in ks}
    for r in rows.collect():
        found[r["measure"]].append((r["mean"], r["cells"], r["distinct"]))
    centres, kprime = {}, {}
    for m, k in ks.items():
        if found[m]:
            means, cells, distinct = np.array(sorted(found[m]), float).T
            kprime[m] = int(min(k, distinct.sum()))
            centres[m] = _summary_centres(means, cells, kprime[m])
    return centres, kprime


def _summary_centres(values: np.ndarray, weights: np.ndarray, k: int) -> list[float]:
    """Lloyd's algorithm on sorted, weighted values, from their quantiles on; clusters that empty are left out."""
    centres = np.unique(values[[len(values) * (2 * i + 1) // (2 * k) for i in range(k)]])
    while True:
        own = np.searchsorted((centres[1:] + centres[:-1]) / 2, values)
        total = np.bincount(own, weights)
        new = np.bincount(own, weights * values)[total > 0] / total[total > 0]
        if len(new) == len(centres) and np.allclose(new, centres, rtol=1e-12):
            return new.tolist()
        centres = new


def _round(counts: DataFrame, centres: Mapping[str, list[float]]) -> dict[str, list[tuple]]:
    stats = (
        counts.withColumn("score", _assignment(centres))
        .groupBy("measure", "score")
        .agg(
            F.sum("cnt").alias("cells"),
            F.sum(F.col("value").cast("decimal(38,0)") * F.col("cnt")).alias("total"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .collect()
    )
    out: dict[str, list[tuple]] = {m: [] for m in centres}
    for r in sorted(stats, key=lambda r: (r["measure"], r["score"])):
        out[r["measure"]].append((r["cells"], Decimal(r["total"]), r["min_value"], r["max_value"]))
    return out


def _mean(cells: int, total: Decimal) -> float:
    # The exact integer total, rounded once to double, over the count: the
    # same arithmetic as a Spark ``CAST(sum AS DOUBLE) / count``.
    return float(total) / float(cells)


def fit_step_scorers(panel: DataFrame, ks: Mapping[str, int]) -> DataFrame:
    """Fit one scorer per measure; returns (measure, score, centre, min_value, max_value, cells).

    ``panel`` holds one row per sparse cell with columns named after the
    measures in ``ks`` (e.g. {"revenue": 4, "frequency": 3, "qty": 2}).
    """
    spark: SparkSession = panel.sparkSession
    # Written once (lineage cut), then kept in memory for the rounds; the
    # table has one row per distinct value, at most one per sparse cell.
    counts = cut(value_counts(panel, tuple(ks)), "scorer_values").persist()
    centres, kprime = _initial_centres(counts, ks)
    final: dict[str, list[tuple]] = {}
    seen = set()
    while True:
        stats = _round(counts, centres)
        new_centres, changed = {}, False
        for m, clusters in stats.items():
            means = [_mean(c, t) for c, t, _, _ in clusters]
            if len(clusters) < kprime[m]:
                # Re-seed missing clusters at the top value of the widest ones.
                widest = sorted(clusters, key=lambda c: c[3] - c[2], reverse=True)
                extra = [float(c[3]) for c in widest if c[3] > c[2]][: kprime[m] - len(clusters)]
                means = sorted(means + extra)
                changed = True
            elif means != centres[m]:
                changed = True
            new_centres[m] = means
            final[m] = clusters
        # Centres that return would only repeat the rounds since then.
        state = tuple((m, tuple(means)) for m, means in sorted(new_centres.items()))
        if not changed or state in seen:
            break
        seen.add(state)
        centres = new_centres
    counts.unpersist()
    rows = []
    for m in ks:
        for i, (cells, total, lo, hi) in enumerate(final.get(m, [])):
            rows.append((m, i + 1, _mean(cells, total), float(lo), float(hi), int(cells)))
    return spark.createDataFrame(rows, SCORER_SCHEMA)


def scorer_centres(scorers: DataFrame) -> dict[str, list[float]]:
    """Centres per measure, by score. A scorer table has at most k rows per measure."""
    out: dict[str, list[float]] = {}
    for r in scorers.orderBy("measure", "score").collect():
        out.setdefault(r["measure"], []).append(r["centre"])
    return out


def apply_scorers(panel: DataFrame, scorers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Replace each measure by its score: m_score, f_score, qty_score.

    A null value scores 0 (a cell without a paid line has no quantity).
    ``keep`` lists extra panel columns to carry along.
    """
    centres = scorer_centres(scorers)
    cols = [F.col("customer_id"), F.col("step")]
    for m, name in SCORE_COLUMNS.items():
        cs = centres.get(m)
        s = F.lit(0) if not cs else F.when(F.col(m).isNull(), F.lit(0)).otherwise(score_column(F.col(m), cs))
        cols.append(s.cast("int").alias(name))
    return panel.select(*cols, *(keep or []))


def _quartiles(members: DataFrame) -> DataFrame:
    """(measure, score, q25, q50, q75) of (measure, score, value) rows, without gathering a cluster in one task.

    The distinct values are range-partitioned; running counts within each
    partition, on top of what the partitions before it hold, tell which
    positions a value takes in its cluster.
    """
    key = ["measure", "score"]
    counts = members.groupBy(*key, "value").agg(F.count(F.lit(1)).alias("cnt"))
    placed = cut(counts.repartitionByRange(*key, "value").withColumn("part", F.spark_partition_id()), "cluster_values")

    def before(*order: str) -> WindowSpec:
        return Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    # One row per partition and one per cluster.
    parts = placed.groupBy("part").agg(F.sum("cnt").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before("part")), F.lit(0)).alias("ahead"))
    clusters = placed.groupBy(*key).agg(F.sum("cnt").alias("n"))
    clusters = clusters.select(*key, "n", F.coalesce(F.sum("n").over(before(*key)), F.lit(0)).alias("start"))
    running = F.sum("cnt").over(Window.partitionBy("part").orderBy(*key, "value"))
    ranked = placed.join(parts, "part").withColumn("end", F.col("ahead") + running).join(clusters, key)
    end = F.col("end") - F.col("start")

    def quantile(p: float) -> Column:
        place = p * (F.col("n") - 1)
        low, high = (
            F.max(F.when((end - F.col("cnt") <= at) & (at < end), F.col("value"))) for at in (F.floor(place), F.ceil(place))
        )
        return low + F.max(place - F.floor(place)) * (high - low)

    return ranked.groupBy(*key).agg(*[quantile(p / 100).alias(f"q{p}") for p in (25, 50, 75)])


def cluster_summary(panel: DataFrame, scorers: DataFrame) -> DataFrame:
    """Per measure and score: cells, mean, sample std, min, interpolated quartiles, max.

    Quartiles are exact, with linear interpolation between order statistics.
    """
    centres = scorer_centres(scorers)
    vals = measure_values(panel, tuple(centres))
    assign = _assignment(centres)
    members = vals.withColumn("score", assign)
    moments = members.groupBy("measure", "score").agg(
        F.count(F.lit(1)).alias("cells"),
        (F.sum(F.col("value").cast("decimal(38,0)")).cast("double") / F.count(F.lit(1))).alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").cast("double").alias("min_value"),
        F.max("value").cast("double").alias("max_value"),
    )
    return moments.join(_quartiles(members), ["measure", "score"]).select(
        "measure",
        F.col("score").cast("int"),
        "cells",
        "mean",
        "std",
        "min_value",
        "q25",
        "q50",
        "q75",
        "max_value",
    )


def save_scorers(scorers: DataFrame, calendar: DataFrame, path: str) -> None:
    """Write the scorer rows (with their score order) and the step calendar."""
    scorers.coalesce(1).write.mode("errorifexists").parquet(f"{path}/scorers")
    calendar.write.mode("errorifexists").parquet(f"{path}/calendar")


def load_scorers(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read back (scorers, calendar) written by ``save_scorers``."""
    return spark.read.schema(SCORER_SCHEMA).parquet(f"{path}/scorers"), spark.read.parquet(f"{path}/calendar")
