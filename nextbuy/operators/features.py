"""Dense features and model sequences.

The scored sparse panel is turned into one time-ordered sequence per cohort
customer directly: each customer's cells (at most one per step, so a group
is bounded by the number of steps) are gathered into a step-keyed map, and
the sequence is read off it for steps 1..S with zeros for missing steps.
No customers x steps grid is joined; the dense long panel is the sequence
exploded back to rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORES = ["m_score", "f_score", "qty_score"]
COVARIATES = ["confirmed", "active", "recovered"]
CHANNELS = SCORES + COVARIATES


def sequences(scored: DataFrame, cohort: DataFrame, n_steps: int, keep: Sequence[str] = ("next_pur_day",)) -> DataFrame:
    """(customer_id, sequence, next_pur_day): one row per cohort customer. ``keep`` names the cohort columns to carry.

    ``scored`` has customer_id, step and the six channels (covariates may be
    null and become 0). sequence[i] = the six channels of step i + 1 as
    doubles, in ``CHANNELS`` order; steps without a cell are all zeros.
    """
    cell = F.array(*[F.coalesce(F.col(c), F.lit(0)).cast("double") for c in CHANNELS])
    cells = scored.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("step", cell))).alias("cells"))
    zero = F.array(*[F.lit(0.0)] * len(CHANNELS))
    seq = F.transform(F.sequence(F.lit(1), F.lit(n_steps)), lambda s: F.coalesce(F.col("cells")[s], zero))
    return (
        cohort.select("customer_id", *keep)
        .join(cells, "customer_id", "left")
        .select("customer_id", seq.alias("sequence"), *keep)
    )


def dense_panel(seqs: DataFrame) -> DataFrame:
    """Explode sequences into one row per customer and step, typed like the features."""
    ex = seqs.select("customer_id", F.posexplode("sequence").alias("pos", "v"))
    return ex.select(
        "customer_id",
        (F.col("pos") + 1).cast("int").alias("step"),
        *[F.col("v")[i].cast("int").alias(c) for i, c in enumerate(SCORES)],
        *[F.col("v")[i + len(SCORES)].cast("bigint").alias(c) for i, c in enumerate(COVARIATES)],
    )


def densify_features(seqs: DataFrame) -> DataFrame:
    """Every cohort customer x every step with its three scores, 0 where absent."""
    return dense_panel(seqs).select("customer_id", "step", *SCORES)


def assemble_features(seqs: DataFrame) -> DataFrame:
    """Every cohort customer x every step with scores and case counts; no nulls."""
    return dense_panel(seqs)


def feature_profile(features: DataFrame) -> DataFrame:
    """Non-null count and maximum (as double) of each feature column."""
    aggs = []
    for c in CHANNELS:
        aggs += [F.count(c).alias(f"n_{c}"), F.max(c).cast("double").alias(f"m_{c}")]
    stats = features.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.col(f"n_{c}").alias("non_null"), F.col(f"m_{c}").alias("max_value"))
            for c in CHANNELS
        ]
    )
    return stats.select(F.inline(rows))


def to_wide(panel: DataFrame, customers: DataFrame, value: str, n_steps: int, prefix: str = "step_") -> DataFrame:
    """One zero-filled column per step (``step_1`` .. ``step_S``) for each customer.

    The pivot values are the known steps 1..S, so Spark needs no extra pass
    to discover them.
    """
    wide = panel.groupBy("customer_id").pivot("step", list(range(1, n_steps + 1))).agg(F.first(value))
    filled = customers.select("customer_id").join(wide, "customer_id", "left")
    return filled.select(
        "customer_id",
        *[F.coalesce(F.col(str(s)), F.lit(0)).cast("bigint").alias(f"{prefix}{s}") for s in range(1, n_steps + 1)],
    )


def channel_wide(seqs: DataFrame, channel: str, n_steps: int, prefix: str = "step_") -> DataFrame:
    """One column per step with one of the sequence's six values, read off each customer's sequence."""
    at = CHANNELS.index(channel)
    return seqs.select(
        "customer_id", *[F.col("sequence")[s][at].cast("bigint").alias(f"{prefix}{s + 1}") for s in range(n_steps)]
    )


def wide_as_lists(wide: DataFrame, value: str, value_type: str = "bigint", prefix: str = "step_") -> DataFrame:
    """(customer_id, ``value``): the step columns of a wide table as one list, step 1 first."""
    step_cols = sorted((c for c in wide.columns if c.startswith(prefix)), key=lambda c: int(c[len(prefix) :]))
    return wide.select("customer_id", F.array(*step_cols).cast(f"array<{value_type}>").alias(value))


def to_long(wide: DataFrame, value: str, prefix: str = "step_") -> DataFrame:
    """Step columns back to (customer_id, step, value) rows."""
    step_cols = [c for c in wide.columns if c.startswith(prefix)]
    long = wide.unpivot("customer_id", step_cols, "step_col", value)
    return long.select(
        "customer_id", F.substring("step_col", len(prefix) + 1, 10).cast("int").alias("step"), value
    )
