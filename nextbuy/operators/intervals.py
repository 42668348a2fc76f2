"""Ranges of days that hold the true wait with a stated chance (split conformal prediction).

How far predictions miss is measured on customers that the model was not fitted on,
apart for each predicted waiting-time band, since long waits are missed by more. The
range around a new prediction spans the middle of the misses in its band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.config import DEFAULT, StudyConfig
from nextbuy.functions.columns import band

#: Bands with fewer misses than this use those of all bands.
LEAST_MISSES = 40


def fit_range_widths(scored: DataFrame, config: StudyConfig = DEFAULT, coverage: float = 0.9) -> DataFrame:
    """(pred_range, below, above, customers): how far around a prediction the range reaches, in days.

    ``scored`` has next_pur_day and y_pred of customers that the model has not seen. The row with a null band
    is for all predictions together. Quantiles are approximate, within a ten-thousandth of the ranks.
    """
    miss = F.col("next_pur_day") - F.col("y_pred")
    tail = (1 - coverage) / 2

    def quantile(share: float) -> Column:
        return F.percentile_approx("miss", F.lit(share), F.lit(10_000))

    misses = scored.select(band("y_pred", config.band_edges, config.negative_band).alias("pred_range"), miss.alias("miss"))
    return (
        misses.where("miss IS NOT NULL")
        .rollup("pred_range")
        .agg(quantile(tail).alias("below"), quantile(1 - tail).alias("above"), F.count(F.lit(1)).alias("customers"))
        .where((F.col("customers") >= LEAST_MISSES) | F.col("pred_range").isNull())
    )


def with_ranges(scored: DataFrame, widths: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """``scored`` with pred_range and the range ``low`` to ``high``, both ends included.

    Without any misses to go by, a range is as wide as the study's tolerance.
    """
    banded = scored.withColumn("pred_range", band("y_pred", config.band_edges, config.negative_band))
    own = widths.where("pred_range IS NOT NULL").drop("customers")
    overall = widths.where("pred_range IS NULL")
    below = F.coalesce("below", overall.agg(F.min("below")).scalar(), F.lit(-config.tolerance))
    above = F.coalesce("above", overall.agg(F.max("above")).scalar(), F.lit(config.tolerance))
    return banded.join(own, "pred_range", "left").select(
        *scored.columns, "pred_range", (F.col("y_pred") + below).alias("low"), (F.col("y_pred") + above).alias("high")
    )
