"""Daily covariate series (national or world case counts)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.functions.columns import parse_report_date, whole_number
from nextbuy.sources.storage import read_csv_text


def read_daily_series(
    spark: SparkSession,
    path: str,
    measures: Sequence[str],
    date_col: str = "date_report",
    fmt: str = "parquet",
) -> DataFrame:
    """Read a daily series: one typed row per report day.

    The report day is unpadded month/day/year text. The read fails, rather
    than guessing, when a day does not parse or appears twice, because a
    repeated day would multiply every line it is joined to. The check is one
    aggregate over the series, which is one row per calendar day.
    """
    if fmt == "csv":
        src = read_csv_text(spark, path)
    elif fmt == "parquet":
        src = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported format: {fmt}")
    typed = src.select(
        parse_report_date(F.col(date_col).cast("string")).alias("date_report"),
        F.col(date_col).cast("string").alias("_raw_day"),
        *[(whole_number(m) if fmt == "csv" else F.col(m).cast("bigint")).alias(m) for m in measures],
    )
    rows, parsed, distinct_days = typed.agg(
        F.count(F.lit(1)), F.count("date_report"), F.count_distinct("date_report")
    ).first()
    if parsed != rows:
        bad = [r[0] for r in typed.where(F.col("date_report").isNull()).select("_raw_day").limit(5).collect()]
        raise ValueError(f"{path}: {rows - parsed} report days do not parse, e.g. {bad}")
    if distinct_days != rows:
        raise ValueError(f"{path}: {rows - distinct_days} report days appear more than once")
    return typed.drop("_raw_day")
