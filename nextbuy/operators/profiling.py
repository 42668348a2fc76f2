"""First looks at the data: distinct counts, time span, previews and spot checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.sources.order_lines import RAW_COLUMNS


def _per_column(stats: DataFrame, columns: list[str]) -> DataFrame:
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("distinct_values")) for c in columns]
    )
    return stats.select(F.inline(rows))


def profile_distinct(raw: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Exact distinct non-null values per column; text compared exactly."""
    return _per_column(raw.agg(*[F.count_distinct(c).alias(c) for c in columns]), columns)


def approx_profile_distinct(raw: DataFrame, columns: list[str] = RAW_COLUMNS, rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column, in one pass.

    Each column keeps a fixed-size sketch, merged across partitions, so the
    cost does not grow with the number of distinct values. ``rsd`` is the
    relative standard deviation asked for; 0.015 gives 2^13 registers (an
    actual error of about 1.2%), so a 5% miss is a four-sigma event, at a
    quarter of the sketch size that 0.01 would need.
    """
    return _per_column(raw.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in columns]), columns)


def date_range(lines: DataFrame) -> DataFrame:
    """Earliest and latest order day and the number of usable lines."""
    return lines.agg(
        F.min("date_order_day").alias("min_day"),
        F.max("date_order_day").alias("max_day"),
        F.count(F.lit(1)).alias("usable_lines"),
    )


PREVIEW_ORDER = ["date_order", "order_id", "customer_id", "qty", "amount", "store_id"]


def preview(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest lines (ties by order, customer, qty, amount, store; nulls first).

    Spark plans this as a per-partition top-n followed by one merge of at
    most n rows per partition.
    """
    return lines.orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]).limit(n)


def customer_history(lines: DataFrame, customer_id: int) -> DataFrame:
    """One customer's lines, newest first; the filter reaches the scan."""
    return lines.where(F.col("customer_id") == F.lit(customer_id)).orderBy(F.col("date_order").desc())


def enrich_daily(lines: DataFrame, series: DataFrame, measures=("confirmed", "active", "recovered")) -> DataFrame:
    """Same-day case counts on each line; days without a report get nulls.

    The series has one row per report day (checked on read), so it is
    calendar-sized; Spark broadcasts it to the lines while it is small.
    """
    s = series.select(F.col("date_report").alias("date_order_day"), *measures)
    return lines.join(s, "date_order_day", "left").select(*lines.columns, *measures)
