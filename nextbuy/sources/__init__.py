"""Typed readers for the raw inputs, rejection rules and output sinks."""

from nextbuy.sources.order_lines import (
    RAW_COLUMNS,
    RAW_SCHEMA,
    canonical_lines,
    read_raw_order_lines,
    rejected_lines,
)
from nextbuy.sources.series import read_daily_series
from nextbuy.sources.storage import StageStore, fresh_dir, work_dir, write_csv, write_table

__all__ = [
    "RAW_COLUMNS",
    "RAW_SCHEMA",
    "StageStore",
    "canonical_lines",
    "fresh_dir",
    "read_daily_series",
    "read_raw_order_lines",
    "rejected_lines",
    "work_dir",
    "write_csv",
    "write_table",
]
