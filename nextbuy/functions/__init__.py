"""Column expressions shared by the operators; all run inside the JVM."""

from nextbuy.functions.columns import (
    band,
    parse_order_time,
    parse_report_date,
    week_index,
)

__all__ = ["band", "parse_order_time", "parse_report_date", "week_index"]
