"""The study's large tables stored by customer.

Clean lines, history lines and step measures are each written in buckets of
customers. Jobs that join them by customer, or sum them up per customer, then read
matching buckets side by side, and no row moves between machines.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.config import DEFAULT, StudyConfig
from nextbuy.operators import labels, steps
from nextbuy.plans.study import StudyData
from nextbuy.sources.storage import write_by_key

#: Clean customers buy at most a few lines a day, so buckets of this many lines on average stay even.
LINES_PER_BUCKET = 4_000_000


@dataclass
class CustomerTables:
    lines: DataFrame
    history: DataFrame
    measures: DataFrame


def store_customer_tables(data: StudyData, out: str, buckets: int | None = None) -> CustomerTables:
    """Write the three tables under ``out``; later tables of ``data`` are derived from the stored lines."""
    clean = data.clean
    count = buckets or max(1, math.ceil(clean.count() / LINES_PER_BUCKET))
    run = uuid.uuid4().hex

    def store(name: str, rows: DataFrame) -> DataFrame:
        return write_by_key(rows, f"{out}/{name}", f"{name}_{run}", "customer_id", count)

    lines = data.__dict__["clean"] = store("clean_lines", clean)
    history = store("history_lines", labels.history_lines(lines, data.config))
    return CustomerTables(lines, history, store("step_measures", steps.step_measures(data.panel)))


def customer_overview(tables: CustomerTables, config: StudyConfig = DEFAULT) -> DataFrame:
    """Per clean customer: rows in each table, revenue over all steps, and days to the next purchase.

    Counts are 0 and the other values null where a customer has no rows. The joins are merge joins, since a
    broadcast would copy one side to every machine.
    """
    parts = [
        tables.history.groupBy("customer_id").agg(F.count(F.lit(1)).alias("history_lines")),
        tables.measures.groupBy("customer_id").agg(F.count(F.lit(1)).alias("cells"), F.sum("revenue").alias("revenue")),
        labels.next_purchase_labels(tables.lines, config).select("customer_id", "next_pur_day"),
    ]
    overview = tables.lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
    for part in parts:
        overview = overview.join(part.hint("merge"), "customer_id", "left")
    return overview.fillna(0, ["history_lines", "cells"]).select(
        "customer_id", "lines", "history_lines", "cells", "revenue", "next_pur_day"
    )
