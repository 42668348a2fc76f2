"""Refunded lines traced to the purchase that they most likely undo.

Each refund looks for the customer's latest earlier purchase at the same unit price.
Days are looked at apart: within a day by a window over that day's lines, and beyond it
by a window over one row per day. So no window holds more than a customer's lines of one
day or their number of days, also for an account that has a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def refund_sources(lines: DataFrame) -> DataFrame:
    """One row per canonical line with a negative amount, with its source's order, time and the days in between.

    Prices are compared exactly, as whole dong per unit and the fraction left over. A line without a quantity has no
    price and no source. Of purchases at the same time, the smallest order counts.
    """
    priced = lines.select(
        "customer_id", "order_id", "date_order", "date_order_day", "amount",
        F.when(F.col("qty") > 0, F.struct(
            F.expr("abs(amount) div qty").alias("whole"), (F.abs("amount") % F.col("qty") / F.col("qty")).alias("part")
        )).alias("price"),
    )
    refunds = priced.where("amount < 0")
    keys = ["customer_id", "price", "date_order_day"]
    wanted = refunds.where("price IS NOT NULL").select("customer_id", "price").distinct()
    # The best purchase of each moment; of several, the latest and then the smallest order is the largest struct.
    bought = (
        priced.where("amount > 0 AND price IS NOT NULL")
        .join(wanted, ["customer_id", "price"], "left_semi")
        .groupBy(*keys, "date_order")
        .agg(F.min("order_id").alias("order_id"))
        .withColumn("source", F.struct("date_order", (-F.col("order_id")).alias("order")))
    )
    time = F.col("date_order")
    moment = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    both = refunds.withColumn("refund", F.lit(True)).unionByName(bought, allowMissingColumns=True).withColumn("moment", moment)
    earlier = Window.partitionBy(*keys).orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    same_day = both.withColumn("source", F.max("source").over(earlier)).where("refund")

    days = both.groupBy(*keys).agg(F.max("source").alias("last"))
    before = Window.partitionBy("customer_id", "price").orderBy("date_order_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("carried", F.max("last").over(before)).where("carried IS NOT NULL").drop("last")

    source = F.coalesce("source", "carried")
    return same_day.join(carried, keys, "left").select(
        "customer_id", "order_id", "date_order", "amount",
        (-source["order"]).alias("bought_order_id"),
        source["date_order"].alias("bought_at"),
        F.datediff("date_order_day", source["date_order"]).alias("days_kept"),
    )
