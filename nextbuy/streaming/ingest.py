"""Structured Streaming jobs over arriving order-line files.

All jobs read Parquet files as they land (oldest first), keep their
progress in a checkpoint folder under ``out`` and can be stopped and
restarted any number of times with the same ``out``: the file sinks commit
each micro-batch exactly once, and the tables per customer hold absolute
values, so replaying a batch after a failure changes nothing.
Late rows (old dates arriving after newer ones) are ordinary rows here: no
watermark drops them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.sources.order_lines import RAW_SCHEMA, canonical_lines, rejected_lines
from nextbuy.streaming.live_table import LiveTable


def _source(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_order_lines(
    spark: SparkSession,
    source: str,
    out: str,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
    keep_file: bool = False,
) -> DataFrame:
    """Append canonical lines to ``out/order_lines`` and rejects to ``out/rejected_lines``.

    With ``keep_file`` each line carries the path of the file it came in as ``source_file``.

    With ``until_caught_up`` the job processes every file present and
    stops; otherwise the queries keep running and are returned through the
    active streams. Returns the canonical line table as committed so far.
    """
    raw = _source(spark, source, max_files_per_trigger)
    extra = ["source_file"] if keep_file else []
    lines = canonical_lines(raw.withColumn("source_file", F.col("_metadata.file_path")), *extra)
    queries = []
    for name, frame in (("order_lines", lines), ("rejected_lines", rejected_lines(raw))):
        writer = (
            frame.writeStream.format("parquet")
            .option("path", f"{out}/{name}")
            .option("checkpointLocation", f"{out}/_checkpoints/{name}")
            .outputMode("append")
            .queryName(f"{name}_{uuid.uuid4().hex[:8]}")
        )
        writer = writer.trigger(availableNow=True) if until_caught_up else writer
        queries.append(writer.start())
    if until_caught_up:
        for q in queries:
            q.awaitTermination()
    return spark.read.schema(lines.schema).parquet(f"{out}/order_lines")


def _keep_current(
    changed: DataFrame, out: str, name: str, apply: Callable[[DataFrame, int], None], until_caught_up: bool
) -> None:
    """Run ``apply`` on the changed rows of each micro-batch; progress is kept under ``out``."""
    writer = (
        changed.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoints/{name}")
        .foreachBatch(apply)
        .queryName(f"{name}_{uuid.uuid4().hex[:8]}")
    )
    query = (writer.trigger(availableNow=True) if until_caught_up else writer).start()
    if until_caught_up:
        query.awaitTermination()


ACTIVITY_SCHEMA = "customer_id bigint, orders bigint, days bigint, rate double"


def stream_customer_activity(
    spark: SparkSession,
    source: str,
    out: str,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
) -> DataFrame:
    """Keep (customer_id, orders, days, rate) current as order-line files arrive.

    Distinct orders and distinct days are kept exact by de-duplicating
    (customer, kind, key) pairs in streaming state, spread over the state
    partitions by the whole pair, so one busy customer does not load one
    partition. Each micro-batch puts the counts of the customers it touched
    into a table with one row per customer.
    """
    lines = canonical_lines(_source(spark, source, max_files_per_trigger))
    keys = lines.select("customer_id", F.lit("o").alias("kind"), F.col("order_id").alias("key")).unionByName(
        lines.select("customer_id", F.lit("d").alias("kind"), F.unix_date("date_order_day").cast("bigint").alias("key"))
    )
    counts = (
        keys.dropDuplicates(["customer_id", "kind", "key"])
        .groupBy("customer_id")
        .agg(
            F.count_if(F.col("kind") == "o").cast("bigint").alias("orders"),
            F.count_if(F.col("kind") == "d").cast("bigint").alias("days"),
        )
    )
    table = LiveTable(spark, f"{out}/activity", ACTIVITY_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.update(batch.withColumn("rate", F.col("orders") / F.col("days")))

    _keep_current(counts, out, "activity", apply, until_caught_up)
    return table.read()


GAPS_SCHEMA = "customer_id bigint, first_day date, last_day date, days bigint"


def overdue(gaps: DataFrame) -> DataFrame:
    """(customer_id, last_day, usual_gap, days_waited) of customers who have waited longer than they usually do.

    ``gaps`` has first_day, last_day and the number of purchase days of every customer. Waits end on the latest
    day of them all, so customers also get on the list while others buy. One day of purchases makes no gap.
    """
    today = gaps.agg(F.max("last_day")).scalar()
    usual = F.datediff("last_day", "first_day") / F.nullif(F.col("days") - 1, F.lit(0))
    return gaps.select(
        "customer_id", "last_day", usual.alias("usual_gap"), F.datediff(today, "last_day").alias("days_waited")
    ).where("days_waited > usual_gap")


def stream_overdue_customers(
    spark: SparkSession,
    source: str,
    out: str,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
) -> DataFrame:
    """Keep each customer's purchase rhythm current as order-line files arrive, and with it the list of ``overdue`` ones.

    After every micro-batch the list is written to a new folder under ``out/overdue``, in the order of batches. Late lines count in full.
    """
    lines = canonical_lines(_source(spark, source, max_files_per_trigger))
    days = lines.select("customer_id", F.col("date_order_day").alias("day")).dropDuplicates(["customer_id", "day"])
    gaps = days.groupBy("customer_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days")
    )
    table = LiveTable(spark, f"{out}/gaps", GAPS_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.update(batch)
        # A batch that runs again after a stop writes the same list again.
        overdue(table.read()).write.mode("append").parquet(f"{out}/overdue/batch={batch_id:08d}/{uuid.uuid4().hex}")

    _keep_current(gaps, out, "overdue", apply, until_caught_up)
    return overdue(table.read())
