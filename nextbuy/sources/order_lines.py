"""Raw order lines: declared schema, rejection rules and the canonical form.

A raw line is *usable* when it names a customer and its time is a real
'yyyy-MM-dd HH:mm:ss' time. Usable lines become canonical lines; the others
are kept, unchanged and with a reason, in a quarantine table. Together the two
hold every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextbuy.functions.columns import parse_order_time, whole_number
from nextbuy.sources.storage import read_csv_text

# Raw export columns, in the export's own names.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("partner_id", T.LongType()),
        T.StructField("seito_outlet_id", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("rev", T.LongType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Canonical line columns, in output order.
LINE_COLUMNS = ["customer_id", "store_id", "order_id", "date_order", "date_order_day", "qty", "amount"]


def read_raw_order_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw order lines with the declared schema; nothing is inferred.

    Parquet is read with the schema directly. CSV is read by column name (see
    ``read_csv_text``); whole numbers may be written ``5`` or ``5.0``, as
    exports do for columns with gaps. Anything else in a number column stops the load.
    """
    if fmt == "parquet":
        return spark.read.schema(RAW_SCHEMA).parquet(path)
    if fmt == "csv":
        text = read_csv_text(spark, path)
        return text.select(
            [(F.col(f.name) if f.dataType == T.StringType() else whole_number(f.name)).alias(f.name) for f in RAW_SCHEMA.fields]
        )
    raise ValueError(f"unsupported format: {fmt}")


def _order_time(raw: DataFrame) -> Column:
    return parse_order_time(raw["date"])


def canonical_lines(raw: DataFrame, *keep: str) -> DataFrame:
    """Usable raw lines in canonical form; repeated rows are kept.

    qty is the absolute quantity (returns become positive), amount keeps the
    revenue sign; null quantity or revenue stays null. ``keep`` names further
    columns to carry along.
    """
    # The filter checks the whole form of the time, so what is left only needs the cast.
    return (
        raw.where(F.col("partner_id").isNotNull() & _order_time(raw).isNotNull())
        .withColumn("date_order", F.col("date").try_cast("timestamp_ntz"))
        .select(
            F.col("partner_id").alias("customer_id"),
            F.col("seito_outlet_id").alias("store_id"),
            F.col("order_id"),
            F.col("date_order"),
            F.to_date("date_order").alias("date_order_day"),
            F.abs("quantity").alias("qty"),
            F.col("rev").alias("amount"),
            *keep,
        )
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that cannot enter the study, unchanged, with the reason.

    reason is 'null_partner', else 'null_date', else 'bad_date'.
    """
    reason = (
        F.when(F.col("partner_id").isNull(), F.lit("null_partner"))
        .when(F.col("date").isNull(), F.lit("null_date"))
        .when(_order_time(raw).isNull(), F.lit("bad_date"))
    )
    return raw.select(*RAW_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())
