"""Session settings the jobs are tuned for.

On a cluster the session comes from the launcher; ``tune_session`` only sets
the runtime options the jobs rely on (adaptive execution with skew-join
splitting and partition coalescing, streaming state in RocksDB). ``local_session`` is for runs on one
machine, such as tests and timing runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TUNING = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state on disk: distinct orders of all time do not fit in memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def tune_session(spark: SparkSession) -> SparkSession:
    for k, v in TUNING.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the web UI off; sets a checkpoint folder if given."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("nextbuy")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for k, v in TUNING.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
