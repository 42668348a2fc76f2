"""Tables are written in parts without sorting their rows."""

import glob
import json
import os
import subprocess
import sys

# Sorts spill after a thousand rows here, as they do on large tables.
WRITE = """
import sys
from pyspark.sql import SparkSession
from nextbuy.sources.storage import write_parts
out = sys.argv[1]
settings = {
    "spark.ui.enabled": "false", "spark.driver.host": "127.0.0.1", "spark.shuffle.spill.numElementsForceSpillThreshold": "1000",
    "spark.eventLog.enabled": "true", "spark.eventLog.dir": out, "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
write_parts(spark.range(20000).selectExpr("id", "id % 12 n"), f"{out}/table", "n", 12)
spark.stop()
"""


def test_parts_are_written_without_spilling(spark, scratch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", WRITE, scratch], cwd=root, check=True, timeout=300)
    (log,) = [path for path in glob.glob(f"{scratch}/*") if os.path.isfile(path)]
    with open(log) as lines:
        tasks = [event["Task Metrics"] for event in map(json.loads, lines) if event["Event"] == "SparkListenerTaskEnd"]
    assert tasks and sum(task["Memory Bytes Spilled"] for task in tasks) == 0
    table = spark.read.parquet(f"{scratch}/table")
    assert table.where("id % 12 = n").count() == table.select("id").distinct().count() == 20000
