"""A table with one row per key that micro-batches bring up to date.

The table consists of a base and the newer rows of some batches since. Once these reach a
quarter of the base, all are merged into a new base, so neither the table nor the work per
batch grows with the number of batches. A small state row names the parts that count; it is
written last, so a batch is in the table wholly or not at all. One that runs again after a stop puts in the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.sources.storage import drop_scratch, own_dir

MERGE_SHARE = 0.25
STATE = "version bigint, parts array<string>, base_rows bigint, new_rows bigint"


class LiveTable:
    """The table under the folder ``root``, with rows of ``schema`` (a DDL string) that ``key`` tells apart."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str = "customer_id"):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.schema = spark.createDataFrame([], schema).schema
        # Only folders that this object wrote are ever deleted.
        self._written: set[str] = set()
        self._unused: list[str] = []
        # The folder of states exists even if no batch has come yet.
        spark.createDataFrame([], STATE).write.mode("ignore").parquet(f"{self.root}/_state/start")

    def _state(self):
        states = self.spark.read.schema(STATE).parquet(f"{self.root}/_state/*")
        return states.orderBy(F.desc("version")).first()

    def _rows(self, parts: list[str]) -> DataFrame:
        """The newest row of each key; later parts are newer."""
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        read = [self.spark.read.schema(self.schema).parquet(part) for part in parts]
        if len(read) == 1:
            return read[0]
        rows = reduce(DataFrame.unionByName, [rows.withColumn("_turn", F.lit(turn)) for turn, rows in enumerate(read)])
        columns = [c for c in self.schema.names if c != self.key]
        newest = rows.groupBy(self.key).agg(F.max_by(F.struct(*columns), "_turn").alias("_newest"))
        return newest.select(*[F.col(f"_newest.{c}").alias(c) if c != self.key else F.col(c) for c in self.schema.names])

    def read(self) -> DataFrame:
        state = self._state()
        return self._rows(state["parts"] if state else [])

    def _write(self, rows: DataFrame) -> str:
        path = own_dir(self.root, "parts")
        self._written.add(path)
        rows.select(self.schema.names).write.parquet(path)
        return path

    def update(self, rows: DataFrame) -> None:
        """Put in new or changed rows, at most one per key."""
        state = self._state()
        version, parts, base_rows, new_rows = state or (0, [], 0, 0)
        old, parts = list(parts), [*parts, self._write(rows)]
        new_rows += self.spark.read.schema(self.schema).parquet(parts[-1]).count()
        if new_rows > MERGE_SHARE * base_rows:
            merged = self._write(self._rows(parts))
            old, parts, new_rows = parts, [merged], 0
            base_rows = self.spark.read.schema(self.schema).parquet(merged).count()
        state_path = own_dir(self.root, "_state")
        self.spark.createDataFrame([(version + 1, parts, base_rows, new_rows)], STATE).coalesce(1).write.parquet(state_path)
        self._retire([path for path in old if path not in parts])

    def _retire(self, unused: list[str]) -> None:
        """Delete what went out of use one batch ago, as a reader may still be at what went out of use just now."""
        for path in self._unused:
            drop_scratch(self.spark, path)
        self._unused = [path for path in unused if path in self._written]
