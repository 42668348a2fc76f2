"""Where jobs write: tables, CSV exports and resumable stages.

Outputs go under a shared folder that every executor can reach. By default
that is the folder the session names in ``spark.checkpoint.dir``; callers
may pass another. Each run writes into a folder of its own and never
overwrites or deletes an existing path.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCRATCH: set[str] = set()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return path.rstrip("/")


def fresh_dir(base: str, name: str) -> str:
    """A new, unused folder path ``base/name/<random id>`` for one run."""
    return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path and return the table read back.

    Reading back cuts the lineage, so later stages restart from the written
    files rather than recomputing the plan after a lost executor.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_parts(df: DataFrame, path: str, column: str, parts: int) -> None:
    """Write ``df`` at a new path with a folder per value of ``column``, which has at most ``parts`` values.

    Each task keeps a file open for every value. By default Spark sorts the rows of a task by the value first, and large
    tasks spill all their rows for that.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, str(parts + 1))  # with as many open files as allowed, Spark goes on by sorting
    try:
        df.write.mode("errorifexists").partitionBy(column).parquet(path)
    finally:
        conf.set(name, before)


def write_by_key(df: DataFrame, path: str, name: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` at a new path in ``buckets`` by ``key``, as table ``name`` of the session's catalog.

    Tables with equally many buckets join and aggregate by the key without moving rows. Each bucket is one file.
    """
    rows = df.repartition(buckets, key).write.mode("errorifexists").bucketBy(buckets, key).sortBy(key)
    rows.option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder path under the shared folder that is deleted when the application ends.

    Results that still read from the folder stay valid for as long as their session.
    """
    own = fresh_dir(work_dir(spark), f"_cuts/{label}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(own)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    _SCRATCH.add(f"{own}/table")
    return f"{own}/table"


def own_dir(base: str, name: str) -> str:
    """A new folder path like ``fresh_dir``'s that ``drop_scratch`` may delete later in this process."""
    path = fresh_dir(base, name)
    _SCRATCH.add(path)
    return path


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_dir`` or ``own_dir`` named in this process, once nothing reads it any more."""
    if path not in _SCRATCH:
        raise ValueError(f"{path} is not a scratch folder of this process")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _SCRATCH.discard(path)


def cut(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and continue from the written rows.

    Unlike ``DataFrame.checkpoint`` this computes the plan once (a reliable
    checkpoint of an unpersisted plan computes it twice), stores it as
    compressed Parquet and lets later reads prune columns. The table is
    deleted when the application ends.
    """
    return write_table(df, scratch_dir(df.sparkSession, label))


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as CSV with a header. ``single_file`` is for small reports."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header as text columns; an empty field is null.

    Quoted text may hold commas, doubled quotes and line breaks. Because of the
    line breaks a file is read by one task, so large tables should come in many files.
    """
    text = spark.read.options(header=True, multiLine=True, quote='"', escape='"').csv(path)
    return text.select([F.nullif(text[f"`{c}`"], F.lit("")).alias(c) for c in text.columns])


class StageStore:
    """Resumable stages under one root folder.

    Each stage writes to a fresh attempt folder; only after the write has
    finished is a small marker table written that names the attempt. A
    restarted job reads the marker and reuses the finished stage; a stage
    stopped halfway has no marker and is run again in a new attempt folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, str] = {}  # a finished stage stays finished, so its marker is read once

    def _marker(self, name: str) -> str:
        return f"{self.root}/_finished/{name}"

    def finished(self, name: str) -> str | None:
        if name in self._known:
            return self._known[name]
        # Each attempt has a marker folder of its own; one that was stopped while writing has no rows.
        try:
            row = self.spark.read.schema("stage string, path string").parquet(f"{self._marker(name)}/*").first()
        except AnalysisException:
            return None
        if row is not None:
            self._known[name] = row["path"]
        return self._known.get(name)

    def path(self, name: str) -> str:
        done = self.finished(name)
        if done is None:
            raise KeyError(f"stage {name} has not finished")
        return done

    def mark(self, name: str, path: str) -> None:
        self.spark.createDataFrame([(name, path)], "stage string, path string").coalesce(1).write.mode(
            "errorifexists"
        ).parquet(f"{self._marker(name)}/{uuid.uuid4().hex}")
        self._known[name] = path

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stage's table: reused when finished, else built, written and marked."""
        done = self.finished(name)
        if done is not None:
            return self.spark.read.parquet(done)
        path = fresh_dir(self.root, name)
        out = write_table(build(), path)
        self.mark(name, path)
        return out

    def folder(self, name: str, build: Callable[[str], None]) -> str:
        """A stage that writes a folder itself (e.g. a saved model)."""
        done = self.finished(name)
        if done is not None:
            return done
        path = fresh_dir(self.root, name)
        build(path)
        self.mark(name, path)
        return path
