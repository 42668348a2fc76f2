"""Mixing sources to target weights, with a limit on how often a source repeats.

Every source gets a share of the words by its weight. A source that would have
to repeat more often than allowed is clamped there, and its excess goes to the
others by their weights until no source is above its limit (water-filling).
A target of 2.4 times a source's size then takes every document twice, and
once more those that come first in a seeded random order until the words run out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.sources.storage import cut

BUCKET_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def _order_key(doc: Column, id_col: str, seed: int) -> Column:
    return F.struct(F.xxhash64(doc[id_col], F.lit(seed)).alias("hash"), doc[id_col].alias("id"))


def _bucket(key: Column) -> Column:
    """The top bits of the hash, in the hash's own order."""
    return F.shiftright(key["hash"], 64 - BUCKET_BITS)


def source_targets(sources: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Weight and target of each (source, source_size); weights repeat over the sources in order, null last.

    Sources fill up in the order of limit by weight. One is clamped when its limit is
    below its share of what the earlier ones leave, which is where repeated clamping ends.
    """
    one_row_each = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sources.withColumn(
        "weight", F.element_at(cycle, F.pmod(F.row_number().over(one_row_each) - 1, F.lit(len(weights))) + 1)
    ).withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    clamped = weighted.withColumn("total", total).withColumn(
        "clamped", F.col("limit") * later_weight <= F.col("weight") * (F.col("total") - earlier)
    )
    rest = F.col("total") - F.sum(F.when(F.col("clamped"), F.col("limit")).otherwise(0.0)).over(everything)
    rest_weight = F.sum(F.when(F.col("clamped"), 0.0).otherwise(F.col("weight"))).over(everything)
    return clamped.select(
        "source",
        "source_size",
        "weight",
        F.when(F.col("clamped"), F.col("limit")).otherwise(F.col("weight") * F.try_divide(rest, rest_weight)).alias("target"),
    )


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: float = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The sized documents (``doc``: id, source and size) and, per source, its target and where its last copies end."""
    read = docs.select(
        F.struct(
            docs[id_col].alias(id_col),
            docs[source_col].alias(source_col),
            F.regexp_count(F.coalesce(docs[text_col], F.lit("")), F.lit(WORD)).cast("bigint").alias("size"),
        ).alias("doc")
    )
    sized = cut(read, "sizes")
    rows = sized.select(
        sized["doc"][source_col].alias("source"),
        sized["doc"]["size"].alias("size"),
        _order_key(sized["doc"], id_col, seed).alias("key"),
    ).withColumn("bucket", _bucket(F.col("key")))
    buckets = cut(rows.groupBy("source", "bucket").agg(F.sum("size").alias("size")), "size-buckets")
    targets = source_targets(
        buckets.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs
    ).withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    targets = targets.withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))

    # Of the extra copy's words, whole buckets first; then the documents of the bucket where they run out.
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    filled = buckets.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    last = (
        filled.alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .where("b.before < t.extra")
        .groupBy(F.col("t.source").alias("source"))
        .agg(F.max(F.struct("b.bucket", "b.before", "t.extra")).alias("last"))
    )
    within = Window.partitionBy("source", "bucket").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        rows.alias("r")
        .join(last.alias("l"), F.col("r.source").eqNullSafe(F.col("l.source")) & (F.col("r.bucket") == F.col("l.last.bucket")))
        .select("r.*", "l.last")
        .withColumn("before", F.col("last.before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
        .where(F.col("before") + F.col("size") / 2 < F.col("last.extra"))
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    plan = (
        targets.alias("t")
        .join(last.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
        .join(ends.alias("e"), F.col("t.source").eqNullSafe(F.col("e.source")), "left")
        .select("t.*", F.col("l.last.bucket").alias("last_bucket"), "e.last_key")
    )
    return sized, cut(plan, "mixing-plan")


def planned_copies(docs: DataFrame, plan: DataFrame, seed: int = 42, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Rows of ``docs`` (a struct column ``doc``) with ``copies``, how often the mix takes each, and their source's ``plan``."""
    key = _order_key(F.col("doc"), id_col, seed)
    chosen = (_bucket(key) < F.col("plan.last_bucket")) | (
        (_bucket(key) == F.col("plan.last_bucket")) & (key <= F.col("plan.last_key"))
    )
    per_source = plan.select(F.struct(*plan.columns).alias("plan"))
    joined = docs.select("doc").join(per_source, F.col("doc")[source_col].eqNullSafe(F.col("plan.source")))
    return joined.withColumn(
        "copies", F.col("plan.whole") + F.when(F.coalesce(chosen, F.lit(False)), 1).otherwise(0)
    )


def mixed_sizes(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: float = 3, seed: int = 42) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size in words, source_size, target, copies and taken words.

    A null text has no words; a null source is a source of its own and comes
    last. Rows with the same id and source are taken together. Each source's taken
    words differ from its target by half a document at most, unless ids repeat. Reruns agree.
    """
    sized, plan = mixing_plan(docs, weights, max_epochs, seed)
    return planned_copies(sized, plan, seed).select(
        "doc.doc_id", "doc.source", "doc.size", "plan.source_size", "plan.target", "copies",
        (F.col("doc.size") * F.col("copies")).alias("taken"),
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: float = 3, seed: int = 42) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it (at most ``max_epochs`` times, rounded up)."""
    _, plan = mixing_plan(docs, weights, max_epochs, seed)
    taken = planned_copies(docs.select(F.struct(*docs.columns).alias("doc")), plan, seed)
    repeated = taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return repeated.select("doc.*")
