"""A cohort kept current while order lines arrive in loads.

Whether a customer belongs to the cohort, and with which label, depends on their own
lines only. A load is therefore summed up to small cells per order and day, which are
kept; the customers in it are judged again from all their cells, and everyone else
keeps their row. Each load leaves the new cohort and the changes that led to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import DEFAULT, StudyConfig
from nextbuy.operators import cadence, cleaning, labels
from nextbuy.sources.storage import StageStore, cut

COHORT_SCHEMA = "customer_id bigint, last_day date, next_day date, next_pur_day int"


def judge_customers(cells: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """The cohort rows of the customers in ``cells`` (see ``cleaning.order_cells``), which hold all their lines.

    Rules, labels and rhythm are all read off the customers' days, so the cells are gone through once.
    """
    days = cut(cleaning.customer_days(cells), "customer-days")
    flagged = cleaning.with_rule_flags(cleaning.profile_of_days(days), config)
    clean = days.join(cleaning.normal_customers(flagged), "customer_id", "left_semi")
    clean = cut(clean.select("customer_id", "date_order_day"), "clean-days")
    labelled = labels.labelled_customers(labels.next_purchase_labels(clean, config))
    rhythm = cadence.cadence_stats(cadence.week_gaps(cadence.active_weeks(clean)))
    return cadence.select_cohort(labelled, cadence.flag_periodic(rhythm, labelled, config))


class CohortKeeper:
    """Cohort, cells and changes under one folder. A load that was stopped goes on where it stopped when applied again."""

    def __init__(self, spark: SparkSession, root: str, config: StudyConfig = DEFAULT):
        self.spark, self.config = spark, config
        self.store = StageStore(spark, root)

    def cohort(self, load: int) -> DataFrame:
        """The cohort after a load, by its number; empty before the first, 0."""
        if load < 0:
            return self.spark.createDataFrame([], COHORT_SCHEMA)
        return self.spark.read.parquet(self.store.path(f"cohort-{load}"))

    def apply(self, load: int, lines: DataFrame) -> DataFrame:
        """Take in canonical lines as load number ``load``; loads are numbered from 0 without gaps.

        Returns (customer_id, change, last_day, next_day, next_pur_day) of customers whose cohort row is not what it
        was: 'joined', 'relabelled' (another last or next day) or 'left', which has null values.
        """
        new = self.store.table(f"cells-{load}", lambda: cleaning.order_cells(lines))
        touched = new.select("customer_id").distinct()
        before = self.cohort(load - 1)

        def judged() -> DataFrame:
            if load == 0:
                return judge_customers(new, self.config)
            known = self.spark.read.parquet(*[self.store.path(f"cells-{k}") for k in range(load + 1)])
            # The cells far outnumber the customers of a load: look these up in a hash table rather than sort all cells.
            own = known.join(touched.hint("shuffle_hash"), "customer_id", "left_semi")
            return judge_customers(cleaning.merge_cells(own), self.config)

        rows = self.store.table(f"judged-{load}", judged)
        self.store.table(
            f"cohort-{load}", lambda: before.join(touched, "customer_id", "left_anti").unionByName(rows.select(before.columns))
        )
        return self.store.table(f"changes-{load}", lambda: _changes(before.join(touched, "customer_id", "left_semi"), rows))


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    b, a = before.alias("b"), after.alias("a")
    same = F.col("b.last_day").eqNullSafe(F.col("a.last_day")) & F.col("b.next_day").eqNullSafe(F.col("a.next_day"))
    change = (
        F.when(F.col("b.customer_id").isNull(), "joined").when(F.col("a.customer_id").isNull(), "left").when(~same, "relabelled")
    )
    return (
        b.join(a, F.col("b.customer_id") == F.col("a.customer_id"), "full")
        .select(
            F.coalesce("b.customer_id", "a.customer_id").alias("customer_id"),
            change.alias("change"),
            *[f"a.{c}" for c in ("last_day", "next_day", "next_pur_day")],
        )
        .where(F.col("change").isNotNull())
    )
