"""How much the rows after the cutoff change who enters the study.

The five cleaning rules and the periodic-buyer rule read each customer's
whole span, including the rows after the cutoff that also make the label.
This report runs them a second time on history rows only (the labels still
come from the rows after the cutoff, as they must) and compares the two
customer sets at each stage: each rule's flagged customers, the clean
customers, the labelled ones, the periodic buyers and the final cohort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.config import DEFAULT, StudyConfig
from nextbuy.operators import cadence, cleaning, labels
from nextbuy.sources.storage import cut

# Stages in pipeline order; the report keeps this order in stage_order.
STAGES = [*cleaning.RULES, "clean", "labelled", "periodic", "cohort"]


def _flagged_profile(rule_lines: DataFrame, config: StudyConfig) -> DataFrame:
    # One row per customer, read by every rule; written once.
    return cut(cleaning.with_rule_flags(cleaning.customer_profile(rule_lines), config), "leakage_profile")


def _stage_members(
    flagged: DataFrame, rule_lines: DataFrame, lines: DataFrame, config: StudyConfig
) -> DataFrame:
    """(stage, customer_id) for every stage, with the rules read from ``rule_lines``.

    ``flagged`` is the flagged profile of ``rule_lines``. ``lines`` are all
    usable lines: the survivors' lines that make labels.
    """
    # The clean lines feed the labels, the first-year lookup and the weeks;
    # they are written once rather than filtered again for each.
    keep = cleaning.normal_customers(flagged, cleaning.RULES)
    clean = cut(lines.join(keep, "customer_id", "left_semi").select(*lines.columns), "leakage_clean")
    labelled = labels.labelled_customers(labels.next_purchase_labels(clean, config))
    # The cadence is read from the same span as the rules.
    cadence_lines = clean if rule_lines is lines else labels.history_lines(clean, config)
    stats = cadence.cadence_stats(cadence.week_gaps(cadence.active_weeks(cadence_lines)))
    periodic = cadence.flag_periodic(stats, labelled, config)
    cohort = cadence.select_cohort(labelled, periodic)
    parts = [flagged.where(F.col(rule)).select(F.lit(rule).alias("stage"), "customer_id") for rule in cleaning.RULES]
    parts += [
        keep.select(F.lit("clean").alias("stage"), "customer_id"),
        labelled.select(F.lit("labelled").alias("stage"), "customer_id"),
        periodic.select(F.lit("periodic").alias("stage"), "customer_id"),
        cohort.select(F.lit("cohort").alias("stage"), "customer_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def label_leakage_check(lines: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Per stage: customers kept with whole-span rules, with history-only rules, and with both.

    Columns: stage_order, stage, whole_span, history_only, in_both. Both
    variants are unioned as (stage, customer, side) rows and reduced by one
    aggregate per (stage, customer), then one per stage; no customer set is
    joined to another or collected.
    """
    whole_flagged = _flagged_profile(lines, config)
    history_lines = labels.history_lines(lines, config)
    whole = _stage_members(whole_flagged, lines, lines, config).withColumn("side", F.lit(1))
    history = _stage_members(_flagged_profile(history_lines, config), history_lines, lines, config).withColumn(
        "side", F.lit(2)
    )
    per_customer = (
        whole.unionByName(history)
        .groupBy("stage", "customer_id")
        .agg(
            F.max((F.col("side") == 1).cast("int")).alias("w"),
            F.max((F.col("side") == 2).cast("int")).alias("h"),
        )
    )
    counts = per_customer.groupBy("stage").agg(
        F.sum("w").cast("bigint").alias("whole_span"),
        F.sum("h").cast("bigint").alias("history_only"),
        F.sum(F.col("w") * F.col("h")).cast("bigint").alias("in_both"),
    )
    order = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage")).cast("int")
    # Every stage is reported, with zeros where neither variant kept anyone.
    all_stages = lines.sparkSession.createDataFrame([(s,) for s in STAGES], "stage string")
    return (
        all_stages.join(counts, "stage", "left")
        .select(
            order.alias("stage_order"),
            "stage",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("whole_span", "history_only", "in_both")],
        )
    )
