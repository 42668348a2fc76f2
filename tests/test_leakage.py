from helpers import line, lines_df

from nextbuy.config import DEFAULT
from nextbuy.operators import leakage


def test_history_only_rules_change_the_cohort(spark):
    days = {
        # One history day: single-day buyer on history rows only.
        1: [("2020-01-10", 1), ("2020-03-05", 1)],
        # Bulk buying only after the cutoff: flagged on the whole span only.
        2: [("2020-01-06", 1), ("2020-01-20", 1), ("2020-03-10", 30)],
        # Weekly in history and after it: periodic either way.
        3: [("2020-02-03", 1), ("2020-02-10", 1), ("2020-02-17", 1), ("2020-02-24", 1), ("2020-03-02", 1)],
        # Three history weeks; the fourth regular week comes after the cutoff.
        4: [("2020-02-10", 1), ("2020-02-17", 1), ("2020-02-24", 1), ("2020-03-02", 1)],
    }
    rows = [line(c, d, c * 100 + i, qty=q) for c, ds in days.items() for i, (d, q) in enumerate(ds)]
    rows.append(rows[0])  # an exported-twice line changes nothing
    got = {
        r["stage"]: (r["stage_order"], r["whole_span"], r["history_only"], r["in_both"])
        for r in leakage.label_leakage_check(lines_df(spark, rows), DEFAULT).collect()
    }
    assert got == {
        "single_day": (1, 0, 1, 0),
        "sustained_heavy": (2, 0, 0, 0),
        "high_order_rate": (3, 0, 0, 0),
        "bulk_line": (4, 1, 0, 0),
        "bulk_day": (5, 1, 0, 0),
        "clean": (6, 3, 3, 2),
        "labelled": (7, 3, 3, 2),
        "periodic": (8, 2, 1, 1),
        "cohort": (9, 1, 2, 0),
    }
