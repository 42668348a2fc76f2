import datetime as dt

from helpers import line, lines_df

from nextbuy.config import DEFAULT
from nextbuy.operators import cleaning
from nextbuy.sources.order_lines import canonical_lines, read_raw_order_lines


def _customer(cid, days, orders, first_order_qtys):
    """`orders` orders spread over `days` days; every line has quantity 1 except the first order's."""
    rows, start = [], dt.date(2019, 6, 1)
    for o in range(orders):
        day = start + dt.timedelta(days=o % days)
        oid = cid * 1000 + o
        if o == 0:
            rows += [line(cid, day, oid, qty=q) for q in first_order_qtys]
        else:
            rows.append(line(cid, day, oid))
    return rows


def _rule_fixture(spark):
    spec = {
        1: (1, 1, [1]),
        2: (31, 47, [1]),
        3: (30, 46, [1]),
        4: (2, 4, [1]),
        5: (10, 19, [1]),
        6: (31, 62, [1]),
        7: (2, 2, [26]),  # a 26-unit return; canonical quantities are already positive
        8: (2, 2, [13, 13]),
        9: (2, 2, [25]),
    }
    rows = []
    for cid, (days, orders, qtys) in spec.items():
        rows += _customer(cid, days, orders, qtys)
    return lines_df(spark, rows)


def _ids(df):
    return sorted(r[0] for r in df.collect())


def test_each_rule_flags_whole_customers(spark):
    lines = _rule_fixture(spark)
    assert _ids(cleaning.flag_single_day(lines)) == [1]
    assert _ids(cleaning.flag_sustained_heavy(lines)) == [2, 6]
    assert _ids(cleaning.flag_high_order_rate(lines)) == [4, 6]
    assert _ids(cleaning.flag_bulk_line(lines)) == [7]
    assert _ids(cleaning.flag_bulk_day(lines)) == [7, 8]


def test_clean_keeps_only_normal_buyers_with_all_their_lines(spark):
    lines = _rule_fixture(spark)
    clean = cleaning.clean_lines(lines, DEFAULT)
    assert _ids(clean.select("customer_id").distinct()) == [3, 5, 9]
    assert clean.count() == lines.where("customer_id in (3, 5, 9)").count()


def test_cleaning_is_idempotent(spark):
    lines = _rule_fixture(spark)
    once = cleaning.clean_lines(lines, DEFAULT)
    twice = cleaning.clean_lines(once, DEFAULT)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_funnel_counts_flagged_and_newly_removed_separately(spark):
    funnel = cleaning.cleaning_funnel(_rule_fixture(spark), DEFAULT).orderBy("step").collect()
    assert [r["flagged"] for r in funnel] == [1, 2, 2, 1, 1]
    assert [r["newly_removed"] for r in funnel] == [1, 2, 1, 1, 1]
    assert [r["remaining"] for r in funnel] == [8, 6, 5, 4, 3]


def test_repeated_rows_count_in_sums_not_in_distinct_counts(spark):
    rows = [line(1, "2019-06-01", 10, qty=3), line(1, "2019-06-01", 10, qty=3), line(1, "2019-06-02", 11, qty=None)]
    lines = lines_df(spark, rows)
    act = cleaning.customer_activity(lines).first()
    assert (act["orders"], act["days"], act["rate"]) == (2, 2, 1.0)
    daily = {r["day"].isoformat(): r["qty_total"] for r in cleaning.daily_quantity(lines).collect()}
    assert daily == {"2019-06-01": 6, "2019-06-02": 0}


def test_profile_takes_two_shuffles(spark):
    # Order 10 spans two days and counts once; the largest day of customer 1 is made up of two orders.
    rows = [line(1, "2019-06-01", 10, qty=3), line(1, "2019-06-02", 10, qty=4), line(1, "2019-06-02", 11, qty=5)]
    rows += [line(1, "2019-06-03", 12, qty=None), line(2, "2019-06-01", 10, qty=None)]
    profile = cleaning.customer_profile(lines_df(spark, rows))
    assert profile._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    found = profile.orderBy("customer_id").select("orders", "days", "max_line_qty", "max_day_qty", "lines").collect()
    assert [tuple(r) for r in found] == [(3, 3, 5, 9, 4), (1, 1, None, 0, 1)]


def test_single_rules_agree_with_the_profile_and_shuffle_little(spark, data_root):
    lines = canonical_lines(read_raw_order_lines(spark, f"{data_root}/sf0.01/order_lines.parquet"))
    flagged = cleaning.with_rule_flags(cleaning.customer_profile(lines)).persist()
    for rule, shuffles in (("single_day", 2), ("bulk_line", 1), ("bulk_day", 2)):
        found = getattr(cleaning, f"flag_{rule}")(lines)
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= shuffles
        expected = {r[0] for r in flagged.where(rule).select("customer_id").collect()}
        assert {r[0] for r in found.collect()} == expected and expected
    flagged.unpersist()
