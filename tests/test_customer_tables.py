"""Tables stored by customer join without moving rows and hold what they should."""

from nextbuy.config import DEFAULT
from nextbuy.plans import customer_tables, jobs


def test_joins_by_customer_need_no_exchange(spark, data_root, scratch):
    data = jobs._data(spark, f"{data_root}/sf0.001")
    tables = customer_tables.store_customer_tables(data, scratch, buckets=5)
    overview = customer_tables.customer_overview(tables, DEFAULT)
    joined = tables.lines.join(tables.measures.hint("merge"), "customer_id").groupBy("customer_id").count()
    for plan in (overview, joined):
        text = plan._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in text and "Exchange" not in text
    rows = overview.collect()
    for column, table in (("lines", tables.lines), ("history_lines", tables.history), ("cells", tables.measures)):
        assert sum(r[column] for r in rows) == table.count() > 0
    assert {r["customer_id"] for r in rows if r["cells"]} == {r[0] for r in data.cohort.select("customer_id").collect()}
    assert all((r["revenue"] is None) == (r["cells"] == 0) and r["history_lines"] <= r["lines"] for r in rows)
