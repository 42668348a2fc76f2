"""Small builders for invented order lines and comparisons."""

import datetime as dt
import math

import duckdb

LINE_SCHEMA = (
    "customer_id bigint, store_id string, order_id bigint, date_order timestamp_ntz, "
    "date_order_day date, qty bigint, amount bigint"
)


def line(customer, day, order, qty=1, amount=10, store="S-1"):
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return (customer, store, order, dt.datetime(d.year, d.month, d.day, 10, 0, 0), d, qty, amount)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def duck(tables_dir):
    con = duckdb.connect()
    for t in ("order_lines", "national_cases", "world_cases"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return str([_norm(x) for x in v])
    return None if v is None else str(v)


def rows_of(rows, ordered=False):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, con, sql, ordered=False):
    rel = con.sql(sql)
    expected = rows_of(rel.fetchall(), ordered)
    got = rows_of([tuple(r) for r in spark_df.collect()], ordered)
    assert spark_df.columns == list(rel.columns)
    assert len(got) == len(expected)
    assert len(got) > 0, "an empty result proves nothing"
    for a, b in zip(got, expected):
        if a != b:
            for x, y in zip(a, b):
                if x != y:
                    assert abs(float(x) - float(y)) <= 1e-6 * max(1.0, abs(float(y))), (a, b)
