"""Streaming jobs end equal to their batch counterparts across stops and restarts."""

import glob
import os
import shutil

from helpers import rows_of

from nextbuy.operators import cleaning
from nextbuy.sources.order_lines import canonical_lines, read_raw_order_lines
from nextbuy.streaming import ingest, live_table


def _arrivals(spark, data_root, scratch, parts=3):
    raw = read_raw_order_lines(spark, f"{data_root}/sf0.001/order_lines.parquet")
    staged = f"{scratch}/staged"
    raw.repartition(parts).write.parquet(staged)
    files = sorted(glob.glob(f"{staged}/part-*.parquet"))
    src = f"{scratch}/landing"
    os.makedirs(src)
    return raw, files, src


def _land(files, src):
    for f in files:
        shutil.copy(f, src)


def test_stream_order_lines_survives_restarts(spark, data_root, scratch):
    raw, files, src = _arrivals(spark, data_root, scratch)
    out = f"{scratch}/out"
    _land(files[:1], src)
    first = ingest.stream_order_lines(spark, src, out, max_files_per_trigger=1).count()
    # Restart with nothing new: no row may be added.
    assert ingest.stream_order_lines(spark, src, out, max_files_per_trigger=1).count() == first
    _land(files[1:], src)
    final = ingest.stream_order_lines(spark, src, out, max_files_per_trigger=1)
    expected = canonical_lines(raw)
    assert rows_of(final.collect()) == rows_of(expected.collect())
    rejects = spark.read.parquet(f"{out}/rejected_lines").count()
    assert final.count() + rejects == raw.count()


def test_stream_activity_equals_batch_activity(spark, data_root, scratch):
    raw, files, src = _arrivals(spark, data_root, scratch)
    out = f"{scratch}/out"
    _land(files[:2], src)
    ingest.stream_customer_activity(spark, src, out, max_files_per_trigger=1)
    # Take back the record that the last batch finished, as after a stop just before it: the batch runs again.
    done = max((f for f in os.listdir(f"{out}/_checkpoints/activity/commits") if f.isdigit()), key=int)
    for name in (done, f".{done}.crc"):
        if os.path.exists(f"{out}/_checkpoints/activity/commits/{name}"):
            os.remove(f"{out}/_checkpoints/activity/commits/{name}")
    _land(files[2:], src)
    got = ingest.stream_customer_activity(spark, src, out, max_files_per_trigger=1)
    expected = cleaning.customer_activity(canonical_lines(raw))
    assert rows_of(got.collect()) == rows_of(expected.collect())


def test_live_table_stays_small_and_keeps_the_newest_rows(spark, scratch):
    table, expected = live_table.LiveTable(spark, f"{scratch}/live", "value string, id bigint", "id"), {}
    for batch in range(8):
        rows = {k: f"{batch}-{k}" for k in range(batch, 200, 1 + 7 * batch)}
        expected |= rows
        make = spark.createDataFrame([(k, v) for k, v in rows.items()], "id bigint, value string")
        table.update(make)
        table.update(make)
        assert {r["id"]: r["value"] for r in table.read().collect()} == expected
    assert len(os.listdir(f"{scratch}/live/parts")) < 12
    again = live_table.LiveTable(spark, f"{scratch}/live", "value string, id bigint", "id")
    again.update(table.read())
    assert {r["id"]: r["value"] for r in again.read().collect()} == expected


def test_overdue_list_after_restarts_equals_one_from_all_lines(spark, data_root, scratch):
    raw, files, src = _arrivals(spark, data_root, scratch)
    _land(files[:1], src)
    ingest.stream_overdue_customers(spark, src, f"{scratch}/out")
    _land(files[1:], src)
    found = ingest.stream_overdue_customers(spark, src, f"{scratch}/out", max_files_per_trigger=1)
    days = {}
    for r in canonical_lines(raw).select("customer_id", "date_order_day").distinct().collect():
        days.setdefault(r[0], []).append(r[1])
    today, expected = max(max(d) for d in days.values()), {}
    for customer, own in days.items():
        gap, waited = (max(own) - min(own)).days / max(len(own) - 1, 1), (today - max(own)).days
        if len(own) > 1 and waited > gap:
            expected[customer] = (max(own), gap, waited)
    assert {r["customer_id"]: tuple(r)[1:] for r in found.collect()} == expected and expected
    assert len(os.listdir(f"{scratch}/out/overdue")) == 3
