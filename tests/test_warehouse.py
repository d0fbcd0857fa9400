"""Order facts and event sessions through the dataset store."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import compare
from batchferry.plans import tables, warehouse


@pytest.fixture()
def in_zone(spark):
    def use(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)

    yield use
    use("UTC")


def rank(value):
    """Nulls first, NaN above every number."""
    return (value is not None, isinstance(value, float) and value != value, 0 if value is None or value != value else value)


def plain_sessions(data_dir, gap):
    events = {repr(e): e for e in pq.read_table(f"{data_dir}/events.parquet").to_pylist()}.values()
    by_user, out = defaultdict(list), []
    for e in events:
        if e["user_id"] is not None and e["ts"] is not None:
            by_user[e["user_id"]].append(tuple(e[c] for c in warehouse.EVENT_FIELDS))
    for user, own in by_user.items():
        own.sort(key=lambda e: [rank(v) for v in e])
        start = 0
        for i in range(1, len(own) + 1):
            if i == len(own) or own[i][0] - own[i - 1][0] > gap:
                out.append((user, own[start][0], own[start:i]))
                start = i
    return out


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_sessions_equal_plain_ones(spark, data_root, in_zone, tmp_path, zone):
    in_zone(zone)
    data_dir, unplaced = f"{data_root}/odd", f"file://{tmp_path}/unplaced"
    found = warehouse.put_event_sessions(spark, data_dir, unplaced=unplaced, max_rows=7)
    assert not compare.diff(found, plain_sessions(data_dir, dt.timedelta(hours=12)))
    rest = spark.read.parquet(unplaced)
    assert rest.count() > 0 and rest.where("user_id is not null and ts is not null").count() == 0


def test_a_pause_of_exactly_the_gap_ends_no_session(spark):
    start, hour = dt.datetime(2024, 3, 10, 1), dt.timedelta(hours=1)
    times = [start, start + 12 * hour, start + 24 * hour + dt.timedelta(microseconds=1), start + 25 * hour]
    rows = [(1, t, n, "view", None, None) for n, t in enumerate(times)] + [(1, times[0], 0, "view", None, None), (None, start, 9, "view", None, None)]
    events = spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, event_id long, event_type string, value double, props string")
    found = {r.started_at: [e.event_id for e in r.events] for r in warehouse.sessions(events.repartition(3)).collect()}
    assert found == {times[0]: [0, 1], times[2]: [2, 3]}
    assert warehouse.sessions(events.limit(0)).count() == 0


def test_order_facts_keep_local_times(spark, data_root, in_zone):
    in_zone("Europe/Berlin")
    found = warehouse.put_order_facts(spark, f"{data_root}/odd", max_rows=100)
    assert dict(found.dtypes)["l_shipdate"] == dict(found.dtypes)["o_orderdate"] == "timestamp_ntz"
    assert not compare.diff(found, compare.duck(f"{data_root}/odd", tables.sql_text("put_order_facts"))[1])
