"""Streams after stop, replay and restart; JDBC slices and save modes; file
round trips; catalog listing. Inputs are small rows made up for the tests."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql.types import LongType

from logmetrics.plans import streams
from logmetrics.plans.urls import SUBJECT_COUNTS_SCHEMA
from logmetrics.sources import catalog
from logmetrics.sources.files import FORMATS, read_files, write_files
from logmetrics.sources.jdbc import Database
from logmetrics.streaming import jobs
from logmetrics.streaming.stores import CounterStore

LINES_A = ["red green", "red blue", "", "   ", " lead  double "]
LINES_B = ["green red", "grey", "blue blue"]


def _write_lines(spark, lines, folder, name):
    spark.createDataFrame([(name, l) for l in lines], "file string, line string") \
        .coalesce(1).write.mode("append").parquet(folder)


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _expected(lines):
    counts = {}
    for line in lines:
        words = [""] if line == "" else ([] if line.rstrip(" ") == "" else line.rstrip(" ").split(" "))
        for w in words:
            counts[w] = counts.get(w, 0) + 1
    return counts


def test_running_word_count_survives_replay_and_restart(spark, scratch):
    src, base = f"{scratch}/in", f"{scratch}/job"
    _write_lines(spark, LINES_A[:3], src, "a")
    _write_lines(spark, LINES_A[3:], src, "b")
    schema = spark.read.parquet(src).schema
    streams.running_word_counts(spark, jobs.parquet_stream(spark, src, schema, max_files_per_trigger=1), base)
    _drop_last_commit(f"{base}/checkpoint")  # as if the job died after writing the batch
    _write_lines(spark, LINES_B, src, "c")
    store = streams.running_word_counts(
        spark, jobs.parquet_stream(spark, src, schema, max_files_per_trigger=1), base)
    got = {r["key"]: r["value"] for r in store.current(spark, LongType()).collect()}
    assert got == _expected(LINES_A + LINES_B)


def test_order_metrics_count_each_message_once(spark, scratch):
    ts = datetime(2024, 3, 4, tzinfo=timezone.utc)
    rows = [("orders", 0, 0, b"A", b"A 1.0.1.5 phone p1 100.50", ts),
            ("orders", 0, 0, b"A", b"A 1.0.1.5 phone p1 100.50", ts),   # delivered twice
            ("orders", 0, 1, None, b"B 9.9.9.9 food p2 -0.25", ts),
            ("orders", 1, 0, b"C", b"C 1.0.1.9 fujian p3 7", ts),      # category named like a province
            ("orders", 1, 1, b"D", b"D 1.0.1.9 food p4 abc", ts),      # bad price
            ("orders", 1, 2, b"E", None, ts)]
    src = f"{scratch}/msgs"
    spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, "
                                "timestamp timestamp").write.parquet(src)
    rules = spark.createDataFrame([(16777472, 16778239, "fujian", "fuzhou")],
                                  "lo bigint, hi bigint, province string, city string")
    from logmetrics.operators.ranges import RangeIndex
    index = RangeIndex.build(rules, path=f"{scratch}/segments")
    schema = spark.read.parquet(src).schema
    store = streams.run_order_metrics(spark, jobs.parquet_stream(spark, src, schema), index, f"{scratch}/job")
    got = {(r["metric"], r["key"]): float(r["value"])
           for r in streams.order_metrics_content(spark, store).collect()}
    assert got == {("total", "total"): 107.25, ("category", "phone"): 100.5, ("category", "food"): -0.25,
                   ("category", "fujian"): 7.0, ("province", "fujian"): 107.5,
                   ("province", "unknown"): -0.25}
    assert spark.read.parquet(f"{scratch}/job/quarantine").count() == 2


def test_late_orders_lengthen_and_join_sessions(spark, scratch):
    src = f"{scratch}/msgs"
    def send(*orders):
        rows = [("orders", 0, n, None, f"{user} 1.1.1.1 c p {n}".encode(), datetime(2024, 3, 4, 10, minute, tzinfo=timezone.utc))
                for n, user, minute in orders]
        spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, "
                                    "timestamp timestamp").coalesce(1).write.mode("append").parquet(src)
        schema = spark.read.parquet(src).schema
        store = streams.run_order_sessions(spark, jobs.parquet_stream(spark, src, schema), f"{scratch}/job")
        return sorted((r["user"], r["session_start"].minute, r["session_end"].minute, r["n_orders"], int(r["revenue"]))
                      for r in streams.order_sessions_content(spark, store).collect())
    assert send((1, "a", 10), (2, "a", 50), (3, "b", 0), (4, "b", 30)) == [
        ("a", 10, 10, 1, 1), ("a", 50, 50, 1, 2), ("b", 0, 30, 2, 7)]
    _drop_last_commit(f"{scratch}/job/checkpoint")
    # An order between two sessions joins them; one that was delivered before adds nothing.
    assert send((5, "a", 25), (2, "a", 50), (6, "b", 0)) == [("a", 10, 50, 3, 8), ("b", 0, 30, 3, 13)]


def test_counter_snapshots_replace_old_batches(spark, scratch):
    store = CounterStore(f"{scratch}/store", snapshot_every=2)

    def batch(*totals):
        return spark.createDataFrame([("word", k, v) for k, v in totals], "metric string, key string, value bigint")

    def content():
        return {r["key"]: r["value"] for r in store.current(spark, LongType()).collect()}

    assert content() == {}
    steps = [[("a", 1), ("old", 7)], [("a", 2)], [("b", 1)], [("a", 5), ("b", 2)], [("c", 1)]]
    for i, totals in enumerate(steps):
        store.write(batch(*totals), i)
        if i in (1, 3, 4):  # the batch is replayed, with and without a snapshot due
            store.write(batch(*totals), i)
    assert content() == {"a": 5, "b": 2, "c": 1, "old": 7}
    # Batches behind the latest snapshot are no longer read.
    batch(("old", 999)).write.mode("overwrite").parquet(f"{scratch}/store/batches/store_slot=1/batch_id=1")
    assert content() == {"a": 5, "b": 2, "c": 1, "old": 7}


def test_totals_of_many_batches_stay_in_few_folders(spark, scratch):
    store = CounterStore(f"{scratch}/store", snapshot_every=3)

    def write(i):
        store.write(spark.createDataFrame([("word", f"k{i % 7}", i), ("word", "all", i)],
                                          "metric string, key string, value bigint"), i)

    want = {}
    for i in range(40):
        write(i)
        want |= {f"k{i % 7}": i, "all": i}
        if i in (11, 12, 38):  # replayed at, after and before a snapshot
            write(i)
            assert {r["key"]: r["value"] for r in store.current(spark, LongType()).collect()} == want
    assert {r["key"]: r["value"] for r in store.current(spark, LongType()).collect()} == want
    assert len([f for _, _, names in os.walk(scratch) for f in names if f.endswith(".parquet")]) <= 8 * 4


def test_counter_store_keeps_latest_value(spark, scratch):
    store = CounterStore(f"{scratch}/store")
    assert store.current(spark, LongType()).count() == 0
    df = lambda v: spark.createDataFrame([("word", "a", v)], "metric string, key string, value long")
    store.write(df(1), 0)
    store.write(df(3), 1)
    store.write(df(3), 1)  # replayed batch
    assert [tuple(r) for r in store.current(spark, LongType()).collect()] == [("word", "a", 3)]


@pytest.fixture
def derby(scratch):
    return Database(f"jdbc:derby:{scratch}/db;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


MEMBERS = [(i, n, a) for i, n, a in [(1, "Ann", 30), (2, "Bo, Jr.", 41), (3, '"Q"', 25), (4, "李雷", 60),
                                      (5, " pad ", 18), (6, "Eve", None), (7, "Zed", 39)]]


@pytest.mark.parametrize("slices", [1, 2, 7])
def test_range_read_is_half_open_for_any_slice_count(spark, derby, slices):
    table = f"people_{slices}"
    derby.write(spark.createDataFrame(MEMBERS, "id long, name string, age int"), table)
    got = sorted(r["id"] for r in derby.read_range(spark, table, "id", 1, 5, slices).collect())
    assert got == [1, 2, 3, 4]


def test_files_round_trip_keep_values(spark, scratch):
    ts = datetime(2024, 1, 2, 3, 4, 5, 678901, tzinfo=timezone.utc)
    rows = [(1, 'Bo, "the" Jr.', 20, None, "xa ", ts), (2, "  李雷  ", None, 170, None, None),
            (3, "", 5, 150, "XA", ts), (4, "two\r\nlines\rand\na half", 6, 151, "\r\n", ts)]
    df = spark.createDataFrame(rows, "id long, name string, age int, height int, country_code string, "
                                     "updated_at timestamp")
    for fmt in FORMATS:
        write_files(df, f"{scratch}/{fmt}", fmt)
        back = read_files(spark, f"{scratch}/{fmt}", fmt, df.schema).select(*df.columns)
        assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect()), fmt


def test_catalog_lists_saved_tables(spark, scratch):
    catalog.save_table(spark.createDataFrame([(1,)], "x int"), "catalog_probe", f"{scratch}/t1")
    catalog.save_table(spark.createDataFrame([(1,)], "x int"), "catalog_probe", f"{scratch}/t2")
    listed = {r["table_name"]: r["is_temporary"] for r in catalog.list_tables(spark).collect()}
    assert listed["catalog_probe"] is False
    assert spark.table("catalog_probe").count() == 1


def test_subject_folders_schema_keeps_names_as_text():
    assert [f.name for f in SUBJECT_COUNTS_SCHEMA.fields] == ["teacher", "n", "subject"]
