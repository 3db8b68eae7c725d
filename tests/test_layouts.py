"""Jobs give the same rows however a table is laid out, and after partial reruns and restarts.

All rows are made up for the tests, except where a job runs over the given tables.
"""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logmetrics.operators.ranking import with_positions
from logmetrics.plans import geo, streams


@pytest.mark.parametrize("job,table", [
    (streams.stream_running_word_count, "word_lines"), (streams.stream_subject_teacher_counts, "url_log"),
    (streams.stream_game_events_between, "game_log"), (streams.topic_message_dump, "order_messages")])
def test_streams_read_folders_of_files(spark, data_root, scratch, job, table):
    source = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    want = sorted(map(repr, job(spark, source).collect()))
    assert sorted(map(repr, job(spark, scratch).collect())) == want and want


def test_stream_continues_from_its_base_folder(spark, scratch):
    path = f"{scratch}/url_log.parquet"
    def add(*teachers):
        spark.createDataFrame([("f", f"http://a.example/{t}") for t in teachers], "file string, line string") \
            .coalesce(1).write.mode("append").parquet(path)
    add("x", "y")
    streams.stream_subject_teacher_counts(spark, scratch, base=f"{scratch}/job")
    add("x")
    got = streams.stream_subject_teacher_counts(spark, scratch, base=f"{scratch}/job").collect()
    assert sorted(map(tuple, got)) == [("a", "x", 2), ("a", "y", 1)]


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_positions_of_many_rows(spark, groups):
    df = spark.range(12_000).select("id", (F.col("id") * 7919 % 101).alias("v"), F.repeat(F.lit("x"), 20).alias("extra"),
                                    F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"))
    order = [F.col("v").desc(), F.col("id").asc()]
    want = df.withColumn("p", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).select("id", "p")
    got = with_positions(df, order, groups, "p", partitions=7).select("id", "p")
    assert got.count() == 12_000 and got.exceptAll(want).count() == 0


@pytest.mark.parametrize("start,end,n", [
    ("2024-03-06 00:00:00", "2024-03-06 00:00:01", 3), ("2024-03-06 00:00:00.5", "2024-03-06 00:00:01.000001", 3),
    ("2024-03-06 01:00:00+01:00", "2024-03-06 01:00:00+01:00", 1), ("2024-03-07", "2024-03-06", 0)])
def test_time_range_is_compared_with_raw_lines_first(spark, data_root, scratch, start, end, n):
    stamps = ["20240305235959999999999", "20240306000000000000999", "20240306000000500000000", "20240306000001000000000",
              "20240306000001000001000", "20240306000001000002000", "2024030600000", "20240306000000:"]
    spark.createDataFrame([("f", f"{s}|1.2.3.4|h|/|a|r|") for s in stamps], "file string, line string").write.parquet(
        f"{scratch}/access_log.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/ip_rules.parquet").write.parquet(f"{scratch}/ip_rules.parquet")
    counts = geo.province_visits_between(spark, scratch, start, end)
    assert sum(r["n"] for r in counts.collect()) == n
    assert "GreaterThanOrEqual(line," in counts._jdf.queryExecution().toString()


def test_loading_one_log_folder_again_changes_nothing(spark, scratch):
    def line(day, folder, n):
        return f"access/{folder}/s{n}.log", f"202403{day:02}120000000000000|1.2.3.{n}|h|/|a|r|"
    # Folder 05 also holds a late line of day 4.
    lines = [line(4, "04", 1), line(4, "04", 2), line(5, "05", 3), line(4, "05", 4), ("access/05/s3.log", "bad")]
    df = spark.createDataFrame(lines, "file string, line string")
    load = lambda part: geo.ingest_access_log(part, f"{scratch}/visits", f"{scratch}/bad")
    load(df)
    first = sorted(map(repr, spark.read.parquet(f"{scratch}/visits").collect()))
    for folder in ("04", "05"):
        load(df.where(F.col("file").contains(f"/{folder}/")))
    assert sorted(map(repr, spark.read.parquet(f"{scratch}/visits").collect())) == first and len(first) == 4
    assert spark.read.parquet(f"{scratch}/bad").count() == 1


def test_corrected_log_folder_leaves_no_old_rows(spark, scratch):
    def load(*lines):
        df = spark.createDataFrame(lines, "file string, line string")
        geo.ingest_access_log(df, f"{scratch}/visits", f"{scratch}/bad")
        return (sorted((r["ip"], str(r["day"])) for r in spark.read.parquet(f"{scratch}/visits").collect()),
                sorted(r["line"] for r in spark.read.parquet(f"{scratch}/bad").collect()))
    def line(folder, day, ip):
        return f"{folder}/s.log", f"202403{day:02}120000000000000|{ip}|h|/|a|r|"
    odd = "file:/logs/a b%2F=5"  # a folder name that Spark must escape
    load(line(odd, 5, "1.1.1.1"), line(odd, 6, "1.1.1.2"), (f"{odd}/s.log", "bad"), line("other", 6, "2.2.2.2"), ("other/s.log", "worse"))
    assert load(line(odd, 5, "1.1.1.3")) == ([("1.1.1.3", "2024-03-05"), ("2.2.2.2", "2024-03-06")], ["worse"])
    assert load((f"{odd}/s.log", "bad")) == ([("2.2.2.2", "2024-03-06")], ["bad", "worse"])


@pytest.mark.parametrize("lines", [[], [("f/s.log", "bad"), ("f/s.log", "")]])
def test_log_without_valid_lines_loads(spark, scratch, lines):
    spark.createDataFrame(lines, "file string, line string").write.parquet(f"{scratch}/access_log.parquet")
    assert geo.access_log_ingest(spark, scratch, f"{scratch}/out").collect() == []
    assert geo.access_log_ingest(spark, scratch, f"{scratch}/out").collect() == []


def test_streams_read_text_folders(spark, scratch):
    os.makedirs(f"{scratch}/word_lines/2024/03")
    for name, text in (("a.txt", "red green\nred\n"), ("2024/03/b.txt", "green blue\r\n\n")):
        with open(f"{scratch}/word_lines/{name}", "w", newline="") as f:
            f.write(text)
    got = streams.stream_running_word_count(spark, scratch).collect()
    assert sorted(map(tuple, got)) == [("", 1), ("blue", 1), ("green", 2), ("red", 2)]


def test_changed_rules_are_noticed(spark, scratch):
    def rules(province):
        line = f"a|b|16777216|33554431|x|y|{province}|c|d|e|f|g|h|1|2"
        spark.createDataFrame([(line,)], "line string").write.mode("overwrite").parquet(f"{scratch}/ip_rules.parquet")
    spark.createDataFrame([("f", "20240304120000000000000|1.2.3.4|h|/|a|r|")], "file string, line string") \
        .write.parquet(f"{scratch}/access_log.parquet")
    for province in ("north", "south"):
        rules(province)
        assert [tuple(r) for r in geo.province_visits(spark, scratch).collect()] == [(province, 1)]


def test_hours_are_cut_in_utc(spark, scratch):
    lines = [("f", f"20240304{t}|9.9.9.9|h|/|a|r|") for t in ("105959999999999", "110000000000000", "110000000000000")]
    spark.createDataFrame(lines, "file string, line string").write.parquet(f"{scratch}/access_log.parquet")
    spark.createDataFrame([("",)], "line string").write.parquet(f"{scratch}/ip_rules.parquet")
    got = geo.province_visits_per_hour(spark, scratch).select(F.unix_seconds("hour").alias("s"), "province", "n").collect()
    at = lambda h: int(datetime(2024, 3, 4, h, tzinfo=timezone.utc).timestamp())
    assert sorted(map(tuple, got)) == [(at(10), "unknown", 1), (at(11), "unknown", 2)]
