"""What jobs write, and joins on both of their paths, on rows made up for the tests."""

import os

import pytest
from logmetrics.plans import streams, urls, words
from logmetrics.sources.topics import publish_to_folder, read_folder_topic


def test_word_counts_are_saved_most_frequent_first(spark, scratch):
    lines = [("f", "b a c"), ("f", "a c"), ("f", "a d")]
    spark.createDataFrame(lines, "file string, line string").write.parquet(f"{scratch}/word_lines.parquet")
    words.word_count(spark, scratch, f"{scratch}/out")
    saved = []
    for part in sorted(f for f in os.listdir(f"{scratch}/out") if f.startswith("part-")):
        with open(f"{scratch}/out/{part}") as f:
            saved += f.read().splitlines()
    assert saved == ["(a,3)", "(c,2)", "(b,1)", "(d,1)"]


def test_each_subject_has_its_folder(spark, scratch):
    visits = [("f", f"http://{subject}.example/{teacher}") for subject, teacher in ("1x", "1y", "1x", "2x")]
    spark.createDataFrame(visits, "file string, line string").write.parquet(f"{scratch}/url_log.parquet")
    urls.subject_folders(spark, scratch, f"{scratch}/out")
    assert {f for f in os.listdir(f"{scratch}/out") if "=" in f} == {"subject=1", "subject=2"}
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out/subject=1").collect())) == [("x", 2), ("y", 1)]


def test_equal_keys_share_a_partition_of_the_topic(spark, scratch):
    messages = [(f"u{i % 40}" if i % 41 else None, f"m{i}") for i in range(400)]
    publish_to_folder(spark.createDataFrame(messages, "key string, value string").repartition(5), f"{scratch}/topic", 8)
    rows = read_folder_topic(spark, f"{scratch}/topic").collect()
    places = {(r["key"], r["partition"]) for r in rows}
    assert sorted((r["key"] or "", r["value"]) for r in rows) == sorted((k or "", v) for k, v in messages)
    assert len(places) == 41 and len({p for _, p in places}) > 4


def test_batch_counts_carry_nothing_over(spark, scratch):
    for lines in (["a a b"], ["a c"]):
        spark.createDataFrame([("f", line) for line in lines], "file string, line string").coalesce(1).write.mode(
            "append").parquet(f"{scratch}/word_lines.parquet")
    got = streams.stream_batch_word_count(spark, scratch, max_files_per_trigger=1).collect()
    batches = [{(r["word"], r["n"]) for r in got if r["batch"] == b} for b in {r["batch"] for r in got}]
    assert len(batches) == 2 and {("a", 2), ("b", 1)} in batches and {("a", 1), ("c", 1)} in batches
