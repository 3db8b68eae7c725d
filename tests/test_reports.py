"""Reports and table updates on small rows made up for the tests."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logmetrics.operators import ranges
from logmetrics.plans import games, geo, words


def _visits(spark, rows):
    start = datetime(2024, 5, 1, 23, 50)
    return spark.createDataFrame([(ip, agent, host, start + timedelta(seconds=s)) for ip, agent, host, s in rows],
                                 "ip_num bigint, user_agent string, host string, ts timestamp")


def test_sessions_end_only_after_a_longer_pause(spark):
    visits = _visits(spark, [(1, "a", "x", 0), (1, "a", "y", 1800), (1, "a", "x", 1800), (1, "a", "x", 3601),
                             (1, "A", "x", 900), (2, "a", "x", 0), (2, "a", "x", 0)])
    got = sorted((r.ip_num, r.user_agent, int((r.session_end - r.session_start).total_seconds()), r.n_visits, r.n_hosts)
                 for r in geo.sessions(visits).collect())
    assert got == [(1, "A", 0, 1, 1), (1, "a", 0, 1, 1), (1, "a", 1800, 3, 2), (2, "a", 0, 2, 1)]
    with pytest.raises(ValueError):
        geo.sessions(visits, timedelta(0))


def test_merged_segments_are_the_fewest_ranges(spark):
    rules = spark.createDataFrame([(0, 40, "p", None), (41, 70, "p", None), (50, 55, "q", "c"), (71, 80, "p", "c"),
                                   (90, 95, "p", "c")], "lo bigint, hi bigint, province string, city string")
    merged = ranges.merge_segments(ranges.resolve_narrowest(rules, bits=4))
    assert sorted(map(tuple, merged.collect())) == [
        (0, 49, "p", None), (50, 55, "q", "c"), (56, 70, "p", None), (71, 80, "p", "c"), (90, 95, "p", "c")]


def test_jobs_read_text_folders(spark, scratch):
    for name, texts in {"word_lines": {"a.txt": "to be or\nnot to\n", "b.txt": "to see\n", "c.txt": ""},
                        "game_log": {"d/1.log": "1|2024年5月1日,星期三,10:00:00|ip|ann|r|g|3|0|x\n"
                                                "2|2024年5月3日,星期五,10:00:00|ip|ann|r|g|3|0|x\n",
                                     "d/2.log": "1|2024年5月1日,星期三,11:00:00|ip|bo|r|g|3|0|x\n"}}.items():
        for file, text in texts.items():
            path = Path(scratch, name, file)
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(text, encoding="utf-8")
    index = words.word_search_index(spark, scratch)
    found = index.where(F.col("word") == "to").orderBy("n").collect()
    assert [(r.file[-5:], r.n, r.n_files) for r in found] == [("b.txt", 1, 2), ("a.txt", 2, 2)]
    assert sorted(map(tuple, games.player_retention(spark, scratch).collect())) == [
        (date(2024, 5, 1), 0, 2, 2, 1.0), (date(2024, 5, 1), 2, 2, 1, 0.5)]
