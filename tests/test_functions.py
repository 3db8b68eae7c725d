"""Column functions on small hand-made rows, edge cases included."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from logmetrics.functions import (access_stamp_to_ts, game_time_to_ts, ipv4_from_number,
                                  ipv4_is_valid, ipv4_to_number, price_is_valid,
                                  price_to_decimal, split_words, strip_one_cr)
from logmetrics.functions.url import url_first_segment, url_last_segment, url_reason, url_subject


def _one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("s")).alias("r")).first()["r"]


@pytest.mark.parametrize("line,words", [
    ("a b", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    (" a  b  ", ["", "a", "", "b"]),
    ("a\tb c", ["a\tb", "c"]),
    ("Hello, ＷＯＲＬＤ é 😀", ["Hello,", "ＷＯＲＬＤ", "é", "😀"]),
])
def test_split_words_follows_single_space_rules(spark, line, words):
    assert _one(spark, line, split_words) == words


def test_split_words_null_gives_null(spark):
    assert _one(spark, None, split_words) is None


@pytest.mark.parametrize("line,expected", [("a\r", "a"), ("a\r\r", "a\r"), ("a", "a"), ("", "")])
def test_strip_one_cr(spark, line, expected):
    assert _one(spark, line, strip_one_cr) == expected


@pytest.mark.parametrize("ip,num", [
    ("1.0.1.0", 16777472), ("1.0.3.255", 16778239), ("0.0.0.0", 0),
    ("255.255.255.255", 4294967295), ("01.002.3.4", 16909060),
    ("1.2.3", None), ("1.2.3.999", None), ("-", None), ("", None), ("::1", None),
    (" 1.2.3.4", None), ("1.2.3.4 ", None), ("1.2.3.4\n", None), ("1.2.3.0004", None),
])
def test_ipv4_parsing(spark, ip, num):
    assert _one(spark, ip, ipv4_to_number) == num
    assert _one(spark, ip, ipv4_is_valid) is (num is not None)


def test_ipv4_canonical_form(spark):
    assert _one(spark, 16909060, ipv4_from_number, "s bigint") == "1.2.3.4"
    assert _one(spark, 4294967295, ipv4_from_number, "s bigint") == "255.255.255.255"


@pytest.mark.parametrize("stamp,ts", [
    ("20240304000530952728527", datetime(2024, 3, 4, 0, 5, 30, 952728)),
    ("20240229235959999999999", datetime(2024, 2, 29, 23, 59, 59, 999999)),
    ("20240230000000000000000", None), ("20240304240000000000000", None),
    ("20240304235960000000000", None), ("2024030400053095272852", None),
    ("2024030400053095272852x", None),
])
def test_access_stamp(spark, stamp, ts):
    got = _one(spark, stamp, access_stamp_to_ts)
    assert (got.replace(tzinfo=None) if got else None) == ts


@pytest.mark.parametrize("text,ts", [
    ("2024年3月5日,星期二,08:01:02", datetime(2024, 3, 5, 8, 1, 2)),
    ("2024年03月05日,星期五,8:1:2", datetime(2024, 3, 5, 8, 1, 2)),
    ("2031年12月1日,x,0:0:0", datetime(2031, 12, 1)),
    ("2024年2月31日,星期六,01:00:00", None), ("2024年2月30日,星期五,01:00:00", None),
    ("2024-03-05 08:01:02", None), ("2024年3月5日,星期二,24:00:00", None),
    ("2024年3月5日,星期二,23:59:60", None), ("2024年3月5日,星,期,08:01:02", None),
    ("0000年3月5日,星期二,08:01:02", None), ("2023年2月29日,星期三,08:01:02", None), ("2024年13月1日,x,1:1:1", None), (None, None),
])
def test_game_time(spark, text, ts):
    assert _one(spark, text, game_time_to_ts) == ts


@pytest.mark.parametrize("price,ok", [("12", True), ("12.5", True), ("-3.25", True), ("0", True),
                                      ("abc", False), ("", False), ("12,50", False), ("NaN", False),
                                      ("1.234", False), ("12.50\r", False), (" 1", False)])
def test_price(spark, price, ok):
    assert _one(spark, price, price_is_valid) is ok
    if ok:
        assert _one(spark, price, price_to_decimal) is not None


@pytest.mark.parametrize("url,subject,first,last,valid", [
    ("http://algebra.school.example/ada", "algebra", "ada", "ada", True),
    ("http://a.site/tom/intro/3", "a", "tom", "3", True),
    ("http://a.site/tom?from=ad1", "a", "tom?from=ad1", "tom?from=ad1", True),
    ("https://ML.site/x", "ML", "x", "x", True),
    ("http://dotless/tom", "dotless", "tom", "tom", True),
    ("http://a.site/", None, None, None, False),
    ("http://a.site", None, None, None, False),
    ("not a url", None, None, None, False),
    ("", None, None, None, False),
    ("http://.site/tom", None, None, None, False),
])
def test_url_parts(spark, url, subject, first, last, valid):
    assert (_one(spark, url, url_reason) is None) is valid
    if valid:
        assert _one(spark, url, url_subject) == subject
        assert _one(spark, url, url_first_segment) == first
        assert _one(spark, url, url_last_segment) == last
