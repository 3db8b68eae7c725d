"""Raw log lines to typed tables.

Every parser returns a :class:`Parsed` pair: the valid rows, and the
rejected input with a ``reason`` column so that bad lines are quarantined
instead of failing the job or vanishing. Parsers are pure column
expressions, so they run inside whole-stage code generation and work the
same on batch and streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmetrics.functions import (
    access_stamp_to_ts, game_time_to_ts, ipv4_is_valid, price_is_valid,
    price_to_decimal, split_keep_empty, strip_one_cr, url_first_segment,
    url_last_segment, url_reason, url_subject, valid_ipv4_to_number,
)

MAX_IPV4 = 4294967295
INTEGER_SHAPE = r"^-?[0-9]+\z"
DIGITS_SHAPE = r"^[0-9]+\z"


@dataclass
class Parsed:
    """Valid rows and quarantined input (the input columns plus ``reason``)."""

    rows: DataFrame
    rejects: DataFrame


def _split_by_reason(df: DataFrame, reason: Column, row_cols: list[Column],
                     reject_cols: list[str]) -> Parsed:
    tagged = df.withColumn("_reason", reason)
    rows = tagged.where(F.col("_reason").isNull()).select(*row_cols)
    rejects = tagged.where(F.col("_reason").isNotNull()).select(
        *reject_cols, F.col("_reason").alias("reason"))
    return Parsed(rows, rejects)


def _integer(text: Column, sql_type: str) -> Column:
    """ASCII digits with an optional leading '-', fitting ``sql_type``; else NULL."""
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast(sql_type))


def access_log_table(lines: DataFrame) -> Parsed:
    """Access log lines ``stamp|ip|host|path|user_agent|referrer|`` to visits.

    Input columns: file, line. Output: file, ts (UTC, microseconds), ip as
    written, ip_num, host, path, user_agent, referrer. A user agent holding
    '|' is not repaired: fields are taken by position.
    """
    fields = split_keep_empty(strip_one_cr(F.col("line")), r"\|")
    df = lines.select("file", "line", fields.alias("_f"))
    f = F.col("_f")
    ts = access_stamp_to_ts(F.get(f, 0))
    ip = F.get(f, 1)
    reason = (
        F.when(F.size(f) < 6, F.lit("fewer than 6 fields"))
        .when(ts.isNull(), F.lit("bad time stamp"))
        .when(~ipv4_is_valid(ip), F.lit("bad client address"))
    )
    cols = [
        F.col("file"), ts.alias("ts"), ip.alias("ip"), valid_ipv4_to_number(ip).alias("ip_num"),
        F.get(f, 2).alias("host"), F.get(f, 3).alias("path"),
        F.get(f, 4).alias("user_agent"), F.get(f, 5).alias("referrer"),
    ]
    return _split_by_reason(df, reason, cols, ["file", "line"])


def ip_range_table(rule_lines: DataFrame) -> Parsed:
    """IP rule lines (15 '|'-separated fields) to closed intervals.

    Output: one row per distinct valid (lo, hi, province, city); city is NULL
    when empty. Overlapping and nested intervals are all kept; the text
    addresses of fields 0 and 1 are ignored in favour of the numbers.
    """
    fields = split_keep_empty(strip_one_cr(F.col("line")), r"\|")
    df = rule_lines.select("line", fields.alias("_f"))
    f = F.col("_f")
    lo_text, hi_text = F.get(f, 2), F.get(f, 3)
    lo = F.when(lo_text.rlike(DIGITS_SHAPE), lo_text.try_cast("bigint"))
    hi = F.when(hi_text.rlike(DIGITS_SHAPE), hi_text.try_cast("bigint"))
    reason = (
        F.when(F.size(f) != 15, F.lit("not 15 fields"))
        .when(lo.isNull() | hi.isNull(), F.lit("bound not a number"))
        .when(lo > hi, F.lit("lo above hi"))
        .when(hi > MAX_IPV4, F.lit("bound above 255.255.255.255"))
    )
    cols = [lo.alias("lo"), hi.alias("hi"), F.get(f, 6).alias("province"),
            F.nullif(F.get(f, 7), F.lit("")).alias("city")]
    parsed = _split_by_reason(df, reason, cols, ["line"])
    return Parsed(parsed.rows.distinct(), parsed.rejects)


def game_log_table(lines: DataFrame) -> Parsed:
    """Game log lines (nine '|'-separated fields) to typed events.

    ts is zone-free; the weekday in the time text is ignored. event_type is
    kept exactly as written (' 1 ' differs from '1').
    """
    fields = split_keep_empty(strip_one_cr(F.col("line")), r"\|")
    df = lines.select("file", "line", fields.alias("_f"))
    f = F.col("_f")
    ts = game_time_to_ts(F.get(f, 1))
    level = _integer(F.get(f, 6), "int")
    reason = (
        F.when(F.size(f) != 9, F.lit("not 9 fields"))
        .when(ts.isNull(), F.lit("bad time"))
        .when(level.isNull(), F.lit("level not an integer"))
    )
    cols = [F.col("file"), F.get(f, 0).alias("event_type"), ts.alias("ts"),
            F.get(f, 2).alias("ip"), F.get(f, 3).alias("player"),
            F.get(f, 4).alias("role"), F.get(f, 5).alias("gender"),
            level.alias("level"), F.get(f, 8).alias("progress")]
    return _split_by_reason(df, reason, cols, ["file", "line"])


def game_event_times(lines: DataFrame) -> DataFrame:
    """Loose game-log reading for time-range counts: any line with at least two
    fields whose field 1 is a valid time. Output: file, event_type, player, ts."""
    fields = split_keep_empty(strip_one_cr(F.col("line")), r"\|")
    df = lines.select("file", fields.alias("_f"))
    f = F.col("_f")
    ts = game_time_to_ts(F.get(f, 1))
    return (df.where((F.size(f) >= 2) & ts.isNotNull())
            .select("file", F.get(f, 0).alias("event_type"), ts.alias("ts")))


def order_log_table(messages: DataFrame, deduplicate: bool = True,
                    keep_text: bool = False) -> Parsed:
    """Order messages ``user ip category product price`` to typed orders.

    Input: topic, partition, offset, key, value (binary), timestamp. A message
    delivered twice (same topic, partition, offset) yields one order. Values
    must be valid UTF-8 with exactly five single-space-separated fields, a
    valid address and a price with at most two fraction digits; the price is
    kept as an exact decimal(18,2), negatives included. ``keep_text`` adds
    the decoded value unchanged as ``text``.
    """
    text = F.col("value").cast("string")
    df = messages.select("topic", "partition", "offset", "value", "timestamp",
                         text.alias("_text"),
                         split_keep_empty(text, " ").alias("_f"))
    f = F.col("_f")
    ip, price = F.get(f, 1), F.get(f, 4)
    reason = (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(~F.is_valid_utf8(F.col("_text")), F.lit("value not UTF-8"))
        .when(F.size(f) != 5, F.lit("not 5 fields"))
        .when(~ipv4_is_valid(ip), F.lit("bad address"))
        .when(~price_is_valid(price), F.lit("bad price"))
    )
    cols = [F.col("topic"), F.col("partition"), F.col("offset"),
            F.get(f, 0).alias("user"), ip.alias("ip"), valid_ipv4_to_number(ip).alias("ip_num"),
            F.get(f, 2).alias("category"), F.get(f, 3).alias("product"),
            price_to_decimal(price).alias("price"), F.col("timestamp").alias("ts")]
    if keep_text:
        cols.append(F.col("_text").alias("text"))
    parsed = _split_by_reason(df, reason, cols,
                              ["topic", "partition", "offset", "value"])
    if not deduplicate:
        return parsed
    key = ["topic", "partition", "offset"]
    return Parsed(parsed.rows.dropDuplicates(key), parsed.rejects.dropDuplicates(key))


def url_visits(lines: DataFrame, segment: str = "first", keep_file: bool = False) -> Parsed:
    """Course-site URL lines to (subject, teacher) visits.

    ``segment="first"`` takes the first path segment as the teacher,
    ``"last"`` the text after the URL's last '/'. Case and query strings are
    kept; one trailing carriage return is removed and nothing else trimmed.
    """
    if segment not in ("first", "last"):
        raise ValueError("segment must be 'first' or 'last'")
    url = strip_one_cr(F.col("line"))
    df = lines.select("file", "line", url.alias("_url"))
    u = F.col("_url")
    teacher = url_first_segment(u) if segment == "first" else url_last_segment(u)
    cols = ([F.col("file")] if keep_file else []) + [
        url_subject(u).alias("subject"), teacher.alias("teacher")]
    return _split_by_reason(df, url_reason(u), cols, ["file", "line"])


def person_table(lines: DataFrame, keep_line: bool = False) -> Parsed:
    """Comma-separated ``id,name,age`` lines to persons.

    Exactly three fields; id must fit a bigint and age an int, written as
    ASCII digits with at most a leading '-'. The name is kept exactly.
    ``keep_line`` adds the columns file and line.
    """
    df = lines.select("file", "line", split_keep_empty(F.col("line"), ",").alias("_f"))
    f = F.col("_f")
    pid, age = _integer(F.get(f, 0), "bigint"), _integer(F.get(f, 2), "int")
    reason = (
        F.when(F.col("line").isNull(), F.lit("null line"))
        .when(F.size(f) != 3, F.lit("not 3 fields"))
        .when(pid.isNull(), F.lit("id not an integer"))
        .when(age.isNull(), F.lit("age not an integer"))
    )
    cols = [pid.alias("id"), F.get(f, 1).alias("name"), age.alias("age")]
    if keep_line:
        cols += [F.col("file"), F.col("line")]
    return _split_by_reason(df, reason, cols, ["file", "line"])
