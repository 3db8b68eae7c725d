"""Access-log and IP-rule jobs: visits per province and related reports.

Addresses are labelled through :mod:`logmetrics.operators.ranges`: rules are
resolved once into disjoint segments carrying their narrowest rule, and
each line joins its segment on a 2^16-address bucket. When the segment
table is small enough to broadcast (checked, not assumed), lines never
shuffle: the lookup runs in the scan stage and only partial aggregates
cross the network.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logmetrics.functions import ipv4_from_number, utc_day, utc_hour
from logmetrics.operators import parse, ranges
from logmetrics.operators.influence import influence
from logmetrics.operators.ranking import top_k, top_n_per_group
from logmetrics.operators.sessions import gap_micros, slot_start, with_session_start
from logmetrics.plans.common import access_lines, quarantine, rule_index, rules, valid_rules, written
from logmetrics.session import run_folder
from logmetrics.sources import read_lines
from logmetrics.sources.jdbc import Database, session_database


def _utc(value: str | datetime) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value


def _stamp_seconds(value: datetime) -> str:
    """The first 14 digits of the access log's stamp for an instant."""
    return "".join(c for c in value.astimezone(timezone.utc).isoformat()[:19] if c.isdigit())


def _count_by_label(lines: DataFrame, index: ranges.RangeIndex) -> DataFrame:
    """Lines per province label ('unknown' for uncovered addresses)."""
    if index.broadcast:
        labelled = ranges.lookup(lines.select("ip_num"), index, with_city=False)
        return labelled.groupBy("province").agg(F.count(F.lit(1)).alias("n"))
    # Shuffled lookup: collapse lines to one row per address first.
    per_ip = lines.groupBy("ip_num").agg(F.count(F.lit(1)).alias("c"))
    labelled = ranges.lookup(per_ip, index, with_city=False)
    return labelled.groupBy("province").agg(F.sum("c").cast("bigint").alias("n"))


def access_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed visit rows of the access log; invalid lines go to quarantine."""
    parsed = access_lines(spark, folder)
    quarantine(spark, parsed.rejects, "access_log")
    return parsed.rows


def ip_range_table(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, distinct IP rule intervals; invalid rule lines go to quarantine."""
    parsed = rules(spark, folder)
    quarantine(spark, parsed.rejects, "ip_rules")
    return parsed.rows


def ip_rules_disjoint(spark: SparkSession, folder: str) -> DataFrame:
    """The rules as disjoint ranges, saved in ascending order: each address lies in at most one."""
    merged = ranges.merge_segments(rule_index(spark, folder).segments)
    return written(merged.orderBy("lo"), "disjoint_ranges")


def province_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Access-log lines per province of the client address (narrowest rule)."""
    return _count_by_label(access_lines(spark, folder).rows, rule_index(spark, folder))


def province_visits_to_database(spark: SparkSession, folder: str,
                                database: Database | None = None,
                                table: str = "province_visits") -> DataFrame:
    """Visits per province, appended to a database table (one copy per run)."""
    db = database or session_database(spark)
    counts = written(province_visits(spark, folder), "province_visits")
    db.write(counts, table, mode="append")
    return counts


def province_visits_range_join(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of (line, containing rule) per province; uncovered lines dropped."""
    lines = access_lines(spark, folder).rows.select("ip_num")
    rule_rows = valid_rules(spark, folder).select("lo", "hi", "province")
    small = ranges.measured_broadcast(ranges.bucketize(rule_rows))
    pairs = ranges.range_join(lines, rule_rows, broadcast_intervals=small)
    return pairs.groupBy("province").agg(F.count(F.lit(1)).alias("n"))


def register_province_function(spark: SparkSession, index: ranges.RangeIndex,
                               name: str = "ip_province", default: str = "unknown") -> None:
    """Register ``name(ip_num BIGINT) -> STRING`` as a SQL function, for rule tables of any size.

    The function looks up the address's block of segments with a subquery
    that Spark turns into an equality join, broadcast or shuffled as the size
    of the index asks, and then halves its way to the address's segment. (A
    subquery comparing the address with the bounds of segments would become
    a join of every address with every segment.) NULL gives NULL.
    """
    path = run_folder(spark, "province_blocks")
    ranges.segment_blocks(index).write.parquet(path)
    view = f"{name}_blocks"
    spark.read.parquet(path).createOrReplaceTempView(view)
    # Largest step first: the place of the last segment that starts at or before the address.
    steps = ", ".join(str(1 << b) for b in range(index.bits, -1, -1))
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}_in_block(
            segments ARRAY<STRUCT<seg_lo BIGINT, seg_hi BIGINT, province STRING>>, ip BIGINT) RETURNS STRING RETURN
        transform(array(aggregate(array({steps}), -1, (at, step) ->
                        CASE WHEN get(segments, at + step).seg_lo <= ip THEN at + step ELSE at END)),
                  at -> CASE WHEN ip <= get(segments, at).seg_hi THEN get(segments, at).province END)[0]""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(ip BIGINT) RETURNS STRING RETURN
        CASE WHEN ip IS NOT NULL THEN coalesce({name}_in_block(
            (SELECT any_value(segments) FROM {view} WHERE bucket = shiftright(ip, {index.bits})), ip),
            {_quoted(default)}) END""")


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def province_visits_sql_function(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per province in SQL, grouped by the registered address function."""
    register_province_function(spark, rule_index(spark, folder))
    access_lines(spark, folder).rows.createOrReplaceTempView("access_visits")
    return spark.sql("""
        SELECT ip_province(ip_num) AS province, count(*) AS n
        FROM access_visits GROUP BY ip_province(ip_num)""")


def access_geo_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid line with the province and city of its address."""
    lines = access_lines(spark, folder).rows.select("file", "ts", "ip", "ip_num")
    return ranges.lookup(lines, rule_index(spark, folder)).select(
        "file", "ts", "ip", "ip_num", "province", "city")


def province_distinct_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct client addresses per province."""
    addrs = access_lines(spark, folder).rows.select("ip_num").distinct()
    labelled = ranges.lookup(addrs, rule_index(spark, folder), with_city=False)
    return labelled.groupBy("province").agg(F.count(F.lit(1)).alias("n_ips"))


def province_distinct_ips_approx(spark: SparkSession, folder: str,
                                 rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per province.

    Only fixed-size sketches cross the shuffle, so the cost does not grow
    with the number of distinct addresses; rsd = 1% keeps every row well
    within 10% of the exact value.
    """
    lines = access_lines(spark, folder).rows.select("ip_num")
    labelled = ranges.lookup(lines, rule_index(spark, folder), with_city=False)
    return labelled.groupBy("province").agg(
        F.approx_count_distinct("ip_num", rsd).cast("double").alias("n_ips_est"))


def top_hosts_per_province(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k hosts most visited from each province's addresses."""
    lines = access_lines(spark, folder).rows.select("ip_num", "host")
    labelled = ranges.lookup(lines, rule_index(spark, folder), with_city=False)
    counts = labelled.groupBy("province", "host").agg(F.count(F.lit(1)).alias("n"))
    top = top_n_per_group(counts, ["province"], [F.col("n").desc(), F.col("host").asc()], k)
    return top.select("province", "position", "host", "n")


def ip_rule_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of valid rules whose ranges overlap (nested ones included).

    Every overlapping pair has its later-starting rule's ``lo`` inside the
    earlier rule, so the pairs come from a range join of rule starts
    against rule intervals, without comparing rules that cannot overlap.
    """
    r = valid_rules(spark, folder)
    order_key = F.struct(F.col("lo"), F.col("hi"), F.col("province"), F.col("city"))
    a = r.select(*[F.col(c).alias(f"{c}_a") for c in ("lo", "hi", "province", "city")],
                 order_key.alias("key_a"))
    b = r.select(*[F.col(c).alias(f"{c}_b") for c in ("lo", "hi", "province", "city")],
                 order_key.alias("key_b"))
    small = ranges.measured_broadcast(ranges.bucketize(a, lo="lo_a", hi="hi_a"))
    pairs = ranges.range_join(b, a, ip="lo_b", lo="lo_a", hi="hi_a", broadcast_intervals=small)
    return pairs.where(F.col("key_a") < F.col("key_b")).select(
        "lo_a", "hi_a", "province_a", "city_a", "lo_b", "hi_b", "province_b", "city_b")


def unmatched_address_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per valid address that no rule covers."""
    per_ip = access_lines(spark, folder).rows.groupBy("ip_num").agg(
        F.count(F.lit(1)).alias("n"))
    labelled = ranges.lookup(per_ip, rule_index(spark, folder), default=None, with_city=False)
    return labelled.where(F.col("province").isNull()).select(
        ipv4_from_number(F.col("ip_num")).alias("ip"), "ip_num", "n")


def province_visits_between(spark: SparkSession, folder: str,
                            start: str | datetime = "2024-03-06 00:00:00",
                            end: str | datetime = "2024-03-08 00:00:00") -> DataFrame:
    """Lines per province with start <= ts <= end (UTC, both inclusive).

    Lines start with their stamp, so the raw text is compared with the
    bounds first. Parquet thus skips blocks of other times, and only lines
    of the right seconds are parsed.
    """
    start, end = _utc(start), _utc(end)
    near = F.col("line").between(_stamp_seconds(start), _stamp_seconds(end) + ":")  # ':' follows '9'
    lines = parse.access_log_table(read_lines(spark, folder, "access_log").where(near)).rows.where(
        F.col("ts").between(F.lit(start), F.lit(end)))
    return _count_by_label(lines, rule_index(spark, folder))


def province_visits_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per province and UTC hour, to spot crawler bursts.

    Lines are counted per address and hour before the lookup, so a crawler's
    many lines are labelled once an hour.
    """
    per_ip = access_lines(spark, folder).rows.groupBy(utc_hour(F.col("ts")).alias("hour"), "ip_num").agg(
        F.count(F.lit(1)).alias("c"))
    labelled = ranges.lookup(per_ip, rule_index(spark, folder), with_city=False)
    return labelled.groupBy("hour", "province").agg(F.sum("c").cast("bigint").alias("n"))


def sessions(visits: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Visits of one address and agent without a pause longer than ``gap``."""
    width = gap_micros(gap)
    visitor = ["ip_num", "user_agent"]
    at = F.unix_micros("ts")
    per_host = visits.groupBy(*visitor, slot_start(at, width).alias("slot"), "host").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n"))
    slots = per_host.groupBy(*visitor, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    starts = with_session_start(slots, visitor, width).select(*visitor, "slot", "start")
    return per_host.join(starts, [*visitor, "slot"]).groupBy(*visitor, "start", "host").agg(
        F.max("last").alias("last"), F.sum("n").alias("n")).groupBy(*visitor, "start").agg(
        F.max("last").alias("last"), F.sum("n").alias("n_visits"), F.count(F.lit(1)).alias("n_hosts")).select(
        *visitor, F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("last").alias("session_end"), "n_visits", "n_hosts")


def visitor_sessions(spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Sessions in the access log: how long visitors stay and how much they view."""
    return sessions(access_lines(spark, folder).rows, gap)


def traffic_bursts(spark: SparkSession, folder: str, factor: float = 3, min_visits: int = 5) -> DataFrame:
    """Hours in which a province sends more than ``factor`` times its hourly mean of the 24 hours before.

    Hours without visits count as zero. The first day of the log has no full
    day before it and gives no bursts.
    """
    hours = written(province_visits_per_hour(spark, folder), "visits_per_hour")
    number = F.floor(F.unix_seconds("hour") / 3600)
    first = hours.agg(F.min(number)).first()[0]
    # One row per province and hour: the window's size depends on the time span alone.
    day_before = Window.partitionBy("province").orderBy(number).rangeBetween(-24, -1)
    n_before = F.coalesce(F.sum("n").over(day_before), F.lit(0)).cast("bigint")
    return hours.withColumn("n_before", n_before).where(
        (number >= F.lit(first) + 24) & (F.col("n") >= min_visits)
        & (F.col("n") * 24 > F.col("n_before") * F.lit(factor))).select("hour", "province", "n", "n_before")


def visitor_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and province, a sketch of its distinct visitors (address and agent).

    Sketches have a fixed size of at most 16 KB and can be merged: a visitor
    who is in several of them still counts once.
    """
    lines = access_lines(spark, folder).rows.select("ts", "ip_num", "user_agent")
    labelled = ranges.lookup(lines, rule_index(spark, folder), with_city=False)
    return labelled.groupBy(utc_day(F.col("ts")).alias("day"), "province").agg(
        F.hll_sketch_agg(F.xxhash64("ip_num", "user_agent"), 14).alias("visitors"))


def visitors_between(summaries: DataFrame, first_day: str | date, last_day: str | date) -> DataFrame:
    """Estimated distinct visitors per province from ``first_day`` to ``last_day``, from the summaries alone.

    The standard error is below 1%. Provinces without visits in the period have no row.
    """
    days = F.col("day").between(F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date"))
    return summaries.where(days).groupBy("province").agg(
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double").alias("n_visitors_est"))


def visitors_any_period(spark: SparkSession, folder: str, first_day: str | date = "2024-03-06",
                        last_day: str | date = "2024-03-12") -> DataFrame:
    """Save the log's daily visitor summaries, and answer one period from them."""
    path = run_folder(spark, "visitor_summaries")
    summaries = visitor_summaries(spark, folder)
    summaries.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return visitors_between(spark.read.schema(summaries.schema).parquet(path), first_day, last_day)


def address_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The rules as the fewest network prefixes, as firewalls and routers need them."""
    found = ranges.merge_segments(rule_index(spark, folder).segments).select(
        "province", "city", F.inline(ranges.prefixes(F.col("lo"), F.col("hi"))))
    return found.select(F.concat_ws("/", ipv4_from_number(F.col("first")), F.col("length")).alias("prefix"),
                        "province", "city")


def page_links(visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pages that visits lead to or come from (node), and the links between them (source, target, n).

    A page is a host and path without the query. A visit is a link from the
    page that its referrer names, if that is a web address of another page.
    """
    def page(text: Column) -> Column:
        return F.substring_index(text, "?", 1)

    referrer = F.col("referrer")
    named = F.when(referrer.startswith("http://"), page(F.substring(referrer, 8, 2**31 - 1))).when(
        referrer.startswith("https://"), page(F.substring(referrer, 9, 2**31 - 1)))
    pairs = written(visits.select(named.alias("source"), page(F.concat("host", "path")).alias("target")).groupBy(
        "source", "target").agg(F.count(F.lit(1)).alias("n")), "page_pairs")
    pages = pairs.select(F.explode(F.array("source", "target")).alias("node")).where("node is not null").distinct()
    return pages, pairs.where("source <> target")


def page_influence(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    """Pages by the share of a random reader's time that referrers bring them; the shares sum to 1."""
    pages, links = page_links(access_lines(spark, folder).rows)
    return influence(pages, links, damping).withColumnRenamed("node", "page")


def top_client_addresses(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k addresses with the most lines, with their province."""
    per_ip = access_lines(spark, folder).rows.groupBy("ip_num").agg(
        F.count(F.lit(1)).alias("n"))
    top = top_k(per_ip, [F.col("n").desc(), F.col("ip_num").asc()], k)
    labelled = ranges.lookup(top, rule_index(spark, folder), with_city=False)
    return labelled.select("position", ipv4_from_number(F.col("ip_num")).alias("ip"),
                           "ip_num", "province", "n")


def _replace_folders(rows: DataFrame, path: str, by: list[str], loaded: set[str]) -> None:
    """Write ``rows`` in partitions named by ``by``, in place of all that the ``loaded`` log folders wrote before.

    Spark replaces the partitions that get new rows. Those of a loaded folder
    that get none are then overwritten by an empty file each; there are none
    unless a folder was corrected.
    """
    spark = rows.sparkSession

    def files() -> set[str]:
        try:
            return set(spark.read.schema(rows.schema).parquet(path).inputFiles())
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        return set()

    before = files()
    # Rebalancing gathers a partition's rows in few files and splits large ones.
    (rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))
    # Spark escapes partition values in folder names, and folder names in the list of files.
    untouched = {unquote(file.rsplit("/", 1)[0]) for file in before & files()}
    for folder in untouched:
        if unquote(folder.rsplit("/log_folder=", 1)[1]) in loaded:
            rows.drop(*by).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def ingest_access_log(lines: DataFrame, table_path: str, quarantine_path: str) -> StructType:
    """Load raw access-log lines into a day-partitioned Parquet table, and return the table's schema.

    Valid rows go to ``table_path`` partitioned by the UTC day of their own
    stamp (a line filed under a later day still lands on its stamp's day) and
    by the log folder they come from; invalid lines go to ``quarantine_path``
    by log folder, with their reason. Loading a log folder again replaces
    all that it wrote before, also on days that it no longer holds, and leaves
    the rows of other folders alone. Load the files of one folder together.
    """
    parsed = parse.access_log_table(lines)
    source = F.regexp_replace("file", "/[^/]*$", "").alias("log_folder")
    loaded = {row["log_folder"] for row in lines.select(source).distinct().collect()}  # one per folder, not per file
    rows = parsed.rows.select("*", utc_day(F.col("ts")).alias("day"), source)
    _replace_folders(rows, table_path, ["day", "log_folder"], loaded)
    _replace_folders(parsed.rejects.select("*", source), quarantine_path, ["log_folder"], loaded)
    return rows.schema


def access_log_ingest(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Ingest the access log into a day-partitioned table and return its rows."""
    base = table_path or run_folder(spark, "access_log_ingest")
    schema = ingest_access_log(read_lines(spark, folder, "access_log"), f"{base}/visits", f"{base}/quarantine")
    return spark.read.schema(schema).parquet(f"{base}/visits").select(
        "file", "ts", "ip", "ip_num", "host", "path", "user_agent", "referrer", "day")
