"""Stream jobs over the tables, each run until the available input is consumed.

Every job reads its table as a replayable file stream, keeps its totals in
Spark's state store under a checkpoint in the shared folder, writes them to
an idempotent store after each batch, and returns the store's content.
Starting the same job again with the same ``base`` folder continues where it
stopped; without ``base``, a job starts anew.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from logmetrics.operators import parse
from logmetrics.operators.sessions import gap_micros, with_session_start
from logmetrics.plans.common import rule_index
from logmetrics.plans.games import midnight_bounds
from logmetrics.session import run_folder
from logmetrics.sources import read_table
from logmetrics.sources.topics import publish_to_folder, read_folder_topic
from logmetrics.streaming import jobs
from logmetrics.streaming.stores import BatchFolderStore, CounterStore, TotalsStore


def _run(query) -> None:
    query.awaitTermination()


def running_word_counts(spark: SparkSession, source: DataFrame, base: str) -> CounterStore:
    """Run the running word count of ``source`` lines into a counter store."""
    store = CounterStore(f"{base}/store")
    _run(jobs.start(jobs.word_totals(source), f"{base}/checkpoint", store=store))
    return store


def stream_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word totals over word_lines read as a stream."""
    base = run_folder(spark, "streams/running_word_count")
    store = running_word_counts(spark, jobs.table_stream(spark, folder, "word_lines"), base)
    return store.current(spark, LongType()).select(F.col("key").alias("word"), F.col("value").alias("n"))


BATCH_COUNT_SCHEMA = StructType([StructField("batch", LongType()), StructField("word", StringType()),
                                 StructField("n", LongType())])


def stream_batch_word_count(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Word counts within each micro-batch, with no carry-over: batch, word, n."""
    base = run_folder(spark, "streams/batch_word_count")
    store = BatchFolderStore(f"{base}/store")
    src = jobs.table_stream(spark, folder, "word_lines", max_files_per_trigger)
    _run(jobs.start(src, f"{base}/checkpoint", batch_fn=jobs.per_batch_word_counts(store),
                    mode="append"))
    return store.read(spark, BATCH_COUNT_SCHEMA).select("batch", "word", "n")


def stream_province_visits(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Running visits per province from access-log lines, joined to static rules.

    The rules are resolved, validated and written once before the stream
    starts; invalid lines are quarantined by a second query on the same source.
    """
    base = base or run_folder(spark, "streams/province_visits")
    index = rule_index(spark, folder)
    parsed = parse.access_log_table(jobs.table_stream(spark, folder, "access_log"))
    store = TotalsStore(f"{base}/store", ["province"])
    totals = jobs.start(jobs.province_totals(parsed.rows, index), f"{base}/checkpoint", store=store)
    rejects = jobs.start_append_files(parsed.rejects, f"{base}/quarantine", f"{base}/checkpoint_q")
    _run(totals)
    _run(rejects)
    return store.current(spark, StructType([StructField("province", StringType()), StructField("n", LongType())]))


def stream_subject_teacher_counts(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Running visits per (subject, teacher) from URL lines read as a stream."""
    base = base or run_folder(spark, "streams/subject_teacher_counts")
    visits = parse.url_visits(jobs.table_stream(spark, folder, "url_log")).rows
    store = TotalsStore(f"{base}/store", ["subject", "teacher"])
    _run(jobs.start(jobs.pair_totals(visits), f"{base}/checkpoint", store=store))
    return store.current(spark, StructType([StructField("subject", StringType()), StructField("teacher", StringType()),
                                            StructField("n", LongType())]))


def stream_game_events_between(spark: SparkSession, folder: str, start_date: str = "2024-03-06",
                               end_date: str = "2024-03-08", base: str | None = None) -> DataFrame:
    """Running count of game events between two midnights, both inclusive."""
    base = base or run_folder(spark, "streams/game_events_between")
    events = parse.game_event_times(jobs.table_stream(spark, folder, "game_log"))
    counted = jobs.count_where(events, midnight_bounds(F.col("ts"), start_date, end_date))
    store = TotalsStore(f"{base}/store", [])
    _run(jobs.start(counted, f"{base}/checkpoint", store=store))
    total = store.current(spark, StructType([StructField("n", LongType())]))
    return total.select(F.coalesce("n", F.lit(0).cast("long")).alias("n"))


def topic_message_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the order topic once, as text, from the earliest offset."""
    base = run_folder(spark, "streams/topic_message_dump")
    messages = jobs.unique_messages(jobs.table_stream(spark, folder, "order_messages"))
    _run(jobs.start_append_files(jobs.messages_as_text(messages), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").select("topic", "partition", "offset", "key", "value")


def keyed_publish(spark: SparkSession, folder: str, partitions: int = 8) -> DataFrame:
    """Valid orders published keyed by user, with the original message text
    as value; returns the published (key, value)."""
    rows = parse.order_log_table(read_table(spark, folder, "order_messages"), keep_text=True).rows
    path = run_folder(spark, "topics/orders_by_user")
    publish_to_folder(rows.select(F.col("user").alias("key"), F.col("text").alias("value")),
                      path, partitions)
    return read_folder_topic(spark, path).select("key", "value")

ORDER_COLUMNS = ["topic", "partition", "offset", "user", "ip", "ip_num", "category",
                 "product", "price", "ts"]


def run_order_metrics(spark: SparkSession, messages: DataFrame, index, base: str,
                      dedup_watermark: str | None = None) -> CounterStore:
    """Run running revenue (total, per category, per province) over a message stream.

    ``index`` holds the rules, resolved and validated before the stream
    starts. Each message counts once per (topic, partition, offset), even
    when delivered twice; invalid messages are quarantined under
    ``base/quarantine`` by a second query on the same source.
    """
    parsed = jobs.parsed_orders(messages, dedup_watermark)
    store = CounterStore(f"{base}/store")
    metrics = jobs.start(jobs.order_metric_totals(parsed.rows, index), f"{base}/checkpoint",
                         store=store)
    rejects = jobs.start_append_files(parsed.rejects, f"{base}/quarantine", f"{base}/checkpoint_q")
    _run(metrics)
    _run(rejects)
    return store


def order_metrics_content(spark: SparkSession, store: CounterStore) -> DataFrame:
    """The store's latest (metric, key, value) revenue totals."""
    return store.current(spark, DecimalType(38, 2))


def run_order_ingest(spark: SparkSession, messages: DataFrame, base: str,
                     dedup_watermark: str | None = None) -> BatchFolderStore:
    """Append valid orders of a message stream to an orders table, each message once.

    Duplicates are removed in the state store; each batch's new orders go
    to that batch's folder, rewritten if the batch is replayed, so the
    table never holds a message twice.
    """
    parsed = jobs.parsed_orders(messages, dedup_watermark)
    store = BatchFolderStore(f"{base}/orders")
    ingest = jobs.start(parsed.rows.select(*ORDER_COLUMNS), f"{base}/checkpoint", store=store,
                        mode="append")
    rejects = jobs.start_append_files(parsed.rejects, f"{base}/quarantine", f"{base}/checkpoint_q")
    _run(ingest)
    _run(rejects)
    return store


def ingested_orders(spark: SparkSession, store: BatchFolderStore, schema: StructType) -> DataFrame:
    """The orders table written by :func:`run_order_ingest`."""
    return store.read(spark, schema).select(*ORDER_COLUMNS)


def word_counter_content(spark: SparkSession, store: CounterStore) -> DataFrame:
    """The store's word counters as (metric, key, value)."""
    return store.current(spark, LongType())


SLOT_TOTALS = StructType([
    StructField("user", StringType()), StructField("slot", LongType()), StructField("first", LongType()),
    StructField("last", LongType()), StructField("n_orders", LongType()), StructField("revenue", DecimalType(38, 2))])


def run_order_sessions(spark: SparkSession, messages: DataFrame, base: str, gap: timedelta = timedelta(minutes=30),
                       dedup_watermark: str | None = None) -> TotalsStore:
    """Keep what sessions are made of up to date with a message stream: orders per user and time slot.

    Totals of a slot can grow at any time, so orders may arrive in any order
    and however late; :func:`order_sessions_content` joins slots to sessions.
    Keep the same ``gap`` for the life of ``base``. Invalid messages are
    quarantined under ``base/quarantine``.
    """
    parsed = jobs.parsed_orders(messages, dedup_watermark)
    store = TotalsStore(f"{base}/store", ["user", "slot"])
    totals = jobs.start(jobs.slot_totals(parsed.rows, gap), f"{base}/checkpoint", store=store)
    rejects = jobs.start_append_files(parsed.rejects, f"{base}/quarantine", f"{base}/checkpoint_q")
    _run(totals)
    _run(rejects)
    return store


def order_sessions_content(spark: SparkSession, store: TotalsStore,
                           gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """The sessions so far: each user's orders without a pause longer than ``gap``."""
    slots = with_session_start(store.current(spark, SLOT_TOTALS), ["user"], gap_micros(gap))
    return slots.groupBy("user", "start").agg(
        F.max("last").alias("last"), F.sum("n_orders").alias("n_orders"),
        F.sum("revenue").cast(DecimalType(38, 2)).alias("revenue")).select(
        "user", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("last").alias("session_end"),
        "n_orders", "revenue")
