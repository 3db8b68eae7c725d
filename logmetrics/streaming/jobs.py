"""Stream jobs: sources, running totals and exactly-once outputs.

The transforms are the batch operators applied to streaming DataFrames;
only the sources and sinks differ. Running totals are plain streaming
aggregates kept in Spark's state store and emitted in ``update`` mode, so
each batch writes only the keys it changed, as absolute values. State and
source position live in one checkpoint, so a restart continues from both
together. Totals cover all time: there is no window and no watermark.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmetrics.functions import split_words
from logmetrics.operators import parse, ranges
from logmetrics.operators.sessions import gap_micros, slot_start
from logmetrics.streaming.stores import BatchFolderStore, TotalsStore

AVAILABLE_NOW = {"availableNow": True}
REVENUE_TYPE = "decimal(38,2)"


# Sources ---------------------------------------------------------------

def parquet_stream(spark: SparkSession, folder: str, schema, name: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (only ``<name>.parquet`` if given).

    A file source is replayable: its position is the set of files already
    read, recorded in the query's checkpoint.
    """
    reader = spark.readStream.schema(schema)
    if name is not None:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<folder>/<name>.parquet`` read as a stream, or the lines of the
    text files under ``<folder>/<name>`` where there is none.

    A table is a single file or a folder of files. Streams read folders only,
    so a single file is picked out of the folder that holds it.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    try:
        table = spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return text_stream(spark, path[:-len(".parquet")], max_files_per_trigger)
    if any(f.endswith(f"/{name}.parquet") for f in table.inputFiles()):
        return parquet_stream(spark, folder, table.schema, name, max_files_per_trigger)
    return parquet_stream(spark, path, table.schema, None, max_files_per_trigger)


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving anywhere under ``path`` as (file, line)."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path).select(F.input_file_name().alias("file"), F.col("value").alias("line"))


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: str,
                   starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Messages of Kafka topics from the earliest offset, in the Kafka schema
    (topic, partition, offset, key, value, timestamp, ...). Needs the Spark
    Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def messages_as_text(messages: DataFrame) -> DataFrame:
    """topic, partition, offset, key and value decoded as UTF-8 text."""
    return messages.select("topic", "partition", "offset",
                           F.col("key").cast("string").alias("key"),
                           F.col("value").cast("string").alias("value"))


# Transforms --------------------------------------------------------------

def word_totals(lines: DataFrame) -> DataFrame:
    """Running (metric='word', key=word, value=n)."""
    words = lines.select(F.explode(split_words(F.col("line"))).alias("key"))
    return words.groupBy("key").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("word").alias("metric"), "key", "value")


def order_metric_totals(orders: DataFrame, index: ranges.RangeIndex) -> DataFrame:
    """Running revenue as (metric, key, value) for the three metrics at once.

    Each order contributes to 'total'/'total', 'category'/<category> and
    'province'/<province label>; one aggregation over the exploded pairs
    keeps all three in a single state store and a single shuffle.
    """
    labelled = ranges.lookup(orders.select("category", "ip_num", "price"), index, with_city=False)
    pairs = F.array(
        F.struct(F.lit("total").alias("metric"), F.lit("total").alias("key")),
        F.struct(F.lit("category").alias("metric"), F.col("category").alias("key")),
        F.struct(F.lit("province").alias("metric"), F.col("province").alias("key")),
    )
    exploded = labelled.select(F.inline(pairs), "price")
    return exploded.groupBy("metric", "key").agg(F.sum("price").cast(REVENUE_TYPE).alias("value"))


def province_totals(visits: DataFrame, index: ranges.RangeIndex) -> DataFrame:
    """Running visits per province label of the client address."""
    labelled = ranges.lookup(visits.select("ip_num"), index, with_city=False)
    return labelled.groupBy("province").agg(F.count(F.lit(1)).alias("n"))


def pair_totals(visits: DataFrame) -> DataFrame:
    """Running visits per (subject, teacher)."""
    return visits.groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("n"))


def slot_totals(orders: DataFrame, gap: timedelta) -> DataFrame:
    """Running first and last time, orders and revenue per user and time slot as long as ``gap``."""
    at = F.unix_micros("ts")
    return orders.groupBy("user", slot_start(at, gap_micros(gap)).alias("slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n_orders"),
        F.sum("price").cast(REVENUE_TYPE).alias("revenue"))


def count_where(events: DataFrame, cond: Column) -> DataFrame:
    """A running count of events satisfying ``cond`` (one row, n)."""
    return events.where(cond).groupBy().agg(F.count(F.lit(1)).alias("n"))


def unique_messages(messages: DataFrame, dedup_watermark: str | None = None) -> DataFrame:
    """Each (topic, partition, offset) once.

    Without ``dedup_watermark`` the state keeps every key seen (exact, grows
    with the stream; use the RocksDB state store). With it, keys are kept
    for that long after their timestamp, which bounds the state but drops
    copies or records arriving later than the watermark.
    """
    key = ["topic", "partition", "offset"]
    if dedup_watermark:
        return messages.withWatermark("timestamp", dedup_watermark).dropDuplicatesWithinWatermark(key)
    return messages.dropDuplicates(key)


# Sinks -----------------------------------------------------------------

def start(df: DataFrame, checkpoint: str, *, store: BatchFolderStore | TotalsStore | None = None,
          batch_fn=None, mode: str = "update", trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``df`` into a store (or a ``foreachBatch`` function) with a checkpoint."""
    fn = batch_fn or store.write
    writer = (df.writeStream.outputMode(mode).foreachBatch(fn)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_append_files(df: DataFrame, path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append rows to a Parquet folder through Spark's exactly-once file sink."""
    return (df.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def per_batch_word_counts(store: BatchFolderStore):
    """A ``foreachBatch`` function counting words within each batch only."""
    def write(batch: DataFrame, batch_id: int) -> None:
        words = batch.select(F.explode(split_words(F.col("line"))).alias("word"))
        counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        store.write(counts.select(F.lit(batch_id).cast("long").alias("batch"), "word", "n"), batch_id)
    return write


def parsed_orders(messages: DataFrame, dedup_watermark: str | None = None) -> parse.Parsed:
    """Valid orders (each message once) and quarantined messages of a stream.

    ``dedup_watermark`` bounds the state as in :func:`unique_messages`.
    """
    if dedup_watermark:
        return parse.order_log_table(unique_messages(messages, dedup_watermark), deduplicate=False)
    p = parse.order_log_table(messages, deduplicate=False)
    key = ["topic", "partition", "offset"]
    return parse.Parsed(p.rows.dropDuplicates(key), p.rejects.dropDuplicates(key))
