"""Publishing keyed messages to a topic.

With a Kafka connector, messages go to Kafka, whose producer hashes the key
to choose the partition. Without one, the topic is a folder with one
sub-folder per partition, chosen the same way from a hash of the key, so
that equal keys always share a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

TOPIC_SCHEMA = StructType([StructField("key", StringType()), StructField("value", StringType()),
                           StructField("partition", IntegerType())])


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write (key, value) messages to a Kafka topic (needs the Kafka connector)."""
    (messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def publish_to_folder(messages: DataFrame, path: str, partitions: int = 8) -> None:
    """Write (key, value) messages to a folder-backed topic of ``partitions`` partitions.

    The partition is ``pmod(xxhash64(key), partitions)``; a NULL key goes to
    partition 0.
    """
    part = F.coalesce(F.pmod(F.xxhash64("key"), F.lit(partitions)), F.lit(0)).cast("int")
    (messages.select("key", "value", part.alias("partition"))
     .write.partitionBy("partition").parquet(path))


def read_folder_topic(spark: SparkSession, path: str) -> DataFrame:
    """Messages of a folder-backed topic: key, value, partition."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)
