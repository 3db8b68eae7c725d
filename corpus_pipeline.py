"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder): it takes the documents
that the stage before it kept and returns those for the next one. Between
stages, documents are written to the shared folder and read back, so a lost
executor costs one stage at most. All stages but the last keep the columns
of the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.common import stored
from logmetrics.llm.near_duplicates import keep_one_per_group
from logmetrics.llm.packing import pack_documents
from logmetrics.llm.personal_data import redact_documents
from logmetrics.llm.quality_rules import keep_good_documents
from logmetrics.llm.source_mixing import mix_documents
from logmetrics.sources import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules or a certified cutoff."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts."""
    return redact_documents(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small domains until token shares meet their targets."""
    return mix_documents(docs, read_table(spark, folder, "labels"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences, similar documents together."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [("quality_rules", quality_rules), ("near_duplicates", near_duplicates), ("personal_data", personal_data),
          ("source_mixing", source_mixing), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to ``<folder>/documents.parquet``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
