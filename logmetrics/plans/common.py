"""Inputs shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmetrics.operators import parse
from logmetrics.operators.ranges import DEFAULT_BITS, RangeIndex
from logmetrics.session import run_folder
from logmetrics.sources import read_lines, read_table


def access_lines(spark: SparkSession, folder: str) -> parse.Parsed:
    return parse.access_log_table(read_lines(spark, folder, "access_log"))


def rules(spark: SparkSession, folder: str) -> parse.Parsed:
    return parse.ip_range_table(read_lines(spark, folder, "ip_rules"))


def orders(spark: SparkSession, folder: str) -> parse.Parsed:
    return parse.order_log_table(read_table(spark, folder, "order_messages"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once: written to the shared folder and read back, so that
    whatever stores it and whoever receives it get the same rows."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_versions(table: DataFrame) -> tuple:
    """Path, size and modification time of each file behind a table (contents unread)."""
    files = table.sparkSession.read.format("binaryFile").load(table.inputFiles())
    return tuple(sorted(map(tuple, files.select("path", "length", "modificationTime").collect())))


_INDEXES: dict[tuple, RangeIndex] = {}


def rule_index(spark: SparkSession, folder: str, bits: int = DEFAULT_BITS,
               materialize: bool = True) -> RangeIndex:
    """The narrowest-rule segment index of ``<folder>/ip_rules``.

    The rules are parsed, validated and resolved once per application and
    state of the rule files: the segments are written to the shared folder and
    every later job of the session reads them back, until a rule file changes. ``materialize=False`` skips the cache and the write.
    """
    raw = read_lines(spark, folder, "ip_rules")
    if not materialize:
        return RangeIndex.build(parse.ip_range_table(raw).rows, bits=bits)
    key = (spark.sparkContext.applicationId, _file_versions(raw), bits)
    if key not in _INDEXES:
        _INDEXES[key] = RangeIndex.build(valid_rules(spark, folder), bits=bits,
                                         path=run_folder(spark, "rule_segments"))
    return _INDEXES[key]


_RULES: dict[tuple, str] = {}


def valid_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The valid, distinct rules of ``<folder>/ip_rules``, parsed once per
    application and written to the shared folder for reuse."""
    raw = read_lines(spark, folder, "ip_rules")
    key = (spark.sparkContext.applicationId, _file_versions(raw))
    if key not in _RULES:
        path = run_folder(spark, "rules")
        parse.ip_range_table(raw).rows.write.parquet(path)
        _RULES[key] = path
    return spark.read.parquet(_RULES[key])


def quarantine(spark: SparkSession, rejects: DataFrame, name: str) -> str:
    """Write rejected input with its reason to a fresh quarantine folder."""
    path = run_folder(spark, f"quarantine/{name}")
    rejects.write.parquet(path)
    return path
