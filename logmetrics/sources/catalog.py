"""The session catalog: permanent tables and their listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Save ``df`` as a permanent table of the current namespace, replacing it.

    With ``path`` the table's data lives there (an external table), which
    lets a table be replaced even when a catalog that forgets tables on
    restart left its old managed folder behind. Works on the built-in
    catalog and on a Hive metastore alike.
    """
    writer = df.write.mode("overwrite")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def list_tables(spark: SparkSession) -> DataFrame:
    """Tables of the current namespace: namespace, table_name, is_temporary."""
    return spark.sql("SHOW TABLES").select(
        F.col("namespace"), F.col("tableName").alias("table_name"),
        F.col("isTemporary").alias("is_temporary"))
