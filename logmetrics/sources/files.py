"""Reading input tables and raw text folders."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_text_folder(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Every line of every file under ``path`` as (file, line).

    Spark's line reader splits at \\n, \\r\\n and \\r alike, so lines never
    carry a trailing carriage return; the parsers still accept one for
    input that was captured some other way.
    """
    return (spark.read.option("recursiveFileLookup", str(recursive).lower())
            .text(path)
            .select(F.input_file_name().alias("file"), F.col("value").alias("line")))


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Raw lines as (file, line), from the Parquet table ``<folder>/<name>.parquet``
    or, where there is none, from the text files under ``<folder>/<name>``."""
    try:
        return read_table(spark, folder, name)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_text_folder(spark, f"{folder.rstrip('/')}/{name}")


# Microsecond timestamps with offset; Spark's default text format keeps milliseconds only.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# CSV options that keep values byte for byte: no white-space trimming, quotes
# around values that need them, and NULL written as \N so that it stays
# distinct from the empty string (written as "").
CSV_OPTIONS = {
    "header": "false",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "multiLine": "true",
    "lineSep": "\n",  # a carriage return inside a value stays one
}
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT}
FORMATS = ("csv", "json", "parquet")


def _escaped(df: DataFrame, mark: bool) -> DataFrame:
    """Texts that begin with a backslash get one more in front (``mark``) or lose
    it again, so that the text \\N is never taken for NULL."""
    def change(name: str) -> Column:
        text = F.col(f"`{name}`")
        other = F.concat(F.lit("\\"), text) if mark else F.substring(text, 2, 2147483647)
        return F.when(text.startswith("\\"), other).otherwise(text).alias(name)
    return df.select(*[change(c) if kind == "string" else F.col(f"`{c}`") for c, kind in df.dtypes])


def write_files(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headerless CSV, JSON lines or Parquet under ``path``."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer = _escaped(df, mark=True).write.mode(mode)
    options = {"csv": CSV_OPTIONS, "json": JSON_OPTIONS}.get(fmt, {})
    writer.options(**options).format(fmt).save(path)


def read_files(spark: SparkSession, path: str, fmt: str, schema=None) -> DataFrame:
    """Read what :func:`write_files` wrote; CSV and JSON take ``schema``."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    elif fmt == "json":
        reader = reader.options(**JSON_OPTIONS)
    if schema is not None and fmt != "parquet":
        reader = reader.schema(schema)
    rows = reader.load(path)
    return _escaped(rows, mark=False) if fmt == "csv" else rows
