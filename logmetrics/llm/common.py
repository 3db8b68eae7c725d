"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.session import run_folder

# The white space that separates words: U+0020 and U+0009 to U+000D.
SPACES = " \t\n\x0b\x0c\r"
_PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps start from the files, so they neither repeat the work nor
    depend on executors that may be lost.
    """
    path = run_folder(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keeps_columns(*used: str):
    """For functions that return some of the rows of their first argument.

    Inside the function, columns other than ``used`` have neutral names, so
    they cannot clash with names that it adds; outside, nothing changes.
    """
    def wrap(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(fn)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            inner = [c if c in used else f"_extra_{i}" for i, c in enumerate(docs.columns)]
            return fn(docs.toDF(*inner), *args, **options).select(*inner).toDF(*docs.columns)
        return run
    return wrap


def workers_find_package(spark: SparkSession) -> None:
    """Let Python workers on this machine import the library, wherever the caller found it."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", _PACKAGE_ROOT)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def per_text(df: DataFrame, fn: Callable[[list[str]], list], kind: str,
             column: str = "text") -> Column:
    """A column made by ``fn``, which maps a list of texts to a list of results.

    Texts travel in Arrow batches; a null text arrives as the empty string.
    The column is marked as non-deterministic so that Spark never evaluates
    it twice for one row.
    """
    workers_find_package(df.sparkSession)
    arrow_type = pa_type(kind)

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(fn([t or "" for t in texts.to_pylist()]), arrow_type)

    return F.arrow_udf(run, kind).asNondeterministic()(F.col(column))


def pa_type(kind: str) -> pa.DataType:
    """The Arrow type of a Spark type string."""
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import DataType
    return to_arrow_type(DataType.fromDDL(kind))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole groups from a stream of batches sorted by their first column, an integer.

    Each holds about one batch, or one group where that is longer.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        start = int(np.searchsorted(keys, keys[-1]))
        if start or (held and held[-1].column(0)[-1].as_py() != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def split_text_words(text: Column) -> Column:
    """The words of a text: its longest runs without white space, in order."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \t-\r]+"))
