"""Ordering, positions and top-N without funnelling data through one task.

Spark evaluates an unpartitioned window (``row_number() OVER (ORDER BY
...)``) in a single task. The operators here keep every step distributed:

* :func:`with_positions` numbers rows by a distributed range sort: each
  partition counts its rows, a table of at most one row per (partition,
  group) turns the counts into offsets, and each row adds its offset to its
  index inside the partition.
* :func:`running_total` and :func:`with_previous` carry sums and values from
  one part of such a sort to the next, so no group has to fit in one task.
* :func:`top_n_per_group` relies on Spark's ``WindowGroupLimit``, which keeps
  only N rows per group on the map side before the shuffle.
* :func:`rank_desc` computes ``rank()`` over all rows from the histogram of
  distinct values, which is small whenever values repeat (counts do).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmetrics.session import run_folder

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_positions(df: DataFrame, order: list[str | Column],
                   groups: list[str] | None = None, name: str = "position",
                   partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` (within each group, if given).

    Equivalent to ``row_number() OVER (PARTITION BY groups ORDER BY order)``;
    NULL is a group like any other. Give a total order (end with unique
    columns) for a deterministic result, and ``kind="bigint"`` where a group
    may hold more than two billion rows.

    The sorted rows are written once; see :func:`sorted_rows`.
    """
    groups = list(groups or [])
    rows = sorted_rows(df, order, groups, partitions)
    stats = rows.groupBy("_pid", *groups).agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    stats = stats.withColumn("_before", F.coalesce(F.sum("_cnt").over(_earlier_parts(groups)), F.lit(0)))
    position = (F.col("_before") + F.col("_idx") - F.col("_first") + 1).cast(kind)
    return _with_parts(rows, stats, groups).select(*[F.col(c) for c in df.columns], position.alias(name))


def sorted_rows(df: DataFrame, order: list[str | Column], groups: list[str],
                partitions: int | None = None) -> DataFrame:
    """``df`` sorted by ``groups`` and ``order`` over many partitions, each row with its
    partition ``_pid`` and its place ``_idx`` there.

    The rows are written to the shared folder, and whatever is computed from
    them reads that copy: range partitioning samples its boundaries anew
    whenever it runs, so a second evaluation could place rows differently.
    """
    keys = [F.col(g).asc_nulls_first() for g in groups] + [_as_col(c) for c in order]
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id()))
    path = run_folder(spark, "positions")
    tagged.write.parquet(path)
    return (spark.read.schema(tagged.schema).parquet(path)
            .withColumn("_pid", F.shiftright("_mid", _INDEX_BITS))
            .withColumn("_idx", F.col("_mid").bitwiseAND((1 << _INDEX_BITS) - 1)))


def _earlier_parts(groups: list[str]) -> Window:
    """The same group's parts in all earlier partitions."""
    return Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)


def _with_parts(rows: DataFrame, parts: DataFrame, groups: list[str]) -> DataFrame:
    """``rows`` joined to what is known of their group in their partition."""
    parts = parts.select(F.col("_pid").alias("_spid"), *[F.col(g).alias(f"_s{i}") for i, g in enumerate(groups)],
                         *[c for c in parts.columns if c not in ("_pid", *groups)])
    if not groups:
        # One row per partition: bounded by the partition count.
        parts = F.broadcast(parts)
    same = F.col("_pid") == F.col("_spid")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_s{i}"))
    return rows.join(parts, same)


def running_total(df: DataFrame, value: str, order: list[str | Column], groups: list[str] | None = None,
                  name: str = "total", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over this row and all before it in ``order`` (within its group).

    Equivalent to a running window sum over unique order keys, but a large
    group is spread over many tasks: each adds up its own part and starts
    from the sum of the parts before it.
    """
    groups = list(groups or [])
    rows = sorted_rows(df, order, groups, partitions)
    sums = rows.groupBy("_pid", *groups).agg(F.sum(value).alias("_sum"))
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(_earlier_parts(groups)), F.lit(0)))
    rows = rows.withColumn("_own", F.sum(value).over(Window.partitionBy("_pid", *groups).orderBy("_idx")))
    return _with_parts(rows, sums, groups).select(
        *[F.col(c) for c in df.columns], (F.col("_before") + F.col("_own")).alias(name))


def with_previous(df: DataFrame, value: Column, order: list[str | Column], groups: list[str],
                  name: str = "previous", partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``value`` of the row just before in ``order`` within the group, NULL for its first row.

    Equivalent to ``lag(value)`` over unique order keys, but a large group is
    spread over many tasks: each hands its last value on to the next part.
    """
    rows = sorted_rows(df.withColumn("_value", F.struct(value.alias("v"))), order, groups, partitions)
    last = rows.groupBy("_pid", *groups).agg(F.max_by("_value", "_idx").alias("_last"))
    handed = last.withColumn("_handed", F.last("_last").over(_earlier_parts(groups)))
    rows = rows.withColumn("_lag", F.lag("_value").over(Window.partitionBy("_pid", *groups).orderBy("_idx")))
    return _with_parts(rows, handed, groups).select(
        *[F.col(c) for c in df.columns], F.coalesce("_lag", "_handed")["v"].alias(name))


def top_n_per_group(df: DataFrame, groups: list[str], order: list[str | Column],
                    n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n."""
    if n <= 0:
        return df.withColumn(name, F.lit(None).cast("int")).limit(0)
    w = Window.partitionBy(*groups).orderBy(*[_as_col(c) for c in order])
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def top_k(df: DataFrame, order: list[str | Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    The limit runs as a per-partition top-k followed by a merge of at most
    k rows per partition; numbering then touches only those k rows.
    """
    cols = [_as_col(c) for c in order]
    if k <= 0:
        return df.withColumn(name, F.lit(None).cast("int")).limit(0)
    head = df.orderBy(*cols).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*cols)))


def rank_desc(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """``rank() OVER (ORDER BY value DESC)``: 1 + number of rows with a larger value.

    Rows are counted per distinct value, the counts get a running sum, and
    the small value table is joined back.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    larger = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(value, (F.coalesce(F.sum("_cnt").over(larger), F.lit(0)) + 1)
                        .cast("int").alias(name))
    return df.join(ranks, value, "inner")
