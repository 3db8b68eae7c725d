"""Point-in-interval joins on IPv4 address numbers.

Spark plans a ``BETWEEN`` join as a nested-loop join, which compares every
point with every interval. Here intervals are exploded over fixed-width
buckets of the address space (``bucket = address >> bits``), the join is an
equi-join on the bucket with the ``BETWEEN`` kept inside the join condition,
and a point, having exactly one bucket, never matches an interval twice.

For labelling ("which rule holds this address?"), rules are first resolved
into disjoint segments, each carrying its narrowest containing rule: every
lookup then matches at most one row, batch or stream, and needs no
per-point de-duplication afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmetrics.operators.ranking import with_positions

DEFAULT_BITS = 16
# Broadcast the segment table only below this estimated size; beyond it the
# lookup becomes a shuffled hash join on the bucket (AQE splits hot buckets).
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# Rough per-row overhead of an unsafe row with four fields, in bytes.
_ROW_OVERHEAD = 48


def bucketize(intervals: DataFrame, bits: int = DEFAULT_BITS,
              lo: str = "lo", hi: str = "hi", name: str = "bucket") -> DataFrame:
    """One row per (interval, bucket it touches)."""
    return intervals.withColumn(
        name, F.explode(F.sequence(F.shiftright(F.col(lo), bits), F.shiftright(F.col(hi), bits))))


def resolve_narrowest(rules: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    """Disjoint segments labelled with their narrowest containing rule.

    Input: lo, hi, province, city (inclusive bounds, any order, overlaps
    allowed). Output: bucket, seg_lo, seg_hi, province, city. Within each
    bucket the rule boundaries cut the address space into elementary
    segments; each covered segment takes the rule with the smallest
    ``hi - lo``, ties by larger lo, then smaller province, then smaller city.
    Addresses outside every rule belong to no segment.
    """
    b = bucketize(rules.select("lo", "hi", "province", "city"), bits)
    start = F.shiftleft(F.col("bucket"), bits)
    end = start + ((1 << bits) - 1)
    cuts = b.select("bucket", F.explode(F.array(
        F.greatest(F.col("lo"), start), F.least(F.col("hi"), end) + 1)).alias("cut")).distinct()
    by_bucket = Window.partitionBy("bucket").orderBy("cut")
    segments = (cuts.withColumn("next_cut", F.lead("cut").over(by_bucket))
                .where(F.col("next_cut").isNotNull())
                .select("bucket", F.col("cut").alias("seg_lo"),
                        (F.col("next_cut") - 1).alias("seg_hi")))
    r = b.select(F.col("bucket").alias("r_bucket"), "lo", "hi", "province", "city")
    covering = segments.join(
        r, (F.col("bucket") == F.col("r_bucket")) & (F.col("lo") <= F.col("seg_lo"))
        & (F.col("seg_lo") <= F.col("hi")))
    best = covering.groupBy("bucket", "seg_lo", "seg_hi").agg(F.min(F.struct(
        (F.col("hi") - F.col("lo")).alias("width"), (-F.col("lo")).alias("neg_lo"),
        F.col("province"), F.col("city"))).alias("w"))
    return best.select("bucket", "seg_lo", "seg_hi",
                       F.col("w.province").alias("province"), F.col("w.city").alias("city"))


def merge_segments(segments: DataFrame) -> DataFrame:
    """The fewest ranges (lo, hi, province, city) that say the same as the segments.

    A range starts at a segment without an equally labelled neighbour before
    it and ends at one without such a neighbour after it. Ranges are disjoint,
    so the n-th start belongs to the n-th end, however many segments lie between.
    """
    s = segments.select("seg_lo", "seg_hi", "province", "city")
    other = s.toDF("other_lo", "other_hi", "other_province", "other_city")
    same = (F.col("province").eqNullSafe(F.col("other_province"))
            & F.col("city").eqNullSafe(F.col("other_city")))
    starts = s.join(other, (F.col("seg_lo") == F.col("other_hi") + 1) & same, "left_anti")
    ends = s.join(other, (F.col("seg_hi") + 1 == F.col("other_lo")) & same, "left_anti")
    starts = with_positions(starts.select(F.col("seg_lo").alias("lo"), "province", "city"), ["lo"])
    ends = with_positions(ends.select(F.col("seg_hi").alias("hi")), ["hi"])
    return starts.join(ends, "position").select("lo", "hi", "province", "city")


def prefixes(lo: Column, hi: Column) -> Column:
    """The fewest network prefixes that cover exactly the addresses from ``lo`` to ``hi``,
    as an array of (first, length).

    The range is cut at its address with the most trailing zero bits. On the
    way up to the cut, blocks grow, one for each bit set in the distance; on
    the way from it to the end, they shrink in the same way.
    """
    end = hi + 1
    bits = F.length(F.bin(lo.bitwiseXOR(end))) - 1  # the highest bit in which the two differ
    cut = _cleared(end, bits)

    def blocks(distance: Column, first: Callable[[Column], Column]) -> Column:
        chosen = F.filter(F.sequence(F.lit(0), F.lit(32)), lambda k: F.getbit(distance, k) == 1)
        return F.transform(chosen, lambda k: F.struct(first(k).alias("first"), (32 - k).alias("length")))

    up, down = cut - lo, end - cut
    return F.concat(blocks(up, lambda k: lo + up - _cleared(up, k)), blocks(down, lambda k: cut + _cleared(down, k + 1)))


def _cleared(number: Column, bits: Column) -> Column:
    """``number`` with its lowest ``bits`` bits set to zero."""
    return F.call_function("shiftleft", F.call_function("shiftright", number, bits), bits)


@dataclass
class RangeIndex:
    """Resolved segments plus the facts needed to plan the lookup join."""

    segments: DataFrame
    bits: int
    rows: int
    est_bytes: int
    broadcast: bool

    @classmethod
    def build(cls, rules: DataFrame, bits: int = DEFAULT_BITS,
              broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
              path: str | None = None) -> "RangeIndex":
        """Resolve the rules and measure the result.

        With ``path`` the segments are written there once and read back, so
        long-running streams and repeated lookups do not recompute them.
        The size estimate (rows and string bytes, one small aggregate)
        decides whether the lookup may broadcast them.
        """
        segments = resolve_narrowest(rules, bits)
        if path is not None:
            segments.write.mode("errorifexists").parquet(path)
            segments = SparkSession.active().read.parquet(path)
        stats = segments.agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(F.length("province") * 3 + F.coalesce(F.length("city") * 3, F.lit(0))),
                       F.lit(0)).alias("chars")).first()
        rows = int(stats["n"])
        est = rows * (_ROW_OVERHEAD + 24) + int(stats["chars"])
        return cls(segments, bits, rows, est, est <= broadcast_bytes)


def lookup(points: DataFrame, index: RangeIndex, ip: str = "ip_num",
           default: str | None = "unknown", with_city: bool = True) -> DataFrame:
    """Add province (and city) of the narrowest rule containing ``ip``.

    Every input row is kept exactly once: at most one segment can contain
    an address. Misses take ``default`` as province and NULL as city.
    """
    seg = index.segments.select(
        F.col("bucket").alias("_bucket"), F.col("seg_lo").alias("_seg_lo"),
        F.col("seg_hi").alias("_seg_hi"), F.col("province").alias("_province"),
        F.col("city").alias("_city"))
    if index.broadcast:
        seg = F.broadcast(seg)
    p = points.withColumn("_pbucket", F.shiftright(F.col(ip), index.bits))
    cond = ((F.col("_pbucket") == F.col("_bucket")) & (F.col("_seg_lo") <= F.col(ip))
            & (F.col(ip) <= F.col("_seg_hi")))
    joined = p.join(seg, cond, "left")
    province = F.col("_province") if default is None else F.coalesce(F.col("_province"), F.lit(default))
    out = joined.withColumn("province", province)
    if with_city:
        out = out.withColumn("city", F.col("_city"))
    return out.drop("_pbucket", "_bucket", "_seg_lo", "_seg_hi", "_province", "_city")


def segment_blocks(index: RangeIndex) -> DataFrame:
    """One row per bucket with its segments (seg_lo, seg_hi, province) in ascending order.

    A bucket holds at most 2^bits segments, and there are at most 2^(32 - bits) buckets.
    """
    return index.segments.groupBy("bucket").agg(
        F.array_sort(F.collect_list(F.struct("seg_lo", "seg_hi", "province"))).alias("segments"))


def range_join(points: DataFrame, intervals: DataFrame, ip: str = "ip_num",
               lo: str = "lo", hi: str = "hi", bits: int = DEFAULT_BITS,
               broadcast_intervals: bool = False) -> DataFrame:
    """Inner join of each point with every interval containing it (ends inclusive).

    Unmatched points are dropped; a point inside nested intervals appears
    once per containing interval.
    """
    iv = bucketize(intervals, bits, lo, hi, "_ibucket")
    if broadcast_intervals:
        iv = F.broadcast(iv)
    p = points.withColumn("_pbucket", F.shiftright(F.col(ip), bits))
    cond = ((F.col("_pbucket") == F.col("_ibucket")) & (F.col(lo) <= F.col(ip))
            & (F.col(ip) <= F.col(hi)))
    return p.join(iv, cond, "inner").drop("_pbucket", "_ibucket")


def measured_broadcast(df: DataFrame, limit_bytes: int | None = None) -> bool:
    """Whether ``df`` is small enough to broadcast, from an exact count of its rows and text bytes."""
    texts = [F.coalesce(F.octet_length(f"`{c}`"), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    size = sum(texts, F.lit(_ROW_OVERHEAD + 8 * len(df.columns)))
    total = df.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    return total <= (DEFAULT_BROADCAST_BYTES if limit_bytes is None else limit_bytes)
