"""Course-site URL jobs: visits, counts and rankings of teachers per subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logmetrics.operators import parse
from logmetrics.operators.ranking import rank_desc, top_k, top_n_per_group, with_positions
from logmetrics.plans.common import quarantine
from logmetrics.session import run_folder
from logmetrics.sources import read_lines


def _visits(spark: SparkSession, folder: str, segment: str = "first") -> parse.Parsed:
    return parse.url_visits(read_lines(spark, folder, "url_log"), segment)


def _counts(visits: DataFrame) -> DataFrame:
    return visits.groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("n"))


def url_visits(spark: SparkSession, folder: str) -> DataFrame:
    """(subject, teacher) per valid URL line, teacher = first path segment."""
    parsed = _visits(spark, folder)
    quarantine(spark, parsed.rejects, "url_log")
    return parsed.rows


def url_visits_last_segment(spark: SparkSession, folder: str) -> DataFrame:
    """(subject, teacher) per valid URL line, teacher = text after the last '/'."""
    parsed = _visits(spark, folder, "last")
    quarantine(spark, parsed.rejects, "url_log_last_segment")
    return parsed.rows


def teacher_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per teacher over all subjects."""
    return _visits(spark, folder).rows.groupBy("teacher").agg(F.count(F.lit(1)).alias("n"))


def subject_teacher_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per (subject, teacher)."""
    return _counts(_visits(spark, folder).rows)


def top_teachers_per_subject(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The n most visited teachers of every subject (ties by teacher)."""
    top = top_n_per_group(_counts(_visits(spark, folder).rows), ["subject"],
                          [F.col("n").desc(), F.col("teacher").asc()], n)
    return top.select("subject", "position", "teacher", "n")


def top_teachers_for_subjects(counts: DataFrame, subjects: list[str], k: int = 2) -> DataFrame:
    """The k most visited teachers of each listed subject (exact names)."""
    wanted = counts.where(F.col("subject").isin(sorted(set(subjects))))
    top = top_n_per_group(wanted, ["subject"], [F.col("n").desc(), F.col("teacher").asc()], k)
    return top.select("subject", "position", "teacher", "n")


def top_teachers_listed_subjects(spark: SparkSession, folder: str,
                                 subjects: list[str] | None = None, k: int = 2) -> DataFrame:
    """Top teachers for a list of subjects; by default the three busiest subjects.

    The filter is applied before ranking, so only listed subjects are
    aggregated and ranked.
    """
    counts = _counts(_visits(spark, folder).rows)
    if subjects is None:
        per_subject = counts.groupBy("subject").agg(F.sum("n").alias("v"))
        busiest = top_k(per_subject, [F.col("v").desc(), F.col("subject").asc()], 3)
        subjects = [r["subject"] for r in busiest.select("subject").collect()]
    return top_teachers_for_subjects(counts, subjects, k)


SUBJECT_COUNTS_SCHEMA = StructType([
    StructField("teacher", StringType()), StructField("n", LongType()),
    StructField("subject", StringType()),
])


def subject_folders(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Per-subject counts written with one folder per subject, then read back.

    ``partitionBy`` writes each task's rows straight into the folder of their
    subject; no shuffle is added for the layout, and a reader filtering on a
    subject opens only that folder. The schema is given on reading so that
    subject names that look like numbers stay strings.
    """
    out = path or run_folder(spark, "subject_folders")
    _counts(_visits(spark, folder).rows).write.partitionBy("subject").parquet(out)
    return (spark.read.schema(SUBJECT_COUNTS_SCHEMA).parquet(out)
            .select("subject", "teacher", "n"))


def teacher_rank_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the last-segment parse ranked in SQL: ascending within each
    subject (sub_rk) and descending over all pairs with gaps (g_rk)."""
    _visits(spark, folder, "last").rows.createOrReplaceTempView("teacher_visits")
    counts = spark.sql("""
        SELECT subject, teacher, count(*) AS n FROM teacher_visits GROUP BY subject, teacher""")
    ranked = with_positions(counts, [F.col("n").asc(), F.col("teacher").asc()],
                            groups=["subject"], name="sub_rk")
    return rank_desc(ranked, "n", "g_rk").select("subject", "teacher", "n", "sub_rk", "g_rk")


def bottom_teachers_per_subject(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The n least visited teachers per subject, as the ascending ranking selects them."""
    counts = _counts(_visits(spark, folder, "last").rows)
    low = top_n_per_group(counts, ["subject"], [F.col("n").asc(), F.col("teacher").asc()], n)
    return low.select("subject", "teacher")


def distinct_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct subjects of the URL log."""
    return _visits(spark, folder).rows.select("subject").distinct()
