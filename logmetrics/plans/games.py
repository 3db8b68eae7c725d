"""Game-log jobs: typed events and counts between dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmetrics.operators import parse
from logmetrics.plans.common import quarantine
from logmetrics.sources import read_lines


def midnight_bounds(ts: Column, start_date: str | date, end_date: str | date) -> Column:
    """start_date 00:00:00 <= ts <= end_date 00:00:00, both inclusive, zone-free."""
    lo = F.lit(f"{start_date} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{end_date} 00:00:00").cast("timestamp_ntz")
    return ts.between(lo, hi)


def game_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed game events; invalid lines go to quarantine."""
    parsed = parse.game_log_table(read_lines(spark, folder, "game_log"))
    quarantine(spark, parsed.rejects, "game_log")
    return parsed.rows


def count_between(lines: DataFrame, start_date: str | date, end_date: str | date,
                  event_type: str | None = None) -> DataFrame:
    """One row, n: lines with a valid time between the dates (and of one type)."""
    events = parse.game_event_times(lines)
    cond = midnight_bounds(F.col("ts"), start_date, end_date)
    if event_type is not None:
        cond = cond & (F.col("event_type") == event_type)
    return events.where(cond).agg(F.count(F.lit(1)).alias("n"))


def game_events_between_dates(spark: SparkSession, folder: str, start_date: str = "2024-03-06",
                              end_date: str = "2024-03-08") -> DataFrame:
    """Events whose time lies between two midnights, both inclusive."""
    return count_between(read_lines(spark, folder, "game_log"), start_date, end_date)


def game_events_by_type_between(spark: SparkSession, folder: str, event_type: str = "1",
                                start_date: str = "2024-03-06",
                                end_date: str = "2024-03-08") -> DataFrame:
    """Events of one type (compared exactly as text) between two midnights."""
    return count_between(read_lines(spark, folder, "game_log"), start_date, end_date, event_type)


def game_events_per_type_day(spark: SparkSession, folder: str) -> DataFrame:
    """Events per (event_type, day of the event's own time)."""
    rows = parse.game_log_table(read_lines(spark, folder, "game_log")).rows
    return rows.groupBy("event_type", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))


def game_active_players_between(spark: SparkSession, folder: str, start_date: str = "2024-03-06",
                                end_date: str = "2024-03-08") -> DataFrame:
    """Distinct players with an event between two midnights."""
    rows = parse.game_log_table(read_lines(spark, folder, "game_log")).rows
    return (rows.where(midnight_bounds(F.col("ts"), start_date, end_date))
            .agg(F.count_distinct("player").alias("n_players")))


def player_retention(spark: SparkSession, folder: str) -> DataFrame:
    """For players grouped by their first day, how many return on each later day.

    Each player becomes one row with the set of their active days, which the
    length of the log bounds, so one shuffle on the player is enough.
    """
    events = parse.game_log_table(read_lines(spark, folder, "game_log")).rows
    players = events.groupBy("player").agg(F.collect_set(F.to_date("ts")).alias("days"))
    active = players.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = active.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(
        F.count(F.lit(1)).alias("n_players"))
    size = F.max(F.when(F.col("days_after") == 0, F.col("n_players"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("cohort_size", size).select(
        "first_day", "days_after", "cohort_size", "n_players",
        (F.col("n_players") / F.col("cohort_size")).alias("rate"))
