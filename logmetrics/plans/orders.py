"""Order jobs: typed orders, revenue totals, rankings, user profiles."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.functions import utc_day
from logmetrics.operators import ranges
from logmetrics.operators.aggregates import geometric_mean, register_geomean
from logmetrics.operators.ranking import running_total, top_n_per_group, with_positions, with_previous
from logmetrics.operators.recommend import recommend
from logmetrics.plans.common import orders, quarantine, rule_index, written
from logmetrics.sources.jdbc import Database, session_database

REVENUE_TYPE = "decimal(38,2)"


def _revenue(col: str = "price") -> F.Column:
    return F.sum(col).cast(REVENUE_TYPE)


def order_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders, each message once; invalid messages go to quarantine."""
    parsed = orders(spark, folder)
    quarantine(spark, parsed.rejects, "order_messages")
    return parsed.rows


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Exact revenue and order count over all valid orders."""
    return orders(spark, folder).rows.agg(
        F.coalesce(_revenue(), F.lit(0).cast(REVENUE_TYPE)).alias("revenue"),
        F.count(F.lit(1)).alias("n_orders"))


def revenue_by(rows: DataFrame, key: str, value_name: str = "revenue") -> DataFrame:
    """(key, revenue, n_orders) with exact decimal sums."""
    return rows.groupBy(key).agg(_revenue().alias(value_name), F.count(F.lit(1)).alias("n_orders"))


def order_revenue_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per UTC day of the order and category, for trend reports."""
    rows = orders(spark, folder).rows
    return rows.groupBy(utc_day(F.col("ts")).alias("day"), "category").agg(
        _revenue().alias("revenue"), F.count(F.lit(1)).alias("n_orders"))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category (categories compared exactly)."""
    return revenue_by(orders(spark, folder).rows, "category")


def province_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per province of the buyer's address ('unknown' when uncovered)."""
    rows = orders(spark, folder).rows.select("ip_num", "price")
    labelled = ranges.lookup(rows, rule_index(spark, folder), with_city=False)
    return revenue_by(labelled, "province")


def category_ranking(spark: SparkSession, folder: str, database: Database | None = None,
                     table: str = "category_ranking") -> DataFrame:
    """Categories by revenue, high to low, stored in a database table."""
    rev = revenue_by(orders(spark, folder).rows, "category").select("category", "revenue")
    ranked = written(with_positions(rev, [F.col("revenue").desc(), F.col("category").asc()]).select(
        "position", "category", "revenue"), "category_ranking")
    (database or session_database(spark)).write(ranked, table, mode="overwrite")
    return ranked


def top_cities_per_province(spark: SparkSession, folder: str, k: int = 3,
                            database: Database | None = None,
                            table: str = "top_cities_per_province") -> DataFrame:
    """The k cities with the highest revenue per province, stored for reporting.

    Orders outside every rule, or whose rule has no city, are left out.
    """
    rows = orders(spark, folder).rows.select("ip_num", "price")
    labelled = ranges.lookup(rows, rule_index(spark, folder), default=None)
    per_city = (labelled.where(F.col("province").isNotNull() & F.col("city").isNotNull())
                .groupBy("province", "city").agg(_revenue().alias("revenue")))
    top = top_n_per_group(per_city, ["province"], [F.col("revenue").desc(), F.col("city").asc()], k)
    result = written(top.select("province", "position", "city", "revenue"), "top_cities_per_province")
    (database or session_database(spark)).write(result, table, mode="overwrite")
    return result


def user_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and order count per user."""
    return revenue_by(orders(spark, folder).rows, "user", "spend")


def tag_users(rows: DataFrame) -> DataFrame:
    """Each user's category of highest spend (ties: smallest category).

    Two aggregations: per (user, category), then per user keeping the best
    pair through ``min(struct(-spend, category))``; both combine partially,
    so very active users do not concentrate in one task.
    """
    per_cat = rows.groupBy("user", "category").agg(_revenue().alias("spend"))
    best = per_cat.groupBy("user").agg(
        F.min(F.struct((-F.col("spend")).alias("neg"), F.col("category"))).alias("b"))
    return best.select("user", F.col("b.category").alias("tag"),
                       (-F.col("b.neg")).cast(REVENUE_TYPE).alias("spend"))


def user_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Profile tag per user: the category on which they spent most."""
    return tag_users(orders(spark, folder).rows)


def product_recommendations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k products that suit each user best among those they have not bought yet."""
    return recommend(orders(spark, folder).rows, k)


def category_price_geomean(spark: SparkSession, folder: str) -> DataFrame:
    """Geometric mean of prices per category; also registers SQL ``geomean``."""
    register_geomean(spark)
    return orders(spark, folder).rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), geometric_mean(F.col("price")).alias("geomean"))


MESSAGE_ORDER = ["ts", "topic", "partition", "offset"]


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with the price at which the same product was ordered just before (NULL for its first order)."""
    rows = orders(spark, folder).rows.select("topic", "partition", "offset", "product", "ts", "price")
    return with_previous(rows, F.col("price"), MESSAGE_ORDER, ["product"], "previous_price")


def price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 90th percentile of order prices per category; both are prices that occur.

    Orders are counted per price first, and the counts get a running total
    that spreads a large category over many tasks.
    """
    counts = orders(spark, folder).rows.groupBy("category", "price").agg(F.count(F.lit(1)).alias("n"))
    upto = written(running_total(counts, "n", ["price"], ["category"], "upto"), "price_counts")
    totals = upto.groupBy("category").agg(F.sum("n").alias("n_orders"))
    return upto.join(totals, "category").groupBy("category", "n_orders").agg(
        F.min(F.when(F.col("upto") * 2 >= F.col("n_orders"), F.col("price"))).alias("median"),
        F.min(F.when(F.col("upto") * 10 >= F.col("n_orders") * 9, F.col("price"))).alias("p90"))


def revenue_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by province, city and category with all subtotals; ``level`` names a row's grouping columns.

    Orders are summed at the finest level first, so only those sums are
    multiplied for the coarser levels.
    """
    rows = orders(spark, folder).rows.select("ip_num", "category", "price")
    labelled = ranges.lookup(rows, rule_index(spark, folder))
    finest = labelled.groupBy("province", "city", "category").agg(_revenue().alias("revenue"), F.count(F.lit(1)).alias("n"))
    levels = [["province", "city", "category"], ["province", "city"], ["province", "category"], ["province"],
              ["category"], []]
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in levels[0]])
    return finest.groupingSets([[F.col(c) for c in names] for names in levels], *levels[0]).agg(
        level.alias("level"), _revenue("revenue").alias("revenue"), F.sum("n").alias("n_orders")).select(
        F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"), *levels[0], "revenue", "n_orders")


def _fifths(users: DataFrame, value: str) -> DataFrame:
    """One row with the lowest value of each score from 1 to 5, by the share of users below it."""
    counts = users.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    upto = written(running_total(counts, "n", [value], name="upto"), "value_counts")
    total = upto.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    score = (1 + F.floor((F.col("upto") - F.col("n")) * 5 / F.lit(total))).cast("int")
    return upto.groupBy(score.alias("score")).agg(F.min(value).alias("lowest")).agg(
        F.collect_list(F.struct("score", "lowest")).alias(f"{value}_scores"))


def user_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Users scored from 1 to 5 by how recently, how often and for how much they buy.

    A score is 1 plus the number of whole fifths of all users whose value is lower.
    """
    users = written(orders(spark, folder).rows.groupBy("user").agg(
        F.max("ts").alias("last_order"), F.count(F.lit(1)).alias("n_orders"), _revenue().alias("spend")), "user_values")
    scored = users
    for value, name in (("last_order", "recency"), ("n_orders", "frequency"), ("spend", "monetary")):
        own = F.col(value)
        reached = F.filter(f"{value}_scores", lambda s: s["lowest"] <= own)
        # The scores are a single row.
        scored = scored.crossJoin(F.broadcast(_fifths(users, value))).withColumn(
            name, F.array_max(F.transform(reached, lambda s: s["score"])))
    return scored.select(*users.columns, "recency", "frequency", "monetary")


def order_location_alerts(spark: SparkSession, folder: str, window: timedelta = timedelta(hours=1)) -> DataFrame:
    """Orders from another province than the user's order just before, at most ``window`` earlier.

    Orders from addresses outside every rule are left out first.
    """
    rows = orders(spark, folder).rows.select(*MESSAGE_ORDER, "user", "ip_num")
    known = ranges.lookup(rows, rule_index(spark, folder), default=None, with_city=False).where("province is not null")
    before = with_previous(known, F.struct("ts", "province"), MESSAGE_ORDER, ["user"], "previous")
    pause = F.unix_micros("ts") - F.unix_micros("previous.ts")
    return before.where((F.col("previous.province") != F.col("province"))
                        & (pause <= window // timedelta(microseconds=1))).select(
        "topic", "partition", "offset", "user", "ts", "province", F.col("previous.ts").alias("previous_ts"),
        F.col("previous.province").alias("previous_province"))
