"""Relational databases over JDBC.

Reads are lazy and partitioned (one connection per slice); writes batch
their inserts with one connection per partition. Spark chooses the column
types that suit the database, so text of any length fits.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.session import shared_root

URL_SETTING = "spark.logmetrics.jdbc.url"
USER_SETTING = "spark.logmetrics.jdbc.user"
PASSWORD_SETTING = "spark.logmetrics.jdbc.password"
DRIVER_SETTING = "spark.logmetrics.jdbc.driver"
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
SAVE_MODES = ("errorifexists", "append", "ignore", "overwrite")


@dataclass
class Database:
    """A JDBC URL and connection properties (user, password, driver)."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str, key: str | None = None, slices: int = 8) -> DataFrame:
        """The whole table, read lazily.

        With an integer column ``key``, ``slices`` connections read it in
        parallel, between the smallest and the largest key; rows without a
        key come with the first slice. Otherwise one connection reads it all.
        """
        if key is None:
            return spark.read.jdbc(self.url, table, properties=self.properties)
        column = self.quoted(key)
        ends = spark.read.jdbc(self.url, f"(SELECT min({column}) AS lo, max({column}) AS hi FROM {table}) ends",
                               properties=self.properties).first()
        if ends[0] is None:
            return self.read(spark, table)
        return spark.read.jdbc(self.url, table, column=key, lowerBound=int(ends[0]), upperBound=int(ends[1]) + 1,
                               numPartitions=slices, properties=self.properties)

    def read_range(self, spark: SparkSession, table: str, column: str,
                   lower: int, upper: int, slices: int) -> DataFrame:
        """Rows with ``lower <= column < upper``, read in ``slices`` parallel queries.

        Spark's partition bounds only set the stride of the slices and filter
        nothing, so the half-open range is added as a predicate, which is
        pushed into every slice's query. Each id falls into exactly one slice.
        """
        if slices < 1:
            raise ValueError("slices must be at least 1")
        df = spark.read.jdbc(self.url, table, column=column, lowerBound=lower,
                             upperBound=upper, numPartitions=slices,
                             properties=self.properties)
        return df.where((F.col(column) >= lower) & (F.col(column) < upper))

    def write(self, df: DataFrame, table: str, mode: str = "errorifexists") -> None:
        """Write ``df`` under a save mode: errorifexists, append, ignore or overwrite.

        Overwrite truncates instead of dropping when the table exists, so the
        column types chosen at creation survive.
        """
        if mode not in SAVE_MODES:
            raise ValueError(f"mode must be one of {SAVE_MODES}")
        writer = df.write.mode(mode).option("truncate", "true")
        writer.jdbc(self.url, table, properties=self.properties)


    def execute(self, spark: SparkSession, statements: list[str]) -> None:
        """Run SQL statements in one transaction, from Spark's driver."""
        jvm = spark.sparkContext._jvm
        settings = jvm.java.util.Properties()
        for name, value in self.properties.items():
            settings.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, settings)
        try:
            connection.setAutoCommit(False)
            for sql in statements:
                connection.createStatement().executeUpdate(sql)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def quoted(self, name: str) -> str:
        quote = "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        return f"{quote}{name}{quote}"

    def upsert(self, changes: DataFrame, table: str, key: str) -> None:
        """Set the columns of ``changes`` in the rows with the same ``key``; add rows for new keys.

        ``changes`` holds each key once. It is written to a table of its own
        by all tasks, then applied in one transaction, so a failure leaves
        ``table`` as it was. An index on ``key`` makes this fast.
        """
        staged, k = f"{table}_{uuid.uuid4().hex[:8]}", self.quoted(key)
        self.write(changes, staged)
        columns = [self.quoted(c) for c in changes.columns]
        same = f"{staged}.{k} = {table}.{k}"
        values = ", ".join(f"{c} = (SELECT {c} FROM {staged} WHERE {same})" for c in columns if c != k)
        self.execute(changes.sparkSession, [
            f"CREATE INDEX {staged}_key ON {staged} ({k})",
            f"UPDATE {table} SET {values} WHERE EXISTS (SELECT 1 FROM {staged} WHERE {same})",
            f"INSERT INTO {table} ({', '.join(columns)}) SELECT {', '.join(columns)} FROM {staged} "
            f"WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {same})",
            f"DROP TABLE {staged}"])


def embedded_database(spark: SparkSession, name: str) -> Database:
    """An embedded Derby database stored under the shared folder.

    Embedded Derby lives inside one JVM, so this suits local mode; clusters
    configure a real database through the ``spark.logmetrics.jdbc.*`` settings.
    """
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError(f"set {URL_SETTING}: executors cannot share an embedded database")
    root = shared_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    if "://" in root:
        raise ValueError(f"set {URL_SETTING}: an embedded database needs a local folder")
    return Database(f"jdbc:derby:{root}/logmetrics/derby/{name};create=true",
                    {"driver": DERBY_DRIVER})


def session_database(spark: SparkSession, name: str = "metrics") -> Database:
    """The database named by the session settings, else an embedded one."""
    url = spark.conf.get(URL_SETTING, None)
    if not url:
        return embedded_database(spark, name)
    props = {}
    for key, setting in (("user", USER_SETTING), ("password", PASSWORD_SETTING),
                         ("driver", DRIVER_SETTING)):
        value = spark.conf.get(setting, None)
        if value:
            props[key] = value
    return Database(url, props)
