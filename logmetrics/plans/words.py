"""Word jobs: tokens, counts, top words, dictionary weights, distinct estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.functions import split_words
from logmetrics.operators.ranges import measured_broadcast
from logmetrics.operators.ranking import top_k
from logmetrics.plans.common import written
from logmetrics.session import run_folder
from logmetrics.sources import read_lines, read_table


def tokenize(lines: DataFrame, keep: tuple[str, ...] = ("file",)) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(split_words(F.col("line"))).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    """(word, n) over all lines.

    Counts combine inside each task before the shuffle, so even the most
    frequent word sends one partial count per task across the network.
    """
    return tokenize(lines, ()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def save_counts_as_text(counts: DataFrame, path: str) -> None:
    """Write ``(word,n)`` text lines, most frequent first (ties by word).

    The sort is a distributed range sort; part files are in order, so
    reading them in name order gives the descending list.
    """
    (counts.orderBy(F.col("n").desc(), F.col("word").asc())
     .select(F.format_string("(%s,%d)", F.col("word"), F.col("n")).alias("value"))
     .write.text(path))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file, word) per word occurrence."""
    return tokenize(read_lines(spark, folder, "word_lines"))


def word_count(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Word frequencies, also saved as ``(word,n)`` text lines in descending n."""
    counts = written(count_words(read_lines(spark, folder, "word_lines")), "word_counts")
    save_counts_as_text(counts, path or run_folder(spark, "word_count"))
    return counts


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most frequent words with their positions (ties by word)."""
    counts = count_words(read_lines(spark, folder, "word_lines"))
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], k).select("position", "word", "n")


def weigh_lines(lines: DataFrame, weights: DataFrame, default: float = -1.0) -> DataFrame:
    """Each line with the weight of the term equal to the whole line, else ``default``.

    The dictionary is broadcast when its measured size allows; otherwise
    the lookup is an ordinary shuffled left join. Every input row is kept.
    """
    w = weights.select(F.col("term").alias("_term"), F.col("weight").alias("_weight"))
    if measured_broadcast(w):
        w = F.broadcast(w)
    joined = lines.join(w, lines["line"] == w["_term"], "left")
    return joined.select("file", "line", F.coalesce(F.col("_weight"), F.lit(float(default))).alias("weight"))


def dictionary_lookup(spark: SparkSession, folder: str, default: float = -1.0) -> DataFrame:
    """Dictionary weight of every text line, or the default."""
    return weigh_lines(read_lines(spark, folder, "word_lines"),
                       read_table(spark, folder, "term_weights"), default)


def distinct_word_estimate(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (1% standard error)."""
    words = tokenize(read_lines(spark, folder, "word_lines"), ())
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def index_words(lines: DataFrame) -> DataFrame:
    """(word, file, n, n_files, weight): occurrences per file, weighted by how few files hold the word."""
    files = lines.select("file").distinct().count()
    counts = tokenize(lines).where(F.col("word") != "").groupBy("word", "file").agg(F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    weight = F.col("n") * F.log(1 + F.lit(files) / F.col("n_files"))
    return counts.join(spread, "word").select("word", "file", "n", "n_files", weight.alias("weight"))


def word_search_index(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """A search index over the text files, saved in word order.

    A filter on ``word`` then reads only the few row groups whose range of
    words includes it.
    """
    path = path or run_folder(spark, "word_search_index")
    index_words(read_lines(spark, folder, "word_lines")).orderBy("word", "file").write.parquet(path)
    return spark.read.parquet(path)
