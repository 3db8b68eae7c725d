"""Quality rules whose cutoffs are certified on labelled documents.

Every rule is a rate that rises as text gets worse. For each stratum (by
default the language) the cutoffs of all rules are lowered in turn, one step at
a time in a fixed order, while an exact binomial test on labelled good documents
still shows that the rules together reject at most the allowed share of them.
Everything here is a DataFrame expression.

Guarantee: with probability at least ``confidence``, the rules together
reject at most ``max_false_rejection`` of the good documents of every
stratum. The error probability is split evenly over the strata (Bonferroni).
Within a stratum the order of the steps does not depend on the data and testing
stops at the first failure, so those tests need no further correction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmetrics.llm.common import SPACES, keeps_columns, let, split_text_words, stored, text_or_empty
from logmetrics.operators.ranges import measured_broadcast
from logmetrics.sources import read_table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Cutoffs per rule from lenient to strict; a document is rejected above its cutoff.
CUTOFFS = {
    "symbol_rate": [2.0, 1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.18, 0.12, 0.08, 0.05],
    "dup_line_rate": [0.9, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1],
    "repeat_rate": [0.48, 0.44, 0.4, 0.36, 0.32, 0.28, 0.24, 0.2, 0.16, 0.12],
    "word_length": [14.0, 12.0, 11.0, 10.0, 9.5, 9.0, 8.5, 8.0, 7.6, 7.3],
}
# The order in which cutoffs are lowered: the most lenient one of every rule first.
STEPS = [(name, cuts[i]) for i in range(max(map(len, CUTOFFS.values())))
         for name, cuts in CUTOFFS.items() if i < len(cuts)]
_INDEX_BITS = 21
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def _window_hashes(words: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))


def _covered(starts: Column) -> Column:
    """Words covered by three-word windows with these ascending start positions."""
    steps = F.transform(starts, lambda p, k: F.when(k == 0, F.lit(3)).otherwise(
        F.least(F.lit(3), p - F.get(starts, k - 1))))
    return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, s: total + s)


def _repeated_starts(hashes: Column) -> Column:
    """Start positions of the windows whose hash occurs more than once.

    Hash prefix and position share one long, because Spark sorts arrays of
    longs far faster than arrays of structs; neighbours are then compared by
    their full hashes. Texts of over two million words sort structs.
    """
    def packed(h: Column) -> Column:
        tagged = F.sort_array(F.transform(h, lambda x, i: x.bitwiseAND(~_INDEX_MASK).bitwiseOR(
            i.cast("bigint"))))

        def start(x: Column) -> Column:
            return x.bitwiseAND(_INDEX_MASK).cast("int")

        def twin(a: Column, b: Column) -> Column:
            same_prefix = F.shiftright(a, _INDEX_BITS) == F.shiftright(b, _INDEX_BITS)
            return same_prefix & (F.get(h, start(a)) == F.get(h, start(b)))

        return let(tagged, lambda s: in_twins(s, twin, start))

    def general(h: Column) -> Column:
        tagged = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return let(tagged, lambda s: in_twins(s, lambda a, b: a["h"] == b["h"], lambda x: x["i"]))

    def in_twins(s: Column, twin, start) -> Column:
        firsts = F.filter(F.sequence(F.lit(0), F.size(s) - 2), lambda k: twin(F.get(s, k), F.get(s, k + 1)))
        return F.array_distinct(F.flatten(F.transform(
            firsts, lambda k: F.array(start(F.get(s, k)), start(F.get(s, k + 1))))))

    return F.when(F.size(hashes) <= _INDEX_MASK, packed(hashes)).otherwise(general(hashes))


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in the text."""
    none = F.lit(0).cast("bigint")

    def count(h: Column) -> Column:
        return F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(
            let(F.sort_array(_repeated_starts(h)), _covered))

    return F.when(F.size(words) < 4, none).otherwise(let(_window_hashes(words), count))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``_m`` of the text's measures.

    n_words, word_chars (code points inside words), n_symbols, n_lines and
    n_dup_lines (lines with a word; those equal to an earlier line) and
    n_repeat_words. A null text measures like an empty one: all zero.
    """
    t = text_or_empty(text)
    lines = F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")

    def all_measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(t, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.struct(
                F.size(x).cast("bigint").alias("n"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("dup"))).alias("lines"),
            repeated_words(words).alias("n_repeat_words"))

    return docs.withColumn("_m", let(split_text_words(t), all_measures))


def base_failed(m: Column) -> Column:
    """Fewer than 50 words, or over half of the words in repeated windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def rule_rates(m: Column) -> dict[str, Column]:
    """The rate each rule compares with its cutoff; 0 for a text without words."""
    def rate(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    return {"symbol_rate": rate(m["n_symbols"], m["n_words"]),
            "dup_line_rate": rate(m["lines"]["dup"], m["lines"]["n"]),
            "repeat_rate": rate(m["n_repeat_words"], m["n_words"]),
            "word_length": rate(m["word_chars"], m["n_words"])}


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), exact up to double rounding.

    Terms are summed as logarithms, so large n does not underflow early. From
    the mean on the probability is no evidence for anything: 1 is returned.
    """
    import math
    start = F.struct((n * math.log1p(-p)).alias("term"), F.exp(n * math.log1p(-p)).alias("total"))
    odds = math.log(p / (1 - p))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + odds
        return F.struct(term.alias("term"), (acc["total"] + F.exp(term)).alias("total"))

    steps = F.when(k < 1, F.array().cast("array<bigint>")).otherwise(F.sequence(F.lit(1).cast("bigint"), k))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.aggregate(steps, start, add, lambda acc: acc["total"]))


def certified_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang",
                      max_false_rejection: float = 0.02, confidence: float = 0.95) -> DataFrame:
    """One row per stratum with its certified cutoff of each rule (null: none certified).

    ``measured`` has doc_id, the stratum column and ``_m``; ``labels`` has
    doc_id and quality. Good documents are those that every label of their id
    calls 1 and that pass the base rules. All of them take part.
    """
    good = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min(F.coalesce("quality", F.lit(0))).alias("_quality")).where("_quality = 1").select("doc_id")
    m = F.col("_m")
    rates = rule_rates(m)
    # The first step from which on a document is rejected; none for a document within all cutoffs.
    step = F.coalesce(*[F.when(rates[name] > c, k) for k, (name, c) in enumerate(STEPS)], F.lit(len(STEPS)))
    holdout = (measured.where(~base_failed(m)).join(good, "doc_id", "left_semi")
               .select(F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), step.alias("step")))
    counts = holdout.groupBy("stratum", "step").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("step", "n"))).alias("by_step"), F.sum("n").alias("n"))
    strata = totals.withColumn("strata", F.count(F.lit(1)).over(Window.partitionBy()))
    grid = F.array(*[F.struct(F.lit(k).alias("position"), F.lit(name).alias("rule"), F.lit(c).alias("cutoff"))
                     for k, (name, c) in enumerate(STEPS)])
    tests = strata.select("stratum", "n", "strata", "by_step", F.inline(grid))
    rejected = F.aggregate(F.map_entries("by_step"), F.lit(0).cast("bigint"), lambda total, e: total + F.when(
        e["key"] <= F.col("position"), e["value"]).otherwise(0))
    tested = tests.withColumn("rejected", rejected).withColumn("passed", binomial_tail(
        F.col("rejected"), F.col("n"), max_false_rejection) <= (1 - confidence) / F.col("strata"))
    in_turn = Window.partitionBy("stratum").orderBy("position")
    chosen = tested.withColumn("all_passed", F.min("passed").over(in_turn)).where("all_passed")
    return chosen.groupBy("stratum").agg(*[
        F.min(F.when(F.col("rule") == name, F.col("cutoff"))).alias(f"_{name}") for name in CUTOFFS])


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``_base_failed`` and ``_kept`` to measured documents; every row stays.

    A stratum without labelled good documents has no certified cutoff, so
    only the base rules reject its documents.
    """
    small = F.broadcast(cutoffs) if measured_broadcast(cutoffs, 8 << 20) else cutoffs
    joined = measured.join(small, F.coalesce(F.col(stratum), F.lit("")) == F.col("stratum"), "left")
    m = F.col("_m")
    over = [F.coalesce(rate > F.col(f"_{name}"), F.lit(False)) for name, rate in rule_rates(m).items()]
    rejected = over[0]
    for o in over[1:]:
        rejected = rejected | o
    return (joined.withColumn("_base_failed", base_failed(m))
            .withColumn("_kept", ~F.col("_base_failed") & ~rejected)
            .drop("stratum", *[f"_{name}" for name in CUTOFFS]))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document.

    An empty or null text has no words, fails the base rules and is not kept.
    Repeated rows each get their verdict.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    measured = stored(measure(docs).drop("text"), "quality_measures")
    cutoffs = stored(certified_cutoffs(measured, read_table(spark, folder, "labels")), "quality_cutoffs")
    judged = judge(measured, cutoffs)
    return judged.select(
        "doc_id", "_m.n_words", "_m.word_chars", "_m.n_symbols", F.col("_m.lines.dup").alias("n_dup_lines"),
        "_m.n_repeat_words", F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"))


@keeps_columns("doc_id", "text", "lang")
def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their columns unchanged.

    Only the measures are stored for fitting the cutoffs; texts are measured
    again for the verdict, which costs less than a second copy of them.
    """
    measured = stored(measure(docs).select("doc_id", "lang", "_m"), "quality_measures")
    cutoffs = stored(certified_cutoffs(measured, labels), "quality_cutoffs")
    return judge(measure(docs), cutoffs).where("_kept").select(*docs.columns)
