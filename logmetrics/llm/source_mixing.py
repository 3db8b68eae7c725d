"""Mixing documents so that domains reach target shares of all tokens.

A document can belong to several domains in part: a naive Bayes classifier,
fitted on labelled documents, gives each document a posterior over domains.
Each document then gets a rate (how often it should occur) such that the
expected tokens of every domain meet their targets. Among all nonnegative
rates that do, projected gradient steps find those nearest to 1: a step is
one aggregation over the corpus, and only one number per domain leaves it.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.common import keeps_columns, let, split_text_words, stored, text_or_empty
from logmetrics.sources import read_table

BUCKETS = 4096


def _word_buckets(text: Column) -> Column:
    """Hash buckets of a text's words."""
    return F.transform(split_text_words(text), lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def _numbers(values: list[float]) -> Column:
    """A constant array of doubles, passed as one string literal."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def domain_classifier(labelled: DataFrame, domain: str) -> dict[str, list[float]]:
    """Log-probability of every word bucket in every domain.

    Rows without a text or a domain are left out. What comes back has a fixed
    size per domain.
    """
    counts = (labelled.where(F.col("text").isNotNull() & F.col(domain).isNotNull())
              .select(F.col(domain).cast("string").alias("domain"), F.explode_outer(_word_buckets(F.col("text"))).alias("bucket"))
              .groupBy("domain", "bucket").agg(F.count("bucket").alias("n")))
    rows = counts.groupBy("domain").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).collect()
    weights = {}
    for row in sorted(rows, key=lambda r: r["domain"]):
        n = [1.0] * BUCKETS
        for bucket, count in row["counts"]:
            if bucket is not None:
                n[bucket] += count
        whole = sum(n)
        weights[row["domain"]] = [round(math.log(c / whole), 6) for c in n]
    return weights


def posterior(text: Column, classifier: dict[str, list[float]], evidence: int = 6) -> Column:
    """P(domain | text) as an array in the classifier's order.

    Words of one text depend on each other, so a text counts as at most
    ``evidence`` independent words; that keeps memberships soft.
    """
    def softmax(buckets: Column) -> Column:
        weight = F.least(F.lit(float(evidence)), F.size(buckets).cast("double")) / F.greatest(F.size(buckets), F.lit(1))
        logs = F.transform(F.array(*map(_numbers, classifier.values())), lambda domain: weight * F.aggregate(
            buckets, F.lit(0.0), lambda total, b: total + F.get(domain, b)))
        return let(logs, lambda x: let(F.transform(x, lambda v: F.exp(v - F.array_max(x))), lambda e: F.transform(
            e, lambda v: v / F.aggregate(e, F.lit(0.0), lambda total, u: total + u))))

    return let(_word_buckets(text), softmax) if classifier else F.array().cast("array<double>")


def membership(docs: DataFrame, classifier: dict[str, list[float]]) -> DataFrame:
    """``docs`` with ``_tokens`` (its words) and the posterior ``_p``.

    A text without words counts as one token of evenly unclear membership.
    """
    text = text_or_empty()
    tokens = F.greatest(F.size(split_text_words(text)), F.lit(1)).cast("double")
    return docs.withColumns({"_tokens": tokens, "_p": posterior(text, classifier)})


def document_rate(prices: list[float], least_rate: float) -> Column:
    """The rate nearest to 1 for a document, given what each domain pays or charges."""
    change = F.aggregate(F.zip_with("_p", _numbers(prices), lambda p, price: p * price), F.lit(0.0), lambda a, b: a + b)
    return F.greatest(F.lit(least_rate), 1.0 - change)


def domain_tokens(members: DataFrame, n_domains: int, rate: Column | None = None) -> list[float]:
    """Expected tokens of every domain if documents occur at ``rate`` (default: once)."""
    tokens = F.col("_tokens") if rate is None else F.col("_tokens") * rate
    rows = (members.select("_p", tokens.alias("tokens")).select("tokens", F.posexplode("_p").alias("domain", "p"))
            .groupBy("domain").agg(F.sum(F.col("tokens") * F.col("p")).alias("tokens")).collect())
    found = {r["domain"]: r["tokens"] for r in rows}
    return [found.get(i, 0.0) for i in range(n_domains)]


def target_weights(domains: list[str], tokens: list[float], targets: dict[str, float] | None = None) -> list[float]:
    """The target weight of every domain, summing to 1.

    ``targets`` gives weights by domain, 0 where it names none. Without it,
    weights are the domains' present shares to the power 0.7, which lifts
    small domains.
    """
    if targets is None:
        weights = [(n / sum(tokens)) ** 0.7 for n in tokens]
    else:
        if unknown := sorted(set(targets) - set(domains)):
            raise ValueError(f"no labelled documents of the domains {unknown}")
        weights = [float(targets.get(d, 0)) for d in domains]
        if min(weights) < 0 or sum(weights) <= 0:
            raise ValueError("target weights must not be negative, and one must be above 0")
    return [w / sum(weights) for w in weights]


def fit_rates(members: DataFrame, domains: list[str], targets: dict[str, float] | None = None,
              least_rate: float = 0.0, steps: int = 60, tolerance: float = 1e-4) -> Column:
    """The rate column under which expected domain tokens meet the target weights.

    The total stays as it is. If ``least_rate`` is 1 or more, nothing can be
    thinned out, and the total grows until no domain needs to shrink (those
    with a weight of 0 just stay as they are). Targets that no rates can meet
    are approached as far as ``steps`` steps lead.
    """
    now = domain_tokens(members, len(domains))
    present = sum(now)
    if present == 0:
        return F.lit(1.0)
    weights = target_weights(domains, now, targets)
    total = present if least_rate < 1 else max(n / w for n, w in zip(now, weights) if w)
    goal = [w * total for w in weights]
    scale = [max(n, present * 1e-6) for n in now]
    prices = [0.0] * len(domains)
    for _ in range(steps):
        gaps = [n - g for n, g in zip(now, goal)]
        if max(map(abs, gaps)) <= tolerance * present:
            break
        prices = [p + gap / s for p, gap, s in zip(prices, gaps, scale)]
        now = domain_tokens(members, len(domains), document_rate(prices, least_rate))
    return document_rate(prices, least_rate)


def copies(rate: Column, key: Column) -> Column:
    """How often a document occurs: its rate, rounded up or down by the hash ``key``
    so that the expected number is the rate."""
    return F.floor(rate + F.pmod(key, F.lit(1 << 30)) / float(1 << 30)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, domain: str, per_domain: int = 5_000) -> DataFrame:
    """The texts of about ``per_domain`` documents of each domain that carry labels, or of all where there are fewer.

    A hash of the id chooses them. Only ids are shuffled: the chosen ones,
    whose number is bounded per domain, are then sent to the texts.
    """
    ids = docs.select("doc_id", F.col(domain).alias("domain")).join(labels.select("doc_id"), "doc_id", "left_semi")
    sizes = ids.groupBy("domain").agg(F.count(F.lit(1)).alias("rows"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) * F.col("rows") < F.lit(per_domain << 20)
    chosen = ids.join(F.broadcast(sizes), "domain").where(part).select("doc_id").distinct()
    return docs.select("doc_id", "text", domain).join(F.broadcast(chosen), "doc_id", "left_semi")


def _classified(docs: DataFrame, labels: DataFrame, domain: str) -> dict[str, list[float]]:
    """A classifier of the domain, fitted on documents that carry labels."""
    return domain_classifier(labelled_sample(docs, labels, domain), domain)


def document_mix(spark: SparkSession, folder: str, domain: str = "lang",
                 targets: dict[str, float] | None = None) -> DataFrame:
    """Every document with its likeliest domain, rate and number of copies in the mix.

    ``domain`` is the column whose values are mixed to the weights ``targets``
    (see ``target_weights``). Null and empty texts count as one token that
    belongs to all domains alike. Without any labelled text there are no
    domains, and every document occurs once.
    """
    docs = read_table(spark, folder, "documents")
    classifier = _classified(docs, read_table(spark, folder, "labels"), domain)
    members = stored(membership(docs.select("doc_id", "text", "source"), classifier).select(
        "doc_id", "source", "_tokens", "_p", F.xxhash64("doc_id", "text").alias("_key")), "members")
    rate = fit_rates(members, list(classifier), targets)
    names = F.array(*map(F.lit, classifier)) if classifier else F.array().cast("array<string>")
    likeliest = F.get(names, F.array_position("_p", F.array_max("_p")).cast("int") - 1)
    return members.select(
        "doc_id", "source", likeliest.alias("domain"), F.col("_p").alias("posterior"),
        F.col("_tokens").cast("bigint").alias("n_tokens"), rate.alias("rate"), copies(rate, F.col("_key")).alias("copies"))


def mix_documents(docs: DataFrame, labels: DataFrame, domain: str = "lang",
                  targets: dict[str, float] | None = None) -> DataFrame:
    """``docs`` in the proportions of the mix, columns unchanged.

    Small domains are repeated and nothing is thinned out: rates start at 1,
    and the total grows until the largest domain needs no cut.
    """
    @keeps_columns("doc_id", "text", domain)
    def mixed(docs: DataFrame) -> DataFrame:
        classifier = _classified(docs, labels, domain)
        # Only the small columns are stored; texts are read again for the result.
        members = stored(membership(docs, classifier).select("_tokens", "_p"), "members")
        rate = fit_rates(members, list(classifier), targets, least_rate=1.0)
        times = F.sequence(F.lit(1), copies(rate, F.xxhash64("doc_id", "text")))
        return membership(docs, classifier).select(*docs.columns, F.explode(times).alias("_copy")).drop("_copy")

    return mixed(docs)
