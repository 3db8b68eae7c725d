"""Token counts with a cache keyed by content.

Texts are identified by a digest of their content, and counts by that digest
and the digest of the tokenizer file. Only texts whose counts are not stored
yet are encoded, each distinct one once; their counts are then appended to
the cache, so later runs over overlapping corpora skip them.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.common import per_text, stored, text_or_empty
from logmetrics.llm.vocabularies import piece_processor, tokenizer_file
from logmetrics.session import run_folder
from logmetrics.sources import read_table

CACHE_SCHEMA = "digest binary, n_tokens bigint, tokenizer string"


def _cached(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer version; empty before the first run."""
    try:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        rows = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs that add the same text at once store equal counts.
    return rows.where(F.col("tokenizer") == version).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, cache: str, model: str | None = None) -> DataFrame:
    """doc_id, n_bytes and n_tokens for every row of ``docs``; adds new counts to ``cache``.

    Content is normalised only as far as no tokenizer can notice: a null text
    counts as the empty one. ``model`` is a sentencepiece file.
    """
    path = model or tokenizer_file("piece_bpe_32k.model")
    with open(path, "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()
    spark, text = docs.sparkSession, text_or_empty()
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    seen = stored(docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), digest), "digests")
    known = _cached(spark, cache, version)
    # One row stands for all with the same content.
    missing = seen.join(known, "digest", "left_anti").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    wanted = missing.hint("shuffle_hash")  # texts stream past the digests and are not sorted
    texts = docs.select("doc_id", text.alias("text"), digest)
    same = texts["digest"] == wanted["digest"]
    misses = texts.join(wanted, same & texts["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")

    def count(batch: list[str]) -> list[int]:
        return [len(ids) for ids in piece_processor(path).encode(batch, num_threads=1)]

    counts = misses.select("digest", per_text(misses, count, "bigint").alias("n_tokens"))
    # Repeated rows share id and content, so several may have come through.
    (counts.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")).withColumn("tokenizer", F.lit(version))
     .write.mode("append").parquet(cache))
    return seen.join(_cached(spark, cache, version), "digest").select("doc_id", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, folder: str, limit: int = 4096, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    Without ``cache`` the counts start from an empty one. Null and empty texts
    have no tokens.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counts = count_tokens(docs, cache or run_folder(spark, "llm/token_cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
