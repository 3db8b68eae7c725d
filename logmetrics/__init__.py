"""logmetrics: log and order-stream analytics on Spark.

Raw text, URL, access, game, word and order logs become typed tables; the
jobs count, rank and locate them at any scale, in batch or as streams.

Layout:
    functions/  column expressions (address, URL, time, token and price parsing)
    operators/  DataFrame -> DataFrame transforms (parsers, range lookup, ranking)
    sources/    readers and writers (text folders, files, JDBC, catalog, topics)
    streaming/  stream jobs and the idempotent stores they write
    plans/      the named jobs, each reading its input tables from a folder
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
