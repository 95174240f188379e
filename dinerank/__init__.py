"""dinerank: restaurant ranking from repeated place-search crawls, on Spark.

The package turns landed search responses into per-crawl snapshots, keeps a
current-state table and a change log up to date, scores every rated place and
answers filtered top-k questions. Every step is a DataFrame transformation, so
the same code runs on a laptop and on a cluster.
"""

__all__ = ["config", "schemas"]
