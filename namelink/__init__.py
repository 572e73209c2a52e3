"""namelink: link business records to a company registry by name, on Spark.

The library cleans company names into match keys, pairs records with registry
listings that share a key, keeps the highest-revenue listings per name (ties
kept) and delivers the matches with the company's revenue, industry codes and
headcount.  Around that core it offers registry maintenance (vendor deltas,
point-in-time rebuilds, clustering), review-driven quality measurement, a
trigram similarity match, approximate profiling and Structured Streaming
versions of the matchers.

Everything is a DataFrame-to-DataFrame function built from Spark's own
operators, so Catalyst and AQE plan the work and it scales with the cluster.
"""

__all__ = [
    "functions",
    "operators",
    "plans",
    "sources",
    "streaming",
]
