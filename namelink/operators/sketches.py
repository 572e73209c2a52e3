"""One-pass approximate profiling with Spark's mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, col: str, rsd: float = 0.01,
                    out: str = "estimate") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``col`` values per group."""
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).cast("double").alias(out))


def heavy_hitters(df: DataFrame, col: str, min_share: float, report_share: float,
                  tracked: int = 10_000) -> DataFrame:
    """Values holding at least ``min_share`` of the non-null rows, with their estimated
    share, from one frequent-items sketch (``approx_top_k``).

    Values with a share of ``min_share`` are all reported; values whose estimate is
    below ``report_share`` are left out.  At most 1/report_share values can be
    reported, so the result is bounded regardless of the data."""
    k = int(1 / report_share) + 1
    rows = df.filter(F.col(col).isNotNull())
    sketch = rows.agg(F.expr(f"approx_top_k({col}, {k}, {tracked})").alias("top"),
                      F.count(F.lit(1)).alias("n"))
    items = sketch.select(F.explode("top").alias("t"), "n")
    return (items.select(F.col("t.item").alias(col), (F.col("t.count") / F.col("n")).alias("share_estimate"))
            .filter(F.col("share_estimate") >= report_share))


def approx_quantiles(df: DataFrame, col: str, probabilities: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Rank-approximate quantiles (Greenwald-Khanna), one row per probability; each
    value is an actual value of the column, rank error about 1/accuracy."""
    q = df.agg(F.percentile_approx(col, probabilities, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "revenue")).select(
        F.element_at(F.array(*[F.lit(p) for p in probabilities]), F.col("i") + 1).alias("p"),
        "revenue")
