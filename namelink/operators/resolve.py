"""Choosing winners: eligibility and the highest revenue per group, ties kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_positive_revenue(df: DataFrame, score: str = "Revenue") -> DataFrame:
    """Keep rows eligible to win: score > 0.  Null, zero and negative fail; NaN
    passes, being greater than every number in Spark's ordering."""
    return df.filter(F.col(score) > 0)


def keep_top(df: DataFrame, group: list[str], score: str = "Revenue") -> DataFrame:
    """Per group, the rows whose score equals the group's greatest score; ties kept.

    Written as ``rank() == 1`` so Catalyst inserts a partial top-1 (WindowGroupLimit)
    before the shuffle: each map task forwards only its local leaders per group,
    which keeps a group holding a large share of the rows from reaching one task.
    """
    w = Window.partitionBy(*group).orderBy(F.col(score).desc())
    return df.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")
