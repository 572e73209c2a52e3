"""The review-trained score separates held-out verdicts."""

import numpy as np
from pyspark.sql import functions as F
from namelink.plans import jobs


def auc(labels, scores):
    y = np.asarray(labels, bool)
    s = np.asarray(scores, float)
    pos, neg = s[y], s[~y]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_held_out_auc(spark, sf001):
    scored = jobs.train_match_classifier(spark, sf001)
    reviews = spark.read.parquet(f"{sf001}/match_reviews.parquet")
    unanimous = reviews.groupBy("Pol_Num", "company_id").agg(
        F.count_distinct("is_match").alias("v")).filter("v = 1")
    held = scored.filter("held_out").join(unanimous, ["Pol_Num", "company_id"]).toPandas()
    assert len(held) > 20
    assert auc(held.label, held.score) >= 0.85
    pairs = jobs.score_candidate_pairs(spark, sf001)
    assert pairs.filter(~F.col("score").between(0, 1)).count() == 0
    assert pairs.count() == pairs.select("Pol_Num", "company_id").distinct().count()
