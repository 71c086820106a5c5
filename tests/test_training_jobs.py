"""Laws of the jobs whose results no SQL can state: fitted vectors, experiments,
samples and display lists."""

import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from playlens.plans import  preparation, recommendations


def test_sample_keeps_the_skew_within_bounds(spark, sf001):
    from playlens.sources.tables import read_plays

    plays = read_plays(spark, sf001, "train")
    f = 0.001
    hot = plays.groupBy("user_id").count().orderBy(F.desc("count")).first()["user_id"]
    sample = preparation.sample_plays(spark, sf001, f)
    for part, total in ((sample.where(F.col("user_id") == hot), plays.where(F.col("user_id") == hot)),
                        (sample.where(F.col("user_id") != hot), plays.where(F.col("user_id") != hot))):
        n, big_n = part.count(), total.count()
        assert abs(n - f * big_n) <= 4 * math.sqrt(big_n * f * (1 - f)) + 1
    assert sorted(map(tuple, sample.collect()), key=repr) == sorted(
        map(tuple, preparation.sample_plays(spark, sf001, f).collect()), key=repr)


def test_new_tracks_are_the_unseen_lists_with_catalogue_fields(spark, sf001):
    new = recommendations.recommend_new_tracks(spark, sf001).collect()
    unseen = recommendations.top_k_unseen(spark, sf001, k=10).collect()
    assert sorted((r["user_id"], r["rank"], r["track_id"], r["score"]) for r in new) == sorted(
        (r["user_id"], r["rank"], r["track_id"], r["score"]) for r in unseen)
    catalogue = {(r["track_id"], r["title"], r["artist_name"])
                 for r in spark.read.parquet(f"{sf001}/tracks.parquet").collect()}
    for r in new:
        assert (r["track_id"], r["title"], r["artist_name"]) in catalogue or r["title"] is None
    per_user = {}
    for r in new:
        per_user.setdefault(r["user_id"], []).append(r["track_id"])
    assert all(len(v) == len(set(v)) for v in per_user.values())
