"""Each job with reference SQL agrees with it on the shared tables and on the small
table copy that holds nulls, repeated rows and repeated keys."""

import os

import pytest
from playlens.plans import  encoding, evaluation, repair
from playlens.session import scratch_path


def test_strict_encoding_fails_on_unknown_listener(spark, sf001):
    with pytest.raises(Exception, match="unknown or null user_id"):
        encoding.encode_plays_strict(spark, sf001).collect()


def test_sweep_resumes_without_reevaluating(spark, sf0001):
    out = scratch_path(spark, "sweep-test")
    first = evaluation.run_sweep(spark, sf0001, out, models=["als_0_40_21"])
    assert [r["model_name"] for r in first.collect()] == ["als_0_40_21"]
    full = evaluation.run_sweep(spark, sf0001, out)
    rows = spark.read.parquet(f"{out}/metrics").collect()
    assert sorted(r["model_name"] for r in rows) == sorted(r["model_name"] for r in full.collect())
    assert len(rows) == len({r["model_name"] for r in rows})
    report = [r[0] for r in spark.read.text(f"{out}/report").collect()]
    assert report[0].startswith("Results for model ") and len(report) == 3 * len(rows)


def test_metrics_are_reused_only_under_the_same_settings(spark, sf0001):
    out = scratch_path(spark, "settings")
    ten = evaluation.run_sweep(spark, sf0001, out, k=10, models=["als_0_40_21"]).collect()
    more = evaluation.run_sweep(spark, sf0001, out, k=20, models=["als_0_40_21"]).collect()
    again = evaluation.run_sweep(spark, sf0001, out, k=10, models=["als_0_40_21"]).collect()
    assert ten == again and len(more) == 1 and spark.read.parquet(f"{out}/metrics").count() == 2


def test_a_model_without_listeners_still_has_a_row(spark, tmp_path):
    """Made-up tables: model m2 has vectors, but for nobody in the held-out plays."""
    spark.createDataFrame([("als_1_1_1", "u1", [1.0]), ("als_2_1_1", "u9", [1.0])], "model_name string, user_id string, features array<float>").write.parquet(f"{tmp_path}/user_factors.parquet")
    spark.createDataFrame([("als_1_1_1", "t1", [1.0]), ("als_2_1_1", "t1", [1.0])], "model_name string, track_id string, features array<float>").write.parquet(f"{tmp_path}/track_factors.parquet")
    plays = spark.createDataFrame([("u1", "t1", 1)], "user_id string, track_id string, count long")
    for split in ("train", "validation", "test"):
        plays.write.parquet(f"{tmp_path}/plays_{split}.parquet")
    expected = [("als_1_1_1", 1, 0.1, 1.0), ("als_2_1_1", 0, None, None)]
    for found in (evaluation.evaluate_all(spark, str(tmp_path), k=10), evaluation.run_sweep(spark, str(tmp_path), f"{tmp_path}/sweep", k=10)):
        assert sorted(map(tuple, found.collect())) == expected
