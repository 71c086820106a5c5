import pytest
from pyspark.sql import functions as F

from playlens.operators.metrics import per_user_metrics, summarize

SCHEMA = "model_name string, u_id int, predicted array<int>, relevant array<int>"
BASE = [("m", 1, [1, 2, 3, 4, 5], [1, 3, 9]), ("m", 2, [4, 5, 6, 7, 8], [8]), ("m", 3, [1, 2], [7])]


def _summary(spark, rows, k, swapped=False):
    df = spark.createDataFrame(rows, SCHEMA)
    if swapped:
        df = df.select("model_name", "u_id", F.col("relevant").alias("predicted"), F.col("predicted").alias("relevant"))
    return summarize(per_user_metrics(df, k), k).first()


@pytest.mark.parametrize("k,precision", [(2, 1 / 6), (5, 0.2), (500, 0.002)])
def test_precision_and_map(spark, k, precision):
    row = _summary(spark, BASE, k)
    assert row["precision_at_k"] == pytest.approx(precision, abs=1e-12)
    assert row["mean_average_precision"] == pytest.approx(0.251852, abs=1e-6)


def test_average_precision_per_user(spark):
    df = per_user_metrics(spark.createDataFrame(BASE, SCHEMA), 5)
    ap = {r["u_id"]: r["average_precision"] for r in df.collect()}
    assert ap == pytest.approx({1: 5 / 9, 2: 1 / 5, 3: 0.0})


def test_swapped_roles(spark):
    assert _summary(spark, BASE, 2, swapped=True)["precision_at_k"] == pytest.approx(0.5)
    row = _summary(spark, BASE, 5, swapped=True)
    assert row["precision_at_k"] == pytest.approx(0.2)
    assert row["mean_average_precision"] == pytest.approx(0.2)


def test_empty_relevant_set_counts_as_zero(spark):
    row = _summary(spark, BASE + [("m", 4, [1, 2], [])], 5)
    assert row["precision_at_k"] == pytest.approx(0.15)
    assert row["mean_average_precision"] == pytest.approx(0.188889, abs=1e-6)


def test_divisor_is_relevant_size_not_k(spark):
    row = _summary(spark, [("m", 1, [1, 2], [1, 2, 3, 4])], 2)
    assert row["precision_at_k"] == pytest.approx(1.0)
    assert row["mean_average_precision"] == pytest.approx(0.5)


def test_relational_form_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = []
    for u in range(60):
        pred = rng.sample(range(40), rng.randint(0, 12))
        rel = sorted(set(rng.sample(range(40), rng.randint(0, 8))))
        rows.append(("m", u, pred, rel))
    k = 10
    got = {r["u_id"]: (r["hits"], r["average_precision"])
           for r in per_user_metrics(spark.createDataFrame(rows, SCHEMA), k).collect()}
    for _, u, pred, rel in rows:
        hits = sum(1 for x in pred[:k] if x in rel)
        seen, total = 0, 0.0
        for i, x in enumerate(pred, 1):
            if x in rel:
                seen += 1
                total += seen / i
        ap = total / len(rel) if rel else 0.0
        assert got[u][0] == hits
        assert got[u][1] == pytest.approx(ap, abs=1e-12)
