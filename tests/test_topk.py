import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.functions import dot
from playlens.operators.topk import flatten, top_k

ITEM_SCHEMA = "model_name string, track_id string, features array<float>"
USER_SCHEMA = "model_name string, user_id string, features array<float>"


def _data(seed=3):
    rng = np.random.default_rng(seed)
    items = [("m", f"t{i:03d}", rng.normal(size=4).astype(np.float32).tolist()) for i in range(60)]
    # Odd rows: exact duplicate vectors (score ties broken by id), a zero vector.
    items.append(("m", "t900", items[5][2]))
    items.append(("m", "t001b", items[1][2]))
    items.append(("m", "zero", [0.0, 0.0, 0.0, 0.0]))
    items += [("small", f"s{i}", rng.normal(size=2).astype(np.float32).tolist()) for i in range(3)]
    users = [("m", f"u{i}", rng.normal(size=4).astype(np.float32).tolist()) for i in range(25)]
    users.append(("m", "u_zero", [0.0, 0.0, 0.0, 0.0]))
    users += [("small", "v1", [1.0, -1.0]), ("nomodel", "w1", [1.0])]
    return items, users


def _brute(items, users, k, exclude=None):
    out = {}
    for model, user, uf in users:
        cands = [(t, tf) for m, t, tf in items if m == model and not (exclude and t in exclude.get(user, ()))]
        scored = []
        for t, tf in cands:
            s = 0.0
            for a, b in zip(np.float32(uf).astype(np.float64), np.float32(tf).astype(np.float64)):
                s += a * b
            scored.append((-s, t))
        scored.sort()
        out[(model, user)] = [(t, -s) for s, t in scored[:k]]
    return out


@pytest.mark.parametrize("plan", ["broadcast", "blocked"])
def test_top_k_matches_brute_force_with_ties(spark, plan):
    items, users = _data()
    idf = spark.createDataFrame(items, ITEM_SCHEMA)
    udf = spark.createDataFrame(users, USER_SCHEMA)
    k = 7
    recs = top_k(udf, idf, k, plan=plan, block_elems=400, user_side=20, item_side=20).collect()
    expected = _brute(items, users, k)
    got = {(r["model_name"], r["user_id"]): list(zip(r["items"], r["scores"])) for r in recs}
    assert set(got) == set(expected)
    for key, want in expected.items():
        assert [t for t, _ in got[key]] == [t for t, _ in want], key
        assert [s for _, s in got[key]] == pytest.approx([s for _, s in want], abs=0, rel=0)


@pytest.mark.parametrize("plan", ["broadcast", "blocked"])
def test_exclusion_keeps_lists_full(spark, plan):
    items, users = _data(5)
    users = [u for u in users if u[0] == "m"]
    exclude = {u: {f"t{i:03d}" for i in range(0, 60, 2)} for _, u, _ in users}
    udf = spark.createDataFrame([(m, u, f, sorted(exclude[u])) for m, u, f in users],
                                USER_SCHEMA + ", seen array<string>")
    idf = spark.createDataFrame(items, ITEM_SCHEMA)
    recs = top_k(udf, idf, 10, exclude="seen", plan=plan, block_elems=500, user_side=16, item_side=16).collect()
    expected = _brute(items, users, 10, exclude)
    for r in recs:
        assert list(r["items"]) == [t for t, _ in expected[(r["model_name"], r["user_id"])]]
        assert r["n_candidates"] == 63 - 30


def test_scores_equal_sql_dot_product(spark):
    items, users = _data(11)
    idf = spark.createDataFrame(items, ITEM_SCHEMA).where(F.col("model_name") == "m")
    udf = spark.createDataFrame(users, USER_SCHEMA).where(F.col("model_name") == "m")
    flat = flatten(top_k(udf, idf, 5))
    joined = (
        flat.join(udf.select("user_id", F.col("features").alias("uf")), "user_id")
        .join(idf.select("track_id", F.col("features").alias("tf")), "track_id")
        .select("score", dot("uf", "tf").alias("sql_score"))
    )
    for r in joined.collect():
        assert r["score"] == r["sql_score"]


def test_k_larger_than_catalogue(spark):
    items, users = _data()
    idf = spark.createDataFrame(items, ITEM_SCHEMA)
    udf = spark.createDataFrame([u for u in users if u[0] == "small"], USER_SCHEMA)
    rows = flatten(top_k(udf, idf, 500)).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
    assert [r["score"] for r in rows] == sorted((r["score"] for r in rows), reverse=True)


def test_models_are_packed_under_the_budget():
    from playlens.operators.topk import pack_models

    groups, oversized = pack_models({"a": 40, "b": 30, "c": 30, "d": 90, "e": 200}, 100)
    assert oversized == ["e"]
    assert sorted(sorted(g) for g in groups) == [["a", "b", "c"], ["d"]]
    assert all(sum({"a": 40, "b": 30, "c": 30, "d": 90}[m] for m in g) <= 100 for g in groups)


def test_packed_plan_matches_single_broadcast(spark):
    items, users = _data(13)
    idf = spark.createDataFrame(items, ITEM_SCHEMA)
    udf = spark.createDataFrame(users, USER_SCHEMA)
    whole = {(r["model_name"], r["user_id"]): list(r["items"]) for r in top_k(udf, idf, 6, plan="broadcast").collect()}
    # A budget between the two models' sizes forces one group each plus the blocked plan.
    spark.conf.set("playlens.broadcastBytes", "1000")
    try:
        packed = {(r["model_name"], r["user_id"]): list(r["items"]) for r in top_k(udf, idf, 6).collect()}
    finally:
        spark.conf.unset("playlens.broadcastBytes")
    assert packed == whole


def test_many_models_under_a_small_budget(spark):
    """Groups of models take turns in the broadcast; the lists stay those of single models."""
    items = [(f"m{m}", f"t{t}", [float((t * 7 + m) % 11), 1.0]) for m in range(9) for t in range(12)]
    users = [(f"m{m}", f"u{u}", [1.0, float(u)]) for m in range(9) for u in range(4)]
    idf, udf = spark.createDataFrame(items, ITEM_SCHEMA), spark.createDataFrame(users, USER_SCHEMA)
    spark.conf.set("playlens.broadcastBytes", "2500")  # three models of 768 bytes each
    try:
        found = {(r["model_name"], r["user_id"]): list(r["items"]) for r in top_k(udf, idf, 3).collect()}
    finally:
        spark.conf.unset("playlens.broadcastBytes")
    for m, u, (a, b) in users:
        own = sorted((-(a * f[0] + b * f[1]), t) for name, t, f in items if name == m)
        assert found[m, u] == [t for _, t in own[:3]]


@pytest.mark.parametrize("plan", ["broadcast", "blocked"])
def test_values_that_are_not_finite_are_an_error(spark, plan):
    idf = spark.createDataFrame([("m", "t1", [1.0]), ("m", "t2", [float("nan")])], ITEM_SCHEMA)
    udf = spark.createDataFrame([("m", "u", [1.0])], USER_SCHEMA)
    with pytest.raises(Exception, match="not finite"):
        top_k(udf, idf, 1, plan=plan).collect()


def test_large_catalogues_need_no_shuffle_of_lists(spark):
    rng = np.random.default_rng(5)
    frame = lambda key, n: spark.createDataFrame([("m", i, rng.normal(size=4).tolist()) for i in range(n)], f"model_name string, {key} int, features array<float>")
    users, items = frame("user_id", 30), frame("track_id", 90)
    recs = top_k(users, items, 5, plan="blocked", user_side=7, item_side=20)
    plan = recs._jdf.queryExecution().executedPlan().toString()
    assert "CoGroup" not in plan and "Aggregate" not in plan
    whole = top_k(users, items, 5, plan="broadcast")
    assert sorted(map(tuple, recs.collect())) == sorted(map(tuple, whole.collect()))
