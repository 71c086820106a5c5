"""Property checks on random inputs: top-k against brute force, numbering against a sort."""

from collections import Counter

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playlens.operators.dictionary import fit_dictionary
from playlens.operators.topk import top_k

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _brute(users, items, k, seen):
    out = {}
    for user, uf in users:
        scored = []
        for item, tf in items:
            if item in seen.get(user, ()):
                continue
            s = 0.0
            for a, b in zip(np.float32(uf).astype(np.float64), np.float32(tf).astype(np.float64)):
                s += a * b
            scored.append((-s, item))
        out[user] = [i for _, i in sorted(scored)[:k]]
    return out


@SETTINGS
@given(
    seed=st.integers(0, 10_000),
    n_items=st.integers(1, 40),
    n_users=st.integers(1, 12),
    rank=st.integers(1, 6),
    k=st.integers(1, 15),
    plan=st.sampled_from(["broadcast", "blocked"]),
)
def test_top_k_equals_brute_force(spark, seed, n_items, n_users, rank, k, plan):
    rng = np.random.default_rng(seed)
    # Small integer-valued vectors make exact ties common.
    items = [(f"t{i:02d}", rng.integers(-2, 3, rank).astype(np.float32).tolist()) for i in range(n_items)]
    users = [(f"u{i}", rng.integers(-2, 3, rank).astype(np.float32).tolist()) for i in range(n_users)]
    seen = {u: {t for t, _ in items if rng.random() < 0.3} for u, _ in users}
    udf = spark.createDataFrame([("m", u, f, sorted(seen[u])) for u, f in users],
                                "model_name string, user_id string, features array<float>, seen array<string>")
    idf = spark.createDataFrame([("m", t, f) for t, f in items],
                                "model_name string, track_id string, features array<float>")
    got = {r["user_id"]: list(r["items"])
           for r in top_k(udf, idf, k, exclude="seen", plan=plan, block_elems=50, user_side=7, item_side=7).collect()}
    assert got == _brute(users, items, k, seen)


@SETTINGS
@given(keys=st.lists(st.sampled_from(["a", "A", "b", " a", "a ", "10", "9", "é", "z", None]), min_size=1, max_size=60))
def test_numbering_follows_count_then_code_point(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(3)
    d = fit_dictionary(df, "k")
    counts = Counter(k for k in keys if k is not None)
    expected = [key for key, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))]
    got = {r["key"]: (r["idx"], r["n_rows"]) for r in d.table.collect()}
    assert {key: idx for key, (idx, _) in got.items()} == {key: i for i, key in enumerate(expected)}
    assert all(got[key][1] == counts[key] for key in counts)
