"""Vectors of listeners from their plays, on small made-up tables."""

import math

import numpy as np
import pytest

from playlens.plans import foldin

TRACKS = {"a": [1.0, 0.0], "b": [0.0, 1.0], "c": [1.0, 1.0], "d": [2.0, 0.5]}


def _tables(spark, folder, models):
    rows = [(m, t, f) for m in models for t, f in TRACKS.items()]
    spark.createDataFrame(rows, "model_name string, track_id string, features array<float>").write.parquet(f"{folder}/track_factors.parquet")
    plays = {"train": [("u1", "a", 2), ("u1", "a", 3), ("u1", "zz", 9), ("u2", "b", 1)],
             "validation": [("u1", "b", 0), ("cold", "c", 4), ("none", "c", None)], "test": [("u1", "c", 1)]}
    for split, rows in plays.items():
        spark.createDataFrame(rows, "user_id string, track_id string, count long").write.parquet(f"{folder}/plays_{split}.parquet")


@pytest.mark.parametrize("model,weight", [("als_2_3_2", float), ("log_als_2_3_2", lambda c: math.log(1 + c))])
def test_vectors_solve_the_normal_equations(spark, tmp_path, model, weight):
    _tables(spark, tmp_path, [model])
    found = [r.asDict() for r in foldin.fold_in_new_plays(spark, str(tmp_path), k=10).collect()]
    Y = np.array(list(TRACKS.values()))
    history = {"u1": [("a", 2), ("a", 3), ("c", 1)], "cold": [("c", 4)]}
    heard = {"u1": {"a", "b", "c", "zz"}, "cold": {"c"}}
    expected = []
    for user, rows in history.items():
        left, right = Y.T @ Y + 2 * len(rows) * np.eye(2), np.zeros(2)
        for t, c in rows:
            y = np.array(TRACKS[t])
            left += 3 * weight(c) * np.outer(y, y)
            right += (1 + 3 * weight(c)) * y
        x = np.linalg.solve(left, right)
        best = sorted(((-float(x @ np.array(f)), t) for t, f in TRACKS.items() if t not in heard[user]))
        expected += [(user, i + 1, t, pytest.approx(-s)) for i, (s, t) in enumerate(best)]
    assert sorted((r["user_id"], r["rank"], r["track_id"], r["score"]) for r in found) == sorted(expected, key=lambda e: e[:2])


def test_similar_tracks_ignore_length_and_leave_out_zeros(spark, tmp_path):
    rows = [("m", "a", [2.0, 0.0]), ("m", "b", [1.0, 0.0]), ("m", "c", [0.0, 3.0]), ("m", "z", [0.0, 0.0]), ("n", "a", [1.0])]
    spark.createDataFrame(rows, "model_name string, track_id string, features array<float>").write.parquet(f"{tmp_path}/track_factors.parquet")
    found = {(r.model_name, r.track_id, r.rank): (r.similar_track_id, r.similarity) for r in foldin.similar_tracks(spark, str(tmp_path)).collect()}
    assert found == {("m", "a", 1): ("b", 1.0), ("m", "a", 2): ("c", 0.0), ("m", "b", 1): ("a", 1.0), ("m", "b", 2): ("c", 0.0),
                     ("m", "c", 1): ("a", 0.0), ("m", "c", 2): ("b", 0.0)}


def test_tracks_of_one_direction_come_in_order_of_their_ids(spark, tmp_path):
    rows = [("als_0_1_3", f"T{i}", [scale * x for x in (1.0, 3.0, 7.0)]) for i, scale in enumerate([1, 3, 5, 7, 11, 13, 24])]
    spark.createDataFrame(rows, "model_name string, track_id string, features array<float>").write.parquet(f"{tmp_path}/track_factors.parquet")
    found = foldin.similar_tracks(spark, str(tmp_path)).orderBy("track_id", "rank").collect()
    assert [(r.track_id, r.similar_track_id) for r in found] == [(f"T{i}", f"T{j}") for i in range(7) for j in range(7) if i != j]
    assert all(abs(r.similarity - 1) < 1e-9 for r in found)
