"""Jobs on a handful of made-up rows, with results worked out by hand."""

import datetime as dt

import pytest

from playlens.plans import comparison, preparation, recommendations, repair
from playlens.sources.tables import CATALOGUE_SCHEMA

PLAYS = {
    "train": [("ann", "a", 2), ("ann", "a", 2), ("ann", "b", 1), ("ann", None, 4), ("bob", "a", 0), ("bob", "gone", None), ("cat", "b", 7)],
    "validation": [("ann", "a", 1), ("ann", "c", 1), ("dan", "b", 1)],
    "test": [("bob", "c", 3), ("bob", "c", 3)],
}
USERS = [("m", "ann", [1.0, 0.0]), ("m", "bob", [0.0, 1.0]), ("m", "cat", [1.0, 1.0]), ("n", "cat", [2.0])]
TRACKS = [("m", "a", [3.0, 1.0]), ("m", "b", [2.0, 2.0]), ("n", "a", [1.0])]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for split, rows in PLAYS.items():
        spark.createDataFrame(rows, "user_id string, track_id string, count long").write.parquet(f"{folder}/plays_{split}.parquet")
    spark.createDataFrame([(t, t, "x", "x", "x", 2000, 1.0) for t in "abc"], CATALOGUE_SCHEMA).write.parquet(f"{folder}/tracks.parquet")
    spark.createDataFrame(USERS, "model_name string, user_id string, features array<float>").write.parquet(f"{folder}/user_factors.parquet")
    spark.createDataFrame(TRACKS, "model_name string, track_id string, features array<float>").write.parquet(f"{folder}/track_factors.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_profile(spark, tables):
    found = {r["split"]: r.asDict() for r in preparation.play_count_profile(spark, tables).collect()}
    assert found["train"] == {
        "split": "train", "n_rows": 7, "n_pairs": 5, "n_users": 3, "n_tracks": 3, "n_null_track": 1, "n_null_count": 1,
        "n_bad_count": 1, "n_count_one": 1, "max_count": 7, "n_repeated_rows": 1, "n_unknown_track": 1}
    assert (found["test"]["n_rows"], found["test"]["n_pairs"], found["test"]["n_repeated_rows"]) == (2, 1, 1)


def test_held_out_listeners_and_leaks(spark, tables):
    assert rows(preparation.held_out_users(spark, tables)) == [("ann", True, False, 4), ("bob", False, True, 2), ("dan", True, False, 0)]
    assert rows(preparation.split_overlap_check(spark, tables)) == [("validation", "ann", "a", 2, 1)]


def test_cold_starts(spark, tables):
    assert rows(recommendations.cold_start_counts(spark, tables)) == [("m", 2, 1, 1, 3, 1), ("n", 2, 0, 2, 3, 2)]


def test_tracks_already_heard(spark, tables):
    assert rows(recommendations.seen_in_recommendations(spark, tables)) == [("m", 1, 2, 2), ("n", 0, 0, 0)]


def test_repaired_plays(spark, tmp_path):
    """Invented deliveries with misspelt ids: mended, merged, and held-out pairs leave training."""
    delivered = {
        "train": [(" Ann\t", "T1", 2), ("ann", "t1 ", 5), ("ann", "t2", 9), ("bob", "X", 1), ("bob", "x ", 1), ("bob", "none", 1), (None, "t1", 1)],
        "validation": [("ANN", "t2", 1), ("ann", "t2\n", 3), ("bob", "t1", 0)],
        "test": [("bob", None, 1), ("\u00c9va", "t1", 4)],
    }
    for split, plays in delivered.items():
        spark.createDataFrame(plays, "user_id string, track_id string, count long").write.parquet(f"{tmp_path}/in/plays_{split}.parquet")
    catalogue = spark.createDataFrame([(t, t, "x", "x", "x", 2000, 1.0) for t in ("t1", "t2", "X", "x", "x", None)], CATALOGUE_SCHEMA)
    catalogue.write.parquet(f"{tmp_path}/in/tracks.parquet")
    clean = [("test", "\u00c9va", "t1", 4), ("train", "ann", "t1", 5), ("train", "bob", "X", 1), ("validation", "ann", "t2", 3)]
    assert rows(repair.repair(spark, f"{tmp_path}/in", f"{tmp_path}/out")) == sorted(clean, key=repr)
    bad = spark.read.parquet(f"{tmp_path}/out/quarantine").select("split", "user_id", "track_id")
    assert rows(bad) == sorted([("train", "bob", "x "), ("train", "bob", "none"), ("train", None, "t1"), ("validation", "bob", "t1"), ("test", "bob", None)], key=repr)

    catalogue.write.parquet(f"{tmp_path}/out/tracks.parquet")
    assert rows(repair.repair(spark, f"{tmp_path}/out", f"{tmp_path}/again")) == sorted(clean, key=repr)


def test_paired_differences(spark):
    results = [("a", "u1", 0.5), ("b", "u1", 0.25), ("a", "u2", 0.5), ("b", "u2", 0.75), ("a", "u3", 1.0), ("b", "u3", 0.25), ("c", "u3", 0.25)]
    models = spark.createDataFrame([(m,) for m in "dcbaa"], "model_name string")
    found = {r[:2]: r[2:] for r in comparison.paired_differences(
        spark.createDataFrame(results, "model_name string, user_id string, average_precision double"), models).collect()}
    assert found["a", "b"] == (3, 0.25, pytest.approx(0.5 / 3 ** 0.5), 2, 1)
    assert found["a", "c"] == (1, 0.75, None, 1, 0) and found["b", "c"] == (1, 0.0, None, 0, 0)
    assert found["a", "d"] == found["c", "d"] == (0, None, None, 0, 0) and len(found) == 6
