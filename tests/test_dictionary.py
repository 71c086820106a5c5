import pytest
from pyspark.sql import functions as F

from playlens.operators.dictionary import decode, encode, fit_dictionary, load_dictionary, save_dictionary
from playlens.session import scratch_path


def _keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "k string")


def test_order_is_count_desc_then_code_point(spark):
    d = fit_dictionary(_keys(spark, ["b", "b", "c", "a", "10", "9", None]), "k")
    got = {r["key"]: r["idx"] for r in d.table.collect()}
    assert got == {"b": 0, "10": 1, "9": 2, "a": 3, "c": 4}
    assert d.size == 5
    assert d.total_rows == 6


def test_case_and_white_space_are_distinct_keys(spark):
    d = fit_dictionary(_keys(spark, ["ab", "AB", " ab", "ab\t", "ab"]), "k")
    got = {r["key"]: r["idx"] for r in d.table.collect()}
    assert got == {"ab": 0, " ab": 1, "AB": 2, "ab\t": 3}


def test_dense_over_many_partitions(spark):
    values = [f"u{i % 997}" for i in range(20000)]
    df = _keys(spark, values).repartition(13)
    d = fit_dictionary(df, "k")
    rows = d.table.collect()
    assert sorted(r["idx"] for r in rows) == list(range(997))
    expected = sorted({v: values.count(v) for v in set(values)}.items(), key=lambda kv: (-kv[1], kv[0]))
    by_idx = {r["idx"]: r["key"] for r in rows}
    assert [by_idx[i] for i in range(997)] == [k for k, _ in expected]


def test_unknown_key_policies(spark):
    d = fit_dictionary(_keys(spark, ["b", "b", "c", "a", "10", "9", None]), "k")
    probe = _keys(spark, ["a", "zz", None])
    skip = encode(probe, [("k", d, "idx")], on_unknown="skip").select("k", "idx").collect()
    assert [(r["k"], r["idx"]) for r in skip] == [("a", 3)]
    keep = encode(probe, [("k", d, "idx")], on_unknown="keep").select("k", "idx").collect()
    assert sorted(((r["k"], r["idx"]) for r in keep), key=repr) == sorted([("a", 3), ("zz", 5), (None, 5)], key=repr)
    with pytest.raises(Exception, match="unknown or null k"):
        encode(probe, [("k", d, "idx")], on_unknown="error").count()


def test_salted_lookup_matches_broadcast(spark):
    # A hot key holding most rows forces the salted shuffle join when broadcasting is off.
    rows = [("hot",)] * 3000 + [(f"k{i}",) for i in range(200)] + [(None,), ("missing",)]
    df = spark.createDataFrame(rows, "k string")
    d = fit_dictionary(df.where(F.col("k") != "missing"), "k")
    plain = sorted((tuple(r) for r in encode(df, [("k", d, "idx")], on_unknown="keep").collect()), key=repr)
    spark.conf.set("playlens.broadcastBytes", "0")
    try:
        salted_df = encode(df, [("k", d, "idx")], on_unknown="keep", hot_rows=100)
        plan = salted_df._jdf.queryExecution().toString()
        salted = sorted((tuple(r) for r in salted_df.collect()), key=repr)
    finally:
        spark.conf.unset("playlens.broadcastBytes")
    assert "_salt" in plan
    assert salted == plain


def test_decode_inverts_encode_and_roundtrip(spark):
    df = _keys(spark, ["x", "y", "y", "z", "x", "y"])
    d = fit_dictionary(df, "k")
    enc = encode(df, [("k", d, "idx")])
    back = decode(enc.select("idx"), [("idx", d, "k")]).select("k").collect()
    assert sorted(r["k"] for r in back) == sorted(["x", "y", "y", "z", "x", "y"])
    location = scratch_path(spark, "dict-test")
    save_dictionary(d, location)
    with pytest.raises(FileExistsError):
        save_dictionary(d, location)
    loaded = load_dictionary(spark, location)
    assert sorted(tuple(r) for r in loaded.table.collect()) == sorted(tuple(r) for r in d.table.collect())
    assert loaded.size == d.size


def test_skew_join_salts_hot_keys(spark):
    from playlens.operators.lookup import skew_join

    big = spark.createDataFrame([("hot", i) for i in range(2000)] + [(f"k{i}", i) for i in range(50)],
                                "user_id string, v long")
    small = spark.createDataFrame([("hot", 1.0)] + [(f"k{i}", float(i)) for i in range(50)], "user_id string, w double")
    plain = sorted(tuple(r) for r in big.join(small, "user_id").collect())
    spark.conf.set("playlens.broadcastBytes", "0")
    try:
        salted = skew_join(big, small, ["user_id"], hot_key="user_id", small_bytes=10**9, hot_rows=100)
        plan = salted._jdf.queryExecution().toString()
        got = sorted(tuple(r) for r in salted.collect())
    finally:
        spark.conf.unset("playlens.broadcastBytes")
    assert "_salt" in plan
    assert got == plain
