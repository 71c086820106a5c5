"""Hot keys spread over several tasks, and schema checks of every file."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.operators import dictionary, lookup
from playlens.sources.tables import SchemaMismatch, check_schema, read_catalogue, read_plays


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("playlens.broadcastBytes", "0")
    yield
    spark.conf.unset("playlens.broadcastBytes")


def _plays(spark):
    """A made-up table in which one key has most rows and many keys are null."""
    return spark.range(3000).select(
        F.when(F.col("id") % 10 == 0, None).when(F.col("id") % 10 < 8, "hot").otherwise(F.concat(F.lit("k"), F.col("id"))).alias("key"), "id")


def test_hot_and_null_keys_land_on_several_salts(spark):
    plays = _plays(spark)
    hot = lookup.hot_keys(plays.groupBy("key").agg(F.count(F.lit(1)).alias("_rows")).where("key is not null"), "key", 500)
    assert [tuple(r) for r in hot.collect()] == [("hot", 5)]
    salts = {r["key"]: r["n"] for r in lookup.salted(plays, "key", hot).groupBy("key").agg(F.countDistinct("_salt").alias("n")).collect()}
    assert salts.pop("hot") == 5 and salts.pop(None) > 30 and set(salts.values()) == {1}


@pytest.mark.parametrize("weight", [None, "w"])
def test_lookups_with_salts_keep_every_row(spark, no_broadcast, weight):
    table = spark.createDataFrame([("hot", 1, 2100), ("k8", 2, 1), ("other", 3, 1)], "k string, v int, w long")
    found = lookup.lookup_join(_plays(spark), "key", table, "k", ["v"], est_bytes=1, weight=weight, hot_rows=500)
    assert {(r["v"]): r["count"] for r in found.groupBy("v").count().collect()} == {1: 2100, 2: 1, None: 899}


@pytest.mark.parametrize("how,rows", [("inner", 2101), ("left", 3000), ("left_semi", 2101)])
def test_joins_with_salts_keep_every_row(spark, no_broadcast, how, rows):
    small = spark.createDataFrame([("hot",), ("k8",)], "key string")
    assert lookup.skew_join(_plays(spark), small, ["key"], how, hot_key="key", small_bytes=1, hot_rows=500).count() == rows


@pytest.mark.parametrize("bad", ["user_id string, track_id string", "user_id string, track_id string, count int", "user_id string, track_id string, count long, x int"])
@pytest.mark.parametrize("first", [True, False])
def test_one_file_with_another_schema_fails_the_table(spark, tmp_path, bad, first):
    good = spark.createDataFrame([("u", "t", 1)], "user_id string, track_id string, count long").coalesce(1)
    values = tuple(["u", "t", 1, 2][:len(bad.split(","))])
    other = spark.createDataFrame([values], bad).coalesce(1)
    for df in ((other, good) if first else (good, other)):
        df.write.mode("append").parquet(f"{tmp_path}/plays_train.parquet")
    with pytest.raises(SchemaMismatch):
        read_plays(spark, str(tmp_path), "train")
    good.write.parquet(f"{tmp_path}/tracks.parquet")
    with pytest.raises(SchemaMismatch):
        read_catalogue(spark, str(tmp_path))


def test_positions_may_pass_the_range_of_int(spark, monkeypatch):
    rows = spark.createDataFrame([("a",), ("b",)], "key string")
    numbered, _ = dictionary.dense_index(rows, [F.asc("key")], start=2**31)
    assert [r["idx"] for r in numbered.orderBy("key").collect()] == [2**31, 2**31 + 1]


def test_tasks_read_the_footers_of_many_files(spark, tmp_path):
    schema = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("count", T.LongType())])
    table = str(tmp_path / "plays")
    spark.createDataFrame([(str(i), i) for i in range(40)], schema).repartition(9).write.parquet(table)
    assert check_schema(spark.read.parquet(table), schema, "plays", at_once=2).count() == 40
    spark.createDataFrame([("x", 1)], "user_id string, count int").coalesce(1).write.mode("append").parquet(table)
    with pytest.raises(SchemaMismatch, match="part-"):
        check_schema(spark.read.schema(schema).parquet(table), schema, "plays", at_once=2)
