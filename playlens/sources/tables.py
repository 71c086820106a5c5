"""Readers for the listening data set: one Parquet table per name under a root folder."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Declared schema of a raw play-count table (train, validation or test).
PLAYS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

#: Declared schema of the track catalogue.
CATALOGUE_SCHEMA = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("release", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("duration", T.DoubleType()),
    ]
)

#: The three delivered play-count splits, by split name.
PLAY_SPLITS = {"train": "plays_train", "validation": "plays_validation", "test": "plays_test"}


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def _footer_schema(spark: SparkSession, file: str) -> str:
    """A Parquet file's own schema, read from its footer."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        return reader.getFileMetaData().getSchema().toString()
    finally:
        reader.close()


def _schema_examples(spark: SparkSession, files: list[str], at_once: int) -> list[str]:
    """One file for each distinct schema among ``files``.

    Up to ``at_once`` footers are read from here. More are read by tasks, through Arrow's file
    systems, and only the examples come back; files in a store that Arrow lacks are left to Hadoop here.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def schema(file: str) -> str | None:
            try:
                store, path = fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", file))
            except (pa.ArrowException, OSError):
                return None
            with store.open_input_file(path) as source:
                return pq.read_schema(source).remove_metadata().to_string()

        for batch in batches:
            yield pa.record_batch([batch["file"], pa.array([schema(f) for f in batch["file"].to_pylist()], pa.string())], ["file", "found"])

    examples = []
    if len(files) > at_once:
        listed = spark.createDataFrame(pd.DataFrame({"file": files})).repartition(-(-len(files) // at_once))
        own = F.when(F.col("found").isNull(), F.col("file"))  # unread files stay apart
        rows = listed.mapInArrow(read, "file string, found string").groupBy("found", own).agg(F.min("file").alias("file")).collect()
        examples, files = [r.file for r in rows if r.found], [r.file for r in rows if not r.found]
    with ThreadPoolExecutor(16) as pool:
        return examples + list(dict(zip(pool.map(lambda file: _footer_schema(spark, file), files), files, strict=True)).values())


def check_schema(df: DataFrame, schema: T.StructType, what: str, at_once: int = 64) -> DataFrame:
    """Fail before any row is read unless every file of ``df`` has exactly the declared
    columns and types.

    Spark takes a table's schema from one of its files and fills columns that another lacks
    with nulls, so all footers are read here, ``at_once`` per task where there are more files.
    """
    spark = df.sparkSession
    examples = _schema_examples(spark, df.inputFiles(), at_once)
    wanted = {f.name: f.dataType for f in schema.fields}
    for file in examples:
        found = {f.name: f.dataType for f in (df if len(examples) == 1 else spark.read.parquet(file)).schema.fields}
        if found != wanted:
            raise SchemaMismatch(f"{what}: expected columns {wanted}, found {found} in {file}")
    return df.select(*[f.name for f in schema.fields])


def read_plays(spark: SparkSession, root: str, split: str) -> DataFrame:
    """Read one play-count split and check it against :data:`PLAYS_SCHEMA`.

    A file with renamed, missing or retyped columns fails the job up front instead of
    producing nulls.
    """
    name = PLAY_SPLITS[split]
    return check_schema(read_table(spark, root, name), PLAYS_SCHEMA, name)


def read_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Read the track catalogue and check it against :data:`CATALOGUE_SCHEMA`."""
    return check_schema(read_table(spark, root, "tracks"), CATALOGUE_SCHEMA, "tracks")


def read_model_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_runs")
