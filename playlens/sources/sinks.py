"""Writers with explicit save modes and all-or-nothing publication.

Tables are written to a staging folder next to the target and renamed into place once
the write has committed, so readers never see a partial table. The rename goes through
Hadoop's FileSystem API, which is atomic for a folder on HDFS and local disks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MODES = ("error", "errorifexists", "overwrite", "ignore")

#: Locations this process has published in the current run. Only these are ever
#: deleted when replaced; an older table is renamed aside and kept.
_WRITTEN_THIS_RUN: set[str] = set()


def _fs_and_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(conf), path, jvm


def path_exists(spark: SparkSession, location: str) -> bool:
    fs, path, _ = _fs_and_path(spark, location)
    return bool(fs.exists(path))


def list_folders(spark: SparkSession, location: str) -> list[str]:
    """Names of the sub-folders of ``location`` (empty when it does not exist)."""
    fs, path, _ = _fs_and_path(spark, location)
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())


def contents_note(spark: SparkSession, location: str) -> str:
    """Size, number of files and last change of a table, to tell later whether it is still the same."""
    fs, path, _ = _fs_and_path(spark, location)
    summary = fs.getContentSummary(path)
    return f"{summary.getLength()} bytes in {summary.getFileCount()} files, changed {fs.getFileStatus(path).getModificationTime()}"


def delete_own(spark: SparkSession, location: str) -> None:
    """Delete a folder that the calling job created itself in this run (a staging folder, a scratch
    table, or a table published earlier in the run and just replaced)."""
    fs, path, _ = _fs_and_path(spark, location)
    if fs.exists(path):
        fs.delete(path, True)


def _swap_in(spark: SparkSession, staging: str, location: str, token: str) -> None:
    """Rename ``staging`` to ``location``. A table already there is renamed aside to
    ``<location>.__replaced-<token>``; it is deleted only if this run wrote it."""
    fs, target, jvm = _fs_and_path(spark, location)
    fs.mkdirs(target.getParent())
    replaced = None
    if fs.exists(target):
        replaced = f"{location}.__replaced-{token}"
        fs.rename(target, jvm.org.apache.hadoop.fs.Path(replaced))
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
        raise OSError(f"could not publish {staging} as {location}")
    if replaced and location in _WRITTEN_THIS_RUN:
        delete_own(spark, replaced)
    _WRITTEN_THIS_RUN.add(location)


def publish(spark: SparkSession, df: DataFrame, location: str, mode: str = "error",
            fmt: str = "parquet", partition_by: list[str] | None = None) -> bool:
    """Write ``df`` to ``location`` atomically; return whether anything was written.

    ``mode``: ``error`` (default) fails when the location exists, ``ignore`` keeps the
    existing table, ``overwrite`` replaces it only after the new table has committed
    (an older table not written by this run is kept under a ``__replaced`` name).
    """
    if mode not in _MODES:
        raise ValueError(f"unknown save mode {mode!r}; choose one of {_MODES}")
    location = location.rstrip("/")
    fs, target, _ = _fs_and_path(spark, location)
    exists = bool(fs.exists(target))
    if exists and mode in ("error", "errorifexists"):
        raise FileExistsError(f"{location} already exists; choose mode='overwrite' to replace it")
    if exists and mode == "ignore":
        return False
    token = uuid.uuid4().hex[:12]
    staging = f"{location}.__staging-{token}"
    writer = df.write.mode("error").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.save(staging)
    except Exception:
        delete_own(spark, staging)
        raise
    _swap_in(spark, staging, location, token)
    return True


def append(df: DataFrame, location: str, fmt: str = "parquet") -> None:
    """Append rows to a log-style table; each append lands as new files."""
    df.write.mode("append").format(fmt).save(location)


def publish_folder(spark: SparkSession, tables: dict, location: str, mode: str = "error") -> bool:
    """Write several tables as sub-folders of ``location`` and publish them together.

    All tables are written, in order, under one staging folder that is renamed into
    place, so the set appears complete or not at all. A value may be a function of the
    staging folder that returns the DataFrame, so a later table (a summary) can be
    built from the tables already written instead of recomputing them.
    """
    if mode not in _MODES:
        raise ValueError(f"unknown save mode {mode!r}; choose one of {_MODES}")
    location = location.rstrip("/")
    fs, target, _ = _fs_and_path(spark, location)
    exists = bool(fs.exists(target))
    if exists and mode in ("error", "errorifexists"):
        raise FileExistsError(f"{location} already exists; choose mode='overwrite' to replace it")
    if exists and mode == "ignore":
        return False
    token = uuid.uuid4().hex[:12]
    staging = f"{location}.__staging-{token}"
    try:
        for name, df in tables.items():
            if callable(df):
                df = df(staging)
            df.write.mode("error").parquet(f"{staging}/{name}")
    except Exception:
        delete_own(spark, staging)
        raise
    _swap_in(spark, staging, location, token)
    return True


@contextmanager
def _open_files(spark: SparkSession, n: int) -> Iterator[None]:
    """Let tasks keep ``n`` files open, one per partition value. Otherwise Spark sorts all rows of
    a task by that value first, and a task may read very many rows from a well compressed file."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(n, int(before))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


#: Files that a task of :func:`publish_outcomes` keeps open; with more values it sorts the rest.
OPEN_FILES = 16


def publish_outcomes(spark: SparkSession, df: DataFrame, status: str, targets: dict[str, str],
                     columns: dict[str, list[str]], mode: str = "error",
                     partition_by: list[str] | None = None) -> None:
    """Write the rows of ``df`` to one table per value of ``status`` in a single pass.

    ``targets`` maps each status value to its location and ``columns`` to the columns
    that table keeps; columns another table needs are set to null so they cost next to
    nothing. The rows are written once, partitioned by ``status`` (then
    ``partition_by``), into a staging folder whose status folders are renamed to the
    targets. A status without rows still gets an empty table with its schema.
    """
    if mode not in _MODES:
        raise ValueError(f"unknown save mode {mode!r}; choose one of {_MODES}")
    live = {}
    for value, location in targets.items():
        location = location.rstrip("/")
        fs, target, _ = _fs_and_path(spark, location)
        if fs.exists(target) and mode in ("error", "errorifexists"):
            raise FileExistsError(f"{location} already exists; choose mode='overwrite' to replace it")
        if not (fs.exists(target) and mode == "ignore"):
            live[value] = location
    if not live:
        return
    keep = sorted({c for cols in columns.values() for c in cols} - set(partition_by or []))
    exprs = [F.col(status)] + [F.col(p) for p in (partition_by or [])]
    for name in keep:
        users = [v for v, cols in columns.items() if name in cols]
        exprs.append(F.when(F.col(status).isin(users), F.col(name)).alias(name))
    token = uuid.uuid4().hex[:12]
    staging = f"{list(live.values())[0]}.__staging-{token}"
    try:
        with _open_files(spark, OPEN_FILES):
            df.select(*exprs).write.mode("error").partitionBy(status, *(partition_by or [])).parquet(staging)
    except Exception:
        delete_own(spark, staging)
        raise
    fs, _, jvm = _fs_and_path(spark, staging)
    for value, location in live.items():
        part = f"{staging}/{status}={value}"
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(part)):
            empty = df.select(*exprs).where(F.lit(False)).drop(status)
            empty.write.mode("error").partitionBy(*(partition_by or [])).parquet(part)
        _swap_in(spark, part, location, token)
    delete_own(spark, staging)
