"""The jobs: one function per job, each taking ``(spark, tables_folder)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
