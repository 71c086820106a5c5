"""Incremental ingest of newly delivered play-count files.

Play counts often arrive as a stream of Parquet files. This applies the batch ingest's
rules to each micro-batch: the declared schema is enforced by the file source, a row is
valid when listener and track are present, the track is a catalogue key and the count
is at least 1, and every other row is quarantined with its reason. Each micro-batch is
published under its batch id, so a batch replayed after a failure replaces its own
output instead of duplicating it; progress lives in the stream's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlens.operators.prepare import flag_known_tracks, quarantine_reason
from playlens.sources.sinks import publish
from playlens.sources.tables import PLAYS_SCHEMA


def classify_batch(batch: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rows of one micro-batch with ``reason`` (null when valid)."""
    flagged = flag_known_tracks(batch, catalogue)
    return flagged.withColumn("reason", quarantine_reason(F.col("_known_track"))).drop("_known_track")


def ingest_stream(spark: SparkSession, source_dir: str, split: str, catalogue: DataFrame, out_dir: str,
                  checkpoint: str, available_now: bool = True, max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Start a stream that validates play files arriving in ``source_dir``.

    Valid rows land in ``<out_dir>/plays/split=<split>/batch_id=<n>``, invalid rows in
    ``<out_dir>/quarantine/batch_id=<n>``. With ``available_now`` the stream processes
    what is there and stops, which suits scheduled runs.
    """
    stream = (
        spark.readStream.schema(PLAYS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_batch(batch, catalogue)
        publish(spark, classified.where(F.col("reason").isNull()).select("user_id", "track_id", "count"),
                f"{out_dir}/plays/split={split}/batch_id={batch_id}", mode="overwrite")
        publish(spark, classified.where(F.col("reason").isNotNull())
                .select(F.lit(split).alias("split"), "user_id", "track_id", "count", "reason"),
                f"{out_dir}/quarantine/batch_id={batch_id}", mode="overwrite")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
