"""Streaming ingest: the batch validation rules applied to newly delivered files."""

from playlens.streaming.ingest import classify_batch, ingest_stream

__all__ = ["classify_batch", "ingest_stream"]
