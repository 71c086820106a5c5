"""Sources and sinks: declared-schema readers, atomic writers, the model store."""

from playlens.sources.sinks import append, list_folders, path_exists, publish
from playlens.sources.tables import (
    PLAY_SPLITS,
    PLAYS_SCHEMA,
    SchemaMismatch,
    check_schema,
    read_catalogue,
    read_model_runs,
    read_plays,
    read_table,
)

__all__ = [
    "PLAY_SPLITS",
    "PLAYS_SCHEMA",
    "SchemaMismatch",
    "append",
    "check_schema",
    "list_folders",
    "path_exists",
    "publish",
    "read_catalogue",
    "read_model_runs",
    "read_plays",
    "read_table",
]
