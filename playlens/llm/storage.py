"""Binary files on shared storage, read and written by tasks.

Spark has no sink for binary formats of one's own, so tasks open files through Arrow's file
systems (local disks, HDFS, S3, GCS, Azure). Each attempt of a task writes under a name of
its own and reports it in its result; files of attempts that failed are in no result, and
so are never read.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import NativeFile, fs


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", uri))


def create(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """A new file in ``folder`` under a name nobody else uses: its URI and an output stream."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = _locate(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, store.open_output_stream(path)


def open_file(uri: str) -> NativeFile:
    """A file to read ranges of."""
    store, path = _locate(uri)
    return store.open_input_file(path)


def read_range(file: NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise EOFError(f"wanted {size} bytes at {start}, found {len(data)}")
    return data
