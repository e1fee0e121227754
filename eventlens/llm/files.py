"""Binary files that tasks write to, and read from, the cluster's shared storage."""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

import pyarrow.fs as pafs


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    """The store and inner path of a URI such as file:///x, s3://b/x or hdfs://n/x, or of a local path."""
    return pafs.FileSystem.from_uri(path if re.match(r"\w+:", path) else f"file://{path}")


@contextmanager
def new_file(folder: str, suffix: str):
    """Yield (path, binary stream) of a file no other task attempt writes.

    A repeated attempt leaves an extra file, which no manifest names.
    """
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    store, inner = _open(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    with store.open_output_stream(inner, compression=None) as out:
        yield path, out


def open_file(path: str):
    """A seekable binary file for reading."""
    store, inner = _open(path)
    return store.open_input_file(inner)
