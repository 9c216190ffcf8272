"""Binary files that tasks write and read next to Spark's own tables.

Paths are URIs that pyarrow opens (``file``, ``hdfs``, ``s3``, ``gs``) or
absolute paths, below a folder that all machines share.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def create(folder: str, suffix: str):
    """A new file for this task attempt: ``(path, stream)``.

    Every attempt writes under a name of its own, and only the names that reach
    the job's saved result count. A task that is repeated after a lost executor
    can so never disturb the file of the attempt that was kept.
    """
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, inner = _located(path)
    store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return path, store.open_output_stream(inner, compression=None)


def read(path: str):
    """A seekable stream over a file."""
    store, inner = _located(path)
    return store.open_input_file(inner)
