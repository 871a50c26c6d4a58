"""Direct file I/O on shared storage from within tasks, using Arrow filesystems.

Locations are absolute URIs, as returned by ``SharedPath.uri``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


@contextmanager
def create(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that a task can safely run more than once."""
    filesystem, path = _resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}.pending"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reading. Files on a mounted filesystem are memory-mapped."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location)
