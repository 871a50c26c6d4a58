"""Pickle serialisation that stores large arrays as memory-mapped files in a mounted directory.

Spark caches data in the JVM and copies all of it to the Python workers on every pass. Memory
mapping avoids that copy, and a pass loads only the pages it reads.
"""

from __future__ import annotations

import io
import mmap
import pickle
import uuid
from collections.abc import Callable
from pathlib import Path
from typing import Any

import numpy as np
from pyspark import cloudpickle

# Reference to an array on disk: (path, dtype, shape, memory order).
_ArrayFile = tuple[str, str, tuple[int, ...], str]


def dumps(value: Any, folder: str | None, min_bytes: int) -> bytes:
    """Pickle a value, writing numeric arrays larger than ``min_bytes`` to ``folder`` if set."""
    return _MmapPickler(folder, min_bytes, []).dumps(value)


def loads(packed: bytes) -> Any:
    """Unpickle a value. Memory-mapped arrays are read-only."""
    return _MmapUnpickler(packed).load()


def changed(
    change: Callable[[Any], Any], folder: str | None, min_bytes: int, packed: bytes
) -> bytes:
    """Apply ``change`` and re-pickle, reusing files of unchanged arrays in ``folder``'s parent."""
    unpickler = _MmapUnpickler(packed)
    value = change(unpickler.load())
    reusable = [
        entry
        for entry in unpickler.mapped
        if Path(entry[1][0]).parent == Path(folder).parent
    ]
    return _MmapPickler(folder, min_bytes, reusable).dumps(value)


class _MmapPickler(cloudpickle.Pickler):
    def __init__(
        self,
        folder: str | None,
        min_bytes: int,
        stored: list[tuple[np.ndarray, _ArrayFile]],
    ) -> None:
        self._folder = folder
        self._min_bytes = min_bytes
        self._stored = stored
        self._stream = io.BytesIO()
        super().__init__(self._stream)

    def dumps(self, value: Any) -> bytes:
        self.dump(value)
        return self._stream.getvalue()

    def persistent_id(self, value: Any) -> _ArrayFile | None:
        is_numeric = type(value) is np.ndarray and value.dtype.kind in "biufc"
        if self._folder is None or not is_numeric or value.nbytes <= self._min_bytes:
            return None
        for array, file_ref in self._stored:
            if array is value:
                return file_ref
        path = Path(self._folder, uuid.uuid4().hex)
        path.parent.mkdir(parents=True, exist_ok=True)
        order = "F" if np.isfortran(value) else "C"
        path.write_bytes(value.ravel(order).data)
        return str(path), value.dtype.str, value.shape, order


class _MmapUnpickler(pickle.Unpickler):
    def __init__(self, packed: bytes) -> None:
        super().__init__(io.BytesIO(packed))
        self.mapped: list[tuple[np.ndarray, _ArrayFile]] = []

    def persistent_load(self, file_ref: _ArrayFile) -> np.ndarray:
        path, dtype, shape, order = file_ref
        with open(path, "rb") as stream:
            buffer = mmap.mmap(stream.fileno(), 0, access=mmap.ACCESS_READ)
        array = np.frombuffer(buffer, dtype).reshape(shape, order=order)
        self.mapped.append((array, file_ref))
        return array
