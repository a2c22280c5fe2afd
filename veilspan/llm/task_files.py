"""Files in shared storage that tasks write and read themselves.

A task may run twice, so every attempt writes under a new name and reports it in its output. Only
the files named by a committed output count; whatever a lost attempt left is never read.
"""

from __future__ import annotations

from functools import lru_cache
from typing import Self
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


@lru_cache(maxsize=16)
def locate(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI, and the folder's path there."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """The name of a new file in the folder, and the file, open for writing."""
    system, path = locate(folder)
    system.create_dir(path)
    name = uuid4().hex + suffix
    return name, system.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    )


class RangeReader:
    """Reads byte ranges of the files in a folder, and keeps the last few of them open."""

    _MAX_OPEN_FILES = 64

    def __init__(self, folder: str) -> None:
        self._system, self._path = locate(folder)
        self._open: dict[str, pa.NativeFile] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for file in self._open.values():
            file.close()

    def read(self, file: str, offset: int, length: int) -> bytes:
        """So many bytes of a file from an offset."""
        if file not in self._open:
            if len(self._open) == self._MAX_OPEN_FILES:
                self._open.pop(next(iter(self._open))).close()
            self._open[file] = self._system.open_input_file(f"{self._path}/{file}")
        return self._open[file].read_at(length, offset)
