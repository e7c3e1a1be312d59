"""Open files in the cluster's shared folder from a task or the driver."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if not re.match(r"\w+:", path):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def create_file(path: str) -> pa.NativeFile:
    """A stream that writes a new file; missing folders are made."""
    system, name = _resolve(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name)


def map_file(path: str) -> pa.NativeFile:
    """A file for random access: memory-mapped where the store is a mounted folder."""
    system, name = _resolve(path)
    if isinstance(system, fs.LocalFileSystem):
        return pa.memory_map(name)
    return system.open_input_file(name)
