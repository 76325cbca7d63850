"""Binary files in folders that the whole cluster sees, named by path or URI."""

from __future__ import annotations

import os

import pyarrow.fs


def _at(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path.startswith("file:"):  # Spark writes such names with one slash or three
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)


def create(path: str) -> pyarrow.NativeFile:
    store, inside = _at(path)
    store.create_dir(os.path.dirname(inside), recursive=True)
    return store.open_output_stream(inside)


def stream(path: str) -> pyarrow.NativeFile:
    store, inside = _at(path)
    return store.open_input_stream(inside)


def random_access(path: str) -> pyarrow.NativeFile:
    store, inside = _at(path)
    return store.open_input_file(inside)
