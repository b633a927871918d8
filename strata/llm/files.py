"""Binary files in the shared work folder, written and read by tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``path``, a plain path or a URI, and the path inside it."""
    if re.match(r"file:/|/", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


def write_folder(path: str) -> tuple[fs.FileSystem, str]:
    """As ``file_system``, for a folder that is made if it is missing."""
    store, inner = file_system(path)
    store.create_dir(inner, recursive=True)
    return store, inner
