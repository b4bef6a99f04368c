"""Files on local or remote storage, reached from Python tasks."""

from __future__ import annotations

import os
from urllib.parse import urlparse


def filesystem(path: str):
    """PyArrow filesystem and path for a local path, a ``file:`` URI or a remote URI."""
    from pyarrow import fs
    if path.startswith("file:"):
        return fs.LocalFileSystem(), urlparse(path).path
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), os.path.abspath(path)
