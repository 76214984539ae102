"""Files that tasks open themselves, through Arrow's file systems."""

from __future__ import annotations

import re

from pyarrow import fs


def open_location(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))
