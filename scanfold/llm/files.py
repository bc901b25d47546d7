"""Binary files in the shared folders that Spark jobs name by URI."""

from __future__ import annotations

import re

from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path in it; plain paths are local."""
    if "://" not in uri:
        uri = re.sub(r"^file:/*", "/", uri)
    return fs.FileSystem.from_uri(uri)
