"""Executor-side file access, for files that Spark has no suitable reader or writer for.

Supports folders mounted on every executor and the file systems that Arrow implements: HDFS, S3, GCS and Azure.
"""

import os
import re

from pyarrow.fs import FileSystem, LocalFileSystem

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a location as Spark prints it (not percent-encoded)."""
    uri = _URI_PATTERN.fullmatch(location)
    if not uri or uri["scheme"] == "file":
        return LocalFileSystem(use_mmap=True), os.path.abspath(
            uri["path"] if uri else location
        )
    scheme = _ARROW_SCHEMES.get(uri["scheme"], uri["scheme"])
    fs, root = FileSystem.from_uri(f"{scheme}://{uri['authority'] or ''}/")
    return fs, root.rstrip("/") + uri["path"]
