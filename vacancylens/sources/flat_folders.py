"""Executor-side access to a folder's top-level files. Folder objects hold only a location and connect lazily."""

import os
import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from importlib import import_module
from importlib.util import find_spec
from typing import Any, NamedTuple

from pyarrow.fs import FileSystem

from vacancylens.sources.task_files import resolve_arrow_path

_S3_SCHEMES = ("s3", "s3a", "s3n")


class FileMetadata(NamedTuple):
    """A file's name, modification time (microseconds since the Unix epoch) and size.

    ``name`` is bytes because filenames in a mounted folder may not be valid UTF-8.
    """

    name: bytes
    modified: int
    size: int


@dataclass
class FlatFolder:
    """A folder on any file system that Arrow can read. ``location`` is fully qualified, including its scheme."""

    location: str

    def open(self) -> Any:
        """Return the connection, creating it on the first call. After that, reads are thread-safe."""
        return self._located

    def read(self, name: bytes) -> bytes:
        """Read a file. All implementations raise ``FileNotFoundError`` or ``PermissionError`` where applicable."""
        fs, path = self._located
        with fs.open_input_file(posixpath.join(path, name.decode())) as stream:
            return stream.read()

    @cached_property
    def _located(self) -> tuple[FileSystem, str]:
        return resolve_arrow_path(self.location)


class MountedFolder(FlatFolder):
    """A folder mounted on every executor. Filenames can be streamed without a ``stat`` call per file."""

    def names(self) -> Iterator[bytes]:
        with os.scandir(self._path(b"")) as entries:
            yield from (entry.name for entry in entries if entry.is_file())

    def describe(self, name: bytes) -> FileMetadata | None:
        """Return the file's metadata, or ``None`` if it no longer exists."""
        try:
            stat_result = os.stat(self._path(name))
        except FileNotFoundError:
            return None
        return FileMetadata(name, stat_result.st_mtime_ns // 1000, stat_result.st_size)

    def read(self, name: bytes) -> bytes:
        with open(self._path(name), "rb", buffering=0) as stream:
            return stream.read()

    def _path(self, name: bytes) -> bytes:
        return os.path.join(os.fsencode(self._located[1]), name)


def _default_s3_client() -> Any:
    return import_module("boto3").client("s3")


@dataclass
class S3Folder(FlatFolder):
    """A folder in an S3-compatible object store, where listings are paginated and can start at any key.

    ``connect`` is called in each task and returns a boto3 client. Override it to use another endpoint or account.
    """

    connect: Callable[[], Any] = _default_s3_client

    def open(self) -> Any:
        return self._client

    def files_after(self, name: str) -> Iterator[FileMetadata]:
        """Yield the files that sort after ``name``, in order. Listing pages are fetched lazily."""
        bucket, prefix = self._address
        request = {
            "Bucket": bucket,
            "Prefix": prefix,
            "Delimiter": "/",
            "StartAfter": prefix + name,
        }
        for page in self._client.get_paginator("list_objects_v2").paginate(**request):
            for entry in page.get("Contents", ()):
                modified = round(entry["LastModified"].timestamp() * 10**6)
                yield FileMetadata(
                    entry["Key"].removeprefix(prefix).encode(), modified, entry["Size"]
                )

    def read(self, name: bytes) -> bytes:
        bucket, prefix = self._address
        try:
            return self._client.get_object(Bucket=bucket, Key=prefix + name.decode())[
                "Body"
            ].read()
        except self._client.exceptions.ClientError as error:
            error_code = error.response["Error"]["Code"]
            if error_code == "NoSuchKey":
                raise FileNotFoundError(name) from error
            if error_code in ("AccessDenied", "InvalidObjectState"):
                raise PermissionError(name) from error
            raise

    @cached_property
    def _client(self) -> Any:
        return self.connect()

    @property
    def _address(self) -> tuple[str, str]:
        bucket, _, prefix = f"{self.location.rstrip('/')}/".partition("://")[
            2
        ].partition("/")
        return bucket, prefix


def folder_at(location: str) -> FlatFolder:
    """Create the appropriate ``FlatFolder`` implementation for a fully qualified location, based on its scheme."""
    scheme = location.partition(":")[0]
    if scheme == "file":
        return MountedFolder(location)
    return (
        S3Folder(location)
        if scheme in _S3_SCHEMES and find_spec("boto3")
        else FlatFolder(location)
    )
