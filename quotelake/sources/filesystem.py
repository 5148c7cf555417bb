"""File system operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Marks a staging directory as fully written.
READY_MARKER = "_READY"

_VIEWFS_MOUNT_PATTERN = r"fs\.viewfs\.mounttable\.(.+?)\.link\.(/.*)"
# Maps Hadoop S3A config keys to PyArrow S3FileSystem options.
_S3_OPTIONS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(_get_hadoop_conf(spark))

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file or directory tree, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def names(self, directory: str) -> list[str]:
        """List the names of a directory's direct children; empty if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        ]

    def first_data_name(self, directory: str) -> str | None:
        """Return the name of the first entry that is not a marker or hidden, or ``None``."""
        if not self.exists(directory):
            return None
        entries = self._fs.listStatusIterator(self._path(directory))
        while entries.hasNext():
            if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
                return name
        return None

    def holds_data(self, directory: str) -> bool:
        """Return whether a directory contains anything other than markers and hidden files."""
        return self.first_data_name(directory) is not None

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(directory))

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        self._fs.createNewFile(self._path(path))

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique staging path under ``parent``, deleting it only if the block succeeds."""
        staging_dir = f"{parent}/{uuid4().hex}"
        yield staging_dir
        # Delete the marker first so a partially deleted directory is never treated as complete.
        self._fs.delete(self._path(f"{staging_dir}/{READY_MARKER}"), False)
        self._fs.delete(self._path(staging_dir), True)


class TaskFileSystem:
    """Gives Python tasks, which have no JVM access, the same storage access as Spark's readers.

    Uses PyArrow file systems configured with the session's default file system, ``viewfs`` mounts,
    and S3 endpoint and credentials.
    """

    def __init__(self, hadoop_conf: Mapping[str, str]):
        self._settings, self._opened = hadoop_conf, {}
        links = filter(
            None, (re.fullmatch(_VIEWFS_MOUNT_PATTERN, key) for key in hadoop_conf)
        )
        self._mounts = {
            f"viewfs://{link[1]}{link[2]}/": hadoop_conf[link[0]] for link in links
        }

    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        """Build an instance from the session's Hadoop config, to be serialized with a task."""
        key_patterns = [
            r"fs\.defaultFS",
            _VIEWFS_MOUNT_PATTERN,
            *map(re.escape, _S3_OPTIONS),
        ]
        return cls(
            dict(_get_hadoop_conf(spark).getValByRegex(f"^({'|'.join(key_patterns)})$"))
        )

    def resolve(self, location: str) -> tuple[arrow_fs.FileSystem, str]:
        """Resolve an absolute location to a PyArrow file system and a path within it."""
        if location.startswith("/"):
            location = (
                self._settings.get("fs.defaultFS", "file:///").removesuffix("/")
                + location
            )
        for mount, target in self._mounts.items():
            if f"{location}/".startswith(mount):
                location = target.removesuffix("/") + location[len(mount) - 1 :]
        uri_match = re.fullmatch(r"(?s)(\w+):(?://([^/]*))?(.*)", location)
        if uri_match is None:
            raise ValueError(f"{location} is not an absolute location")
        scheme, authority, path = uri_match.groups("")
        if (scheme, authority) not in self._opened:
            self._opened[scheme, authority] = self._open(scheme, authority)
        filesystem, root = self._opened[scheme, authority]
        return filesystem, root + path

    def _open(self, scheme: str, authority: str) -> tuple[arrow_fs.FileSystem, str]:
        if scheme == "file":
            return arrow_fs.LocalFileSystem(), ""
        keys = _S3_OPTIONS.keys() & self._settings.keys()
        s3_options = {_S3_OPTIONS[key]: self._settings[key] for key in keys}
        if scheme in ("s3", "s3a") and s3_options:
            return arrow_fs.S3FileSystem(**s3_options), authority
        return arrow_fs.FileSystem.from_uri(
            f"{scheme.replace('s3a', 's3')}://{authority}"
        )
