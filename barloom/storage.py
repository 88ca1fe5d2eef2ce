"""Single-file operations on any file system that Arrow supports: local or mounted, HDFS, S3, GCS or Azure."""

from __future__ import annotations

import errno
import json
import os
import posixpath
import re
import uuid
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
DRAFT_SUFFIX = ".draft"
# Error codes from ``os.link`` when the target already exists or the mount doesn't support hard links.
_NOT_LINKED = (errno.EEXIST, errno.EPERM, errno.ENOTSUP, errno.ENOSYS)


def qualify_path(path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that Spark and Arrow resolve it the same way on every node."""
    spark = SparkSession.active()
    hadoop = spark._jvm.org.apache.hadoop.fs
    default_fs = hadoop.FileSystem.get(spark._jsc.hadoopConfiguration())
    return (
        hadoop.Path(path)
        .makeQualified(default_fs.getUri(), default_fs.getWorkingDirectory())
        .toString()
    )


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``path`` to a file system and the path within it. On executors, ``path`` must be a URI."""
    uri = (
        path.rstrip("/")
        if re.match(r"[a-z][a-z0-9+.-]+:/", path)
        else qualify_path(path)
    )
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def exists(path: str) -> bool:
    filesystem, fs_path = locate(path)
    return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound


def list_subfolders(path: str) -> list[str]:
    """Return the names of the immediate subfolders of ``path``."""
    filesystem, fs_path = locate(path)
    entries = filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    return [info.base_name for info in entries if not info.is_file]


def make_folder(path: str) -> None:
    filesystem, fs_path = locate(path)
    filesystem.create_dir(fs_path)


def is_within(path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    (path_fs, fs_path), (folder_fs, folder_path) = locate(path), locate(folder)
    return path_fs.equals(folder_fs) and f"{posixpath.normpath(fs_path)}/".startswith(
        f"{posixpath.normpath(folder_path)}/"
    )


def temp_sibling_path(path: str) -> str:
    """Return a unique hidden path next to ``path`` for staging a file until it is fully written."""
    return posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}{DRAFT_SUFFIX}")


def read_text(path: str) -> str | None:
    """Read a small text file, or return None if it doesn't exist."""
    filesystem, fs_path = locate(path)
    if not filesystem.get_file_info(fs_path).is_file:
        return None
    with filesystem.open_input_file(fs_path) as stream:
        return stream.read().decode("utf-8-sig")


def _write_temp_file(filesystem: fs.FileSystem, fs_path: str, text: str) -> str:
    temp_path = temp_sibling_path(fs_path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(text.encode())
    return temp_path


def write_text(path: str, text: str) -> None:
    """Write a small text file atomically. Readers see either the old or the new content."""
    filesystem, fs_path = locate(path)
    filesystem.move(_write_temp_file(filesystem, fs_path, text), fs_path)


def _rename_if_absent(name: str, path: str) -> bool:
    """Rename the sibling file ``name`` to ``path`` via Hadoop, which unlike Arrow doesn't overwrite remote files."""
    spark = SparkSession.active()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    target = hadoop_path(path)
    filesystem = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return not filesystem.exists(target) and filesystem.rename(
        hadoop_path(target.getParent(), name), target
    )


def create_text(path: str, text: str) -> bool:
    """Atomically create a small text file if it doesn't exist, and return whether this call created it.

    Exactly one concurrent call succeeds, provided the storage supports hard links or atomic renames.
    """
    filesystem, fs_path = locate(path)
    temp_path = _write_temp_file(filesystem, fs_path, text)
    try:
        if isinstance(filesystem, fs.LocalFileSystem):
            try:
                os.link(temp_path, fs_path)
                return True
            except OSError as error:
                if error.errno not in _NOT_LINKED:
                    raise
        return _rename_if_absent(posixpath.basename(temp_path), path)
    finally:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)


def read_json(path: str) -> Any:
    """Parse a small JSON file, or return None if it doesn't exist."""
    text = read_text(path)
    return None if text is None else json.loads(text)


def _serialize_json(value: Any) -> str:
    return json.dumps(value, indent=2, default=str) + "\n"


def write_json(path: str, value: Any) -> None:
    write_text(path, _serialize_json(value))


def create_json(path: str, value: Any) -> bool:
    return create_text(path, _serialize_json(value))
