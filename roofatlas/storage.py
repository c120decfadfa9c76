"""File system operations that Spark's readers and writers do not provide.

They take fully qualified locations (see `qualify_path`) on any file system that Spark supports. If PyArrow also
supports the file system, they work on executors too (see `is_executor_accessible`).
"""

import io
import json
import posixpath
import re
import uuid
from collections.abc import Iterable

from pyarrow import ArrowException, fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from roofatlas.hadoop_files import HadoopFileSystem

# Matches the scheme and authority (host) at the start of a URI.
SCHEME_AUTHORITY_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?"
_WRITE_BUFFER_BYTES = 1 << 16

_file_systems: dict[str, tuple[fs.FileSystem | HadoopFileSystem, str]] = {}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, using Spark's default file system if it has no scheme."""
    path = str(path).rstrip("/")
    if re.match(SCHEME_AUTHORITY_PATTERN, path):
        return path
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return f"file://{posixpath.abspath(path)}"
    if not posixpath.isabs(path):
        raise ValueError(f"{path!r} must be an absolute path on {default_fs}")
    return default_fs.rstrip("/") + path


def shared(spark: SparkSession, path: str) -> str:
    """Qualify a path that executors write to. On a cluster, a shared mount needs an explicit ``file://`` scheme."""
    location = qualify_path(spark, path)
    is_implicitly_local = location.startswith("file:") and not str(path).startswith(
        "file:"
    )
    if is_implicitly_local and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"{path!r} would be a different folder on each machine; give its scheme"
        )
    return location


def strip_scheme_and_host(location: str) -> str:
    """Return the normalized path of `location`, without its scheme and host."""
    return posixpath.normpath(
        re.sub(SCHEME_AUTHORITY_PATTERN, "", location) + "/"
    ).rstrip("/")


def resolve(location: str) -> tuple[fs.FileSystem | HadoopFileSystem, str]:
    """Return the file system for `location` and the path within it."""
    base_uri = re.match(SCHEME_AUTHORITY_PATTERN, location)[0]
    if base_uri not in _file_systems:
        try:
            _file_systems[base_uri] = fs.FileSystem.from_uri(
                base_uri.replace("s3a:", "s3:") + "/"
            )
        except (ArrowException, OSError):
            _file_systems[base_uri] = HadoopFileSystem(), base_uri
    filesystem, root = _file_systems[base_uri]
    if isinstance(filesystem, HadoopFileSystem) and TaskContext.get():
        raise OSError(f"A task needs {location}, but PyArrow cannot open that store")
    return filesystem, root.rstrip("/") + strip_scheme_and_host(location)


def is_executor_accessible(location: str) -> bool:
    """Return whether executors can access `location` through this module, not just Spark's readers and writers."""
    return not isinstance(resolve(location)[0], HadoopFileSystem)


def exists(location: str) -> bool:
    filesystem, path = resolve(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def file_fingerprints(locations: Iterable[str]) -> list[str]:
    """Return a fingerprint for each file, built from its path, size and modification time."""
    file_infos = (
        filesystem.get_file_info(path) for filesystem, path in map(resolve, locations)
    )
    return [f"{info.path} {info.size} {info.mtime_ns}" for info in file_infos]


def _list_entries(folder: str, kind: fs.FileType) -> list[str]:
    filesystem, path = resolve(folder)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(entry.base_name for entry in entries if entry.type == kind)


def file_names(folder: str) -> list[str]:
    """List the files directly in `folder`, including empty and hidden ones. A missing folder gives an empty list."""
    return _list_entries(folder, fs.FileType.File)


def folder_names(folder: str) -> list[str]:
    return _list_entries(folder, fs.FileType.Directory)


def read_text(location: str) -> str:
    filesystem, path = resolve(location)
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read().decode(errors="replace")


def read_first_line(location: str) -> str:
    filesystem, path = resolve(location)
    with io.TextIOWrapper(
        filesystem.open_input_stream(path), encoding="utf-8-sig", errors="replace"
    ) as stream:
        return stream.readline().rstrip("\n")


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat `location` as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def write_atomic(location: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically, so that an interrupted or retried write never leaves a partial file at `location`."""
    filesystem, path = resolve(location)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, path)


def move(source: str, target: str) -> None:
    """Move a completed file to `target` on the same file system, creating parent folders as needed."""
    filesystem, path = resolve(target)
    filesystem.create_dir(posixpath.dirname(path))
    filesystem.move(resolve(source)[1], path)


def write_json(location: str, value: object) -> None:
    write_atomic(location, [json.dumps(value, indent=1).encode(), b"\n"])
