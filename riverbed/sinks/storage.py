"""Writing from inside a task to a folder on local or shared storage."""

from __future__ import annotations

from pyarrow import fs


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (``file://``, ``hdfs://``, ``s3://``) and the folder on it, created if missing."""
    system, folder = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    system.create_dir(folder, recursive=True)
    return system, folder.rstrip("/")
