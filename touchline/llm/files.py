"""Write files directly from tasks to any file system that PyArrow supports.

Each task attempt writes to uniquely named hidden files. Only files reported by successful attempts are
published, so failed or speculative tasks never expose partial or duplicate output to readers.
"""

import os
import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import fs

_RENAMING_THREADS = 16


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to a file system and a path within it."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:(//)?", "", uri))
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def list_visible_files(uri: str) -> list[fs.FileInfo]:
    """Recursively list non-hidden files, sorted by path. If ``uri`` is a file, return only that file."""
    filesystem, path = resolve_uri(uri)
    if (file_info := filesystem.get_file_info(path)).is_file:
        return [file_info]
    entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    visible = (
        entry
        for entry in entries
        if not re.search(r"(^|/)[._]", entry.path[len(path) :])
    )
    return sorted(
        (entry for entry in visible if entry.is_file), key=lambda entry: entry.path
    )


class OutputFolder:
    """Output directory for one job. It must not already contain visible files, as nothing is overwritten."""

    def __init__(self, uri: str):
        self._system, self._path = resolve_uri(uri)
        self._system.create_dir(self._path)
        if list_visible_files(uri):
            raise FileExistsError(f"{uri} already holds files")

    def create_hidden(self) -> tuple[str, pa.NativeFile]:
        """Create a hidden file and return its name and output stream."""
        name = f"_attempt-{uuid.uuid4().hex}"
        return name, self._system.open_output_stream(
            f"{self._path}/{name}", buffer_size=2**20
        )

    def publish(self, hidden_names: Sequence[str], final_names: Sequence[str]) -> None:
        """Rename hidden files to their final names."""

        def rename(src: str, dst: str) -> None:
            self._system.move(f"{self._path}/{src}", f"{self._path}/{dst}")

        with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
            list(pool.map(rename, hidden_names, final_names))
