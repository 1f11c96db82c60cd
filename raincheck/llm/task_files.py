"""Binary files that tasks write and read themselves, on a mounted folder, HDFS or an object store."""

import mmap
import os
import shutil
import tempfile
import uuid
from urllib.parse import urlsplit

from pyarrow import fs


def write_atomically(path: str, content: bytes) -> None:
    """Create a file that readers see whole or not at all. A task that is run again replaces its own."""
    system, name = _resolve_filesystem(path)
    folder = name.rpartition("/")[0]
    draft = f"{folder}/.draft-{uuid.uuid4().hex}"
    system.create_dir(folder)
    with system.open_output_stream(draft, compression=None) as stream:
        stream.write(content)
    system.move(draft, name)


def read_range(path: str, offset: int, size: int) -> bytes:
    """Some bytes of a file; fewer if it ends early."""
    system, name = _resolve_filesystem(path)
    with system.open_input_file(name) as file:
        return file.read_at(size, offset)


def memory_map(path: str) -> mmap.mmap:
    """Map a file for reading. A remote one is mapped through a nameless copy that goes with the mapping."""
    system, name = _resolve_filesystem(path)
    if isinstance(system, fs.LocalFileSystem):
        with open(name, "rb") as file:
            return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    with system.open_input_stream(
        name, compression=None
    ) as source, tempfile.TemporaryFile() as copy:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return mmap.mmap(copy.fileno(), 0, access=mmap.ACCESS_READ)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(path).scheme
    if not scheme:
        return fs.LocalFileSystem(), os.path.abspath(path)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
