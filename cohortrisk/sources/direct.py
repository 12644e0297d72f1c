"""Direct file access from tasks, for byte ranges and file names that Spark's readers do not expose.

Requires a file system supported by ``pyarrow.fs``: a shared mount, HDFS, S3, GCS or Azure.
"""

import re
import urllib.parse

import pyarrow as pa
from pyarrow.fs import FileSystem


def to_arrow_uri(path: str) -> str:
    """Convert a fully qualified Hadoop path to a ``pyarrow.fs`` URI."""
    return re.sub(r"\As3[an]:", "s3:", urllib.parse.quote(path, safe=":/@"))


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified path to its Arrow file system and the path within it."""
    return FileSystem.from_uri(to_arrow_uri(path))


def open_file(path: str) -> pa.NativeFile:
    fs, fs_path = resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def reaches(path: str) -> bool:
    """Return whether tasks can directly access the file system of a fully qualified path."""
    try:
        resolve_filesystem(path)
    except (pa.ArrowException, OSError):
        return False
    return True
