"""Binary file I/O for Spark tasks on any file system PyArrow supports: a shared mount, HDFS, S3 or GCS.

Pass folders as full URIs, because Spark resolves a bare path against its default file system while PyArrow treats
it as local.
"""

from __future__ import annotations

import posixpath
import re
import uuid

import pyarrow as pa
import xxhash
from pyarrow import fs


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(folder)
    return file_system.open_input_file(posixpath.join(path, name))


class AtomicFileWriter:
    """Writes to a temporary file and, on success, moves it to a ``name`` that includes its content hash.

    A retried or speculative task therefore never changes a file that another attempt has already reported.
    """

    def __init__(self, folder: str, stem: str, suffix: str) -> None:
        self._file_system, self._folder = _resolve_filesystem(folder)
        self._stem, self._suffix = stem, suffix
        self._draft = posixpath.join(self._folder, f".{stem}-{uuid.uuid4().hex}.draft")
        self._content = xxhash.xxh3_64()
        self.size = 0
        self.name = ""

    def __enter__(self) -> AtomicFileWriter:
        self._file_system.create_dir(self._folder)
        self._stream = self._file_system.open_output_stream(
            self._draft, compression=None
        )
        return self

    def append(self, data: bytes) -> tuple[int, int]:
        """Append ``data`` and return its offset and length."""
        self._stream.write(data)
        self._content.update(data)
        self.size += len(data)
        return self.size - len(data), len(data)

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self._stream.close()
        if exc_type:
            self._file_system.delete_file(self._draft)
        else:
            self.name = f"{self._stem}-{self._content.hexdigest()}{self._suffix}"
            self._file_system.move(self._draft, posixpath.join(self._folder, self.name))


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    # Hadoop uses the s3a scheme, but PyArrow expects s3.
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))
