"""Split a byte range of a CSV file into records. This code runs on executors during a load.

Records end with CRLF, LF or CR. In a ``multiline`` file, a quoted line break is part of the field,
so splitting a range requires knowing whether it starts inside a quoted field.
"""

import re
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# A record with a quote still open past this limit is malformed, and its delivery is rejected.
MAX_RECORD_BYTES = 64 << 20

_READ_AHEAD_BYTES = 1 << 14
_QUOTED_PATTERN = rb'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rb'(?:%b"?)?[^,\r\n]*+' % _QUOTED_PATTERN
_RECORD_PATTERN = re.compile(
    rb"(?!\Z)(%b(?:,%b)*+)(?:\r\n|\n|\r|\Z)" % (_FIELD_PATTERN, _FIELD_PATTERN)
)
_CLOSED_FIELDS_PATTERN = re.compile(
    rb'(?:(?:%b"|(?!"))[^,\r\n]*+(?:,|\Z))*+' % _QUOTED_PATTERN
)
_LINE_END_PATTERN = re.compile(rb"\n|\r(?=[^\n])")

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path, which is not percent-encoded, to an Arrow filesystem and path."""
    scheme, host, raw_path = re.fullmatch(
        r"(?s)(?:([\w+.-]+):)?(?://([^/]*))?(.*)", path
    ).groups("")
    scheme = {"": "file", "s3a": "s3"}.get(scheme, scheme)
    return FileSystem.from_uri(f"{scheme}://{host}{quote(raw_path)}")


def find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if not offset:
        return 0
    for start in range(offset - 1, file.size(), _READ_AHEAD_BYTES):
        if line_break := _LINE_END_PATTERN.search(
            file.read_at(_READ_AHEAD_BYTES + 1, start)
        ):
            return start + line_break.end()
    return file.size()


def split_records(
    data: bytes, multiline: bool, starts_in_quotes: bool
) -> tuple[list[bytes], bool]:
    """Return the records that start in ``data`` and whether it ends inside a quoted field.

    ``data`` must consist of complete lines.
    """
    if not multiline:
        return data.splitlines(), False
    records = _RECORD_PATTERN.findall(b'"' + data if starts_in_quotes else data)
    ends_in_quotes = bool(records) and not _CLOSED_FIELDS_PATTERN.fullmatch(records[-1])
    return records[int(starts_in_quotes) :], ends_in_quotes


def read_records(
    file: pa.NativeFile, start: int, end: int, multiline: bool, starts_in_quotes: bool
) -> list[bytes]:
    """Read the records that start in a line-aligned range. The last may extend past ``end``."""
    records, ends_in_quotes = split_records(
        file.read_at(end - start, start), multiline, starts_in_quotes
    )
    if records and ends_in_quotes:
        for chunk in _read_growing_chunks(file, end):
            buffer = records[-1] + chunk
            records[-1] = _RECORD_PATTERN.match(buffer)[1]
            if len(records[-1]) < len(buffer):
                break
            if len(buffer) > MAX_RECORD_BYTES:
                records[-1] = b'"'
                break
    return records


def _read_growing_chunks(file: pa.NativeFile, offset: int) -> Iterator[bytes]:
    chunk_size = _READ_AHEAD_BYTES
    while offset < file.size():
        yield file.read_at(chunk_size, offset)
        offset = offset + chunk_size
        chunk_size = 2 * chunk_size
