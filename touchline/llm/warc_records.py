"""Serialize and parse WARC records (ISO 28500), plain or gzipped. Headers are parsed before the block is read."""

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

# Suffix of an archive's sidecar file: a sparse index of record start offsets, ascending, one per line.
OFFSETS_SUFFIX = ".offsets"

_GZIP_MAGIC = b"\x1f\x8b"

# Gzip header whose "sl" extra field stores the member's compressed and uncompressed sizes, as the standard
# suggests for skipping records. Layout: magic, method, flags, mtime, extra flags, OS, extra field length,
# subfield id, subfield length.
_SKIP_HEADER = struct.pack("<2sBBIBBH2sH", _GZIP_MAGIC, 8, 4, 0, 0, 255, 12, b"sl", 8)
_PAIR, _PAIR_BYTES = "<II", 8

_RECORD_TERMINATOR = b"\r\n\r\n"
_MAX_LINE_BYTES = 2**24

# Maximum number of bytes decompressed past the headers when only the headers are read.
_LOOKAHEAD_BYTES = 512
_CHUNK_BYTES = 2**14


def format_record(headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a WARC record, adding ``Content-Length``. Headers must not contain line breaks."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(
        ["\r\n".join(lines).encode(), _RECORD_TERMINATOR, block, _RECORD_TERMINATOR]
    )


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record into a standalone gzip member with its size stored in the header."""
    deflated = zlib.compress(record, level, -zlib.MAX_WBITS)
    size = len(_SKIP_HEADER) + len(deflated) + 2 * _PAIR_BYTES
    trailer = struct.pack(_PAIR, zlib.crc32(record), len(record))
    return b"".join(
        [_SKIP_HEADER, struct.pack(_PAIR, size, len(record)), deflated, trailer]
    )


class WarcRecord:
    """A WARC record with parsed ``headers``, keyed by lowercase name, and a lazily read content block.

    ``offset`` is the file position of the record, or of the gzip member that contains it.
    """

    def __init__(self, stream: BinaryIO, offset: int):
        self._stream, self.offset = stream, offset
        self.headers: dict[str, str] = {}
        name = ""
        while line := _read_line(stream).rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and name:
                self.headers[name] += " " + line.strip(" \t")
                continue
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            self.headers[name] = (
                f"{self.headers[name]}, {value}" if name in self.headers else value
            )
        if not self.headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        self.unread = int(self.headers["content-length"])

    def read(self, size: int | None = None) -> bytes:
        """Read up to ``size`` bytes of the block, or all remaining bytes by default."""
        size = self.unread if size is None else min(size, self.unread)
        if len(data := self._stream.read(size)) < size:
            raise ValueError("a record is cut off")
        self.unread -= size
        return data


def scan_records(
    file: BinaryIO, start: int = 0, stop: int | None = None
) -> Iterator[WarcRecord]:
    """Yield the records of a seekable file between the record offsets ``start`` and ``stop``.

    Each record is readable only until the iterator advances. Unread blocks are skipped with a seek if the
    file is uncompressed or the gzip member stores its size. Otherwise they are decompressed in chunks and
    discarded.
    """
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    is_gzipped = file.read(2) == _GZIP_MAGIC
    file.seek(start)
    stop = file_size if stop is None else stop
    if is_gzipped:
        while file.tell() < stop:
            yield from _scan_gzip_member(file)
    else:
        while (version := _read_version_line(file)) and (
            offset := file.tell() - len(version)
        ) < stop:
            yield (record := WarcRecord(file, offset))
            file.seek(record.unread, io.SEEK_CUR)
    if file.tell() > file_size:
        raise ValueError("a record is cut off")


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its header section and body, leaving any transfer or content encoding intact."""
    stream = io.BytesIO(block)
    header = b"".join(iter(lambda: (line := stream.readline()).strip() and line, b""))
    return header.decode("latin-1").rstrip(), stream.read()


def _scan_gzip_member(file: BinaryIO) -> Iterator[WarcRecord]:
    offset = file.tell()
    header = file.read(len(_SKIP_HEADER) + _PAIR_BYTES)
    has_sizes = (
        header[:4] == _SKIP_HEADER[:4] and header[12:-_PAIR_BYTES] == _SKIP_HEADER[12:]
    )
    compressed_size, raw_size = (
        struct.unpack(_PAIR, header[-_PAIR_BYTES:]) if has_sizes else (0, 0)
    )
    file.seek(offset)
    member = io.BufferedReader(_GzipMember(file), _LOOKAHEAD_BYTES)
    while _read_version_line(member):
        yield (record := WarcRecord(member, offset))
        if (
            record.unread
            and compressed_size
            and member.tell() + record.unread + len(_RECORD_TERMINATOR) == raw_size
        ):
            file.seek(offset + compressed_size)
            return
        while record.read(_CHUNK_BYTES):
            pass


def _read_line(stream: BinaryIO) -> bytes:
    if not (line := stream.readline(_MAX_LINE_BYTES)).endswith(b"\n"):
        raise ValueError("a record's head is cut off")
    return line


def _read_version_line(stream: BinaryIO) -> bytes:
    """Return the next record's version line, or empty bytes at EOF."""
    while (line := stream.readline(_LOOKAHEAD_BYTES)) in (b"\r\n", b"\n"):
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError("a record does not begin with WARC/")
    return line


class _GzipMember(io.RawIOBase):
    """Lazily decompresses one gzip member. Once it is fully read, the file is positioned right after it."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            if not (
                compressed := self._inflater.unconsumed_tail
                or self._file.read(_CHUNK_BYTES)
            ):
                raise ValueError("a gzip member is cut off")
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
