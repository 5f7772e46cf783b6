"""Encode and decode Zstandard WARC files: a dictionary frame followed by one frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic number and header layout of the skippable frame that stores the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER, _HEADER_BYTES = "<II", 8

# ISO 28500 requirements for all records, and the record types that don't require a target URI.
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_TYPES_WITHOUT_TARGET_URI = ("warcinfo", "metadata")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")

BLANK_LINE = b"\r\n\r\n"

# Guards against decompression bombs: a chunk of this size expands to at most about 130 MB.
_READ_CHUNK_BYTES = 4096


class DamagedArchive(ValueError):
    """Raised when an archive or record is corrupt or malformed."""


class Record(NamedTuple):
    """A parsed record: WARC headers keyed by lowercase name, and the block minus HTTP headers."""

    headers: dict[str, str]
    payload: bytes


def sha1_base32(content: bytes) -> str:
    """Return the base32 SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the content length and block digest headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])


def write_frames(
    sink: BinaryIO, records: Iterable[bytes], dictionary: bytes, level: int
) -> None:
    """Write the dictionary, if non-empty, followed by one checksummed frame per record."""
    if dictionary:
        compressed = zstandard.compress(dictionary)
        sink.write(
            struct.pack(_SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(compressed))
            + compressed
        )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        level, dict_data=zstd_dict, write_checksum=True
    )
    for record in records:
        sink.write(compressor.compress(record))


class FrameReader:
    """Streams decompressed frames from a file. ``offset`` is the current frame's byte offset."""

    def __init__(self, source: BinaryIO, max_bytes: int):
        self.offset = 0
        self._source, self._max_bytes = source, max_bytes
        self._unread, self._taken = b"", 0

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        while header := self._begin_frame():
            magic, size = struct.unpack(
                _SKIPPABLE_HEADER, header.ljust(_HEADER_BYTES, b"\0")
            )
            try:
                if magic >> 4 != DICTIONARY_MAGIC >> 4:
                    yield self._decode(decompressor, header)
                elif magic == DICTIONARY_MAGIC:
                    decompressor = zstandard.ZstdDecompressor(self._dictionary(size))
                else:
                    self._skippable_content(size)
            except zstandard.ZstdError as error:
                raise DamagedArchive(f"undecodable frame: {error}") from error

    def _begin_frame(self) -> bytes:
        self.offset = self._taken - len(self._unread)
        return self._read(_HEADER_BYTES)

    def _read(self, size: int) -> bytes:
        if len(self._unread) < size:
            chunk = self._source.read(size - len(self._unread))
            self._unread, self._taken = self._unread + chunk, self._taken + len(chunk)
        content, self._unread = self._unread[:size], self._unread[size:]
        return content

    def _skippable_content(self, size: int) -> bytes:
        if size > self._max_bytes or len(content := self._read(size)) < size:
            raise DamagedArchive("truncated or oversized skippable frame")
        return content

    def _dictionary(self, size: int) -> zstandard.ZstdCompressionDict:
        content = self._skippable_content(size)
        if content.startswith(zstandard.FRAME_HEADER):
            if zstandard.frame_content_size(content) > self._max_bytes:
                raise DamagedArchive("oversized dictionary")
            content = zstandard.decompress(content, self._max_bytes)
        return zstandard.ZstdCompressionDict(content)

    def _decode(self, decompressor: zstandard.ZstdDecompressor, header: bytes) -> bytes:
        decoder = decompressor.decompressobj()
        content = bytearray(decoder.decompress(header))
        while not decoder.eof:
            if not (chunk := self._read(_READ_CHUNK_BYTES)):
                raise DamagedArchive("truncated frame")
            content += decoder.decompress(chunk)
            if len(content) > self._max_bytes:
                raise DamagedArchive(f"record of more than {self._max_bytes} bytes")
        self._unread = decoder.unused_data + self._unread
        return bytes(content)


def parse_record(frame: bytes) -> Record:
    """Parse a frame, validating that it holds exactly one well-formed record with valid digests."""
    raw_headers, separator, body = frame.partition(BLANK_LINE)
    if not separator:
        raise DamagedArchive("header without an end")
    headers = _parse_headers(raw_headers)
    length = int(headers["content-length"])
    block = payload = body[:length]
    if body[length:] != BLANK_LINE:
        raise DamagedArchive("content length does not match the frame")
    if headers.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(BLANK_LINE)[2]
    _check_digest(headers, "warc-block-digest", block)
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers["warc-type"] != "revisit" and not is_partial:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, payload)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS:
        raise DamagedArchive("unknown version line")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if not name or not colon or (name in headers and name in _MANDATORY_FIELDS):
            raise DamagedArchive("malformed or repeated field")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    requires_target_uri = headers.get("warc-type") not in _TYPES_WITHOUT_TARGET_URI
    for name in _MANDATORY_FIELDS + ("warc-target-uri",) * requires_target_uri:
        if not headers.get(name):
            raise DamagedArchive(f"missing {name}")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise DamagedArchive("malformed content-length")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise DamagedArchive("malformed warc-date")
    return headers


def _check_digest(headers: Mapping[str, str], field: str, content: bytes) -> None:
    algorithm, _, expected_digest = headers.get(field, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        )
        if expected_digest.rstrip("=") not in encoded_digests:
            raise DamagedArchive(f"wrong {field}")
