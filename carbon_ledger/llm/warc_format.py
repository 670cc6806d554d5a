"""Encode and decode WARC records in Zstandard archives (ISO 28500; IIPC, "Zstandard Compression for WARC Files").

An archive may start with a skippable frame containing an optionally compressed dictionary. Each subsequent frame
contains exactly one record, so records can be read independently and a corrupt record does not affect the others.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

# Magic numbers for standard frames, skippable frames and the dictionary frame.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_HEADER_LINE = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):(.*)")
_HEADER_TERMINATOR = b"\r\n\r\n"
_RECORD_START = b"WARC/"
_SEARCH_BUFFER_BYTES = 2**16


class CorruptArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A parsed WARC record: its frame offset, plus either headers (lowercase keys) and content block or an `error`."""

    offset: int
    headers: Mapping[str, str] = field(default_factory=dict)
    block: bytes = b""
    error: str | None = None

    def split_block(self) -> tuple[bytes, bytes]:
        """Split the block into the HTTP status line and headers (empty for non-HTTP blocks) and the payload."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return b"", self.block
        http_headers, _, payload = self.block.partition(_HEADER_TERMINATOR)
        return http_headers, payload


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_digest(header_value: str) -> tuple[str, bytes]:
    """Parse a base32 or hex digest header into (algorithm, digest). The digest is empty for unknown algorithms."""
    algorithm, _, value = header_value.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    value = value.rstrip("=")
    if algorithm not in _DIGEST_ALGORITHMS:
        return algorithm, b""
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise CorruptArchiveError(f"malformed digest {header_value!r}") from error


def encode_dictionary_frame(dictionary: bytes) -> bytes:
    """Encode an archive's leading dictionary frame. Return empty bytes if there is no dictionary."""
    compressed = zstandard.compress(dictionary)
    return (
        struct.pack("<II", _DICTIONARY_MAGIC, len(compressed)) + compressed
        if dictionary
        else b""
    )


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """A record with the given headers and its `Content-Length`, not yet compressed."""
    lines = [
        _VERSIONS[-1],
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(
        ["\r\n".join(lines).encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Decode and validate a seekable archive, keeping one record in memory at a time.

    Invalid records and undecodable frames are yielded as errors and skipped. A corrupt frame's declared lengths may
    also be wrong, so reading resumes at the first record found after the frame's first byte.
    """
    decoder = zstandard.ZstdDecompressor()
    while True:
        offset = stream.tell()
        try:
            if not (frame := _read_next_frame(stream, max_record_bytes)):
                return
            magic = int.from_bytes(frame[:4], "little")
            if magic == _FRAME_MAGIC:
                yield _record(offset, _decompress(frame, decoder, max_record_bytes))
            elif magic == _DICTIONARY_MAGIC and offset == 0:
                decoder = _create_decompressor(frame[8:], max_record_bytes)
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            yield Record(offset, error=str(error))
            stream.seek(_find_next_record_offset(stream, offset + 1, decoder))


def _find_next_record_offset(
    stream: BinaryIO, start: int, decoder: zstandard.ZstdDecompressor
) -> int:
    """Return the offset of the first frame at or after `start` whose content begins with `WARC/`, or the EOF offset."""
    magic = _FRAME_MAGIC.to_bytes(4, "little")
    while True:
        stream.seek(start)
        data = stream.read(_SEARCH_BUFFER_BYTES)
        for match in re.finditer(re.escape(magic), data):
            stream.seek(start + match.start())
            with suppress(zstandard.ZstdError), decoder.stream_reader(
                stream, closefd=False
            ) as reader:
                if reader.read(len(_RECORD_START)) == _RECORD_START:
                    return start + match.start()
        if len(data) < _SEARCH_BUFFER_BYTES:
            return start + len(data)
        start += len(data) - len(magic) + 1


def _read_next_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read the next frame, using its block headers to find the end without decompressing."""
    frame = bytearray(stream.read(1))

    def consume(num_bytes: int) -> bytes:
        if len(frame) + num_bytes > max_bytes:
            raise CorruptArchiveError(f"a frame exceeds {max_bytes} bytes")
        if len(data := stream.read(num_bytes)) < num_bytes:
            raise CorruptArchiveError("the archive ends within a frame")
        frame.extend(data)
        return data

    if not frame:
        return b""
    consume(3)
    magic = int.from_bytes(frame, "little")
    if magic in _SKIPPABLE_MAGIC_RANGE:
        consume(int.from_bytes(consume(4), "little"))
    elif magic == _FRAME_MAGIC:
        has_checksum = consume(1)[0] & 4
        consume(zstandard.frame_header_size(bytes(frame)) - len(frame))
        is_last = False
        while not is_last:
            header = int.from_bytes(consume(3), "little")
            is_last = header & 1
            is_rle_block = header >> 1 & 3 == 1
            size = header >> 3
            consume(1 if is_rle_block else size)
        consume(4 if has_checksum else 0)
    else:
        raise CorruptArchiveError("no Zstandard frame starts here")
    return bytes(frame)


def _create_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dictionary[:4], "little") == _FRAME_MAGIC:
        dictionary = _decompress(dictionary, zstandard.ZstdDecompressor(), max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decompress(
    frame: bytes, decoder: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress a frame, enforcing `max_bytes` without trusting the declared content size."""
    content = bytearray()
    for chunk in decoder.read_to_iter(frame):
        content += chunk
        if len(content) > max_bytes:
            raise CorruptArchiveError(f"a record exceeds {max_bytes} bytes")
    return bytes(content)


def _record(offset: int, content: bytes) -> Record:
    try:
        raw_headers, _, body = content.partition(_HEADER_TERMINATOR)
        headers = _parse_headers(raw_headers)
        length = headers["content-length"]
        if (
            not re.fullmatch(r"[0-9]{1,18}", length)
            or body[int(length) :] != _HEADER_TERMINATOR
        ):
            raise CorruptArchiveError(
                f"the frame does not hold one block of Content-Length {length}"
            )
        record = Record(offset, headers, body[: int(length)])
        _check_digests(record)
        return record
    except CorruptArchiveError as error:
        return Record(offset, error=str(error))


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse WARC headers, unfolding continuation lines and joining the values of repeated fields with commas."""
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS:
        raise CorruptArchiveError(f"unknown version line {version[:40]!r}")
    headers = {}
    for line in lines:
        if not (match := _HEADER_LINE.fullmatch(line)):
            raise CorruptArchiveError(f"malformed header line {line[:40]!r}")
        name, value = match[1].lower(), match[2].strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in _MANDATORY_HEADERS if not headers.get(name)]:
        raise CorruptArchiveError(f"missing header {', '.join(missing)}")
    return headers


def _check_digests(record: Record) -> None:
    headers = record.headers
    has_payload = (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    payload = record.split_block()[1] if has_payload else None
    content_by_header = {
        "warc-block-digest": record.block,
        "warc-payload-digest": payload,
    }
    for name, content in content_by_header.items():
        algorithm, expected = parse_digest(headers.get(name, ""))
        if (
            expected
            and content is not None
            and hashlib.new(algorithm, content).digest() != expected
        ):
            raise CorruptArchiveError(f"{name} does not match")
