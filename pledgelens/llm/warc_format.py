"""Encode and decode WARC 1.1 records, following the IIPC "Zstandard Compression for WARC Files" specification.

A file may begin with a skippable frame containing a raw or compressed dictionary. Each remaining frame is one record.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

DICTIONARY_BYTES = 32 << 10
LEVEL = 3

# Magic numbers of a Zstandard frame, of skippable frames, and of the skippable frame that holds the dictionary.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10


@dataclass
class Record:
    """A WARC record parsed from one frame. Field names are lowercase; ``problem`` holds the error, if any."""

    offset: int
    fields: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    problem: str | None = None


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting fields set to None and adding the block length and digest."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    lines = [
        _VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on sample records, returning None if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=8, level=LEVEL
        )
    except zstandard.ZstdError:
        return None


def write_archive(
    stream: BinaryIO,
    records: Iterable[bytes],
    dictionary: zstandard.ZstdCompressionDict | None,
) -> int:
    """Write the dictionary, if any, followed by one frame per record. Return the number of records written."""
    if dictionary is not None:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        stream.write(
            struct.pack("<II", _DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(
        level=LEVEL, dict_data=dictionary, write_checksum=True
    )
    count = 0
    for count, record in enumerate(records, 1):
        stream.write(compressor.compress(record))
    return count


def read_archive(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable stream, holding one frame in memory at a time.

    Undecodable bytes yield a single record with ``problem`` set, and reading resumes at the next frame.
    """
    file_size = stream.seek(0, 2)
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < file_size:
        stream.seek(offset)
        magic, length = struct.unpack("<II", stream.read(8).ljust(8, b"\0"))
        try:
            if magic in _SKIPPABLE_MAGICS:
                end = offset + 8 + length
                if end > file_size:
                    raise zstandard.ZstdError("the file ends within a skippable frame")
                if offset == 0 and magic == _DICTIONARY_MAGIC:
                    decompressor = zstandard.ZstdDecompressor(
                        dict_data=_load_dictionary(stream.read(length))
                    )
            else:
                content, end = _read_frame(stream, offset, decompressor)
                yield _parse_record(content, offset)
        except zstandard.ZstdError as error:
            yield Record(offset, problem=f"undecodable frame: {error}")
            end = _find_next_frame(stream, offset + 1, file_size)
        offset = end


def split_message(
    message: bytes,
) -> tuple[str, list[tuple[str, str | None]], bytes | None]:
    """Split a WARC or HTTP message into its start line, header fields and body.

    A header line without a colon has the value None. The body is None if no blank line terminates the header.
    """
    header, separator, body = message.partition(_BLANK_LINE)
    start_line, *lines = _LINE_FOLD_PATTERN.sub(
        " ", header.decode("utf-8", "replace")
    ).split("\r\n")
    parts = (line.partition(":") for line in lines)
    fields = [
        (name.lower(), value.strip() if colon else None) for name, colon, value in parts
    ]
    return start_line, fields, body if separator else None


def parse_digest(digest_field: str) -> tuple[str, bytes] | None:
    """Parse a hex or Base32 digest field into (algorithm, digest), returning None if malformed or unsupported."""
    label, _, value = digest_field.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm in _DIGEST_ALGORITHMS:
        for decode in (
            bytes.fromhex,
            lambda text: base64.b32decode(text + "=" * (-len(text) % 8), casefold=True),
        ):
            try:
                digest = decode(value)
            except ValueError:
                continue
            if len(digest) == hashlib.new(algorithm).digest_size:
                return algorithm, digest
    return None


def has_digest_mismatch(digest_field: str | None, content: bytes) -> bool:
    """Return True if the digest field can be parsed and does not match ``content``."""
    expected = parse_digest(digest_field) if digest_field else None
    return (
        expected is not None
        and hashlib.new(expected[0], content).digest() != expected[1]
    )


def _load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    if content.startswith(struct.pack("<I", _FRAME_MAGIC)):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)


def _read_frame(
    stream: BinaryIO, offset: int, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    stream.seek(offset)
    frame = decompressor.decompressobj()
    parts = []
    while not frame.eof:
        chunk = stream.read(_READ_BYTES)
        if not chunk:
            raise zstandard.ZstdError("the file ends within a frame")
        parts.append(frame.decompress(chunk))
    return b"".join(parts), stream.tell() - len(frame.unused_data)


def _find_next_frame(stream: BinaryIO, offset: int, file_size: int) -> int:
    magic = struct.pack("<I", _FRAME_MAGIC)
    for start in range(offset, file_size, _READ_BYTES):
        stream.seek(start)
        index = stream.read(_READ_BYTES + len(magic) - 1).find(magic)
        if index >= 0:
            return start + index
    return file_size


def _parse_record(content: bytes, offset: int) -> Record:
    version, headers, body = split_message(content)
    if version not in _VERSIONS:
        return Record(offset, problem="no WARC version line")
    fields = {name: value for name, value in headers if value is not None}
    if body is None or any(value is None for _, value in headers):
        return Record(offset, fields, problem="malformed header")
    block = body.removesuffix(_BLANK_LINE)
    return Record(
        offset,
        fields,
        block,
        _validate_record(fields, block, closed=len(block) < len(body)),
    )


def _validate_record(fields: dict[str, str], block: bytes, closed: bool) -> str | None:
    for name in (*_MANDATORY_FIELDS, *_FIELDS_BY_TYPE.get(fields.get("warc-type"), ())):
        if not fields.get(name):
            return f"missing field {name}"
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        return "malformed warc-date"
    if not closed:
        return "the record does not end with a blank line"
    if fields["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        return f"content-length is {fields['content-length']}, but the block has {len(block)} bytes"
    if has_digest_mismatch(fields.get("warc-block-digest"), block):
        return "the block does not match its digest"
    return None
