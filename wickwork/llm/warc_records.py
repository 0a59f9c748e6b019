"""Encode and decode WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

READ_BYTES = 1 << 16
MAX_HEADER_BYTES = 1 << 26
CRLF = b"\r\n"
HEADER_TERMINATOR = b"\r\n\r\n"

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(Exception):
    """Raised when a record's framing is invalid. The argument is the fault code."""


def compute_labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding its digest and length and omitting None fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    header = CRLF.join([b"WARC/1.1", *lines])
    return zlib.compress(
        b"".join([header, HEADER_TERMINATOR, block, HEADER_TERMINATOR]),
        wbits=_GZIP_WBITS,
    )


def decode_records(file: BinaryIO, read_bytes: int = READ_BYTES) -> Iterator[dict]:
    """Yield an archive's records in order, holding one in memory at a time.

    Each has ``offset``, ``fields`` (with lowercase names), ``http_fields``, ``payload`` and
    ``fault``, which is None for a valid record. A framing error yields only ``offset`` and
    ``fault``, and reading resumes at the next gzip member that contains a record.
    """
    reader = _GzipMemberReader(file, read_bytes)
    resyncing = False
    while (offset := reader.open_next()) is not None:
        try:
            yield {"offset": offset, **_read_record(reader)}
            resyncing = False
        except CorruptRecordError as error:
            if not resyncing:
                yield {"offset": offset, "fault": error.args[0]}
            resyncing = True
            reader.search_from(offset + 1)


class _GzipMemberReader:
    """Decompresses consecutive gzip members incrementally, on demand."""

    def __init__(self, file: BinaryIO, read_bytes: int):
        self._file, self._read_bytes = file, read_bytes
        self._packed = b""
        self._plain = bytearray()
        self._inflater = None

    def open_next(self) -> int | None:
        """Open the next member and return its offset, or None at the end of the file."""
        self._packed = self._packed or self._file.read(self._read_bytes)
        self._plain, self._inflater = bytearray(), zlib.decompressobj(_GZIP_WBITS)
        return self._file.tell() - len(self._packed) if self._packed else None

    def search_from(self, offset: int) -> None:
        self._file.seek(offset)
        buffer = b""
        while _GZIP_MAGIC not in buffer and (
            chunk := self._file.read(self._read_bytes)
        ):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        self._packed = b"".join(buffer.partition(_GZIP_MAGIC)[1:])

    def read_header(self) -> bytes:
        while (end := self._plain.find(HEADER_TERMINATOR)) < 0:
            if len(self._plain) > MAX_HEADER_BYTES or not self._inflate():
                raise CorruptRecordError("bad_header")
        return self.read(end + len(HEADER_TERMINATOR))

    def read(self, size: int) -> bytes:
        """Read the next ``size`` bytes, or fewer if the member ends first."""
        while len(self._plain) < size and self._inflate():
            pass
        content = bytes(memoryview(self._plain)[:size])
        del self._plain[:size]
        return content

    def _inflate(self) -> bool:
        inflater = self._inflater
        if inflater.eof:
            return False
        compressed = self._packed or self._file.read(self._read_bytes)
        try:
            decompressed = inflater.decompress(compressed, self._read_bytes)
        except zlib.error:
            raise CorruptRecordError("bad_gzip") from None
        if not compressed and not decompressed:
            raise CorruptRecordError("truncated")
        self._plain += decompressed
        self._packed = (
            inflater.unused_data if inflater.eof else inflater.unconsumed_tail
        )
        return True


def _read_record(reader: _GzipMemberReader) -> dict:
    header = reader.read_header()
    fields = _parse_header_fields(header)
    length = fields.get("content-length", "")
    if not header.startswith(b"WARC/") or not length.isdecimal() or len(length) > 18:
        raise CorruptRecordError("bad_header")
    block = reader.read(int(length))
    if reader.read(len(HEADER_TERMINATOR) + 1) != HEADER_TERMINATOR:
        raise CorruptRecordError("bad_length")

    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(HEADER_TERMINATOR)
    has_full_payload = (
        fields.get("warc-type") != "revisit" and "warc-truncated" not in fields
    )
    fault = None
    if not _digest_matches(fields.get("warc-block-digest"), block):
        fault = "bad_block_digest"
    elif has_full_payload and not _digest_matches(
        fields.get("warc-payload-digest"), payload
    ):
        fault = "bad_payload_digest"
    http_fields = _parse_header_fields(http_header)
    return {
        "fields": fields,
        "http_fields": http_fields,
        "payload": payload,
        "fault": fault,
    }


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line, unfolding continuation lines."""
    text = header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    lines = (line.partition(":") for line in text.split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in lines}


def _digest_matches(expected: str | None, content: bytes) -> bool:
    """Check content against a digest such as ``sha1:<base32 or hex>``. A missing digest passes."""
    if expected is None:
        return True
    algorithm, _, encoded_digest = expected.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return encoded_digest.rstrip("=") in (base32_digest, digest.hex())
