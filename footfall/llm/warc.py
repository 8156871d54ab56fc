"""Parse and serialize WARC records (ISO 28500), and decode the HTTP responses they contain."""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

WARC_VERSION = "WARC/1.1"
# A blank line, which terminates both a record's headers and its content block.
RECORD_SEPARATOR = b"\r\n\r\n"
# Payloads are decompressed in chunks of this size, regardless of their total decompressed size.
CHUNK_BYTES = 16 << 20

_END_OF_HEADERS_RE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_RE = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE_RE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET_RE = re.compile(rb"""charset\s*=\s*["']?\s*([\w.:-]+)""", re.IGNORECASE)
_META_CHARSET_RE = re.compile(rb"<meta\s[^<>]*?" + _CHARSET_RE.pattern, re.IGNORECASE)
_LINE_ENDINGS_RE = re.compile(rb"[\r\n]*")
_GZIP_MAGIC = 0x1F8B
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_ENCODING_OVERRIDES = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "utf-16": "utf-16-le",
    "utf-32": "utf-32-le",
    "punycode": "utf-8",
}


class MalformedRecordError(ValueError):
    """Raised when a record or payload cannot be parsed."""


class Message(NamedTuple):
    """A start line, headers and a body: the structure shared by WARC records and HTTP responses."""

    first_line: str
    headers: Sequence[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, raw: bytes) -> Message:
        head, *body = _END_OF_HEADERS_RE.split(raw, maxsplit=1)
        first_line, *lines = _HEADER_FOLD_RE.sub(
            " ", head.decode(errors="replace")
        ).split("\n")
        fields = (line.partition(":") for line in lines)
        headers = [
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        ]
        return cls(first_line.strip(), headers, b"".join(body))

    def fields(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.headers)}


def parse_record(raw: bytes) -> Message:
    """Parse a WARC record, trimming its body to the declared Content-Length."""
    record = Message.parse(raw)
    length = _parse_content_length(record)
    if length is None:
        raise MalformedRecordError("not a WARC record")
    if len(record.body) < length:
        raise MalformedRecordError("the block is shorter than its Content-Length")
    return record._replace(body=record.body[:length])


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record with its non-empty headers and Content-Length. Writers must append ``RECORD_SEPARATOR``."""
    lines = [
        WARC_VERSION,
        *(f"{name}: {value}" for name, value in headers if value),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + RECORD_SEPARATOR + block


def assemble_records(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the records of a file that is split into chunks at arbitrary offsets.

    Data between records and a truncated final record are also yielded, so they can be reported as malformed.
    """
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while True:
            del buffer[: _LINE_ENDINGS_RE.match(buffer).end()]
            if (end := buffer.find(RECORD_SEPARATOR)) < 0:
                break
            if (
                length := _parse_content_length(Message.parse(buffer[:end]))
            ) is not None:
                end += len(RECORD_SEPARATOR) + length
            if end > len(buffer):
                break
            yield bytes(buffer[:end])
            del buffer[:end]
    if buffer:
        yield bytes(buffer)


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def matches_digest(content: bytes, expected_digest: str | None) -> bool | None:
    """Verify a Base32 or hexadecimal digest. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def decode_payload(
    response: Message, problems: list[str], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[str]:
    """Stream the text of an HTTP response after decoding its transfer encoding, compression and charset.

    If the payload is corrupt, yield as much as can be read and append the errors to ``problems``.
    """
    fields, payload = response.fields(), response.body
    if "chunked" in fields.get(
        "transfer-encoding", ""
    ).lower() and _CHUNK_SIZE_RE.match(payload):
        payload = b"".join(_decode_chunked(payload, problems))
    content_encoding = fields.get("content-encoding", "").lower()
    if content_encoding not in ("", "identity", "gzip", "x-gzip", "deflate"):
        raise MalformedRecordError(f"unsupported content encoding {content_encoding}")
    chunks = (
        [payload]
        if content_encoding in ("", "identity")
        else _decompress(payload, chunk_bytes, problems)
    )
    return _decode_text(
        _coalesce_chunks(chunks, chunk_bytes), fields.get("content-type", ""), problems
    )


def _parse_content_length(record: Message) -> int | None:
    length = record.fields().get("content-length", "")
    return (
        int(length)
        if record.first_line.startswith("WARC/") and re.fullmatch("[0-9]{1,18}", length)
        else None
    )


def _decode_chunked(payload: bytes, problems: list[str]) -> Iterator[bytes]:
    """Decode chunked transfer encoding. After an invalid chunk header, yield the remainder undecoded."""
    offset = 0
    while header := _CHUNK_SIZE_RE.match(payload, offset):
        if not (size := int(header[1], 16)):
            return
        offset = header.end() + size
        yield payload[header.end() : offset]
    remainder = payload[offset:].strip(b"\r\n")
    problems.append(
        "a chunk has a bad header" if remainder else "the final chunk is missing"
    )
    yield remainder


def _decompress(
    payload: bytes, chunk_bytes: int, problems: list[str]
) -> Iterator[bytes]:
    """Decompress all members of a gzip stream, or a "deflate" stream, which servers send with or without a zlib wrapper."""
    magic = int.from_bytes(payload[:2], "big")
    is_wrapped = magic == _GZIP_MAGIC or (
        magic % 31 == 0 and magic >> 8 & 15 == zlib.DEFLATED
    )
    while payload:
        decompressor = zlib.decompressobj(
            zlib.MAX_WBITS | 32 if is_wrapped else -zlib.MAX_WBITS
        )
        while not decompressor.eof:
            try:
                chunk = decompressor.decompress(payload, chunk_bytes)
            except zlib.error:
                problems.append("the compressed payload is corrupt")
                return
            if not chunk and not decompressor.eof:
                problems.append("the compressed payload is cut short")
                return
            payload = decompressor.unconsumed_tail
            yield chunk
        payload = decompressor.unused_data.lstrip(b"\0\r\n")


def _coalesce_chunks(chunks: Iterable[bytes], min_bytes: int) -> Iterator[bytes]:
    """Merge small chunks until they reach ``min_bytes``."""
    buffer = bytearray()
    for chunk in chunks:
        if len(buffer) >= min_bytes and chunk:
            yield bytes(buffer)
            buffer.clear()
        buffer += chunk
    yield bytes(buffer)


def _decode_text(
    chunks: Iterator[bytes], content_type: str, problems: list[str]
) -> Iterator[str]:
    first_chunk = next(chunks)
    charset = _detect_charset(content_type, first_chunk)
    decoder = codecs.getincrementaldecoder(charset)()
    for chunk, next_chunk in pairwise(chain([first_chunk], chunks, [None])):
        state = decoder.getstate()
        try:
            text = decoder.decode(chunk, next_chunk is None)
        except UnicodeError:
            problems.append(f"bytes that are not {charset} were replaced")
            decoder.setstate(state)
            decoder.errors = "replace"
            text = decoder.decode(chunk, next_chunk is None)
        # Other charsets can decode to lone surrogates, which are invalid in UTF-8.
        yield text if charset == "utf-8" else text.encode(errors="replace").decode()


def _detect_charset(content_type: str, payload: bytes) -> str:
    """Detect the charset as browsers do: BOM, then header, then meta tag. Latin-1 is treated as Windows-1252."""
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if payload.startswith(bom):
            return charset
    charset_match = _CHARSET_RE.search(
        content_type.encode()
    ) or _META_CHARSET_RE.search(payload)
    try:
        charset = (
            codecs.lookup(charset_match[1].decode()).name if charset_match else "utf-8"
        )
        b"\xff".decode(charset, "replace")
    except (LookupError, UnicodeError):
        return "utf-8"
    return _ENCODING_OVERRIDES.get(charset, charset)
