"""Read WARC files, derive metadata and plain-text records from their responses, and write the results as WARC.

All three steps use DataFrames with one WARC record per row. Only very large uncompressed files need a shuffle.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import warc
from footfall.llm.batches import flat_map_rows
from footfall.llm.frames import repartition_if_small
from footfall.llm.markup import (
    BLOCK_TAGS,
    parse_attributes,
    collapse_whitespace,
    decode_entities,
    normalize_text,
    realign_chunks,
    tokenize_html,
)
from footfall.runtime import spread

MAX_WHOLE_FILE_BYTES = 64 << 20

_HTML_TYPES = ("text/html", "application/xhtml+xml")
# Maps each HTML tag to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "form": "action",
    "img": "src",
    "link": "href",
}


class DerivativeRecord(NamedTuple):
    """An output row of :func:`build_derivatives`."""

    warc_type: str
    record_id: str
    refers_to: str | None
    target_uri: str | None
    warc_date: str | None
    block_digest: str
    source_payload_digest: str | None
    source_digests_match: bool | None
    problem: str | None
    record: bytes


_DERIVATIVE_SCHEMA = ", ".join(
    f"{name} {'boolean' if name == 'source_digests_match' else 'string'}"
    for name in DerivativeRecord._fields
)


def read_archives(
    spark: SparkSession, path: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the WARC files in a directory or glob into rows of ``file`` and binary ``record``.

    Record boundaries depend on the declared lengths, so each file is assembled by a single task. ``.gz`` files
    are streamed, and uncompressed files of up to ``whole_file_bytes`` are loaded whole. Larger files are read
    in splits and reordered by a sort that can spill to disk, so there is no limit on file size.
    """
    file_column = "_metadata.file_path as file"
    is_gzipped = "_metadata.file_name like '%.gz'"
    is_large = f"_metadata.file_size > {whole_file_bytes}"

    def read_chunks(separator: bytes, file_filter: str) -> DataFrame:
        rows = spark.read.text(
            path, lineSep=separator.decode(), recursiveFileLookup=True
        ).where(file_filter)
        order_columns = (
            "_metadata.file_block_start as part",
            "monotonically_increasing_id() as line",
        )
        return rows.selectExpr(
            file_column,
            f"concat(x'{separator.hex()}', binary(value)) as piece",
            *order_columns,
        )

    small_files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).where(
        f"not ({is_gzipped} or {is_large})"
    )
    lines = spread(read_chunks(b"\n", f"{is_large} and not {is_gzipped}"), "file")
    streams = read_chunks(
        warc.RECORD_SEPARATOR, is_gzipped
    ), lines.sortWithinPartitions("file", "part", "line")
    scans = small_files.selectExpr(file_column, "content"), *(
        chunks.select("file", "piece") for chunks in streams
    )
    return reduce(
        DataFrame.union,
        (
            flat_map_rows(scan, _assemble_file_records, "file string, record binary")
            for scan in scans
        ),
    )


def write_archives(
    records: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write the ``record`` column to a new directory, one WARC file per partition."""
    lines = records.selectExpr("string(record)").dropna()
    lines.write.text(
        output_dir, compression=compression, lineSep=warc.RECORD_SEPARATOR.decode()
    )


def build_derivatives(
    records: DataFrame, piece_bytes: int = warc.CHUNK_BYTES
) -> DataFrame:
    """Build a ``metadata`` record for each response in ``record``, plus a ``conversion`` record for text responses.

    The metadata record is JSON containing the source's WARC and HTTP headers in their original order, its
    declared digests and their verification result, and the page title, meta tags and links. The conversion
    record contains all visible text, one block per line. Both reference the source through ``WARC-Refers-To``,
    and the metadata references the conversion through ``WARC-Concurrent-To``. A payload that decodes to more
    than ``piece_bytes`` is split into segments of about that size, with every segment after the first emitted
    as a ``continuation`` record. The output columns are the fields of :class:`DerivativeRecord`.

    Record IDs are derived from the source, so task retries, reruns and duplicate rows produce identical records.
    Null rows, other record types and other columns are ignored. An unparseable record produces only a metadata
    record with the error in ``problem``. A corrupt payload is converted as far as it can be read; its metadata
    and last segment report the error, and that segment is marked ``WARC-Truncated``.
    """
    sources = repartition_if_small(records.selectExpr("binary(record) as record"))
    return flat_map_rows(
        sources, partial(_derive_partition, piece_bytes), _DERIVATIVE_SCHEMA
    )


def _assemble_file_records(
    pieces: Iterator[tuple[str, bytes]],
) -> Iterator[tuple[str, bytes]]:
    for file, rows in groupby(pieces, itemgetter(0)):
        yield from (
            (file, record) for record in warc.assemble_records(map(itemgetter(1), rows))
        )


def _derive_partition(
    piece_bytes: int, records: Iterator[tuple[bytes | None]]
) -> Iterator[DerivativeRecord]:
    return (
        row
        for (raw,) in records
        if raw is not None
        for row in _derive_from_record(raw, piece_bytes)
    )


def _derive_from_record(raw: bytes, piece_bytes: int) -> Iterator[DerivativeRecord]:
    source, metadata, text_chunks, errors = {}, {}, (), []
    try:
        record = warc.parse_record(raw)
        source = record.fields()
        if source.get("warc-type", "").lower() != "response":
            return
        metadata |= {"warc_headers": record.headers, "block_length": len(record.body)}
        response = warc.Message.parse(record.body)
        metadata |= _build_response_metadata(source, record.body, response)
        media_type = (
            response.fields().get("content-type", "").partition(";")[0].strip().lower()
        )
        if media_type in (*_HTML_TYPES, "text/plain"):
            text_chunks = warc.decode_payload(response, errors, piece_bytes)
        if media_type in _HTML_TYPES:
            metadata["page"] = {"title": None, "meta": [], "links": []}
            text_chunks = _parse_page(text_chunks, metadata["page"])
    except warc.MalformedRecordError as error:
        unvalidated = warc.Message.parse(raw)
        source, metadata = unvalidated.fields(), metadata | {
            "warc_headers": unvalidated.headers,
            "problem": str(error),
        }

    source_id = source.get("warc-record-id") or warc.digest(raw)
    build_record = partial(_build_derivative_record, source, metadata)
    conversion_id = _make_record_id(source_id, "conversion")
    total_length = 0

    def build_metadata_record(*headers: tuple[str, str]) -> DerivativeRecord:
        content = json.dumps(metadata, ensure_ascii=False).encode()
        headers = [*headers, ("Content-Type", "application/json")]
        return build_record(
            "metadata", _make_record_id(source_id, "metadata"), content, headers
        )

    if not text_chunks:
        yield build_metadata_record()
    for segment_number, (block, next_block) in enumerate(
        pairwise(chain(map(str.encode, text_chunks), [None])), start=1
    ):
        total_length = total_length + len(block)
        is_last = next_block is None
        if is_last:
            metadata |= {"problem": "; ".join(errors)} if errors else {}
            yield build_metadata_record(("WARC-Concurrent-To", conversion_id))
        headers = [
            (
                "WARC-Segment-Number",
                (segment_number > 1 or not is_last) and str(segment_number),
            ),
            ("WARC-Truncated", is_last and errors and "unspecified"),
        ]
        if segment_number == 1:
            yield build_record(
                "conversion",
                conversion_id,
                block,
                [*headers, ("Content-Type", "text/plain; charset=utf-8")],
            )
        else:
            headers.append(("WARC-Segment-Origin-ID", conversion_id))
            headers.append(("WARC-Segment-Total-Length", is_last and str(total_length)))
            yield build_record(
                "continuation",
                _make_record_id(source_id, f"continuation{segment_number}"),
                block,
                headers,
            )


def _make_record_id(source_id: str, name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{name}').urn}>"


def _build_response_metadata(
    source: dict[str, str], block: bytes, response: warc.Message
) -> dict:
    if not response.first_line.startswith("HTTP/"):
        raise warc.MalformedRecordError("the block is not an HTTP response")
    declared_digests = (block, source.get("warc-block-digest")), (
        response.body,
        source.get("warc-payload-digest"),
    )
    digest_matches = {
        warc.matches_digest(content, digest) for content, digest in declared_digests
    } - {None}
    return {
        "http_status_line": response.first_line,
        "http_headers": response.headers,
        "payload_length": len(response.body),
        "payload_digest": source.get("warc-payload-digest")
        or warc.digest(response.body),
        "digests_match": all(digest_matches) if digest_matches else None,
    }


def _build_derivative_record(
    source: dict[str, str],
    metadata: dict,
    warc_type: str,
    record_id: str,
    block: bytes,
    own_headers: Sequence[tuple],
) -> DerivativeRecord:
    refers_to, uri, date = map(
        source.get, ("warc-record-id", "warc-target-uri", "warc-date")
    )
    block_digest = warc.digest(block)
    payload_digest = metadata.get("payload_digest", source.get("warc-payload-digest"))
    headers = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri),
        ("WARC-Refers-To", refers_to),
        ("WARC-Block-Digest", block_digest),
        ("WARC-Source-Block-Digest", source.get("warc-block-digest")),
        ("WARC-Source-Payload-Digest", payload_digest),
        ("WARC-Source-Truncated", source.get("warc-truncated")),
        *own_headers,
    ]
    integrity_fields = (
        payload_digest,
        metadata.get("digests_match"),
        metadata.get("problem"),
    )
    record = warc.format_record(headers, block)
    return DerivativeRecord(
        warc_type,
        record_id,
        refers_to,
        uri,
        date,
        block_digest,
        *integrity_fields,
        record,
    )


def _parse_page(pieces: Iterable[str], page: dict) -> Iterator[str]:
    """Yield the visible text of each HTML chunk, collecting the title, meta tags and links into ``page``."""
    separator, has_output = "", False
    for html in realign_chunks(pieces):
        text_parts = []
        for block_index, block in enumerate(_extract_raw_blocks(html, page)):
            text = decode_entities("".join(block)) if block else ""
            separator = "\n" if block_index else separator or " " * text[:1].isspace()
            if text and (collapsed_text := collapse_whitespace(text)):
                text_parts += separator * has_output, collapsed_text
                separator = " " * text[-1].isspace()
                has_output = True
        yield "".join(text_parts)


def _extract_raw_blocks(html: str, page: dict) -> list[list[str]]:
    blocks = [[]]
    for tag, tag_data, text in tokenize_html(html):
        if tag in _LINK_ATTRIBUTES and (
            url := parse_attributes(tag_data).get(_LINK_ATTRIBUTES[tag])
        ):
            page["links"].append({"tag": tag, "url": url})
        if tag.lstrip("/") in BLOCK_TAGS:
            blocks.append([])
        elif tag == "br":
            blocks[-1].append(" ")
        elif tag == "meta":
            page["meta"].append(parse_attributes(tag_data))
        elif tag == "title" and page["title"] is None:
            page["title"] = normalize_text(tag_data)
        if text:
            blocks[-1].append(text)
    return blocks
