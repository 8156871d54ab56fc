"""Tests for WARC parsing and derivatives. All records are synthetic, and some are corrupted on purpose."""

import base64
import gzip
import hashlib
import io
import json
import random
import zlib
from html.parser import HTMLParser
from http.client import HTTPResponse, parse_headers
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import warc
from footfall.llm.queries import derive_archives
from footfall.llm.web_archives import build_derivatives, read_archives, write_archives
from footfall.runtime import create_local_dataframe

PAGE = (
    '<title>T &amp; U</title><meta name="a" content="b"><script>x</script>'
    '<p>Caf\xe9\r\n\r\n<a href="/n?a&amp;b">next</a><p>end'
)
BLOCK_PARTS = [b"\r\n", b"\r", b"\n", b"x", b"WARC/1.1\r\nContent-Length: 1"]


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(record_id, payload, *headers, kind="response"):
    block = (
        "\r\n".join(
            ["HTTP/1.1 200 OK", *(headers or ["Content-Type: text/html"]), "", ""]
        ).encode()
        + payload
    )
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{record_id}>\r\nWARC-Date: 2024-02-03T04:05:06Z\r\n"
        f"WARC-Target-URI: https://example.org/{record_id}\r\nX-Note: folded\r\n line\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: {sha1(payload)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block


def derive_from_records(spark, records, piece_bytes=warc.CHUNK_BYTES):
    records_df = create_local_dataframe(
        spark, zip(records), "record binary"
    ).selectExpr("*", "1 as problem")
    return build_derivatives(records_df, piece_bytes)


def decode(payload, header):
    problems = []
    chunks = warc.decode_payload(
        warc.Message.parse(warc.parse_record(response(1, payload, header)).body),
        problems,
    )
    return "".join(chunks), problems


def parse_record_with_stdlib(record):
    stream = io.BytesIO(record)
    assert stream.readline().startswith(b"WARC/1.")
    fields = parse_headers(stream)
    block = stream.read()
    assert (int(fields["Content-Length"]), fields["WARC-Block-Digest"]) == (
        len(block),
        sha1(block),
    )
    return fields, block


class VisibleTextParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines, self.in_script = [""], False

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)
        self.in_script = tag == "script"

    def handle_endtag(self, tag):
        self.lines += [""] * (tag in ("p", "div"))
        self.lines[-1] += " " * (tag == "br")
        self.in_script = False

    def handle_data(self, data):
        self.lines[-1] += "" if self.in_script else data


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark):
    source = response(
        1, PAGE.encode(), "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b"
    )
    rows = derive_from_records(spark, [source]).collect()
    metadata, conversion = records = [
        warc.parse_record(row.record.encode()) for row in rows
    ]
    for row, record, warc_type in zip(rows, records, ["metadata", "conversion"]):
        fields = record.fields()
        assert row.warc_type == fields["warc-type"] == warc_type
        assert row.refers_to == fields["warc-refers-to"] == "<urn:test:1>"
        assert row.target_uri == fields["warc-target-uri"] == "https://example.org/1"
        assert row.warc_date == fields["warc-date"] == "2024-02-03T04:05:06Z"
        assert row.block_digest == fields["warc-block-digest"] == sha1(record.body)
        assert (
            row.source_payload_digest
            == fields["warc-source-payload-digest"]
            == sha1(PAGE.encode())
        )
        assert (row.record_id, row.source_digests_match, row.problem) == (
            fields["warc-record-id"],
            True,
            None,
        )
    assert (
        metadata.fields()["warc-concurrent-to"]
        == rows[1].record_id
        != rows[0].record_id
    )
    assert conversion.body.decode() == "Café next\nend"
    metadata_body = json.loads(metadata.body)
    assert metadata_body["http_headers"] == [
        ["Content-Type", "text/html"],
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b"],
    ]
    assert ["X-Note", "folded line"] in metadata_body["warc_headers"] and len(
        metadata_body["warc_headers"]
    ) == 8
    links = [{"tag": "a", "url": "/n?a&b"}]
    assert metadata_body["page"] == {
        "title": "T & U",
        "meta": [{"name": "a", "content": "b"}],
        "links": links,
    }


@pytest.mark.parametrize(
    "payload, header",
    [
        (
            b"2\r\n\xe2\x82\r\n3;x=y\r\n\xac\xc3\xa9\r\n0\r\n\r\n",
            "Transfer-Encoding: chunked",
        ),
        (gzip.compress("€é".encode(), mtime=0), "Content-Encoding: gzip"),
        (
            gzip.compress(b"\xe2", mtime=0)
            + gzip.compress(b"\x82\xac\xc3\xa9", mtime=0),
            "Content-Encoding: gzip",
        ),
        (zlib.compress("€é".encode()), "Content-Encoding: deflate"),
        (zlib.compress("€é".encode())[2:-4], "Content-Encoding: deflate"),
        (b"\x80\xe9", "Content-Type: text/html; charset=ISO-8859-1"),
        ("€é".encode("utf-16"), "Content-Type: text/html; charset=utf-8"),
        ("€é".encode(), "Content-Type: text/html; charset=hex"),
    ],
)
def test_payloads_are_decoded(payload, header):
    assert decode(payload, header) == ("€é", [])


NUMBERS = " ".join(map(str, range(9_000)))


@pytest.mark.parametrize(
    "payload, header, start, problem",
    [
        (
            gzip.compress(NUMBERS.encode())[:9_000],
            "Content-Encoding: gzip",
            NUMBERS[:9_000],
            "cut short",
        ),
        (
            gzip.compress(b"whole") + b"junk",
            "Content-Encoding: gzip",
            "whole",
            "corrupt",
        ),
        (
            b"2\r\nab\r\nzz\r\ncd\r\n0\r\n\r\n",
            "Transfer-Encoding: chunked",
            "abzz\r\ncd",
            "bad header",
        ),
        (b"2\r\nab\r\n5\r\ncd", "Transfer-Encoding: chunked", "abcd", "final chunk"),
        (
            b"caf\xe9 \xe2\x82",
            "Content-Type: text/html",
            "caf\ufffd \ufffd",
            "not utf-8",
        ),
    ],
    ids=["cut", "junk", "bad chunk", "unfinished", "undeclared"],
)
def test_corrupt_payload_returns_recovered_text_and_reports_problem(
    payload, header, start, problem
):
    text, (actual_problem,) = decode(payload, header)
    assert text.startswith(start) and problem in actual_problem


@pytest.mark.parametrize("piece_bytes", [1, 7, 300, 10**6])
def test_concatenated_segments_match_stdlib_reference(spark, piece_bytes):
    rng = random.Random(1)
    parts = [
        "<p>",
        "</div>",
        "<b>",
        "<br>",
        '<a href="a>b">',
        "&amp;",
        "&#x20AC;",
        "&nbsp;",
        " ",
        "\n",
        "é€",
        "word",
    ]
    parts += ["<!-- <p>no -->", '<script data-x="a<b">1<2</script>']
    pages = ["".join(rng.choices(parts, k=80)) for _ in range(30)]
    headers = (
        "Content-Type: text/html",
        "Content-Encoding: gzip",
        "Transfer-Encoding: chunked",
    )
    sources = []
    for i, page in enumerate(pages):
        members = gzip.compress(page.encode()[:i]), gzip.compress(page.encode()[i:])
        chunks = (b"%x\r\n%b\r\n" % (len(member), member) for member in (*members, b""))
        sources.append(response(i, b"".join(chunks), *headers))
    derived = derive_from_records(spark, sources, piece_bytes).collect()
    parsed_records = [parse_record_with_stdlib(row.record.encode()) for row in derived]

    for source in sources:
        fields, block = parse_record_with_stdlib(source)
        http_response, parser = (
            HTTPResponse(SimpleNamespace(makefile=lambda mode: io.BytesIO(block))),
            VisibleTextParser(),
        )
        http_response.begin()
        parser.feed(gzip.decompress(http_response.read()).decode())
        parser.close()
        expected = "\n".join(
            filter(None, (" ".join(line.split()) for line in parser.lines))
        ).encode()
        derivatives = [
            record
            for record in parsed_records
            if record[0]["WARC-Refers-To"] == fields["WARC-Record-ID"]
        ]
        (first_segment, text), *continuations = [
            record for record in derivatives if record[0]["WARC-Type"] != "metadata"
        ]
        assert (
            b"".join([text, *(block for _, block in continuations)]) == expected
            and len(derivatives) == len(continuations) + 2
        )
        for i, (segment, _) in enumerate(continuations, start=2):
            assert (segment["WARC-Type"], segment["WARC-Segment-Number"]) == (
                "continuation",
                str(i),
            )
            assert segment["WARC-Segment-Origin-ID"] == first_segment["WARC-Record-ID"]
            assert segment["WARC-Segment-Total-Length"] == (
                str(len(expected)) if i > len(continuations) else None
            )


def test_detects_late_charset_declaration():
    head = f"<head><style>{' ' * 50_000}</style><meta charset=windows-1252>café"
    assert decode(head.encode("cp1252"), "Content-Type: text/html") == (head, [])


def test_handles_malformed_and_edge_case_records(spark):
    truncated_gzip = response(
        7,
        gzip.compress(b"a" * 2500)[:-4],
        "Content-Type: text/plain",
        "Content-Encoding: gzip",
    )
    records = [None, b"", b"\xff junk", response(1, b"x", kind="request")]
    records += [response(2, b"\x89", "Content-Type: image/png")]
    records += [
        response(3, b"whole")[:-1],
        response(4, b"old").replace(b"\nold", b"\nnew"),
        *[response(5, b"")] * 2,
    ]
    rows = derive_from_records(
        spark,
        [*records, response(6, b"<p>word" * 300_000), truncated_gzip],
        piece_bytes=1000,
    ).collect()
    rows.sort(key=lambda row: row.refers_to or "")
    assert [
        (row.refers_to, row.source_digests_match, row.problem)
        for row in rows
        if row.warc_type == "metadata"
    ] == [
        (None, None, "not a WARC record"),
        (None, None, "not a WARC record"),
        ("<urn:test:2>", True, None),
        ("<urn:test:3>", None, "the block is shorter than its Content-Length"),
        ("<urn:test:4>", False, None),
        ("<urn:test:5>", True, None),
        ("<urn:test:5>", True, None),
        ("<urn:test:6>", True, None),
        ("<urn:test:7>", True, "the compressed payload is cut short"),
    ]
    conversions = [row for row in rows if row.warc_type != "metadata"]
    sizes = [len(warc.parse_record(row.record.encode()).body) for row in conversions]
    assert sizes == [3, 0, 0, 1_499_999, 1000, 1000, 500]
    assert ["WARC-Truncated" in row.record for row in conversions] == [False] * 6 + [
        True
    ]
    assert conversions[1] == conversions[2]
    assert derive_from_records(spark, []).collect() == []


@given(
    st.lists(st.lists(st.sampled_from(BLOCK_PARTS)).map(b"".join)), st.integers(1, 99)
)
def test_records_are_reassembled_regardless_of_block_content(blocks, chunk_size):
    records = [warc.format_record([], block) for block in blocks]
    content = b"".join(record + warc.RECORD_SEPARATOR for record in records)
    assert (
        list(
            warc.assemble_records(
                content[i : i + chunk_size] for i in range(0, len(content), chunk_size)
            )
        )
        == records
    )


def test_round_trip_through_files(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    sources = [
        response(i, bytes(range(256)) + PAGE.encode() + b"\r\n" * i) for i in range(40)
    ]
    (crawl_dir := tmp_path / "crawl").mkdir()
    (crawl_dir / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in sources[:20])
    )
    (crawl_dir / "b.warc").write_bytes(
        b"".join(record + b"\r\n\r\n" for record in sources[20:])
    )
    for records in (
        read_archives(spark, str(crawl_dir)),
        read_archives(spark, str(crawl_dir), whole_file_bytes=100),
    ):
        assert sorted(row.record for row in records.collect()) == sorted(sources)

    derived = derive_archives(spark, str(crawl_dir))
    write_archives(derived, str(tmp_path / "derived"))
    written = read_archives(spark, str(tmp_path / "derived")).collect()
    assert len(written) == 80
    assert sorted(row.record for row in written) == sorted(
        row.record.encode() for row in derived.collect()
    )
