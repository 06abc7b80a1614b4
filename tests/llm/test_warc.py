"""Test WARC round trips and corrupt record handling with synthetic pages and records."""

import gzip
import hashlib
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm import warc, warc_format
from fleetpulse.llm.warc_format import (
    WarcFormatError,
    encode_chunked,
    format_record,
    http_head,
    http_payload,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

HTML_HEADERS = http_head("text/html")


def round_trip_archive(spark, rows, output_dir, layout=warc.RecordLayout()):
    pages_df = table(
        spark,
        rows,
        page_id="int64",
        url="string",
        html="string",
        payload="string",
        digest="string",
    )
    warc.write_archives(pages_df, str(output_dir), datetime(2025, 1, 2), layout)
    return warc.read_archives(spark, str(output_dir))


def test_pages_round_trip_with_segments_across_files(spark, tmp_path):
    nested_record = format_record(
        {"WARC-Type": "response"}, HTML_HEADERS + b"0\r\n\r\n"
    ).decode()
    pages = [
        *EDGE_CASE_TEXTS,
        nested_record,
        generate_text(1, 60_000),
        "é" * 500,
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
    ]
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(pages)
    ]
    rows += [
        rows[11],
        rows[12],
        (None, None, "é" * 500),
        (-5, "http://example.org/a b\r\nWARC-Type: x", "short"),
    ]
    layout = warc.RecordLayout(segment_bytes=1000, chunk_bytes=333, records_per_file=97)
    records_df = round_trip_archive(spark, rows, tmp_path / "out", layout)

    def make_expected_record(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == "é" * 500 and page_id != 14
        type_and_reference = ("revisit", 14) if is_revisit else ("response", None)
        return (
            page_id,
            payload,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
            None,
        )

    columns = "page_id payload payload_bytes payload_digest record_type refers_to problem".split()
    assert_same_rows(
        records_df.select(columns), [make_expected_record(*row) for row in rows]
    )
    raw_records = [
        r
        for file in (tmp_path / "out").glob("*.warc.gz")
        for r in warc_format.parse_records(gzip.open(file))
    ]
    assert {fields["warc-type"] for fields, _ in raw_records} == {
        "response",
        "continuation",
        "revisit",
    }
    assert max(len(block) for _, block in raw_records) == 1000


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip_archive(spark, [], tmp_path / "out").isEmpty()


def test_reports_corruption_per_record(spark, tmp_path):
    message = HTML_HEADERS + encode_chunked(b"hello world", 4)
    split_offset = len(HTML_HEADERS) + 5

    def make_response(record_id, block, **fields):
        return format_record(
            {"WARC-Type": "response", "WARC-Record-ID": record_id, **fields}, block
        )

    def make_first_segment(record_id):
        return make_response(
            record_id, message[:split_offset], **{"WARC-Segment-Number": 1}
        )

    def make_last_segment(record_id, segment_number=2, block=message[split_offset:]):
        fields = {
            "Origin-ID": record_id,
            "Number": segment_number,
            "Total-Length": len(message),
        }
        fields = {f"WARC-Segment-{key}": value for key, value in fields.items()}
        return format_record({"WARC-Type": "continuation", **fields}, block)

    plain_records = [
        make_last_segment("sound"),
        make_last_segment("sound"),
        make_last_segment("gap", 3),
        make_last_segment("short", block=b"x"),
        make_last_segment("orphan"),
        make_last_segment("forked"),
    ]
    gzip_records = [
        format_record({"WARC-Type": "warcinfo"}, b"software: test"),
        *map(make_first_segment, ("sound", "gap", "short", "unfinished", "forked")),
        make_last_segment("forked", block=message[split_offset:].upper()),
        make_response("framing", HTML_HEADERS + b"ff\r\nabc"),
        make_response("digest", message, **{"WARC-Payload-Digest": "sha1:AAAA"}),
        format_record(
            {
                "WARC-Type": "revisit",
                "WARC-Record-ID": "dangling",
                "WARC-Refers-To": "gone",
            },
            HTML_HEADERS,
        ),
        format_record(
            {
                "WARC-Type": "revisit",
                "WARC-Record-ID": "again",
                "WARC-Refers-To": "sound",
            },
            HTML_HEADERS,
        ),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(plain_records) + make_first_segment("cut off")[:-30]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
        + gzip.compress(make_first_segment("lost"))[:12]
    )
    assert_same_rows(
        warc.read_archives(spark, str(tmp_path)).select(
            "record_id", "payload", "problem"
        ),
        [
            ("sound", b"hello world", None),
            ("again", b"hello world", None),
            ("gap", None, "a segment is missing"),
            ("orphan", None, "a segment is missing"),
            ("unfinished", None, "a segment is missing"),
            ("short", None, "the segments do not add up to the total length"),
            ("forked", None, "copies of a segment differ"),
            ("framing", None, "the chunked framing is broken"),
            ("digest", None, "the payload does not match its digest"),
            ("dangling", None, "the revisited record is missing"),
            (None, None, "a record is not as long as it says"),
            (None, None, "the compression is broken"),
        ],
    )
    oversized_df = warc.read_archives(spark, str(tmp_path), max_record_bytes=20).filter(
        "record_id = 'sound'"
    )
    assert oversized_df.first().problem == "the record is too large"


@settings(max_examples=100)
@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert http_payload(HTML_HEADERS + encode_chunked(payload, chunk_bytes)) == payload


def test_payload_excludes_chunk_extensions_and_trailers():
    assert (
        http_payload(
            HTML_HEADERS + b"A;name=value\r\n0123456789\r\n0\r\nExpires: never\r\n\r\n"
        )
        == b"0123456789"
    )
    assert http_payload(b"HTTP/1.0 200 OK\r\n\r\n1\r\nx") == b"1\r\nx"
    with pytest.raises(WarcFormatError):
        http_payload(HTML_HEADERS + b"1\r\nx\r\n")
