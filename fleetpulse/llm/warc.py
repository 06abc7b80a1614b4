"""Write web pages to WARC archives and read archives back into pages.

The segments of a large record can be spread across files in any order, so the reader reassembles them
with a shuffle on their origin ID. Unsegmented records are decoded in the task that reads them.
"""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetpulse.llm import warc_format
from fleetpulse.llm.warc_format import WarcFormatError, format_record, number
from fleetpulse.llm.workers import BLOCK_BYTES, prepare_workers
from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.session import eager_shuffle_cleanup
from fleetpulse.sources.files import FileSystem
from fleetpulse.sources.scratch import materialize, materialized

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = warc_format.http_head("text/html; charset=utf-8")
_UNSAFE_FIELD_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")
_PAGE_ID = re.compile(r"-?[0-9]{1,19}")
_CONTENT_FIELDS = {
    "payload": pa.binary(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "problem": pa.string(),
}
_CAPTURE_FIELDS = dict.fromkeys(
    ("file", "record_id", "record_type", "url", "date"), pa.string()
) | {"page_id": pa.int64()}
_REFERENCE_FIELDS = dict.fromkeys(
    ("refers_to_id", "origin_id", "stated_digest"), pa.string()
)
_SEGMENT_FIELDS = {
    "segment_number": pa.int64(),
    "total_length": pa.int64(),
    "segment": pa.binary(),
}
_STORED_SCHEMA = pa.schema(
    _CAPTURE_FIELDS | _REFERENCE_FIELDS | _SEGMENT_FIELDS | _CONTENT_FIELDS
)
_REASSEMBLED_SCHEMA = pa.schema({"origin_id": pa.string()} | _CONTENT_FIELDS)


@dataclass(frozen=True)
class RecordLayout:
    """Size and compression settings for writing pages as WARC records."""

    # Longer HTTP messages are split across continuation records.
    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    # Below this payload size, a revisit record saves no space.
    min_revisit_bytes: int = 1000
    # Together with the segment size, this keeps a file's blocks under 256 MiB before compression.
    records_per_file: int = 16 << 10
    gzip_level: int = 1


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    layout: RecordLayout = RecordLayout(),
) -> None:
    """Write each (`page_id`, `url`, `html`) row as a record to `.warc.gz` files in a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID becomes
    the response and the others become revisits. Null IDs sort lowest. Duplicate rows produce identical
    records. Null HTML is written as empty, a null URL as `about:blank`, and `captured_at` is in UTC.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    records = (
        pages.selectExpr(
            "bigint(page_id) AS page_id",
            "coalesce(url, 'about:blank') AS url",
            "binary(coalesce(html, '')) AS payload",
        )
        .withColumn("digest", F.sha1("payload"))
        .withColumn("name", F.to_json(F.struct("page_id", "url", "digest")))
    )
    duplicate_payloads = (
        records.where(F.length("payload") >= layout.min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "name", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .selectExpr(
            "digest", "original.name AS original", "original.url AS original_url"
        )
    )
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def compress_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted = (
                record
                for page in batch.to_pylist()
                for record in _page_records(page, warc_date, layout)
            )
            members = [
                _truncated_gzip_member(record, layout.gzip_level)
                for record in formatted
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    fs = FileSystem(spark, output_dir)
    with eager_shuffle_cleanup(spark), materialized(
        duplicate_payloads, "repeated-payloads"
    ) as originals:
        members = skew_safe_join(records, originals, ["digest"], "left").mapInArrow(
            compress_records, "member binary"
        )
        writer = members.selectExpr("string(member)").write.options(
            **fs.write_options()
        )
        writer.option("maxRecordsPerFile", layout.records_per_file).text(
            output_dir, "none", lineSep="\0"
        )
    for name in fs.names_in(output_dir):
        if name.endswith(".txt"):
            fs.rename(
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def _truncated_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as a gzip member, omitting the trailing zero byte.

    Spark's text writer copies bytes verbatim and restores that zero as its line separator, so archives
    can use Spark's commit protocol on any file system. A member ends with the most significant byte
    of its uncompressed length; if that byte is nonzero, an empty member is appended first.
    """
    member = zlib.compress(record, level, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_uri(url: str) -> str:
    return _UNSAFE_FIELD_CHARS.sub(lambda match: quote(match[0]), url)


def _page_records(page: dict, warc_date: str, layout: RecordLayout) -> Iterator[bytes]:
    record_id = _record_id(page["name"])
    common_fields = {
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_uri(page["url"]),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] not in (None, page["name"]):
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original"]),
            "WARC-Refers-To-Target-URI": _escape_uri(page["original_url"]),
            "WARC-Refers-To-Date": warc_date,
        }
        yield format_record(fields | revisit_fields, _HTTP_HEAD)
        return

    message = _HTTP_HEAD + warc_format.encode_chunked(
        page["payload"], layout.chunk_bytes
    )
    first, *rest = (
        message[offset : offset + layout.segment_bytes]
        for offset in range(0, len(message), layout.segment_bytes)
    )
    yield format_record(fields | {"WARC-Segment-Number": 1 if rest else None}, first)
    for segment_number, segment in enumerate(rest, 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(f"{page['name']}#{segment_number}"),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(message) if segment_number > len(rest) else None
            ),
        }
        yield format_record(continuation_fields, segment)


def read_archives(
    spark: SparkSession, input_dir: str, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read `.warc` and `.warc.gz` files recursively, returning one row per response or revisit.

    The columns are `file`, `record_id`, `record_type`, `url`, `date`, `page_id`, `payload`,
    `payload_bytes`, `payload_digest` (SHA-1 in hex), `problem` and `refers_to`. A revisit gets the
    payload of the response it references, with that response's page ID in `refers_to`.

    Corrupt records are kept, with a `problem` and a null payload. So are records whose segments total
    more than `max_record_bytes`, since a record must fit in a single value in one task. The unreadable
    remainder of a file yields one such row. Each file is read by one task and must be under 2 GiB.
    """
    prepare_workers(spark)
    files = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    parsed = files.select("path", "content").mapInArrow(
        _parse_files, from_arrow_schema(_STORED_SCHEMA)
    )
    records = materialize(parsed, "warc-records")

    first_segments = records.where(
        "record_type = 'response' AND origin_id IS NOT NULL"
    ).select(*_CAPTURE_FIELDS, "origin_id")
    reassembled = _reassemble_segments(
        records.where("origin_id IS NOT NULL"), max_record_bytes
    )
    # Continuations whose first segment is missing are reported under their origin ID.
    segmented = reassembled.join(first_segments, "origin_id", "left").withColumn(
        "record_id", F.col("origin_id")
    )
    unsegmented = records.where(
        "origin_id IS NULL AND record_type IS DISTINCT FROM 'revisit'"
    )
    responses = unsegmented.select(*_CAPTURE_FIELDS, *_CONTENT_FIELDS).union(
        segmented.select(*_CAPTURE_FIELDS, *_CONTENT_FIELDS)
    )
    revisits = _resolve_revisits(records.where("record_type = 'revisit'"), responses)
    return responses.unionByName(revisits, allowMissingColumns=True)


def _reassemble_segments(segments: DataFrame, max_record_bytes: int) -> DataFrame:
    """Reassemble the content of each `origin_id`, validating segment lengths before collecting them."""
    segment_stats = segments.groupBy("origin_id", "segment_number").agg(
        F.max(F.length("segment")).alias("length"),
        (F.min(F.xxhash64("segment")) != F.max(F.xxhash64("segment"))).alias("differs"),
        F.max("total_length").alias("total_length"),
    )
    problem = F.expr(f"""CASE
            WHEN bool_or(differs) THEN 'copies of a segment differ'
            WHEN NOT (min(segment_number) <=> 1 AND max(segment_number) <=> count(*))
              OR max(total_length) IS NULL THEN 'a segment is missing'
            WHEN sum(length) != max(total_length) THEN 'the segments do not add up to the total length'
            WHEN sum(length) > {max_record_bytes} THEN 'the record is too large'
        END""")
    check_results = materialize(
        segment_stats.groupBy("origin_id").agg(problem.alias("problem")),
        "segment-checks",
    )
    contents = (
        skew_safe_join(
            segments,
            check_results.where("problem IS NULL").select("origin_id"),
            ["origin_id"],
            "semi",
        )
        .groupBy("origin_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("segment_number", "segment")))[
                "segment"
            ].alias("segments"),
            F.max(F.when(F.col("segment_number") == 1, F.col("stated_digest"))).alias(
                "stated_digest"
            ),
        )
        .mapInArrow(_decode_segments, from_arrow_schema(_REASSEMBLED_SCHEMA))
    )
    failed = check_results.where("problem IS NOT NULL")
    return materialize(
        contents.unionByName(failed, allowMissingColumns=True), "reassembled"
    )


def _resolve_revisits(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    revisits = materialize(
        revisits.select(*_CAPTURE_FIELDS, "refers_to_id"), "revisits"
    )
    targets = responses.selectExpr(
        "record_id AS refers_to_id", *_CONTENT_FIELDS, "page_id AS refers_to"
    )
    preferred_target = F.max_by(
        F.struct(*_CONTENT_FIELDS, "refers_to"),
        F.struct("payload_digest", "refers_to", "problem"),
    )
    targets = (
        targets.join(revisits.select("refers_to_id").distinct(), "refers_to_id", "semi")
        .groupBy("refers_to_id")
        .agg(preferred_target.alias("target"))
    )
    problem = F.when(F.isnull("target"), "the revisited record is missing").otherwise(
        F.col("target.problem")
    )
    content_cols = (
        problem.alias(name) if name == "problem" else f"target.{name}"
        for name in _CONTENT_FIELDS
    )
    return skew_safe_join(revisits, targets, ["refers_to_id"], "left").select(
        *_CAPTURE_FIELDS, *content_cols, "target.refers_to"
    )


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (
        file
        for batch in batches
        for file in zip(batch["path"].to_pylist(), batch["content"])
    )
    return _to_record_batches(
        (
            row
            for path, content in files
            for row in _file_rows(path, content.as_buffer())
        ),
        _STORED_SCHEMA,
    )


def _file_rows(path: str, content: pa.Buffer) -> Iterator[dict]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if content[:2].to_pybytes() == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    try:
        for fields, block in warc_format.parse_records(stream):
            if fields.get("warc-type") in ("response", "revisit", "continuation"):
                yield _stored_row(fields, block) | {"file": path}
    except WarcFormatError as error:
        yield {"file": path, "problem": str(error)}


def _stored_row(fields: dict[str, str], block: bytes) -> dict:
    id_match = _PAGE_ID.fullmatch(fields.get("page-id", ""))
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": (record_type := fields["warc-type"]),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": (
            int(id_match[0])
            if id_match and -(1 << 63) <= int(id_match[0]) < 1 << 63
            else None
        ),
        "refers_to_id": fields.get("warc-refers-to"),
        "stated_digest": fields.get("warc-payload-digest"),
    }
    if record_type == "revisit":
        return row
    if record_type == "response" and "warc-segment-number" not in fields:
        return row | _content(block, row["stated_digest"])
    origin_id = (
        row["record_id"]
        if record_type == "response"
        else fields.get("warc-segment-origin-id")
    )
    if origin_id is None:
        return row | {"problem": "the segment names no origin"}
    return row | {
        "origin_id": origin_id,
        "segment_number": number(fields.get("warc-segment-number")),
        "total_length": number(fields.get("warc-segment-total-length")),
        "segment": block,
    }


def _decode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (record for batch in batches for record in batch.to_pylist())
    contents = (
        {"origin_id": record["origin_id"]}
        | _content(b"".join(record["segments"]), record["stated_digest"])
        for record in records
    )
    return _to_record_batches(contents, _REASSEMBLED_SCHEMA)


def _content(message: bytes, stated_digest: str | None) -> dict:
    """Extract an HTTP payload and verify it against the declared SHA-1 (Base32 or hex), if any."""
    try:
        payload = warc_format.http_payload(message)
    except WarcFormatError as error:
        return {"problem": str(error)}
    digest = hashlib.sha1(payload).digest()
    algorithm, _, expected_digest = (stated_digest or "").lower().partition(":")
    if algorithm == "sha1" and expected_digest not in (
        digest.hex(),
        b32encode(digest).decode().lower(),
    ):
        return {"problem": "the payload does not match its digest"}
    return {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest.hex(),
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, estimated_bytes = [], 0
    for row in rows:
        buffer.append(row)
        estimated_bytes += 1000 + len(row.get("payload") or row.get("segment") or b"")
        if estimated_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, estimated_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
