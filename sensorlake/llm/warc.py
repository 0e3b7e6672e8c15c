"""WARC archives: writing pages, reading records, and assembling the records of each capture into one nested row.

A crawler writes a fetch as several records that reference each other via `WARC-Concurrent-To`, in either direction and
possibly across files. Assembly therefore joins on record IDs and does not depend on record order.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    octet_length,
    row_number,
    sha2,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.llm import warc_records
from sensorlake.llm.frames import (
    broadcast_if_small,
    deduplicate_by_id,
    with_group_totals,
)
from sensorlake.llm.tasks import ship_package_to_executors, iter_text_blocks
from sensorlake.session import checkpointed
from sensorlake.store.folder import Folder

CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
DAMAGED = "damaged"
PAGE_ID_FIELD = "page-id"
STREAM_FROM_BYTES = 128 * 2**20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 * 2**20
_ROW_BYTES = 500
_NON_URI_CHARS_PATTERN = re.compile(r"[^!-~]+")
_HOST_AND_TARGET_PATTERN = re.compile(r"(?:[^/?#]*//([^/?#]*))?/?([^#]*)")
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "position": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "head": pa.string(),
        "declared_digest": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    pages_per_archive: int = 10_000,
    gzip_level: int = 1,
) -> None:
    """Write `page_id`, `url` and `html` to `.warc.gz` files in a new `output_dir`, one gzip member per record.

    Each page produces a request, a response with the UTF-8 HTML, and a metadata record with the page ID. Payloads of
    at least `min_revisit_bytes` are deduplicated: the lowest page ID gets the response and the others get revisits.
    Record IDs are derived from the page ID and `captured_at` (UTC), and Spark commits the files, so retries are safe.

    Null HTML becomes an empty payload, a null or empty URL becomes "about:blank", and invalid URI characters are
    percent-encoded. Rows are deduplicated by `page_id`, rows with a null `page_id` are dropped, and extra columns are
    ignored. Empty input writes no records.
    """
    ship_package_to_executors(pages.sparkSession)
    pages = deduplicate_by_id(pages, "page_id").select(
        "page_id", "url", coalesce("html", lit("")).alias("text")
    )
    large_pages = pages.where(octet_length("text") >= min_revisit_bytes)
    # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    digests = checkpointed(
        large_pages.select("page_id", "url", unhex(sha2("text", 256)).alias("digest"))
    )
    with_first_page = with_group_totals(
        digests, ["digest"], {"first": F.min(struct("page_id", "url"))}, "page_id"
    )
    revisits = with_first_page.selectExpr(
        "page_id", "first.page_id AS first_id", "first.url AS first_url"
    )
    captures = pages.join(
        broadcast_if_small(checkpointed(revisits.where("first_id < page_id"))),
        "page_id",
        "left",
    )
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BATCH_BYTES):
            lines = [
                _encode_gzip_line(_build_page_records(date, **page), gzip_level)
                for page in block.to_pylist()
            ]
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    lines = captures.withColumn("text", col("text").cast("binary")).mapInArrow(
        compress_pages, "line binary"
    )
    writer = lines.select(col("line").cast("string")).write.option(
        "maxRecordsPerFile", pages_per_archive
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    folder = Folder(pages.sparkSession, output_dir)
    for name in folder.names():
        folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_records(
    spark: SparkSession,
    input_dir: str,
    with_payloads: bool = True,
    stream_from_bytes: int = STREAM_FROM_BYTES,
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `input_dir`, returning one row per record.

    Each row has the record's `archive`, `position`, main header fields and `head` (the HTTP headers, or the fields of
    a metadata block). The rest of the block is the raw `payload`, from which `payload_bytes` and `payload_digest` are
    computed. For a corrupt file, a row of type "damaged" follows the last valid record, with the error message in
    `head`.

    A `.warc.gz` file of at least `stream_from_bytes` is decompressed by Spark and streamed through its task in batches,
    so it has no size limit. The output is the same, except that a decompression error fails the job. Other files are
    loaded fully into memory and must be under 2 GB.
    """
    ship_package_to_executors(spark)
    read_options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    is_large = col("_metadata.file_name").endswith(".gz") & (
        col("_metadata.file_size") >= stream_from_bytes
    )
    path = col("_metadata.file_path").alias("path")
    files = (
        spark.read.load(input_dir, "binaryFile", **read_options)
        .where(~is_large)
        .select(path, "content")
    )
    chunks = spark.read.text(
        input_dir, lineSep=warc_records.BLANK_LINE.decode(), **read_options
    ).where(is_large)
    chunks = chunks.select(
        path, concat(col("value").cast("binary"), lit(warc_records.BLANK_LINE))
    )

    def parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, content in _iter_file_contents(batches):
            yield from _iter_record_batches(
                archive, warc_records.decompress_archive(content), with_payloads
            )

    def parse_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Gzip files are not splittable in Spark, so each file's chunks arrive contiguously and in order.
        for archive, archive_chunks in itertools.groupby(
            _iter_file_contents(batches), itemgetter(0)
        ):
            yield from _iter_record_batches(
                archive, map(itemgetter(1), archive_chunks), with_payloads
            )

    schema = from_arrow_schema(_RECORD_SCHEMA)
    return files.mapInArrow(parse_files, schema).union(
        chunks.toDF(*files.columns).mapInArrow(parse_chunks, schema)
    )


@dataclass(frozen=True)
class AssembledCaptures:
    """Assembly result: `captures` has one nested row per capture, and `loose` has the records not included in any.

    `overflow` has the `capture_id` and `record` of every companion beyond the per-capture limit.
    """

    captures: DataFrame
    loose: DataFrame
    overflow: DataFrame


def assemble_captures(
    records: DataFrame, max_companions: int = 64
) -> AssembledCaptures:
    """Join each response, revisit or resource from `read_records` with its companion request and metadata records.

    Each row has the `capture_id`, the `capture` record, and possibly empty `requests` and `metadata` arrays sorted by
    record ID. A record belongs to a capture if either references the other. A metadata record also belongs to it if
    it references one of the capture's requests. Records are deduplicated by ID, keeping the first by archive and
    position.

    All remaining records go to `loose`: other record types, records without an ID or a capture, and companions beyond
    a capture's first `max_companions`. `overflow` maps those excess companions to their capture. Empty input returns
    no rows, and extra columns are ignored.
    """
    records = checkpointed(records.select(*_RECORD_SCHEMA.names))
    keyed = records.where("record_id IS NOT NULL")
    duplicate_rank = row_number().over(
        Window.partitionBy("record_id").orderBy("archive", "position")
    )
    deduped = (
        keyed.select(
            "record_id", struct("*").alias("record"), duplicate_rank.alias("copy")
        )
        .where("copy = 1")
        .drop("copy")
    )
    record_type = col("record.record_type")

    # Spark also applies the limit before the shuffle, so a heavily referenced capture cannot overload a task.
    companion_rank = row_number().over(
        Window.partitionBy("capture_id").orderBy("record_id")
    )
    pairs = _get_capture_companion_pairs(keyed)
    capped_pairs = pairs.withColumn("place", companion_rank).where(
        col("place") <= max_companions
    )
    companions = (
        capped_pairs.join(deduped, "record_id")
        .groupBy("capture_id")
        .agg(
            sort_array(collect_list(struct("place", "record")))["record"].alias(
                "companions"
            )
        )
    )
    captures = deduped.where(record_type.isin(*CAPTURE_TYPES)).toDF(
        "capture_id", "capture"
    )
    assembled_ids = capped_pairs.select("record_id").union(
        captures.select("capture_id")
    )
    overflow_pairs = pairs.join(capped_pairs, pairs.columns, "left_anti")
    return AssembledCaptures(
        captures.join(companions, "capture_id", "left").selectExpr(
            "capture_id",
            "capture",
            "coalesce(filter(companions, one -> one.record_type = 'request'), array()) AS requests",
            "coalesce(filter(companions, one -> one.record_type = 'metadata'), array()) AS metadata",
        ),
        deduped.join(assembled_ids, "record_id", "left_anti")
        .select("record.*")
        .union(records.where("record_id IS NULL")),
        overflow_pairs.join(deduped, "record_id").select("capture_id", "record"),
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add an `original` column with the assembled row that holds each capture's payload.

    For a revisit, this is the referenced row, or null if it is missing. For any other capture, it is the row itself.
    """
    captures = checkpointed(captures)
    is_revisit = col("capture.record_type") == "revisit"
    originals = captures.where(~is_revisit).withColumn("original", struct("*"))
    join_condition = coalesce("capture.refers_to", "capture_id") == col(
        "original.capture_id"
    )
    return originals.union(
        captures.where(is_revisit).join(
            originals.select("original"), join_condition, "left"
        )
    )


def _get_capture_companion_pairs(records: DataFrame) -> DataFrame:
    """Return the distinct (`capture_id`, `record_id`) pairs linking captures to their companion records."""
    record_types = (
        records.select("record_id", "record_type")
        .distinct()
        .toDF("other_id", "other_type")
    )
    refs = records.select(
        "record_id", "record_type", explode("concurrent_to").alias("other_id")
    )
    refs = checkpointed(refs.join(checkpointed(record_types), "other_id"))
    src_type = col("record_type")
    dst_type = col("other_type")
    inbound = refs.where(
        src_type.isin(*COMPANION_TYPES) & dst_type.isin(*CAPTURE_TYPES)
    )
    outbound = refs.where(
        src_type.isin(*CAPTURE_TYPES) & dst_type.isin(*COMPANION_TYPES)
    )
    direct = inbound.select("other_id", "record_id", src_type).union(
        outbound.select("record_id", "other_id", dst_type)
    )
    direct = direct.toDF("capture_id", "record_id", "record_type")
    requests = direct.where(src_type == "request").select(
        "capture_id", col("record_id").alias("other_id")
    )
    indirect = refs.where((src_type == "metadata") & (dst_type == "request")).join(
        requests, "other_id"
    )
    return (
        direct.select("capture_id", "record_id")
        .union(indirect.select("capture_id", "record_id"))
        .distinct()
    )


def _build_page_records(
    date: str,
    page_id: int,
    url: str | None,
    text: bytes,
    first_id: int | None,
    first_url: str | None,
) -> list[bytes]:
    uri = _encode_uri(url)
    capture_id = _record_id(date, page_id, "capture")
    host, target = _HOST_AND_TARGET_PATTERN.match(uri).groups("")
    common_fields = {"WARC-Date": date, "WARC-Target-URI": uri}

    def build_companion(record_type: str, content_type: str, block: str) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(date, page_id, record_type),
            **common_fields,
        }
        fields |= {"WARC-Concurrent-To": capture_id, "Content-Type": content_type}
        return warc_records.serialize_record(fields, block.encode())

    capture_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": capture_id,
        **common_fields,
    }
    capture_fields |= {"WARC-Payload-Digest": warc_records.payload_digest(text)}
    capture_fields |= {"Content-Type": "application/http; msgtype=response"}
    if first_id is not None:
        capture_fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, first_id, "capture"),
            "WARC-Refers-To-Target-URI": _encode_uri(first_url),
            "WARC-Refers-To-Date": date,
        }
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(text)}\r\n\r\n".encode()
    return [
        build_companion(
            "request",
            "application/http; msgtype=request",
            f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n",
        ),
        warc_records.serialize_record(
            capture_fields, head + text if first_id is None else head
        ),
        build_companion(
            "metadata", "application/warc-fields", f"{PAGE_ID_FIELD}: {page_id}\r\n"
        ),
    ]


def _encode_uri(url: str | None) -> str:
    return _NON_URI_CHARS_PATTERN.sub(
        lambda match: quote(match[0]), url or "about:blank"
    )


def _record_id(date: str, page_id: int, role: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{role}').urn}>"


def _encode_gzip_line(records: Iterable[bytes], level: int) -> bytes:
    """Encode records as gzip members, omitting the last byte, which Spark's text writer restores as the line separator.

    A member ends with the most significant byte of its uncompressed size, which is 0 below 16 MB. If the last byte is
    nonzero, an empty member is appended first.
    """
    members = b"".join([warc_records.gzip_member(record, level) for record in records])
    return (members + warc_records.gzip_member(b"", level) if members[-1] else members)[
        :-1
    ]


def _iter_file_contents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, memoryview]]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield path, memoryview(content.as_buffer())


def _iter_record_batches(
    path: str, chunks: Iterable[warc_records.Chunk], with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes, position = [], 0, 0
    try:
        for fields, block in warc_records.parse_records(chunks):
            rows.append(_build_record_row(path, position, fields, block, with_payloads))
            buffered_bytes, position = (
                buffered_bytes + len(block) + _ROW_BYTES,
                position + 1,
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    except ValueError as error:
        rows.append(
            {
                "archive": path,
                "position": position,
                "record_type": DAMAGED,
                "head": str(error),
            }
        )
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _build_record_row(
    path: str,
    position: int,
    fields: warc_records.HeaderFields,
    block: bytes,
    with_payloads: bool,
) -> dict:
    headers = {name: values[0] for name, values in fields.items()}
    content_type = headers.get("content-type", "").lower()
    record_type = headers.get("warc-type")
    if content_type.startswith("application/http"):
        head, _, payload = block.partition(warc_records.BLANK_LINE)
    else:
        head, payload = (
            (block, b"")
            if content_type.startswith("application/warc-fields")
            else (b"", block)
        )
    has_payload = bool(payload) or record_type in ("response", "resource")
    return {
        "archive": path,
        "position": position,
        "record_type": record_type,
        "record_id": headers.get("warc-record-id"),
        "concurrent_to": fields.get("warc-concurrent-to", []),
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "head": head.decode(errors="replace"),
        "declared_digest": headers.get("warc-payload-digest"),
        "payload_digest": warc_records.payload_digest(payload) if has_payload else None,
        "payload_bytes": len(payload) if has_payload else None,
        "payload": payload if has_payload and with_payloads else None,
    }
