"""Tests for WARC round trips and capture assembly from hand-written records. Pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pytest

from sensorlake.llm import queries, warc
from tests.builders import sorted_values
from tests.llm.corpora import add_conflicting_columns

SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_type, record_id, *concurrent_to, block=b""):
    headers = [
        f"warc-type: {record_type}",
        *([f"WARC-Record-ID:\r\n <{record_id}>"] if record_id else []),
    ]
    headers += [f"WARC-Concurrent-To: <{related_id}>" for related_id in concurrent_to]
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, make, tmp_path):
    bodies = [
        "温度",
        None,
        "温度",
        "",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
        *["温度"] * 20,
    ]
    rows = [
        (n, "http://a.invalid/é \r\nWARC-Type: forged" if n else None, html)
        for n, html in enumerate(bodies)
    ]
    add_conflicting_columns(
        make.frame(SCHEMA, [*rows, rows[0], (None, "", "lost")])
    ).write.parquet(f"{tmp_path}/pages.parquet")
    payloads = [(html or "").encode() for html in bodies]
    expected = []
    for page_id, payload in enumerate(payloads):
        first_id = payloads.index(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        uri = (
            "http://a.invalid/%C3%A9%20%0D%0AWARC-Type:%20forged"
            if page_id
            else "about:blank"
        )
        expected.append((page_id, len(payload), digest, *type_and_ref, uri, 3))
    assert sorted_values(queries.archived_pages(spark, str(tmp_path))) == expected


def test_writes_one_gzip_member_per_record_and_round_trips_large_payload(
    spark, make, tmp_path
):
    bodies = ["<p>small</p>", "x" * (2**24 + 5)]
    archive_dir = tmp_path / "archives"
    pages = make.frame(
        SCHEMA,
        [(n, "https://a.invalid/p?q#top", html) for n, html in enumerate(bodies)],
    )
    warc.write_archives(
        pages, str(archive_dir), queries.CAPTURED_AT, pages_per_archive=1
    )
    files = [path.read_bytes() for path in archive_dir.glob("*.warc.gz")]
    assert [gzip.decompress(file).count(b"WARC/1.1\r\n") for file in files] == [3, 3]
    assert (
        zlib.decompressobj(31)
        .decompress(files[0])
        .endswith(b"GET /p?q HTTP/1.1\r\nHost: a.invalid" + b"\r\n" * 4)
    )
    captures = warc.assemble_captures(
        warc.read_records(spark, str(archive_dir))
    ).captures
    actual = sorted_values(
        captures.selectExpr("md5(capture.payload) AS digest"), "digest"
    )
    assert actual == sorted(hashlib.md5(html.encode()).hexdigest() for html in bodies)


def test_assembly_links_records_in_both_directions_across_files_without_loss(
    spark, tmp_path
):
    records_a = [
        make_warc_record("warcinfo", "i"),
        make_warc_record("request", "q1", "r1"),
        make_warc_record("request", "q2"),
        make_warc_record("resource", "r3"),
    ]
    records_a += [
        make_warc_record("metadata", "m1", "q1", "r1"),
        make_warc_record("metadata", "m2", "q2"),
        make_warc_record("request", "q9", "gone"),
    ]
    records_b = [
        make_warc_record("response", "r1", block=b"one"),
        make_warc_record("response", "r2", "q2"),
        make_warc_record("response", None),
    ]
    records_b += [
        records_a[1],
        *(make_warc_record("metadata", f"n{i}", "r3") for i in range(4)),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records_b)))
    assembly = warc.assemble_captures(
        add_conflicting_columns(warc.read_records(spark, str(tmp_path))),
        max_companions=3,
    )
    captures = assembly.captures.selectExpr(
        "capture_id", "requests.record_id AS requests", "metadata.record_id AS notes"
    )
    assert sorted_values(captures) == [
        ("<r1>", ["<q1>"], ["<m1>"]),
        ("<r2>", ["<q2>"], ["<m2>"]),
        ("<r3>", [], ["<n0>", "<n1>", "<n2>"]),
    ]
    assert sorted_values(assembly.loose, "record_id") == [None, "<i>", "<n3>", "<q9>"]
    assert sorted_values(
        assembly.overflow.select("capture_id", "record.record_id")
    ) == [("<r3>", "<n3>")]


def test_streamed_read_matches_whole_file_read(spark, tmp_path):
    blocks = [
        b"",
        bytes(range(256)) * 999,
        b"\r\n" * 7,
        b"\r\r\n\r",
        b"\r\n\r",
        make_warc_record("resource", "inner"),
    ] * 3
    members = [
        gzip.compress(make_warc_record("resource", f"r{n}", block=block))
        for n, block in enumerate(blocks)
    ]
    (tmp_path / "many members.warc.gz").write_bytes(
        b"".join(members) + gzip.compress(b"") + members[0]
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        members[0] + gzip.compress(make_warc_record("resource", "s", block=b"abc")[:-6])
    )
    (tmp_path / "plain.warc").write_bytes(make_warc_record("resource", "p"))
    whole_file_df, streamed_df = (
        warc.read_records(spark, str(tmp_path), stream_from_bytes=size)
        for size in (2**30, 0)
    )
    assert (
        streamed_df.orderBy("archive", "position").collect()
        == whole_file_df.orderBy("archive", "position").collect()
    )
    assert streamed_df.count() == len(blocks) + 4


def test_streamed_read_raises_on_truncated_gzip(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(make_warc_record("resource", "r"))[:20]
    )
    with pytest.raises(Exception, match="cut.warc.gz"):
        warc.read_records(spark, str(tmp_path), stream_from_bytes=0).collect()


def test_corruption_affects_only_remainder_of_file(spark, tmp_path):
    valid_record = make_warc_record("resource", "r")
    next_record = make_warc_record("resource", "s", block=b"abc")
    (tmp_path / "cut.warc").write_bytes(valid_record + next_record[:-6])
    (tmp_path / "length.warc").write_bytes(
        valid_record + next_record.replace(b"Length: 3", b"Length: 2")
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(next_record)[:20]
    )
    (tmp_path / "noise.warc.gz").write_bytes(gzip.compress(valid_record) + b"noise")
    actual = sorted_values(
        warc.read_records(spark, str(tmp_path)), "position", "record_type"
    )
    assert actual == [(0, "resource")] * 4 + [(1, warc.DAMAGED)] * 4


def test_empty_input_returns_no_captures(spark, make, tmp_path):
    make.frame(SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert not queries.archived_pages(spark, str(tmp_path)).collect()
