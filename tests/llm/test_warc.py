"""Tests for WARC reading, writing and recovery, using synthetic and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import io
import itertools
import random
import tracemalloc
from datetime import UTC, datetime

import pytest

from crosstally.llm import warc
from crosstally.llm.warc_records import serialize_record, recover_records
from tests.llm.corpora import generate_text
from tests.support.tables import make_df, to_tuples

PAYLOADS = [generate_text(n, 20).encode() for n in range(5)]

parametrize_compression = pytest.mark.parametrize("compress", [True, False])


def make_record(payload, compress):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return serialize_record(headers, payload, compress)


def read(data):
    """Return the recovered payloads and gap byte ranges, asserting that records and gaps cover the whole file."""
    entries = list(recover_records(io.BytesIO(data)))
    spans = list(dict.fromkeys(entry[:2] for entry in entries))
    assert [0, *(end for _, end in spans)] == [
        *(start for start, _ in spans),
        len(data),
    ]
    return [entry.payload for entry in entries if not entry.fault], [
        entry[:2] for entry in entries if entry.fault
    ]


@parametrize_compression
def test_valid_archive_has_no_gaps(compress):
    payloads = [
        *PAYLOADS,
        b"",
        make_record(b"quoted", False),
        make_record(b"quoted", True),
        random.Random(0).randbytes(100_000),
    ]
    assert read(b"".join(make_record(payload, compress) for payload in payloads)) == (
        payloads,
        [],
    )


@parametrize_compression
def test_corrupt_byte_does_not_affect_other_records(compress):
    before, target, after = (make_record(payload, compress) for payload in PAYLOADS[:3])
    for i in range(len(target)):
        payloads, gaps = read(
            before + target[:i] + bytes([target[i] ^ 0x55]) + target[i + 1 :] + after
        )
        expected_if_dropped = (
            [PAYLOADS[0], PAYLOADS[2]],
            [(len(before), len(before) + len(target))],
        )
        assert (payloads, gaps) in (expected_if_dropped, (PAYLOADS[:3], []))


@parametrize_compression
def test_recovers_records_after_truncated_record(compress):
    first, *remaining = (make_record(payload, compress) for payload in PAYLOADS)
    for length in range(1, len(first)):
        assert read(first[:length] + b"".join(remaining)) == (
            PAYLOADS[1:],
            [(0, length)],
        )


def test_garbage_with_false_record_markers_yields_single_gap():
    garbage = b"\x1f\x8b\x08 no member WARC/1.0\r\nno header\r\n" * 900
    first = make_record(PAYLOADS[0], True)
    last = make_record(PAYLOADS[1], False)
    assert read(first + garbage + last) == (
        PAYLOADS[:2],
        [(len(first), len(first) + len(garbage))],
    )


def test_finds_version_line_at_any_offset():
    for length in range(16_370, 16_400):
        assert read(bytes(length) + make_record(b"x", False)) == ([b"x"], [(0, length)])


def test_recovers_records_after_invalid_content_length():
    corrupt_record = make_record(b"abc", False).replace(
        b"Content-Length: 3", b"Content-Length: 999999999999"
    )
    assert read(corrupt_record + make_record(b"next", False)) == (
        [b"next"],
        [(0, len(corrupt_record))],
    )


def test_reports_corruption_inside_multi_record_gzip_member():
    data = gzip.compress(make_record(b"a", False) + b"junk" + make_record(b"b", False))
    assert read(data) == ([b"a", b"b"], [(0, len(data))])


def test_recovers_leading_records_from_truncated_gzip_member():
    member = gzip.compress(
        b"".join(make_record(payload, False) for payload in PAYLOADS)
    )
    next_member = make_record(b"later", True)
    recovered_counts = []
    for length in range(1, len(member)):
        (*payloads, last), gaps = read(member[:length] + next_member)
        assert (payloads, last, gaps) == (
            PAYLOADS[: len(payloads)],
            b"later",
            [(0, length)],
        )
        recovered_counts.append(len(payloads))
    assert set(recovered_counts) == {0, 2, 3, 4, 5}


def test_recovers_only_records_with_digest_when_gzip_checksum_fails():
    record_without_digest = make_record(b"unsigned", False).replace(
        b"WARC-Block-Digest", b"Note"
    )
    member = gzip.compress(
        make_record(b"a", False) + record_without_digest + make_record(b"b", False)
    )
    data = member[:-8] + bytes(8)
    assert read(data + data) == ([b"a", b"b", b"a", b"b"], [(0, 2 * len(data))])


def test_corrupt_uncompressed_gzip_member_yields_no_duplicates():
    member = gzip.compress(
        b"".join(make_record(payload, False) for payload in PAYLOADS), compresslevel=0
    )
    assert read(member[:-4])[0] == PAYLOADS


def test_streams_single_member_archive_with_bounded_memory():
    unique_payloads = [
        random.Random(n).randbytes(4_000).hex().encode() * 25 for n in range(20)
    ]
    payloads = unique_payloads * 100
    records = [make_record(payload, False) for payload in unique_payloads] * 100
    records.insert(
        250,
        make_record(b"abc", False).replace(
            b"Content-Length: 3", b"Content-Length: 30000000"
        ),
    )
    stream = io.BytesIO(gzip.compress(b"".join(records), compresslevel=1))
    tracemalloc.start()
    try:
        expected = [*payloads[:250], None, *payloads[250:]]
        assert all(
            entry.payload == payload
            for entry, payload in zip(recover_records(stream), expected, strict=True)
        )
        assert tracemalloc.get_traced_memory()[1] < sum(map(len, records)) / 10
    finally:
        tracemalloc.stop()


def test_reads_record_from_third_party_writer():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    data = (
        b"WARC/1.0\r\nwarc-type:resource\r\nWARC-Record-ID: <a>\r\nWARC-Date: 2020\r\n"
        b"Note: one\r\n\ttwo\r\nNote: three\r\n"
        b"WARC-Block-Digest: sha1:"
        + digest
        + b"\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    )
    (entry,) = recover_records(io.BytesIO(data))
    assert (entry.payload, entry.headers["note"]) == (b"body", "one two, three")
    assert (
        next(recover_records(io.BytesIO(data.replace(b"body", b"bodY")))).fault
        == "block digest differs"
    )


def test_recovers_records_from_folder_and_logs_gaps(spark, tmp_path, caplog):
    folder = tmp_path / "crawl [1] 100%"
    folder.mkdir()
    members = [make_record(payload, True) for payload in PAYLOADS]
    members[1], members[4] = members[1][:-9], members[4][:30]
    (folder / "a b.warc.gz").write_bytes(b"".join(members))
    (folder / "plain.warc").write_bytes(make_record(b"plain", False))
    (folder / "empty.warc").touch()
    records_df = warc.quarantine_gaps(
        warc.read_archives(spark, str(folder)), str(tmp_path / "gaps")
    )
    assert sorted(to_tuples(records_df.select("payload"))) == sorted(
        (p,) for p in [PAYLOADS[0], *PAYLOADS[2:4], b"plain"]
    )
    end_offsets = list(itertools.accumulate(map(len, members)))
    gaps_df = spark.read.parquet(str(tmp_path / "gaps"))
    assert sorted(to_tuples(gaps_df.select("start", "end"))) == [
        (end_offsets[0], end_offsets[1]),
        (end_offsets[3], end_offsets[4]),
    ]
    assert "in 2 gaps" in caplog.text


def test_revisit_record_references_response_and_has_no_payload(spark, tmp_path):
    html = "<p>é</p>" * 20
    pages_df = make_df(
        spark,
        "page_id long, url string, html string",
        [(2, "http://b.example/x y", html), (1, None, html)],
    )
    manifest_df = warc.write_archives(
        pages_df, str(tmp_path / "out"), fetched_at=datetime(2024, 5, 1, tzinfo=UTC)
    )
    assert sum(row.records for row in manifest_df.collect()) == 2
    response, revisit = (
        warc.read_archives(spark, str(tmp_path / "out"))
        .orderBy(warc.get_header("Page-ID"))
        .collect()
    )
    assert (response.payload, revisit.payload) == (html.encode(), b"")
    assert revisit.headers["warc-refers-to"] == response.headers["warc-record-id"]
    assert revisit.headers["warc-target-uri"] == "http://b.example/x%20y"
    assert revisit.headers["warc-date"] == "2024-05-01T00:00:00Z"
