"""Tests for lossless WARC round trips and corruption reporting. The corrupt records here are synthetic."""

import gzip
import zlib
from collections import Counter

import pytest

from aislewise.llm import jobs, plain_sql
from aislewise.llm.warc import read_warc, resolve_revisits, write_warc
from aislewise.llm.warc_format import (
    build_chunked_response,
    format_record,
    extract_response_payload,
)
from tests.llm.corpus import (
    assert_job_matches_sql,
    collect_multiset,
    prose,
    read_sample_rows,
    table,
    with_edge_case_rows,
    write_corpus,
)

CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def test_pages_round_trip_with_segments_across_many_files(spark, tmp_path, draw):
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n"
    text_rows = with_edge_case_rows(
        [
            prose(draw, 3_000),
            warc_like_text * 9,
            *(prose(draw, size) for size in range(1, 60, 4)),
        ]
    )
    rows = [
        (i, [None, "http://a.example/é\r\nX: y"][(i or 0) % 2], html)
        for i, html in text_rows
    ]
    write_warc(
        table(spark, rows, "pages"),
        str(tmp_path / "out"),
        segment_bytes=301,
        file_bytes=9_000,
    )

    files = list((tmp_path / "out").glob("*.warc.gz"))
    assert len(files) > 8
    assert all(
        zlib.decompressobj(31).decompress(file.read_bytes()).count(b"WARC-Record-ID")
        == 1
        for file in files
    )
    captures_df = resolve_revisits(read_warc(spark, str(tmp_path / "out")), "payload")
    escaped_url = "http://a.example/%C3%A9%0D%0AX:%20y"
    assert collect_multiset(
        captures_df, "page_id", "url", "payload", "refers_to", "status"
    ) == Counter(
        (
            i,
            escaped_url if url else "about:blank",
            (html or "").encode(),
            0 if i is None else None,
            "ok",
        )
        for i, url, html in rows
    )


def make_segmented_records(
    record_id: str, block: bytes, total_length: int, digest: str | None = None
) -> list[bytes]:
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Segment-Number": 1,
        "WARC-Payload-Digest": digest,
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": record_id,
    }
    return [
        format_record(first_headers, block[:20]),
        format_record(continuation_headers | {"WARC-Segment-Number": 2}, block[20:-7]),
        format_record(
            continuation_headers
            | {"WARC-Segment-Number": 3, "WARC-Segment-Total-Length": total_length},
            block[-7:],
        ),
    ]


def test_reports_status_for_each_corruption_type(spark, tmp_path, draw):
    block = build_chunked_response(b"hello")
    records = [
        *make_segmented_records("whole", block, len(block)),
        make_segmented_records("whole", block, len(block))[1],
        *make_segmented_records("no head", block, len(block))[1:],
        *make_segmented_records("no middle", block, len(block))[::2],
        *make_segmented_records("no end", block, len(block))[:2],
        *make_segmented_records("length", block, len(block) + 1),
        *make_segmented_records("framing", block[:-5], len(block) - 5),
        *make_segmented_records("digest", block, len(block), f"sha256:{'0' * 64}"),
        format_record({"WARC-Type": "warcinfo"}, b"skipped"),
    ]
    draw.shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2])) + gzip.compress(records[0])[:30]
    )
    assert set(
        collect_multiset(
            read_warc(spark, str(tmp_path)), "record_id", "status", "payload"
        ).items()
    ) == {
        (("whole", "ok", b"hello"), 1),
        *(
            ((f"no {part}", "broken_segments", None), 1)
            for part in ("head", "middle", "end")
        ),
        (("length", "wrong_length", None), 1),
        (("framing", "broken_framing", None), 1),
        (("digest", "wrong_digest", None), 1),
        ((None, "unreadable", None), 1),
    }


def test_oversized_numeric_header_is_reported_as_unreadable(spark, tmp_path):
    valid_record = format_record(
        {"WARC-Type": "response"}, build_chunked_response(b"hello")
    )
    headers = ("Page-ID", "WARC-Segment-Number", "WARC-Segment-Total-Length")
    invalid_records = [
        format_record(
            {"WARC-Type": "response", "WARC-Segment-Number": 1, name: 10**30}, b""
        )
        for name in headers
    ]
    invalid_records.append(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % 10**15)
    for index, record in enumerate(invalid_records):
        (tmp_path / f"{index}.warc.gz").write_bytes(
            gzip.compress(valid_record + record + valid_record)
        )
    actual = collect_multiset(read_warc(spark, str(tmp_path)), "status", "payload")
    assert actual == {("ok", b"hello"): 4, ("unreadable", None): 4}


@pytest.mark.parametrize(
    ("response", "payload"),
    [
        (
            CHUNKED_RESPONSE_HEADER
            + b"2;name=value\r\nab\r\nA\r\n0123\r\n6789\r\n0\r\nTrailer: x\r\n\r\n",
            b"ab0123\r\n6789",
        ),
        (
            b"HTTP/1.1 200 OK\r\n\r\n2\r\nTransfer-Encoding: chunked",
            b"2\r\nTransfer-Encoding: chunked",
        ),
        (CHUNKED_RESPONSE_HEADER + b"3\r\nab\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADER + b"zz\r\n", None),
        (b"", None),
    ],
)
def test_extract_response_payload_handles_transfer_encoding(response, payload):
    assert extract_response_payload(response) == payload


def test_job_matches_reference_sql(spark, tmp_path):
    pages = read_sample_rows("sf0.01", "pages", "page_id", "url", "html")
    largest_html = max((html for *_, html in pages), key=len)
    duplicate_pages = [
        (-n, None, html)
        for n, html in enumerate(
            [largest_html] * 90 + ["é" * 50, "a" * 99, None, ""] * 2, 1
        )
    ]
    source = write_corpus(tmp_path, pages=pages + duplicate_pages)
    assert_job_matches_sql(
        spark, jobs.warc_round_trip, source, plain_sql.ARCHIVED_PAGES_SQL
    )
