"""Write pages to WARC archives, and read archives whose large records are segmented across files.

A response larger than one segment is split into continuation records. The reader groups segments by origin
id, sorts them by segment number, validates the total length and only then decodes the chunked transfer
encoding, since chunks may span segments. Only segmented records are shuffled.
"""

import gzip
import hashlib
import io
import itertools
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewise.algorithms.sizing import repartition_small_input
from aislewise.clock import SNAPSHOT_TIME
from aislewise.llm.documents import text_or_empty
from aislewise.llm.warc_format import (
    build_chunked_response,
    format_record,
    parse_header_int,
    parse_records,
    extract_response_payload,
)
from aislewise.sources.files import SharedPath
from aislewise.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_ROWS_PER_BATCH = 256

# (column name, header name, integer bit width) for each numeric header.
_NUMERIC_HEADERS = (
    ("page_id", "page-id", 64),
    ("number", "warc-segment-number", 32),
    ("total", "warc-segment-total-length", 64),
)

_METADATA_SCHEMA = "file string, record_id string, record_type string, page_id long, url string, revisits string"
_RECORD_SCHEMA = f"{_METADATA_SCHEMA}, digest string, number int, total long, block binary, status string"
_CAPTURE_SCHEMA = f"{_METADATA_SCHEMA}, payload binary, status string"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime = SNAPSHOT_TIME,
    segment_bytes: int = 8 << 10,
    file_bytes: int = 64 << 20,
    min_revisit_bytes: int = 100,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as ``.warc.gz`` files to ``output_dir``, which must not exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the lowest id become response
    records and the rest become revisit records. A page with a null id is never a revisit target. Null html
    becomes an empty payload, a null url becomes ``about:blank``, and invalid URI characters are percent-encoded.
    Every row is written, including duplicates. Block data is limited to ``segment_bytes`` per record and
    ``file_bytes`` per file, so a very large page spans files. Other columns are ignored, and empty input
    produces an empty archive.
    """
    if not 0 < segment_bytes <= 8 << 20:
        raise ValueError("a segment holds from 1 byte to 8 MiB")
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    hashed = repartition_small_input(payloads).withColumn(
        "digest", F.sha2("payload", 256)
    )
    by_digest = hashed.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    ).where(F.col("pages") > 1)
    with_original = hashed.join(materialize(originals.drop("pages")), "digest", "left")

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = _map_rows(
        with_original,
        partial(_gzip_members, date=date, segment_bytes=segment_bytes),
        "member binary",
    )
    # Spark's text writer preserves raw bytes and commits files safely. It always appends a line separator,
    # so a NUL separator supplies each gzip member's last byte, which is zero for records under 16 MiB.
    options = {
        "lineSep": "\0",
        "compression": "none",
        "maxRecordsPerFile": max(1, file_bytes // segment_bytes),
    }
    members.select(F.col("member").cast("string")).write.options(**options).text(
        output_dir
    )
    output_path = SharedPath(pages.sparkSession, output_dir)
    for name in output_path.names():
        if name.endswith(".txt"):
            (output_path / name).rename(
                output_path / f"{name.removesuffix('.txt')}.warc.gz"
            )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``input_dir``, returning one row per response or revisit.

    The columns are ``file``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``revisits`` (a record id),
    ``payload`` and ``status``. Only responses with status ``ok`` have a payload. The error statuses are
    ``broken_segments`` (missing or conflicting segments), ``wrong_length``, ``broken_framing`` and ``wrong_digest``.
    A corrupt file yields the records before the corruption plus one ``unreadable`` row. Segments may appear
    in any file and order, and duplicate records are preserved. Each file is read in full by a single task.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    # Separate passes for unsegmented and segmented records are cheaper than materializing or shuffling them all.
    unsegmented, segments = (
        _map_rows(
            files.select("path", "content"),
            partial(_parse_file, segmented=segmented),
            _RECORD_SCHEMA,
        )
        for segmented in (False, True)
    )
    return _map_rows(
        unsegmented.unionByName(_reassemble_segments(segments)),
        _decode_record,
        _CAPTURE_SCHEMA,
    )


def resolve_revisits(captures: DataFrame, *columns: str) -> DataFrame:
    """Copy ``columns`` and the page id (as ``refers_to``) to each revisit from its response; null if unmatched."""
    captures = materialize(captures)
    is_response = F.col("record_type") == "response"
    response_struct = F.struct("page_id", *columns).alias("response")
    responses = captures.where(is_response).select(
        F.col("record_id").alias("revisits"), response_struct
    )
    responses = materialize(responses.dropDuplicates(["revisits"]))
    revisits = captures.where(~is_response).join(responses, "revisits", "left")
    resolved = revisits.withColumns({name: F.col("response")[name] for name in columns})
    return (
        resolved.withColumn("refers_to", F.col("response.page_id"))
        .drop("response")
        .unionByName(
            captures.where(F.coalesce(is_response, F.lit(True))),
            allowMissingColumns=True,
        )
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble segmented records. Map-side deduplication keeps each group no larger than its record."""
    metadata = F.when(
        F.col("number") == 1,
        F.struct("file", "record_type", "page_id", "url", "revisits", "digest"),
    )
    records = segments.groupBy("record_id").agg(
        F.sort_array(F.collect_set(F.struct("number", "block"))).alias("parts"),
        F.min(metadata).alias("head"),
        F.count(metadata).cast("int").alias("copies"),
        F.max("total").alias("total"),
    )
    # array_join concatenates in one pass but only accepts strings; the casts are lossless.
    block = F.array_join(F.col("parts.block").cast("array<string>"), "").cast("binary")
    is_complete = F.col("total").isNotNull() & (
        F.col("parts.number") == F.sequence(F.lit(1), F.size("parts"))
    )
    status = F.when(~is_complete, "broken_segments").when(
        F.length("block") != F.col("total"), "wrong_length"
    )
    return (
        records.withColumn("block", block)
        .select(
            "record_id", "head.*", "total", "block", status.alias("status"), "copies"
        )
        .withColumn("number", F.explode_outer(F.array_repeat(F.lit(1), "copies")))
        .drop("copies")
    )


def _map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        results = itertools.chain.from_iterable(map(func, rows))
        while batch_rows := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema_ddl)


def _record_id(page_id: int | None, digest: str, segment_number: int = 1) -> str:
    """Build a deterministic record id that is stable across task retries and that revisits can derive without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{segment_number}').urn}>"


def _gzip_members(page: dict, date: str, segment_bytes: int) -> Iterator[dict]:
    for headers, block in _page_records(page, segment_bytes):
        common_headers = {
            "WARC-Date": date,
            "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        }
        member = zlib.compress(
            format_record(headers | common_headers, block), level=1, wbits=31
        )
        if member[-1]:
            raise ValueError(f"the headers of page {page['page_id']} take megabytes")
        yield {"member": member[:-1]}


def _page_records(page: dict, segment_bytes: int) -> Iterator[tuple[dict, bytes]]:
    page_id, digest = page["page_id"], page["digest"]
    origin_id = _record_id(page_id, digest)
    id_headers = {
        "WARC-Record-ID": origin_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if page["original"] not in (None, page_id):
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original"], digest),
        }
        yield {"WARC-Type": "revisit", **id_headers, **revisit_headers}, b""
        return

    block = build_chunked_response(page["payload"])
    first, *rest = (
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    )
    content_headers = {
        "Content-Type": "application/http;msgtype=response",
        "WARC-Segment-Number": 1 if rest else None,
    }
    yield {"WARC-Type": "response", **id_headers, **content_headers}, first
    for segment_number, segment in enumerate(rest, 2):
        headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page_id, digest, segment_number),
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(rest) + 1 else None
            ),
        }
        yield headers, segment


def _parse_file(file: dict, segmented: bool) -> Iterator[dict]:
    stream = io.BytesIO(file["content"])
    if file["content"].startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for headers, block in parse_records(stream):
            record_type = headers.get("warc-type")
            # Parse these for skipped records too, so both passes over a file stop at the same corrupt record.
            numeric_fields = {
                name: parse_header_int(headers[key], bits)
                for name, key, bits in _NUMERIC_HEADERS
                if key in headers
            }
            if record_type in ("response", "revisit", "continuation") and segmented == (
                "warc-segment-number" in headers
            ):
                yield {
                    "file": file["path"],
                    "record_id": headers.get("warc-segment-origin-id")
                    or headers.get("warc-record-id"),
                    "record_type": record_type,
                    "url": headers.get("warc-target-uri"),
                    "revisits": headers.get("warc-refers-to"),
                    "digest": headers.get("warc-payload-digest"),
                    "block": block,
                    **numeric_fields,
                }
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        if not segmented:
            yield {"file": file["path"], "status": "unreadable"}


def _decode_record(record: dict) -> Iterator[dict]:
    payload, status = None, record["status"]
    if not status and record["record_type"] == "response":
        payload = extract_response_payload(record["block"])
        algorithm, _, expected_digest = (record["digest"] or "").lower().partition(":")
        if payload is None:
            status = "broken_framing"
        elif (
            algorithm == "sha256"
            and len(expected_digest) == 64
            and expected_digest != hashlib.sha256(payload).hexdigest()
        ):
            payload, status = None, "wrong_digest"
    yield record | {"payload": payload, "status": status or "ok"}
