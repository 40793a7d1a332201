"""Tests for the prefiltered secret scan, checked against plain regular expressions. All credentials here are fake."""

import hashlib
import re
import string
import tracemalloc
import zlib

import pyarrow as pa

from aislewise.llm import jobs
from tests.llm.corpus import collect_multiset, table, write_corpus

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def reference_spans(text: str | None) -> tuple:
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def make_fake_token(prefix: str, body: str) -> str:
    base62_alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return (
        prefix
        + body
        + "".join(
            base62_alphabet[zlib.crc32(body.encode()) // 62**exponent % 62]
            for exponent in range(5, -1, -1)
        )
    )


def test_job_hashes_base_spans_and_lists_all_spans(spark, tmp_path):
    source = write_corpus(
        tmp_path, documents=[(1, f"é token={'ab' * 16} 4111111111111111"), (2, None)]
    )
    base_spans = "assign:2:40,hex:8:40"
    assert set(collect_multiset(jobs.secret_scan(spark, source))) == {
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},card:41:57",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    }
