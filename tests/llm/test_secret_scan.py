"""Tests for secret scanning. All keys, tokens and passwords in this module are fake."""

import hashlib
import math
import re
import string
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paytally.llm import queries
from paytally.llm.secret_scan import (
    KNOWN_SECRET_PATTERNS,
    SecretScanner,
    find_secrets,
    iter_window_entropies,
)
from tests.llm.helpers import make_documents_df, random_text, with_conflicting_columns

RANDOM_TOKEN = "q7Zk2VxN9pLw4RtY8mJc3HbF6sDg"


def known_spans(text):
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = (
        ("assign", assignment, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secrets(text, scanner=SecretScanner()):
    return [(span.kind, text[span.start : span.end]) for span in scanner.spans(text)]


@settings(database=None, deadline=None)
@given(st.text("abcdefg", min_size=8, max_size=200))
def test_incremental_entropy_matches_per_window_recomputation(text):
    windows = [
        Counter(text[start : start + 8]).values() for start in range(len(text) - 7)
    ]

    expected = [
        -sum(count / 8 * math.log2(count / 8) for count in counts) for counts in windows
    ]

    assert list(iter_window_entropies(text, 8)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_entropy_alone_detects_nearly_all_random_keys(alphabet):
    rng = Random(0)

    detected = [
        bool(scan_secrets("".join(rng.choices(alphabet, k=32)))) for _ in range(1000)
    ]

    assert sum(detected) >= 970


@pytest.mark.parametrize("length, fewest", [(16, 930), (20, 970), (24, 990)])
def test_detects_short_mixed_case_keys(length, fewest):
    rng = Random(length)

    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=length))
        for _ in range(1000)
    ]

    assert sum(bool(scan_secrets(key)) for key in keys) >= fewest


def test_scans_document_whose_only_secret_is_a_short_key(spark):
    [row] = find_secrets(
        make_documents_df(spark, {1: f"use {RANDOM_TOKEN[:16]} here"})
    ).collect()

    assert [tuple(span[:3]) for span in row.spans] == [("entropy_base64", 4, 20)]


def test_sliding_window_detects_key_inside_low_entropy_string():
    [span] = SecretScanner().spans("x" * 500 + RANDOM_TOKEN + "x" * 500)

    assert span.kind == "entropy_base64"
    assert 490 <= span.start <= 500 and 500 + len(
        RANDOM_TOKEN
    ) <= span.end <= 510 + len(RANDOM_TOKEN)


@pytest.mark.parametrize(
    "harmless",
    [
        "3f2b8c1e-9d4a-47e6-b5c0-7a1f6e2d9b84",
        f"sha256-{RANDOM_TOKEN}",
        "abcdefghijklmnopqrstuvwxyz",
        "/usr/local/share/project_backup/v2/2024/quick-fixes",
        "AbstractSingletonProxyFactoryBeanWithXMLConfig",
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "Base64EncodedString",
        "utf8mb4_general_ci",
        random_text(1, 500),
    ],
)
def test_harmless_strings_are_not_flagged(harmless):
    assert scan_secrets(harmless) == []


def test_allowlist_suppresses_entropy_findings_but_not_known_patterns():
    text = f"token={RANDOM_TOKEN}"
    digits = "3141592653589793238462643383279502"

    assert scan_secrets(digits) == [("hex", digits)]
    assert scan_secrets(text) == [("assign", text), ("entropy_base64", RANDOM_TOKEN)]
    assert scan_secrets(
        text, SecretScanner(allowed_values=frozenset([RANDOM_TOKEN]))
    ) == [("assign", text)]


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    make_documents_df(
        spark, {1: f'😀 Token = "{"a" * 24}" secret=short'}
    ).write.parquet(f"{tmp_path}/documents.parquet")

    [row] = queries.secret_findings(spark, str(tmp_path)).collect()

    spans = "assign:2:35,hex:11:35"
    assert row == (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)


def test_known_patterns_match_reference_regex_on_edge_case_rows(spark):
    rng = Random(0)
    parts = [
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "😀",
        "AKIA",
        "Q7ZK2VXN",
        "9f3a07c1b2de",
        ".",
    ]
    texts = [
        None,
        "",
        "token=abcde",
        "token=abcdef",
        random_text(1, 200_000) + " secret: hunter22",
        "0" * 300_000,
    ]
    texts += ["".join(rng.choices(parts, k=40)) for _ in range(400)]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[3])]

    findings = find_secrets(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()

    actual = [
        (
            row.doc_id,
            [
                tuple(span[:3])
                for span in row.spans
                if span.kind in KNOWN_SECRET_PATTERNS
            ],
        )
        for row in findings
    ]
    assert actual == [(doc_id, known_spans(text)) for doc_id, text in rows]
    assert {
        kind for _, spans in actual for kind, *_ in spans
    } == KNOWN_SECRET_PATTERNS.keys()
    assert find_secrets(make_documents_df(spark, [])).isEmpty()


def test_sample_counts_and_digests_match_reference_regex(
    spark, sample_dir, sample_texts
):
    rows = queries.secret_findings(spark, sample_dir).collect()

    assert len(rows) == len(sample_texts)
    for row in rows:
        spans = known_spans(sample_texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert Counter(kind for kind, *_ in spans) == Counter(
            assign=row.n_assign, access=row.n_access, hex=row.n_hex
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(spans)
