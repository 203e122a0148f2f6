"""Tests for the secret scanner's multi-pattern DFA against Python's re module. All credentials are fake."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyloom.llm.automaton import compile_patterns
from tallyloom.llm.jobs import secret_report
from tallyloom.llm.secret_scan import (
    DEFAULT_RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    load_sample_texts,
)
from tests.support import get_physical_plan, collect_sorted_rows, get_sample_dir

# Maps each base rule to (backtracking regex, capture group to measure, minimum length of that group).
BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "apikey",
    "to\u212aen",
    "AKIA",
    "0123456789ab",
    "ABCD1234",
    *"=: \"'xé😀\n",
]


def base_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, kind, end in sorted(matches)
    ]


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(DEFAULT_RULES)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_base_spans_match_regex_reference(scanner, texts):
    assert scanner.spans(pa.array(texts)).to_pylist() == [
        base_spans(text) for text in texts
    ]


@pytest.mark.parametrize(
    "pattern", ["(a|b)*abb", "a(bc?){2,3}", "(?i)[^b]c{2,}|B(?:a|cc)+", r"\x61{3}\w?b"]
)
def test_automaton_accepts_exactly_at_match_ends(pattern):
    text = "".join(Random(7).choices("abc", k=1200))
    automaton = compile_patterns([pattern])
    accepted = automaton.accepts[automaton.scan(np.frombuffer(text.encode(), np.uint8))]
    fullmatch = re.compile(pattern).fullmatch
    assert accepted.tolist() == [
        any(fullmatch(text, start, end) for start in range(end))
        for end in range(1, 1201)
    ]


def test_automaton_is_minimal():
    assert len(compile_patterns(["(a|b)*abb|babb"]).accepts) == 4


@pytest.mark.parametrize(
    "pattern", ["^a", r"a\b", "(?=a)b", "a*", "(a", "a)", "a+?", r"(a)\1", "é"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_scans_edge_case_and_long_texts_without_truncation(spark):
    random_text = "".join(Random(8).choices(FRAGMENTS, k=400_000))
    texts = [
        *EDGE_CASE_TEXTS,
        random_text,
        "token=" + "f" * 300_000,
        "token=token = abcdefgh",
        "token=abc",
        "def",
    ]
    docs = documents(spark, texts).withColumn("secrets", lit(0))
    assert collect_by_doc_id(find_secrets(docs), "secrets") == [
        base_spans(text) for text in texts
    ]
    assert find_secrets(docs.limit(0)).count() == 0


def test_redaction_merges_overlapping_secrets_and_covers_additional_formats(spark):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nTm90QUtleQ==\n-----END RSA PRIVATE KEY-----"
    )
    texts = [
        f"é token = '{'ab' * 20}' é",
        f"ghp_{'X' * 36}, {private_key}.",
        "ftp://ann:fake@example.com",
        "ghp_short",
        None,
    ]
    expected = [
        "é [REDACTED]' é",
        "[REDACTED], [REDACTED].",
        "ftp[REDACTED]example.com",
        "ghp_short",
        None,
    ]
    assert (
        collect_by_doc_id(redact_secrets(documents(spark, texts)), "text") == expected
    )


def test_job_reports_all_documents_without_shuffle(spark):
    report = secret_report(spark, get_sample_dir("sf0.01"))
    expected = []
    for doc_id, spans in enumerate(map(base_spans, load_sample_texts("sf0.01"))):
        serialized = ",".join("{kind}:{start}:{end}".format(**span) for span in spans)
        expected.append(
            (
                doc_id,
                *map(serialized.count, BASE_RULES),
                sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert (
        "Exchange" not in get_physical_plan(report)
        and collect_sorted_rows(report) == expected
    )
