"""Tests for secret scanning and redaction. All credentials are synthetic."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clicklens.llm import secret_scan, trigrams
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, get_physical_plan, rows_of

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
SECRETS = [
    f'😀 é token = "{HEX}" and {ACCESS}, {ACCESS[:-1]}',
    "PassWord:hunter2 APIKEY='a+b/c_d' api_key = short secret=token: abcdefgh",
    f"{HEX[:23]} {HEX[:24]}g{HEX}﻿ after a mark",
    "toKen=abcdefgh İtoken=abcdefgh",
    f"ghp_{'x' * 36} xoxb-{'1' * 12} https://me:madeup@example.com",
    f"Bearer {'Z' * 24} eyJ{'a' * 9}.eyJ{'B' * 9}.{'c' * 9}",
    "-----BEGIN RSA PRIVATE KEY-----\nTUFERVVQ\n-----END RSA PRIVATE KEY----- tail",
    f"secret={HEX} " * 3000,
]
FRAGMENTS = [
    "token",
    "Secret",
    "api",
    "_key",
    "=",
    ":",
    " ",
    '"',
    "abc",
    "0f" * 7,
    "AKIA",
    "Z9" * 5,
    "😀",
    "\n",
]
RANDOM_TEXTS = [
    "".join(random.Random(seed).choices(FRAGMENTS, k=60)) for seed in range(150)
]
ROWS = with_edge_case_rows([*SECRETS, generate_text(0, 99), *RANDOM_TEXTS])


def reference_secret_spans(text: str | None) -> list[dict]:
    matches = [
        (*match.span(rule.group), rule_id, rule)
        for rule_id, rule in enumerate(secret_scan.RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
    ]
    spans = [
        (start, rule_id, end, rule.kind)
        for start, end, rule_id, rule in matches
        if end - start >= rule.min_length
    ]
    return [
        dict(zip(("start", "rule", "end", "kind"), span, strict=True))
        for span in sorted(spans)
    ]


def reference_redact(text: str | None) -> str | None:
    parts, max_end = [], 0
    for span in reference_secret_spans(text):
        if span["start"] >= max_end:
            parts += [text[max_end : span["start"]], secret_scan.PLACEHOLDER]
        max_end = max(max_end, span["end"])
    return text and "".join(parts) + text[max_end:]


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return query is None or (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


@pytest.mark.parametrize(
    "pattern",
    [r"[0-9a-f]{24,}", r"ab.cd", r"(abc)?x", r"abc|\d+", r"[^a]bc", r"(abc)*", "éab"],
)
def test_pattern_without_required_trigrams_has_no_query(pattern):
    assert trigrams.build_trigram_query(pattern) is None


def test_query_contains_required_trigrams():
    assert trigrams.build_trigram_query(r"AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    query = trigrams.build_trigram_query(r"(?i)api_?key\s*=|(?:pass)+\d")
    assert [
        matches_query(query, text)
        for text in ("API_KEY", "apikey", "api key", "pas ass")
    ] == [True, True, False, True]
    assert [
        rule.kind
        for rule in secret_scan.RULES
        if not trigrams.build_trigram_query(rule.pattern)
    ] == ["hex"]


@given(
    st.data(),
    st.sampled_from(
        [rule.pattern for rule in secret_scan.RULES] + [r"a(bc|[de]f?){2,3}g+(hij)+k"]
    ),
)
def test_trigram_query_has_no_false_negatives(data, pattern):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert matches_query(trigrams.build_trigram_query(pattern), text)


def test_stored_index_prunes_candidates(spark, tmp_path):
    docs_df = documents(
        spark,
        [(-1, "a TOKEN"), (0, "tok ken"), (63, "secret"), (64, None), (200, "akia")],
    )
    trigrams.build_index(docs_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    result_df = trigrams.candidates(
        index_df,
        [
            trigrams.build_trigram_query("token|secret"),
            trigrams.build_trigram_query("AKIA"),
        ],
    )
    assert_same_rows(
        result_df, [(-1, [-(2**63), 0]), (0, [-(2**63), 0]), (3, [0, 1 << 8])]
    )
    unindexed_df = documents(spark, [(0, "token=abcdefgh"), (63, "token=abcdefgh")])
    result_df = secret_scan.find_secrets(unindexed_df, index=index_df).where(
        "size(spans) > 0"
    )
    assert rows_of(result_df, "doc_id") == [(63,)]


def test_spans_match_full_scan_without_python_udfs(spark):
    findings_df = secret_scan.find_secrets(documents(spark, ROWS))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(findings_df))
    assert_same_rows(
        findings_df, [(doc_id, reference_secret_spans(text)) for doc_id, text in ROWS]
    )
    assert {
        span["kind"] for text in SECRETS for span in reference_secret_spans(text)
    } == {rule.kind for rule in secret_scan.RULES}


def test_redaction_changes_only_secrets(spark, monkeypatch):
    monkeypatch.setattr("clicklens.operators.joins.MAX_BROADCAST_BYTES", 0)
    expected_df = documents(
        spark, [(doc_id, reference_redact(text)) for doc_id, text in ROWS]
    )
    result_df = secret_scan.redact_secrets(documents(spark, ROWS))
    assert result_df.dtypes == expected_df.dtypes
    assert_same_rows(result_df, expected_df)


def test_empty_input_returns_no_secrets(spark):
    assert secret_scan.find_secrets(documents(spark, [])).count() == 0


def test_private_key_redaction_stops_at_non_key_text(spark):
    header = "-----BEGIN PRIVATE KEY-----"
    body = "\n".join(["TUFERVVQ" * 8] * 3000)
    suffixes = [" is how\n\nsuch files start", "\nis cut off", " ends"]
    texts = map(
        str.__add__,
        [header, f"{header}\n{body}", f"{header}\n{body}\nTQ==\n-----END KEY-----"],
        suffixes,
    )
    redacted_df = secret_scan.redact_secrets(
        documents(spark, enumerate(texts))
    ).orderBy("doc_id")
    assert rows_of(redacted_df, "text") == [
        (f"[REDACTED]{suffix}",) for suffix in suffixes
    ]
