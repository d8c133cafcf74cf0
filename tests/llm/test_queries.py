"""Tests for the queries and pipeline on a small dataset with edge cases. All texts and credentials are synthetic."""

import hashlib
import random
import re
import zlib
from collections import Counter
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.types import StructType

import corpus_pipeline
from clicklens.llm import merge_dropout, queries, tables
from clicklens.sources import scratch
from clicklens.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_edge_case_rows,
    words_of,
)
from tests.support import make_arrow_table, assert_same_rows, rows_of

HEX = "0123456789abcdef" * 2
CLEAN_TEXTS = [generate_text(seed, 40 + 3 * seed) for seed in range(50)]
LOW_QUALITY_TEXTS = [
    generate_text(seed, 80).upper().replace(" ", "!! ") for seed in range(100, 130)
]
TEXT_WITH_SECRETS = (
    f"{generate_text(200, 90)} token = {HEX} ghp_{'x' * 36} {generate_text(201, 90)}"
)
ROWS = with_edge_case_rows(
    [
        *CLEAN_TEXTS,
        *LOW_QUALITY_TEXTS,
        TEXT_WITH_SECRETS,
        CLEAN_TEXTS[7],
        CLEAN_TEXTS[7].replace(" ", "  "),
    ]
)


def write_folder(folder, rows, labels) -> str:
    doc_rows = [
        (i, text, f"source{(i or 0) % 3}", len(text or ""), "extra", 7, None)
        for i, text in rows
    ]
    for name, ddl, values in (
        ("documents", DOCUMENT_SCHEMA, doc_rows),
        ("labels", "doc_id long, quality int", labels),
    ):
        schema = StructType.fromDDL(ddl)
        table = make_arrow_table(
            schema, (dict(zip(schema.names, row, strict=True)) for row in values)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_folder(
        tmp_path_factory.mktemp("corpus"), ROWS, [(n, int(n < 50)) for n in range(80)]
    )


def test_language_model_trains_on_ninety_percent_split(spark, folder):
    def is_held_out(doc_id) -> bool:
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0

    counts = Counter(
        token
        for doc_id, text in ROWS
        if not is_held_out(doc_id)
        for token in [*words_of(text), ""]
    )
    tokenized = [(doc_id, [*words_of(text), ""]) for doc_id, text in ROWS]
    expected = [
        (
            i,
            is_held_out(i),
            len(tokens),
            sum(t in counts for t in tokens),
            counts.total(),
        )
        for i, tokens in tokenized
    ]
    scored_df = queries.language_model_scores(spark, folder)
    assert_same_rows(
        scored_df.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens"),
        expected,
    )


def test_finding_counts_and_digest_cover_only_generic_rules(spark, folder):
    findings_by_id = {
        row[0]: row[1:] for row in rows_of(queries.secret_findings(spark, folder))
    }
    start = TEXT_WITH_SECRETS.index(HEX)
    generic_spans = (
        f"assign:{start - len('token = ')}:{start + 32},hex:{start}:{start + 32}"
    )
    all_spans = f"{generic_spans},github_token:{start + 33}:{start + 73}"
    assert findings_by_id.pop(80) == (
        1,
        0,
        1,
        hashlib.sha256(generic_spans.encode()).hexdigest(),
        all_spans,
    )
    assert set(findings_by_id.values()) == {
        (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    }


def test_generic_findings_span_full_match_when_secret_meets_min_length(spark, tmp_path):
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }

    def get_expected_findings(text: str | None) -> tuple:
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        )
        return (
            *(sum(span[0] == kind for span in spans) for kind in rules),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    keywords = [
        "token",
        "TOKEN=",
        "Secret: ",
        "passwd",
        "PassWord = '",
        "api_key",
        'ApiKey":"',
        "ſecret=",
        "toKen=",
    ]
    fragments = [
        *keywords,
        "abc",
        "abcdef",
        "0f" * 7,
        HEX,
        "AKIA",
        "Z9" * 4,
        *"=: \"'\n\r\t\0😀İΣé̇﻿ ",
    ]
    random_texts = [
        "".join(random.Random(seed).choices(fragments, k=2 + seed % 90))
        for seed in range(600)
    ]
    texts = [
        "password = abcde",
        "😀 password = abcdef",
        f"token=AKIA{'Z9' * 8}",
        f"secret={HEX} " * 70,
        *random_texts,
    ]
    rows = with_edge_case_rows(texts)
    findings_df = queries.secret_findings(spark, write_folder(tmp_path, rows, []))
    assert_same_rows(
        findings_df.drop("spans"),
        [(doc_id, *get_expected_findings(text)) for doc_id, text in rows],
    )


def fail_first_task_attempt(df):
    """The same rows, from tasks whose first attempt fails after it has produced them, as on a lost executor."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost executor")

    struct_df = df.selectExpr("struct(*) AS row")
    return struct_df.mapInArrow(yield_then_fail_once, struct_df.schema).select("row.*")


def test_every_stage_produces_correct_output_with_task_retries(spark, folder):
    docs_df, rows_by_stage = tables.documents(spark, folder), {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(
            fail_first_task_attempt(stage(spark, docs_df, folder)), name
        )
        text = (
            merge_dropout.decode_tokens("token_ids")
            if "token_ids" in docs_df.columns
            else "text"
        )
        rows_by_stage[name] = rows_of(docs_df.select("doc_id", text))

    filtered, deduplicated, redacted, mixed, decoded = rows_by_stage.values()
    assert set(CLEAN_TEXTS) | {TEXT_WITH_SECRETS} <= {
        text for _, text in filtered
    } and not set(LOW_QUALITY_TEXTS) & {text for _, text in filtered}
    assert set(deduplicated) <= set(filtered) and len(set(deduplicated)) == len(
        deduplicated
    )
    assert {doc_id for doc_id, _ in deduplicated} & {*range(83), None} >= {
        *range(50),
        80,
    }
    assert not {81, 82} & {doc_id for doc_id, _ in deduplicated}
    redacted_text = TEXT_WITH_SECRETS.replace(HEX, "[REDACTED]").replace(
        f"ghp_{'x' * 36}", "[REDACTED]"
    )
    assert set(redacted) ^ set(deduplicated) == {
        (80, TEXT_WITH_SECRETS),
        (80, redacted_text),
    }
    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) == 2
    assert_same_rows(decoded, mixed)
    assert len(
        {
            (doc_id, tuple(ids))
            for doc_id, ids in rows_of(docs_df, "doc_id", "token_ids")
        }
    ) > len(set(mixed))


def test_duplicate_rows_get_distinct_deterministic_segmentations(spark, folder):
    def encode(partitions):
        duplicates_df = documents(
            spark,
            [(1, CLEAN_TEXTS[40])] * 3 + [(None, CLEAN_TEXTS[41])] * 2,
            partitions,
        )
        return {
            tuple(ids)
            for (ids,) in rows_of(
                corpus_pipeline.encode_pieces(spark, duplicates_df, folder), "token_ids"
            )
        }

    assert len(encode(1) | encode(4)) == len(encode(2)) == 5


def test_pipeline_preserves_long_text_and_cleans_up_intermediate_outputs(
    spark, tmp_path
):
    long_text = " ".join(CLEAN_TEXTS * 40)
    data_dir = write_folder(
        tmp_path,
        [(0, f"{long_text} token = {HEX}"), (3, f"{long_text} token  = {HEX}")],
        [],
    )
    with mock.patch.object(scratch, "shared_folder", return_value=f"{tmp_path}/shared"):
        encoded_df = corpus_pipeline.run(spark, data_dir)
    decoded_df = encoded_df.select("doc_id", merge_dropout.decode_tokens("token_ids"))
    assert rows_of(decoded_df) == [(0, f"{long_text} token = [REDACTED]")]
    assert [path.name.split("-")[0] for path in tmp_path.glob("shared/*/*")] == [
        "piece_encoding"
    ]


def test_held_out_labels_do_not_leak_into_quality_scores(spark, folder, tmp_path):
    flipped_labels = [
        (n, int((n < 50) != (zlib.crc32(str(n).encode()) % 3 == 1))) for n in range(80)
    ]
    flipped_dir = write_folder(tmp_path, ROWS, flipped_labels)
    assert_same_rows(
        queries.quality_scores(spark, flipped_dir),
        queries.quality_scores(spark, folder),
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_folder(tmp_path, [], []))
    assert (
        encoded_df.columns == ["doc_id", "token_ids", "n_tokens", "lossless"]
        and encoded_df.isEmpty()
    )
