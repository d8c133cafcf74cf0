"""Regex-based secret detection and redaction using only built-in DataFrame functions.

A trigram index selects the candidate documents for each rule, and only those are verified with the regex.
Rules with no required trigrams run on every document. Offsets are zero-based code point positions,
and end offsets are exclusive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm import trigrams
from clicklens.llm.rows import text_or_empty
from clicklens.operators.joins import size_aware_join

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A rule that detects the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    ``group`` is the capture group holding the secret and must end where the match ends. A match whose secret
    is shorter than ``min_length`` consumes its text but is not reported. A span covers only the secret, unless
    ``whole_match`` is set to include the matched prefix, such as the variable name in an assignment.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
GENERIC_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Match the PEM header and long Base64 lines. A short final line matches only if the footer follows it.
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s*+[A-Za-z0-9+/=]{24,}+)*+"
    r"(?:\s*+[A-Za-z0-9+/=]*+\s*+-----END [A-Z ]{0,30}-----)?"
)
# Credentials in publicly documented formats.
FORMAT_RULES = (
    Rule("private_key", _PRIVATE_KEY_PATTERN),
    Rule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abpr]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"\bBearer ([A-Za-z0-9._~+/=-]{20,})", 1),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1),
)
RULES = GENERIC_RULES + FORMAT_RULES

_SPAN_TYPE = "struct<start:int,rule:int,end:int,kind:string>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of non-negative integers with ``combine``, in O(n log n) by doubling the stride."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(levels, array, scan_step)

    return _let(values.cast("array<int>"), scan)


def _find_match_spans(text: Column, rule: Rule, rule_id: int) -> Column:
    """Return the spans matching ``rule``. End offsets are the cumulative lengths of the gaps and matches."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    lengths = F.zip_with(
        F.split(text, rule.pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )

    def make_span(end: Column, value: Column) -> Column:
        return F.struct(
            end - F.length(value), F.lit(rule_id), end, F.lit(rule.kind)
        ).cast(_SPAN_TYPE)

    values = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
    if rule.whole_match and rule.group:
        values = F.zip_with(
            matches,
            values,
            lambda match, secret: F.when(F.length(secret) >= rule.min_length, match),
        )
    spans = F.zip_with(_prefix_scan(lengths, lambda a, b: a + b), values, make_span)
    return F.filter(spans, lambda span: span["end"] - span["start"] >= rule.min_length)


def _scan_documents(
    documents: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Return each input row, including its ``text``, as a ``row`` struct alongside its sorted ``spans``."""
    queries = {
        rule_id: query
        for rule_id, rule in enumerate(rules)
        if (query := trigrams.build_trigram_query(rule.pattern))
    }
    block, bit = trigrams.address()
    df = documents.select(
        F.struct("*").alias("row"), block.alias("block"), bit.alias("bit")
    )
    if queries:
        index = trigrams.build_index(documents) if index is None else index
        df = size_aware_join(
            df, trigrams.candidates(index, list(queries.values())), ["block"], "left"
        )

    text = text_or_empty("row.text")
    empty_spans = F.array().cast(f"array<{_SPAN_TYPE}>")
    span_arrays = [empty_spans]
    for rule_id, rule in enumerate(rules):
        has_match = text.rlike(rule.pattern)
        if rule_id in queries:
            bitmap = F.coalesce(
                F.col("candidates")[list(queries).index(rule_id)], F.lit(0)
            )
            has_match = (bitmap.bitwiseAND(F.col("bit")) != 0) & has_match
        span_arrays.append(
            F.when(has_match, _find_match_spans(text, rule, rule_id)).otherwise(
                empty_spans
            )
        )
    # Wrap the scan in explode so it is evaluated once per row, however often its result is referenced.
    return df.select(
        "row", F.explode(F.array(F.sort_array(F.concat(*span_arrays)))).alias("spans")
    )


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Scan ``text`` for secrets and return ``doc_id`` and ``spans`` for every input row.

    Each span has the fields ``start``, ``rule`` (its position in ``rules``), ``end`` and ``kind``, and spans are
    sorted by those fields in order. Spans from different rules may overlap. Null or secret-free text has no spans.
    Rows with null or duplicate ids are scanned independently, and empty input returns no rows. ``index`` is an
    optional precomputed ``trigrams.build_index`` result for the same documents.
    """
    return _scan_documents(documents.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "spans"
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace ``spans`` with ``placeholder``, merging overlaps. Fixed-width UTF-32 allows slicing without a scan."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Decoding strips a leading byte order mark, so prepend one to preserve any that is part of the text.
            chunk = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.unhex(F.lit("0000FEFF")), chunk), "UTF-32")

        def redact_span(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), F.lit(placeholder)),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    ends = _prefix_scan(spans["end"], F.greatest)
    return _let(
        F.encode(text, "UTF-32"),
        lambda utf32: _let(ends, lambda max_ends: build_redacted_text(utf32, max_ends)),
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder`` and update ``n_chars`` if that column exists.

    All rows and columns are kept. Rows without secrets, including those with null text, are unchanged.
    """
    scanned = _scan_documents(documents, rules, index)
    has_secrets = F.size("spans") > 0
    redacted_text = F.when(
        has_secrets, _redact_spans(F.col("row.text"), F.col("spans"), placeholder)
    )
    new_row = F.col("row").withField("text", F.col("clean"))
    if "n_chars" in documents.columns:
        new_row = new_row.withField(
            "n_chars", F.length("clean").cast(documents.schema["n_chars"].dataType)
        )
    df = scanned.select("row", F.explode(F.array(redacted_text)).alias("clean"))
    return df.select(
        F.when(F.col("clean").isNotNull(), new_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")
