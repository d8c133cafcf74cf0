"""A trigram inverted index, and translation of a regex into a Boolean trigram query that all its matches satisfy.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index is case-insensitive
for A to Z and queries use only ASCII trigrams, so a lookup may return false positives but never
false negatives.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.rows import text_or_empty

_MAX_EXPANSIONS = 16
_BLOCK_BITS = 6
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR over trigrams and subqueries."""

    needs_all: bool
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def on_bitmaps(self, columns: Mapping[str, str]) -> str:
        """Render the query as a bitwise SQL expression. ``columns`` maps each trigram to its bitmap column."""
        terms = (
            columns[term] if isinstance(term, str) else term.on_bitmaps(columns)
            for term in self.terms
        )
        return "({})".format((" & " if self.needs_all else " | ").join(sorted(terms)))


def _all_of(terms: Iterable[Query | str | None]) -> Query | None:
    """Combine terms with AND. None represents the match-all query."""
    terms = frozenset(terms) - {None}
    return Query(True, terms) if terms else None


def _any_of(terms: Iterable[Query | None]) -> Query | None:
    terms = frozenset(terms)
    return None if None in terms else Query(False, terms)


def _contains_one_of(expansions: set[str]) -> Query | None:
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in expansions
    )


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_expansions(alternatives: list[set[str] | None]) -> set[str] | None:
    expansions = None if None in alternatives else set().union(*alternatives)
    return expansions if expansions and len(expansions) <= _MAX_EXPANSIONS else None


def _spellings(opcode, argument) -> set[str] | None:
    """Expand a regex element into all strings it can match, lowercased. Return None if too many or not ASCII."""
    if opcode is syntax.LITERAL:
        return {chr(argument).lower()} if argument < 128 else None
    if opcode in _ZERO_WIDTH:
        return {""}
    if opcode is syntax.RANGE and argument[1] < 128:
        return _union_expansions(
            [{chr(code).lower()} for code in range(argument[0], argument[1] + 1)]
        )
    if opcode is syntax.IN:
        return _union_expansions([_spellings(*member) for member in argument])
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(argument[-1])
    if opcode is syntax.BRANCH:
        return _union_expansions([_expand_sequence(branch) for branch in argument[1]])
    if opcode in _REPEATS and argument[1] <= _MAX_EXPANSIONS:
        min_count, max_count, body = argument
        return _union_expansions(
            [
                _expand_sequence(list(body) * count)
                for count in range(min_count, max_count + 1)
            ]
        )
    return None


def _expand_sequence(elements) -> set[str] | None:
    return reduce(
        _concat_expansions, (_spellings(*element) for element in elements), {""}
    )


def _build_element_query(opcode, argument) -> Query | None:
    """Build the trigram query for a regex element that cannot be fully expanded."""
    if opcode is syntax.SUBPATTERN:
        return _build_sequence_query(argument[-1])
    if opcode is syntax.BRANCH:
        return _any_of(map(_build_sequence_query, argument[1]))
    if opcode in _REPEATS and argument[0] > 0:
        return _build_sequence_query(list(argument[2]) * min(argument[0], 3))
    return None


def _build_sequence_query(elements) -> Query | None:
    """Expand runs of consecutive elements up to the expansion limit, and build a query that requires every run."""
    required_terms, run_expansions = [], {""}
    for element in elements:
        expansions = _spellings(*element)
        if extended := _concat_expansions(run_expansions, expansions):
            run_expansions = extended
        else:
            required_terms += [
                _contains_one_of(run_expansions),
                None if expansions else _build_element_query(*element),
            ]
            run_expansions = expansions or {""}
    return _all_of([*required_terms, _contains_one_of(run_expansions)])


def build_trigram_query(pattern: str) -> Query | None:
    """Build the trigram query for a regex in syntax common to Java and Python, or None if no trigram is required."""
    return _build_sequence_query(regex_parser.parse(pattern))


def _hash_trigram(trigram: Column) -> Column:
    """Hash a trigram to 32 bits for storage. Collisions only add false positives."""
    return F.hash(trigram)


def address(id_col: str = "doc_id") -> tuple[Column, Column]:
    """Return a document's block number (64 ids per block) and its bitmask in that block. Null ids are treated as 0."""
    id_expr = f"coalesce(cast({id_col} AS long), 0L)"
    bit_expr = f"shiftleft(1L, cast({id_expr} & {2**_BLOCK_BITS - 1} AS int))"
    return F.expr(f"shiftright({id_expr}, {_BLOCK_BITS})"), F.expr(bit_expr)


def build_index(documents: DataFrame) -> DataFrame:
    """Build an inverted index of byte trigrams, with a ``documents`` bitmap per ``trigram`` and id ``block``.

    The index can be written once and searched with many rule sets. If it is not materialized, a search's
    trigram filter is pushed down below the aggregation, so only the required postings are built.
    """
    block, bit = address()
    text = F.lower(text_or_empty()).cast("binary")
    lowercased = documents.select(
        block.alias("block"), bit.alias("bit"), text.alias("text")
    )
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.length("text") - 2, F.lit(1))))
    trigram = _hash_trigram(F.substring("text", F.col("start"), 3)).alias("trigram")
    return (
        lowercased.withColumn("start", starts)
        .groupBy(trigram, "block")
        .agg(F.bit_or("bit").alias("documents"))
    )


def candidates(index: DataFrame, queries: list[Query]) -> DataFrame:
    """Return each ``block`` that has a match, with ``candidates``: one bitmap of matching documents per query."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    hashes = {trigram: _hash_trigram(F.lit(trigram.encode())) for trigram in trigrams}
    column_names = {trigram: f"postings_{i}" for i, trigram in enumerate(trigrams)}
    bitmaps = (
        F.bit_or(
            F.when(F.col("trigram") == trigram_hash, F.col("documents")).otherwise(0)
        ).alias(column_names[trigram])
        for trigram, trigram_hash in hashes.items()
    )
    blocks = (
        index.filter(F.col("trigram").isin(*hashes.values()))
        .groupBy("block")
        .agg(*bitmaps)
    )
    matches = F.array(*(F.expr(query.on_bitmaps(column_names)) for query in queries))
    return blocks.select("block", matches.alias("candidates")).filter(
        F.exists("candidates", lambda bitmap: bitmap != 0)
    )
