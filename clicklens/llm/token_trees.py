"""Incremental token counting that avoids re-encoding a whole document after each edit.

Each document has a segment tree whose leaves are short runs of pre-tokens, and whose nodes store the
character and token counts of their subtrees. An edit locates the affected leaves, re-encodes from just
before the edit until a pre-token ends on an existing leaf boundary, and updates the sums in the
ancestor nodes. The counts match those from encoding the edited text from scratch.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clicklens.llm.batches import split_batches_by_bytes
from clicklens.llm.byte_pairs import PRE_TOKEN_REGEX, PreTokenCounts
from clicklens.llm.rows import text_or_empty
from clicklens.llm.tables import read_ranks

EDITS_TYPE = "array<struct<start:long,end:long,replacement:string>>"
TREE_TYPE = "struct<chars:array<int>,tokens:array<int>,digest:binary>"

_PRE_TOKENS_PER_LEAF = 16
_MAX_PRE_TOKENS_PER_LEAF = 64
# Maximum number of following characters that can affect where a pre-token ends.
_LOOKAHEAD = 2
_BYTES_AT_ONCE = 2**21
_TOKEN_COUNT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string()}
    | dict.fromkeys(
        ("n_tokens_before", "n_tokens", "n_edits", "reencoded_chars"), pa.int64()
    )
    | {
        "tree": pa.struct(
            dict.fromkeys(("chars", "tokens"), pa.list_(pa.int32()))
            | {"digest": pa.binary()}
        )
    }
)


def _digest(text: str) -> bytes:
    return xxhash.xxh3_64_digest(text.encode())


def _leaf_sums(values: Iterator[int], leaf_size: int) -> list[int]:
    prefix_sums = [0, *accumulate(values)]
    return [
        end - start
        for start, end in pairwise([*prefix_sums[:-1:leaf_size], prefix_sums[-1]])
    ]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build a sum tree in heap layout: the root is node 1, node n has children 2n and 2n + 1, and leaves come last."""
    level = leaves + [0] * ((1 << max(0, len(leaves) - 1).bit_length()) - len(leaves))
    nodes = level
    while len(level) > 1:
        level = list(map(int.__add__, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


class TokenTree:
    def __init__(
        self, text: str, count: Callable[[str], int], stored: dict | None = None
    ):
        self.text = text
        self._count = count
        self.reencoded_chars = 0
        if stored and stored["digest"] == _digest(text):
            self.chars = stored["chars"]
            self.tokens = stored["tokens"]
        else:
            self.chars, self.tokens = map(
                _build_sum_tree,
                self._leaves(PRE_TOKEN_REGEX.findall(text), _PRE_TOKENS_PER_LEAF),
            )

    def stored(self) -> dict:
        return {
            "chars": self.chars,
            "tokens": self.tokens,
            "digest": _digest(self.text),
        }

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def _leaves(
        self, pre_tokens: list[str], leaf_size: int
    ) -> tuple[list[int], list[int]]:
        return _leaf_sums(map(len, pre_tokens), leaf_size), _leaf_sums(
            map(self._count, pre_tokens), leaf_size
        )

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` and its start offset. End of text maps to the last non-empty leaf."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def _replace_leaves(
        self, first_leaf: int, last_leaf: int, pre_tokens: list[str]
    ) -> None:
        num_leaves = last_leaf - first_leaf + 1
        leaf_size = max(1, -(-len(pre_tokens) // num_leaves))
        fits_in_place = leaf_size <= _MAX_PRE_TOKENS_PER_LEAF
        new_leaves = self._leaves(
            pre_tokens, leaf_size if fits_in_place else _PRE_TOKENS_PER_LEAF
        )
        for sums, leaves in zip((self.chars, self.tokens), new_leaves, strict=True):
            if not fits_in_place:
                all_leaves = (
                    sums[len(sums) // 2 : first_leaf] + leaves + sums[last_leaf + 1 :]
                )
                sums[:] = _build_sum_tree([leaf for leaf in all_leaves if leaf])
                continue
            sums[first_leaf : last_leaf + 1] = leaves + [0] * (num_leaves - len(leaves))
            low, high = first_leaf // 2, last_leaf // 2
            while low:
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]
                low, high = low // 2, high // 2

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replace ``text[start:end]`` and update the counts. Both offsets are clamped to the text bounds."""
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        first_leaf, region_start = self._leaf_at(max(0, start - _LOOKAHEAD - 1))
        last_leaf, last_leaf_start = self._leaf_at(end)
        self.text = self.text[:start] + replacement + self.text[end:]

        position = region_start
        region_end = (
            last_leaf_start + self.chars[last_leaf] + len(replacement) - (end - start)
        )
        matches = PRE_TOKEN_REGEX.finditer(self.text, position)
        pre_tokens = []
        while position != region_end:
            if position < region_end:
                pre_tokens.append(next(matches)[0])
                position += len(pre_tokens[-1])
            else:
                last_leaf += 1
                region_end += self.chars[last_leaf]
        self.reencoded_chars += region_end - region_start
        self._replace_leaves(first_leaf, last_leaf, pre_tokens)


def count_tokens(
    documents: DataFrame,
    edits: str | None = None,
    tree: str | None = None,
    ranks_path: str | None = None,
) -> DataFrame:
    """Count the byte-level BPE tokens in each (``doc_id``, ``text``) row, before and after applying its edits.

    Returns ``doc_id``, the edited ``text``, ``n_tokens_before``, ``n_tokens``, ``n_edits`` (edits applied),
    ``reencoded_chars`` (characters re-encoded for those edits), and ``tree``. Persist the result and pass that
    column as ``tree`` with the next edits to re-encode only the affected regions. Each tree stores a digest of
    its text and is rebuilt first if it is missing or the digest does not match.

    The ``edits`` column is an array of (``start``, ``end``, ``replacement``) structs, applied in order. Offsets
    are code points in the text left by the preceding edits. An edit that is null or has a null start is skipped,
    a null end inserts, and a null replacement deletes. Null text is treated as empty. Rows are processed
    independently, so there is no shuffle and empty input returns no rows.
    """
    rank_data = read_ranks(ranks_path)

    def apply_edits(row: dict, count: Callable[[str], int]) -> dict:
        token_tree = TokenTree(row["text"], count, row["tree"])
        n_tokens_before = token_tree.n_tokens
        valid_edits = [
            edit for edit in row["edits"] or () if edit and edit["start"] is not None
        ]
        for edit in valid_edits:
            token_tree.edit(edit["start"], edit["end"] or 0, edit["replacement"] or "")
        counts = (
            n_tokens_before,
            token_tree.n_tokens,
            len(valid_edits),
            token_tree.reencoded_chars,
        )
        return dict(
            zip(
                _TOKEN_COUNT_SCHEMA.names,
                (row["doc_id"], token_tree.text, *counts, token_tree.stored()),
                strict=True,
            )
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = None
        for batch in split_batches_by_bytes(batches, "text", _BYTES_AT_ONCE):
            counts = PreTokenCounts(rank_data) if counts is None else counts
            yield pa.RecordBatch.from_pylist(
                [apply_edits(row, counts.__getitem__) for row in batch.to_pylist()],
                _TOKEN_COUNT_SCHEMA,
            )

    input_df = documents.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        (F.col(edits) if edits else F.lit(None)).cast(EDITS_TYPE).alias("edits"),
        (F.col(tree) if tree else F.lit(None)).cast(TREE_TYPE).alias("tree"),
    )
    return input_df.mapInArrow(process_batches, from_arrow_schema(_TOKEN_COUNT_SCHEMA))
