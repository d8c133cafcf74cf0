"""Build preference examples: a shared prompt, plus chosen and rejected completions with loss masks.

The longest common prefix of turns is rendered and encoded once. Special tokens have reserved ids and messages
are encoded as plain text, so a message containing a special token's text cannot inject a turn.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile
from operator import eq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clicklens.llm.batches import bounded_spans
from clicklens.llm.byte_pairs import BytePairEncoder
from clicklens.llm.rows import text_or_empty
from clicklens.llm.tables import read_ranks

_BYTES_AT_ONCE = 2**21
_LAST_TURN = 2**63 - 1
_SIDES = ("chosen", "rejected")
_IDS = pa.list_(pa.int32())
_MASK = pa.list_(pa.int8())
_EXAMPLE_SCHEMA = pa.schema(
    {
        "pair_id": pa.int64(),
        "prompt_turns": pa.int32(),
        "prompt": pa.string(),
        "prompt_ids": _IDS,
    }
    | {"chosen": pa.string(), "chosen_ids": _IDS, "chosen_mask": _MASK}
    | {"rejected": pa.string(), "rejected_ids": _IDS, "rejected_mask": _MASK}
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as the start token, the role, a newline, the text, the end token and a newline.

    The default special token ids come directly after a vocabulary of 50,257 tokens.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    start_id: int = 50_257
    end_id: int = 50_258
    trained_role: str = "assistant"

    def render(
        self, turns: list[tuple[str, str]], encoder: BytePairEncoder
    ) -> tuple[str, list[int], list[int]]:
        """Render (role, text) turns to text, ids and a loss mask (1 on the trained role's texts and end tokens)."""
        rendered, ids, mask = [], [], []
        newline_ids = encoder.encode("\n")
        for role, text in turns:
            rendered.append(f"{self.start}{role}\n{text}{self.end}\n")
            header = [self.start_id, *encoder.encode(f"{role}\n")]
            body = [*encoder.encode(text), self.end_id]
            ids += header + body + newline_ids
            mask += (
                [0] * len(header)
                + [int(role == self.trained_role)] * len(body)
                + [0] * len(newline_ids)
            )
        return "".join(rendered), ids, mask


def _prepare_turns(turns: DataFrame, side: str) -> DataFrame:
    turn = F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias("number"),
        *(
            F.make_valid_utf8(text_or_empty(name)).alias(name)
            for name in ("role", "text")
        ),
        F.lit(side).alias("side"),
    )
    pair_id = F.col("conv_id").cast("long").alias("pair_id")
    return turns.where(F.isnotnull("conv_id")).select(pair_id, turn.alias("turn"))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate | None = None,
    ranks_path: str | None = None,
) -> DataFrame:
    """Build one example per ``conv_id``, of any length. Both inputs need ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``pair_id``, ``prompt_turns``, ``prompt`` and ``prompt_ids``, plus the completion's text, ``_ids`` and
    ``_mask`` for both ``chosen`` and ``rejected``. The sides are compared by position, so turn numbers only
    order each side. The prompt holds the turns before the first difference in role or text, and prompt plus
    completion is that side's full conversation. Identical sides give empty completions, a missing side gives
    an empty prompt and an empty completion, and empty inputs give no rows.

    Rows are deduplicated map-side before the only shuffle, so a task holds no more data for a pair than its
    example needs. Distinct rows with the same turn number are ordered by role and text, and null turn numbers
    sort last. A null role or text is treated as empty. Rows with a null ``conv_id`` are dropped.
    """
    template, rank_file = template or ChatTemplate(), read_ranks(ranks_path)
    turns = _prepare_turns(chosen, "chosen").unionByName(
        _prepare_turns(rejected, "rejected")
    )
    pairs = turns.groupBy("pair_id").agg(
        F.sort_array(F.collect_set("turn")).alias("turns")
    )
    text_bytes = F.aggregate(
        "turns",
        F.lit(0).cast("long"),
        lambda acc, turn: acc + F.octet_length(turn["text"]),
    )

    def build_example(row: dict, encoder: BytePairEncoder) -> dict:
        sides = [
            [
                (turn["role"], turn["text"])
                for turn in row["turns"]
                if turn["side"] == side
            ]
            for side in _SIDES
        ]
        prefix_length = sum(takewhile(bool, map(eq, *sides)))
        values = [
            row["pair_id"],
            prefix_length,
            *template.render(sides[0][:prefix_length], encoder)[:2],
        ]
        for side_turns in sides:
            values += template.render(side_turns[prefix_length:], encoder)
        return dict(zip(_EXAMPLE_SCHEMA.names, values, strict=True))

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = BytePairEncoder(rank_file) if encoder is None else encoder
            for start, stop in bounded_spans(batch["bytes"].to_numpy(), _BYTES_AT_ONCE):
                rows = batch.slice(start, stop - start).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [build_example(row, encoder) for row in rows], _EXAMPLE_SCHEMA
                )

    return pairs.withColumn("bytes", text_bytes).mapInArrow(
        render_batches, from_arrow_schema(_EXAMPLE_SCHEMA)
    )
