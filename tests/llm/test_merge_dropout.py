from itertools import pairwise

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from clicklens.llm import merge_dropout, tables
from clicklens.llm.batches import splitmix64
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import make_df, rows_of

MODEL = merge_dropout.PieceModel()
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(
    tables.tokenizer_path(tables.SENTENCEPIECE_MODEL)
)
TEXTS = st.text(
    st.sampled_from("the in  \n.é😀漢")
    | st.characters(codec="utf-8", exclude_characters="▁")
)
LONG_SEGMENTS = ["theintheintheerthe" * 9, " " * 150 + "a", "=" * 65, "a" * 64]


def encoded(text: str, key: int = 1, dropout: float = 0.0) -> list[int]:
    return MODEL.encode([text.encode()], [key], dropout)[0].as_py()


def brute_force_encode(text: str, key: int, dropout: float) -> list[int]:
    """Encode with BPE dropout, rescanning the text at each step for the highest-scoring merge not yet skipped."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    skipped = set()
    while True:
        pairs = [
            (offset, left + right, i)
            for i, ((offset, left), (_, right)) in enumerate(pairwise(symbols))
        ]
        candidates = [
            (offset, REFERENCE_TOKENIZER.piece_to_id(piece), i)
            for offset, piece, i in pairs
        ]
        candidates = [
            merge for merge in candidates if merge[1] and merge[:2] not in skipped
        ]
        if not candidates:
            return [REFERENCE_TOKENIZER.piece_to_id(piece) for _, piece in symbols]
        offset, piece_id, i = min(
            candidates, key=lambda merge: -REFERENCE_TOKENIZER.get_score(merge[1])
        )
        if splitmix64((((key + offset) << 24) + piece_id) % 2**64) < dropout * 2**64:
            skipped.add((offset, piece_id))
        else:
            symbols[i : i + 2] = [(offset, REFERENCE_TOKENIZER.id_to_piece(piece_id))]


@given(TEXTS)
def test_token_ids_match_sentencepiece_without_dropout(text):
    assert encoded(text) == REFERENCE_TOKENIZER.encode(text)


@pytest.mark.parametrize(
    "text", [generate_text(1, 60).replace("\n", ""), *LONG_SEGMENTS]
)
@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.6, 1.0])
def test_dropout_encoding_matches_brute_force(text, dropout):
    assert encoded(text, -5, dropout) == brute_force_encode(text, -5, dropout)


@given(
    st.lists(st.binary(max_size=30) | st.text(max_size=30).map(str.encode), min_size=1),
    st.floats(0, 1),
)
def test_arbitrary_bytes_round_trip_losslessly(texts, dropout):
    assert MODEL.decode(MODEL.encode(texts, list(range(len(texts))), dropout)) == texts


def test_chunking_long_text_does_not_change_encoding(monkeypatch):
    text = generate_text(2, 3000) + "ab" * 3000 + generate_text(3, 500)
    unchunked_ids = encoded(text, dropout=0.2)
    monkeypatch.setattr(merge_dropout, "_CHARS_AT_ONCE", 1000)
    assert encoded(text, dropout=0.2) == unchunked_ids


def test_document_encoding_round_trips_and_is_deterministic_per_seed(spark):
    rows = with_edge_case_rows([generate_text(seed, 200) for seed in range(4)])

    def encode_and_decode(seed: int, partitions: int) -> list[tuple]:
        result = merge_dropout.encode(documents(spark, rows, partitions), seed=seed)
        return sorted(
            rows_of(
                result.withColumn("text", merge_dropout.decode_tokens("token_ids"))
            ),
            key=repr,
        )

    baseline = encode_and_decode(0, 1)
    assert baseline == encode_and_decode(0, 5) != encode_and_decode(1, 1)
    assert all(
        lossless and n_tokens == len(token_ids)
        for _, token_ids, n_tokens, lossless, _ in baseline
    )
    assert sorted(repr((row[0], row[-1])) for row in baseline) == sorted(
        repr((i, text or "")) for i, text in rows
    )
    assert merge_dropout.encode(documents(spark, [])).count() == 0


def test_decode_ignores_null_control_and_out_of_range_ids(spark):
    hello_ids = REFERENCE_TOKENIZER.encode("hello")
    df = make_df(
        spark,
        "ids array<int>",
        [(None,), ([],), ([1, None, -3, *hello_ids, 10**6, 2],)],
    )
    assert rows_of(df.select(merge_dropout.decode_tokens("ids"))) == [
        ("",),
        ("",),
        ("hello",),
    ]
