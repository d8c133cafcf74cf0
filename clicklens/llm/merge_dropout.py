"""SentencePiece encoding with seeded BPE-dropout (Provilkov et al., ACL 2020), and lossless decoding.

A BPE model keeps a priority queue of adjacent symbol pairs that form a piece and always pops the
highest-scoring one, the leftmost on a tie. Here a hash of the seed, the document id, the position and
the piece decides whether that merge is applied or dropped. The segmentation is therefore independent
of partitioning and task retries, and varies with the seed.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.batches import (
    bounded_spans,
    to_list_array,
    sizes_to_offsets,
    splitmix64,
    split_batches_by_bytes,
)
from clicklens.llm.tables import SENTENCEPIECE_MODEL, tokenizer_path

_SPACE_MARK = "\u2581"
_CHARS_AT_ONCE = 2**20
_NO_MERGE = np.iinfo(np.int32).max
# Segments are bucketed by length for vectorised merging; longer ones fall back to a heap per segment.
_LOCKSTEP_WIDTHS = (4, 8, 16, 32, 64)
_OFFSET_BITS = 6
_PIECE_BITS = 24


class PieceModel:
    """The vocabulary of a SentencePiece BPE model with byte fallback. Texts are never normalised."""

    def __init__(self, path: str | None = None):
        model = sentencepiece.SentencePieceProcessor(
            path or tokenizer_path(SENTENCEPIECE_MODEL)
        )
        vocab_size = model.get_piece_size()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, self._byte_ids.tolist())):
            raise ValueError("lossless encoding needs a model with byte fallback")
        # Two sentinel ids: one for an out-of-vocabulary character and one for an empty position.
        self._unknown = vocab_size
        self._vacant = vocab_size + 1

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_pieces = (
            piece
            for piece in range(vocab_size)
            if not any(check(piece) for check in special_checks)
        )
        ids = {
            model.id_to_piece(piece).replace(_SPACE_MARK, " "): piece
            for piece in regular_pieces
        }
        piece_bytes = {piece: text.encode() for text, piece in ids.items()}
        piece_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self._byte_ids.tolist())
        }
        self._spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(vocab_size)],
            pa.large_binary(),
        )

        char_ids = {ord(text): piece for text, piece in ids.items() if len(text) == 1}
        self._symbol_of_char = np.full(max(char_ids) + 2, self._unknown, np.int32)
        self._symbol_of_char[list(char_ids)] = list(char_ids.values())

        # Include characters that are adjacent in any piece, even if the pair is not a piece itself.
        pairs = {
            (ids[a], ids[b]): -1
            for text in ids
            for a, b in pairwise(text)
            if a in ids and b in ids
        }
        for text, piece in ids.items():
            splits = ((text[:index], text[index:]) for index in range(1, len(text)))
            pairs |= {
                (ids[left], ids[right]): piece
                for left, right in splits
                if left in ids and right in ids
            }
        self._pairs = pd.Index(
            [left << _PIECE_BITS | right for left, right in pairs], dtype=np.int64
        )
        self._merged = np.array([*pairs.values(), -1], np.int32)
        ranks = np.unique(
            [-model.get_score(piece) for piece in range(vocab_size)],
            return_inverse=True,
        )[1]
        self._priority = np.where(
            self._merged < 0, _NO_MERGE, ranks[self._merged] << _OFFSET_BITS
        ).astype(np.int32)

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return indices into the pair table. A missing pair gets -1, which selects the trailing sentinel entry."""
        return self._pairs.get_indexer(left.astype(np.int64) << _PIECE_BITS | right)

    def _symbols(self, code_points: np.ndarray) -> np.ndarray:
        return self._symbol_of_char.take(code_points, mode="clip")

    def _merge_in_lockstep(
        self,
        symbols,
        pairs,
        position_keys,
        starts,
        sizes,
        width: int,
        drop_threshold: int,
    ) -> None:
        """Apply vectorised merges to many segments in place, with one matrix column per segment's merge queue."""
        offsets = np.arange(width, dtype=np.int32)[:, None]
        entries = self._priority[pairs.take(starts + offsets, mode="clip")] | offsets
        queues = np.where(offsets < sizes, entries, _NO_MERGE)
        lengths = np.ones(len(symbols), np.int8)
        prev_lengths = lengths.copy()
        while len(columns := np.flatnonzero((best := queues.min(axis=0)) != _NO_MERGE)):
            offset = best[columns] & (2**_OFFSET_BITS - 1)
            queues[offset, columns] = _NO_MERGE
            left = starts[columns] + offset
            piece = self._merged[pairs[left]]
            accepted = np.flatnonzero(
                splitmix64(position_keys[left] + piece.astype(np.uint64))
                >= drop_threshold
            )
            columns = columns[accepted]
            offset = offset[accepted]
            left = left[accepted]
            piece = piece[accepted]

            right = left + lengths[left]
            next_pos = right + lengths[right]
            symbols[left], symbols[right] = piece, self._vacant
            lengths[left] = prev_lengths[next_pos] = next_pos - left
            queues[offset + (right - left), columns] = _NO_MERGE

            pairs[left] = new_pairs = self._find_pairs(piece, symbols[next_pos])
            queues[offset, columns] = self._priority[new_pairs] | offset
            non_initial = np.flatnonzero(offset)
            step = prev_lengths[left[non_initial]]
            prev_pos = left[non_initial] - step
            offset = offset[non_initial] - step
            pairs[prev_pos] = new_pairs = self._find_pairs(
                symbols[prev_pos], piece[non_initial]
            )
            queues[offset, columns[non_initial]] = self._priority[new_pairs] | offset

    def _merge_with_heap(
        self, symbols: np.ndarray, position_keys: np.ndarray, drop_threshold: int
    ) -> list[int]:
        """Apply the same merges as ``_merge_in_lockstep`` to a single segment of any length."""
        symbols, position_keys, size = (
            symbols.tolist(),
            position_keys.tolist(),
            len(symbols),
        )
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if (
                left >= 0
                and right < size
                and (key := symbols[left] << _PIECE_BITS | symbols[right])
                in self._pairs
            ):
                pair = self._pairs.get_loc(key)
                if (piece := int(self._merged[pair])) >= 0:
                    heapq.heappush(
                        heap,
                        (
                            int(self._priority[pair]),
                            left,
                            symbols[left],
                            symbols[right],
                            piece,
                        ),
                    )

        for position in range(size - 1):
            push_candidate(position, position + 1)
        while heap:
            _, left, left_symbol, right_symbol, piece = heapq.heappop(heap)
            right = next_pos[left]
            is_current = (
                symbols[left] == left_symbol
                and right < size
                and symbols[right] == right_symbol
            )
            if is_current and splitmix64(position_keys[left] + piece) >= drop_threshold:
                symbols[left], symbols[right] = piece, self._vacant
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return symbols

    def _encode_chunks(
        self, chunks: list[str], keys: list[int], drop_threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all chunks and the token count per chunk."""
        code_points = np.frombuffer(
            "\0".join([*chunks, ""]).encode("utf-32-le", "surrogatepass"), np.uint32
        )
        sizes = np.array([len(chunk) + 1 for chunk in chunks])
        offsets = sizes_to_offsets(sizes)
        symbols = self._symbols(code_points)
        symbols[offsets[1:] - 1] = self._vacant
        base_keys = np.array(keys, np.uint64) - offsets[:-1].astype(np.uint64)
        position_keys = (
            np.repeat(base_keys, sizes) + np.arange(len(symbols), dtype=np.uint64)
        ) << _PIECE_BITS

        # No piece spans a pair missing from the pair table, so the segments between such pairs are independent.
        pairs = self._find_pairs(symbols, np.roll(symbols, -1))
        ends = np.flatnonzero(pairs < 0) + 1
        starts = np.concatenate([[0], ends[:-1]])
        lengths = ends - starts
        for prev_width, width in pairwise((1, *_LOCKSTEP_WIDTHS)):
            if len(
                bucket := np.flatnonzero((lengths > prev_width) & (lengths <= width))
            ):
                self._merge_in_lockstep(
                    symbols,
                    pairs,
                    position_keys,
                    starts[bucket],
                    lengths[bucket],
                    width,
                    drop_threshold,
                )
        for segment in np.flatnonzero(lengths > _LOCKSTEP_WIDTHS[-1]):
            span = slice(starts[segment], ends[segment])
            symbols[span] = self._merge_with_heap(
                symbols[span], position_keys[span], drop_threshold
            )

        unknown = np.flatnonzero(symbols == self._unknown)
        fallback_bytes = [
            chr(point).encode("utf-8", "surrogateescape")
            for point in code_points[unknown].tolist()
        ]
        repeats = (symbols != self._vacant).astype(np.int64)
        repeats[unknown] = list(map(len, fallback_bytes))
        ids = np.repeat(symbols, repeats)
        ids[ids == self._unknown] = self._byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return ids, np.add.reduceat(repeats, offsets[:-1])

    def _chunks(self, text: str) -> Iterator[tuple[int, str]]:
        """Add the leading space and yield (offset, chunk) pairs, splitting only at boundaries no piece can span."""
        text, start = f" {text}" if text else "", 0
        for probe in range(_CHARS_AT_ONCE, len(text), _CHARS_AT_ONCE):
            symbols = self._symbols(
                np.array(list(map(ord, text[probe : probe + 4096])))
            )
            if len(
                boundaries := np.flatnonzero(
                    self._find_pairs(symbols[:-1], symbols[1:]) < 0
                )
            ):
                stop = probe + int(boundaries[0]) + 1
                yield start, text[start:stop]
                start = stop
        yield start, text[start:]

    def encode(
        self, texts: list[bytes], keys: list[int], dropout: float
    ) -> pa.ListArray:
        """Encode UTF-8 texts as piece ids. ``keys`` are the 64-bit hashes that seed each text's dropout."""
        text_indices, chunk_keys, chunks = [], [], []
        for text_index, (text, key) in enumerate(zip(texts, keys, strict=True)):
            for position, chunk in self._chunks(
                text.decode("utf-8", "surrogateescape")
            ):
                text_indices.append(text_index)
                chunk_keys.append((key + position) % 2**64)
                chunks.append(chunk)
        drop_threshold = min(int(dropout * 2**64), 2**64 - 1)
        spans = bounded_spans(list(map(len, chunks)), _CHARS_AT_ONCE)
        encoded = [
            self._encode_chunks(
                chunks[start:stop], chunk_keys[start:stop], drop_threshold
            )
            for start, stop in spans
        ]
        ids, counts = map(np.concatenate, zip(*encoded, strict=True))
        return to_list_array(
            ids, sizes_to_offsets(np.bincount(text_indices, counts).astype(np.int64))
        )

    def decode(self, token_ids: pa.ListArray) -> list[bytes]:
        """Decode lists of ids to UTF-8 texts. Null, control and unknown ids are skipped."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        valid = (ids >= 0) & (ids < len(self._spellings))
        piece_bytes = self._spellings.take(pa.array(ids, mask=~valid))
        _, ends, content = piece_bytes.buffers()
        offsets = np.frombuffer(ends, np.int64)[
            sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        content = content.to_pybytes() if content else b""
        return [
            content[start:stop].removeprefix(b" ")
            for start, stop in pairwise(offsets.tolist())
        ]


def encode(
    documents: DataFrame,
    dropout: float = 0.1,
    seed: int = 0,
    model_path: str | None = None,
    repeat: str | None = None,
) -> DataFrame:
    """Tokenize each (``doc_id``, ``text``) row into ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless``.

    A ``dropout`` of 0 gives the model's standard segmentation and 1 gives single characters. ``lossless``
    is true if the ids decode back to the original text. A null or empty text has no ids, and empty input
    gives no rows. Rows with the same id (including null) and text get the same token ids, unless they
    differ in the column named by ``repeat``. An out-of-vocabulary character, such as a literal U+2581,
    uses byte fallback. No shuffle is required.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout is a probability, unlike {dropout}")
    model = PieceModel(model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _CHARS_AT_ONCE):
            texts = [text or b"" for text in batch["text"].to_pylist()]
            ids = model.encode(texts, batch["key"].to_pylist(), dropout)
            lossless = [
                decoded == text
                for decoded, text in zip(model.decode(ids), texts, strict=True)
            ]
            columns = [
                batch["doc_id"],
                ids,
                ids.value_lengths().cast(pa.int64()),
                lossless,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "token_ids", "n_tokens", "lossless"]
            )

    doc_id = F.col("doc_id").cast("long")
    key = F.xxhash64(F.lit(seed), doc_id, *([repeat] if repeat else []))
    keyed = documents.select(doc_id, F.col("text").cast("binary"), key.alias("key"))
    return keyed.mapInArrow(
        encode_batches,
        "doc_id long, token_ids array<int>, n_tokens long, lossless boolean",
    )


def decode_tokens(token_ids: Column | str, model_path: str | None = None) -> Column:
    """Decode a column of piece ids to text. A null list gives an empty string."""
    model = PieceModel(model_path)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(model.decode(ids), pa.binary())

    return decode(token_ids).cast("string")
