"""A gap-weighted subsequence kernel for words, and sentence tokenization.

Two words are similar if they share many subsequences of length three. Start and end markers count as symbols,
and an occurrence's weight decays with each skipped letter, so "ixdiot" and "idot" remain similar to "idiot".
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicklens.llm.batches import (
    bounded_spans,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)

GAP_DECAY = 0.7
MAX_SKIPPED = 2
DEGREE = 4
MAX_SENTENCE_WORDS = 32

# Each occurrence is packed into 62 bits: three 16-bit symbols, the word index, and the number of skipped letters.
_WORD_BITS, _SKIP_BITS = 12, 2
_SYMBOLS_PER_BATCH = 3 * 2**_WORD_BITS
_STEPS = tuple(itertools.combinations(range(1, MAX_SKIPPED + 3), 2))

_NON_LETTER_PATTERN = r"[^\pL\pM]+"
_MIN_SPELLED_OUT_LENGTH = 3
_MIN_PART_LENGTH = 4


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of the weights for each. ``keys`` must be sorted."""
    starts = find_run_starts(keys)
    return keys[starts], np.add.reduceat(weights, starts)


def _subsequence_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (subsequence, word index, weight) arrays, sorted in that order. Weights are L2-normalized per word."""
    delimited = "^" + "$^".join(words.to_pylist()) + "$"
    symbols = (
        np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(np.int64) & 0xFFFF
    )
    word_ids = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2)
    decays = GAP_DECAY ** np.arange(MAX_SKIPPED + 1)
    partial_sums = []
    for start in range(0, len(symbols), _SYMBOLS_PER_BATCH):
        occurrences = []
        for middle, last in _STEPS:
            positions = np.arange(
                start, min(start + _SYMBOLS_PER_BATCH, len(symbols) - last)
            )
            positions = positions[word_ids[positions] == word_ids[positions + last]]
            subsequences = (
                symbols[positions] << 32
                | symbols[positions + middle] << 16
                | symbols[positions + last]
            )
            occurrences.append(
                (subsequences << _WORD_BITS | word_ids[positions]) << _SKIP_BITS
                | last - 2
            )
        packed = np.sort(np.concatenate(occurrences))
        partial_sums.append(
            _sum_by_key(packed >> _SKIP_BITS, decays[packed & 2**_SKIP_BITS - 1])
        )
    keys, weights = map(np.concatenate, zip(*partial_sums, strict=True))
    if len(partial_sums) > 1:
        order = np.argsort(keys)
        keys, weights = _sum_by_key(keys[order], weights[order])
    word_ids = keys & 2**_WORD_BITS - 1
    return (
        keys >> _WORD_BITS,
        word_ids,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


class Landmarks:
    """Reference words for kernel evaluation, with an inverted index on their subsequences."""

    def __init__(self, words: pa.Array):
        if not 0 < len(words) <= 2**_WORD_BITS:
            raise ValueError(
                f"there must be 1 to {2**_WORD_BITS} landmarks, not {len(words)}"
            )
        self.words = words
        subsequences, self._owners, self._weights = _subsequence_features(words)
        self._subsequences, self._starts, self._sizes = np.unique(
            subsequences, return_index=True, return_counts=True
        )

    def kernel_blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield row blocks of the word-by-landmark kernel matrix: subsequence cosine similarity raised to ``DEGREE``."""
        yield np.empty((0, len(self.words)))
        for start, stop in bounded_spans(
            pc.utf8_length(words).to_numpy() + 2, _SYMBOLS_PER_BATCH
        ):
            subsequences, word_ids, weights = _subsequence_features(words[start:stop])
            positions = np.minimum(
                np.searchsorted(self._subsequences, subsequences),
                len(self._subsequences) - 1,
            )
            matches = np.flatnonzero(self._subsequences[positions] == subsequences)
            sizes = self._sizes[positions[matches]]
            postings = concat_ranges(self._starts[positions[matches]], sizes)
            flat_indices = (
                np.repeat(word_ids[matches] * len(self.words), sizes)
                + self._owners[postings]
            )
            products = np.repeat(weights[matches], sizes) * self._weights[postings]
            cosines = np.bincount(
                flat_indices, products, (stop - start) * len(self.words)
            ).reshape(stop - start, -1)
            yield np.square(cosines) ** (DEGREE // 2)

    def kernel(self, words: pa.Array) -> np.ndarray:
        return np.concatenate(list(self.kernel_blocks(words)))

    def weigh(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ coefficients`` block by block to bound memory usage."""
        return np.concatenate(
            [block @ coefficients for block in self.kernel_blocks(words)]
        )


def _expand_token_variants(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened word variants of all tokens, and the number of variants per token.

    The first variant is the token with non-letters removed, so they incur no gap penalty. If non-letters split
    the token, parts of at least ``_MIN_PART_LENGTH`` letters follow, since they may be separate words.
    """
    trimmed = pc.utf8_trim(
        pc.replace_substring_regex(tokens, _NON_LETTER_PATTERN, " "), " "
    )
    multipart = pc.if_else(pc.match_substring(trimmed, " "), trimmed, "")
    variants = pc.split_pattern(
        pc.binary_join_element_wise(
            pc.replace_substring(trimmed, " ", ""), multipart, " "
        ),
        " ",
    )
    words = variants.flatten()
    token_ids = pc.list_parent_indices(variants).to_numpy()
    min_lengths = np.full(len(words), _MIN_PART_LENGTH)
    min_lengths[variants.offsets.to_numpy()[:-1]] = 1
    is_long_enough = pc.utf8_length(words).to_numpy() >= min_lengths
    return words.filter(pa.array(is_long_enough)), np.bincount(
        token_ids[is_long_enough], minlength=len(tokens)
    )


def _merge_spelled_out_words(
    words: pa.Array, word_ids: np.ndarray, text_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Join each run of several single letters within a text into a word, which replaces the run's first letter."""
    letter_positions = np.flatnonzero((pc.utf8_length(words).to_numpy() == 1)[word_ids])
    starts = find_run_starts(
        letter_positions - np.arange(len(letter_positions)), text_ids[letter_positions]
    )
    sizes = np.diff(starts, append=len(letter_positions))
    run_starts = letter_positions[starts[sizes >= _MIN_SPELLED_OUT_LENGTH]]
    sizes = sizes[sizes >= _MIN_SPELLED_OUT_LENGTH]
    merged = pc.binary_join(
        to_list_array(
            words.take(word_ids[concat_ranges(run_starts, sizes)]),
            sizes_to_offsets(sizes),
        ),
        "",
    )
    word_ids = word_ids.copy()
    word_ids[run_starts] = len(words) + np.arange(len(run_starts))
    return pa.concat_arrays([words, merged]), word_ids


@dataclass(frozen=True)
class Sentences:
    """Texts tokenized into sentences. Sentence i is the set of ``words`` at ``members[offsets[i]:offsets[i + 1]]``.

    A sentence ends at a newline, period, question mark or exclamation mark, or after ``MAX_SENTENCE_WORDS`` words.
    """

    words: pa.Array
    members: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        token_lists = pc.utf8_split_whitespace(
            pc.replace_substring(texts.cast(pa.string()), "\n", ". ")
        )
        tokens = pc.dictionary_encode(token_lists.flatten())
        words, counts = _expand_token_variants(pc.utf8_lower(tokens.dictionary))
        codes = tokens.indices.to_numpy()
        ends_sentence = pc.match_substring_regex(
            tokens.dictionary, r"[.!?]\PL*$"
        ).to_numpy(zero_copy_only=False)[codes]

        text_ids = np.repeat(
            pc.list_parent_indices(token_lists).to_numpy(), counts[codes]
        )
        words, word_ids = _merge_spelled_out_words(
            words,
            concat_ranges(sizes_to_offsets(counts)[codes], counts[codes]),
            text_ids,
        )
        starts = find_run_starts(
            text_ids, np.repeat(np.cumsum(ends_sentence) - ends_sentence, counts[codes])
        )
        chunk_counts = -(-np.diff(starts, append=len(word_ids)) // MAX_SENTENCE_WORDS)
        starts = np.repeat(starts, chunk_counts) + MAX_SENTENCE_WORDS * concat_ranges(
            np.zeros_like(starts), chunk_counts
        )
        sentence_ids = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(word_ids))
        )

        encoded_words = pc.dictionary_encode(words)
        members = np.sort(
            sentence_ids << 32 | encoded_words.indices.to_numpy()[word_ids]
        )
        members = members[find_run_starts(members)]
        offsets = np.append(find_run_starts(members >> 32), len(members))
        return cls(
            encoded_words.dictionary, members & 2**32 - 1, offsets, text_ids[starts]
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which is aligned with ``words``, over each sentence."""
        return np.add.reduceat(word_values[self.members], self.offsets[:-1])

    def words_of(self, sentence_id: int) -> np.ndarray:
        return self.members[self.offsets[sentence_id] : self.offsets[sentence_id + 1]]
