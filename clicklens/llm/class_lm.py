"""A class-based bigram language model (Brown et al., 1992) with classes learned by exchange clustering.

    P(word | previous word) = P(class of word | class of previous word) * P(word | class of word)

Each text is ASCII-lowercased, split on whitespace and terminated with an end token, which also serves as
the history of the first word. All counts cover the full training corpus. Training has three phases:

1. Initialise the classes by clustering the most frequent words, and all other words pooled by suffix, on
   their bigram counts. The trained model uses suffixes only for out-of-vocabulary words.
2. Count the initial classes to the left and right of every distinct word in Spark. Distributed exchange
   steps then reassign each pooled word to the class that best fits both contexts, until convergence.
3. Recount the transitions using the final classes for both the history and the predicted word.

The vocabulary remains a DataFrame, so its size is unbounded. Only its head, a bounded set of frequent words,
is shipped to the tasks that tokenize text; the remaining tail words are looked up with a join.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clicklens.functions.literals import constant
from clicklens.llm import exchange
from clicklens.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
    find_run_starts,
)
from clicklens.llm.rows import text_or_empty
from clicklens.operators.hot_keys import HotKeys
from clicklens.operators.joins import skew_join
from clicklens.sources.scratch import materialize, release

SMOOTHING_PSEUDOCOUNT = 0.1
DISCOUNT = 0.75
HEAD_WORDS = 2**19

_SUFFIX_BYTES = 3
_MAX_HEAD_WORD_BYTES = 48
_BYTES_AT_ONCE = 8 * 2**20
_LEVELS_PER_DOUBLING = 16
_SUBTOTALS = 64
# Each of a word's entries is a packed 64-bit integer: the count in the high bits, the context id in the low bits.
_CONTEXT_BITS = 16
_CONTEXT_SCHEMA = "word binary, entries binary"
_CLASSIFIED_SCHEMA = pa.schema(
    {
        "word": pa.binary(),
        "entries": pa.binary(),
        "count": pa.int64(),
        "class": pa.int32(),
        "tally": pa.binary(),
    }
)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary, each token's dictionary index and the text offsets. The end token is b""."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    terminated = pc.binary_join_element_wise(
        trimmed, pc.if_else(pc.equal(trimmed, ""), "", " "), ""
    )
    token_lists = pc.ascii_split_whitespace(terminated)
    encoded = token_lists.flatten().dictionary_encode()
    return (
        encoded.dictionary.cast(pa.binary()),
        encoded.indices.to_numpy(),
        sizes_to_offsets(token_lists.value_lengths().to_numpy()),
    )


def _lookup_indices(values: pa.Array, table: pa.Array) -> np.ndarray:
    """Return the index of each value in ``table``, or ``len(table)`` if it is missing."""
    return pc.index_in(values, table).fill_null(len(table)).to_numpy()


@dataclass(frozen=True)
class ClusteringUnits:
    """Units for the initial clustering: frequent words, frequent suffixes of other words, and one catch-all."""

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 1

    def of(self, words: pa.Array) -> np.ndarray:
        word_units = _lookup_indices(words, self.words)
        suffix_units = len(self.words) + _lookup_indices(
            pc.binary_slice(words, -_SUFFIX_BYTES, 2**31 - 1), self.endings
        )
        return np.where(word_units < len(self.words), word_units, suffix_units)


@dataclass(frozen=True)
class ClassModel:
    """A trained model whose ``vocabulary`` has columns ``word``, ``count`` and ``class``. An unknown word is
    predicted as the last class, and takes the class of its suffix when used as a history.

    ``log_weights[h, c]`` is log10 of P(c | h) divided by the discounted count of class c. Adding log10
    of a word's discounted count gives its log probability after a word of class h.
    """

    units: ClusteringUnits
    unit_classes: np.ndarray
    log_weights: np.ndarray
    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int


def _most_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    short_words = word_counts.where(F.length("word") <= _MAX_HEAD_WORD_BYTES)
    return (
        short_words.orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
        .combine_chunks()
    )


def _choose_units(texts: DataFrame, n_units: int) -> ClusteringUnits:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BYTES_AT_ONCE):
            words, token_ids, _ = _tokenize(batch["text"])
            yield pa.record_batch({"word": words, "count": np.bincount(token_ids)})

    def sum_counts_by(rows: DataFrame, key: Column) -> DataFrame:
        return rows.groupBy(key.alias("word")).agg(F.sum("count").alias("count"))

    word_counts = materialize(
        sum_counts_by(
            texts.mapInArrow(count_words, "word binary, count long"), F.col("word")
        ),
        "words",
    )
    top_words = _most_frequent_words(word_counts, n_units // 2)
    rare_words = word_counts.where(
        F.col("count") <= min(top_words["count"].to_pylist(), default=0)
    )
    top_suffixes = _most_frequent_words(
        sum_counts_by(rare_words, F.substring("word", -_SUFFIX_BYTES, _SUFFIX_BYTES)),
        (n_units - 1) // 2,
    )
    release(word_counts)
    return ClusteringUnits(
        *(
            pa.array(table["word"].to_pylist(), pa.binary())
            for table in (top_words, top_suffixes)
        )
    )


def _build_context_batch(
    words: pa.Array, flat_indices: np.ndarray, counts: np.ndarray, width: int
) -> pa.RecordBatch:
    """Build one row of packed entries per word from sorted flat indices, ``word_id * width + context``."""
    word_ids, contexts = np.divmod(flat_indices, width)
    starts = find_run_starts(word_ids)
    buffers = (
        8 * np.append(starts, len(flat_indices)).astype(np.int32),
        counts << _CONTEXT_BITS | contexts,
    )
    entries = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )
    return pa.record_batch({"word": words.take(word_ids[starts]), "entries": entries})


def _entries(
    batch: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack ``entries`` into the number of entries per word and flat arrays of contexts and counts."""
    packed = np.frombuffer(
        b"".join(batch["entries"].to_numpy(zero_copy_only=False)), np.int64
    )
    return (
        pc.binary_length(batch["entries"]).to_numpy() // 8,
        packed & 2**_CONTEXT_BITS - 1,
        packed >> _CONTEXT_BITS,
    )


def _count_partial_contexts(
    texts: DataFrame, encode_contexts: Callable, width: int
) -> DataFrame:
    """Count each word's occurrences in ``width`` contexts per batch. Output rows for the same word are contiguous.

    ``encode_contexts`` maps a batch's token dictionary and token ids to the words and a flat index per occurrence.
    """

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BYTES_AT_ONCE):
            words, flat_indices = encode_contexts(*_tokenize(batch["text"])[:2])
            flat_indices = flat_indices.astype(
                np.int32 if len(words) * width < 2**31 else np.int64
            )
            yield _build_context_batch(
                words, *np.unique(flat_indices, return_counts=True), width
            )

    return (
        texts.mapInArrow(count_contexts, _CONTEXT_SCHEMA)
        .repartition("word")
        .sortWithinPartitions(F.xxhash64("word"), "word")
    )


def _merge_partial_contexts(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Merge partial context counts into one row per word. Only a batch's last word can continue in the next batch."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches(
            [*(rows.cast(batch.schema) for rows in carryover), batch]
        )
        encoded, (lengths, contexts, counts) = batch[
            "word"
        ].dictionary_encode(), _entries(batch)
        sums = np.bincount(
            np.repeat(encoded.indices.to_numpy().astype(np.int64) * width, lengths)
            + contexts,
            counts,
        )
        flat_indices = np.flatnonzero(sums > 0)
        merged = _build_context_batch(
            encoded.dictionary, flat_indices, sums[flat_indices].astype(np.int64), width
        )
        carryover = [merged.slice(merged.num_rows - 1)]
        if merged.num_rows > 1:
            yield merged.slice(0, merged.num_rows - 1)
    yield from carryover


def _count_unit_bigrams(texts: DataFrame, units: ClusteringUnits) -> np.ndarray:
    def encode_unit_bigrams(
        words: pa.Array, token_ids: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        unit_ids = units.of(words).astype(np.int64)[token_ids]
        return pa.array(np.arange(len(units))).cast(pa.string()).cast(
            pa.binary()
        ), unit_ids * len(units) + np.roll(unit_ids, 1)

    partial_counts = _count_partial_contexts(texts, encode_unit_bigrams, len(units))
    merged = partial_counts.mapInArrow(
        lambda batches: _merge_partial_contexts(batches, len(units)), _CONTEXT_SCHEMA
    ).toArrow()
    lengths, histories, counts = _entries(merged)
    bigrams = np.zeros((len(units), len(units)))
    bigrams[
        histories,
        np.repeat(np.array(list(map(int, merged["word"].to_pylist())), int), lengths),
    ] = counts
    return bigrams


def _sum_count_matrices(rows: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum the integer matrices serialised in the ``tally`` column, skipping nulls."""

    def sum_matrices(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        matrices = (
            np.frombuffer(tally.as_py(), np.int64)
            for batch in batches
            for tally in batch["tally"]
        )
        return sum(matrices, np.zeros(shape, np.int64).ravel())

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"tally": [sum_matrices(batches).tobytes()]})

    partial_sums = (
        rows.select("tally")
        .dropna()
        .coalesce(_SUBTOTALS)
        .mapInArrow(sum_partition, "tally binary")
    )
    return (
        sum_matrices(partial_sums.toArrow().to_batches()).reshape(shape).astype(float)
    )


def _run_exchange_steps(
    texts: DataFrame,
    units: ClusteringUnits,
    unit_classes: np.ndarray,
    start: np.ndarray,
    min_gain: float,
) -> DataFrame:
    """Run exchange steps from the initial class bigram counts ``start`` to convergence and return the vocabulary.

    In each step, every task also emits a row with a null word whose ``tally`` holds its context-by-class counts.
    """
    n_classes = len(start)

    def encode_class_contexts(
        words: pa.Array, token_ids: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        classes = unit_classes[units.of(words)].astype(np.int16)[token_ids]
        row_offsets = token_ids.astype(np.int64) * 2 * n_classes
        return words, np.concatenate(
            [
                row_offsets + np.roll(classes, 1),
                row_offsets + (n_classes + np.roll(classes, -1)),
            ]
        )

    def reassign_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(joint_counts.size, np.int64)
        # Merge partial counts here rather than in a separate mapInArrow to avoid a second Python worker per task.
        for batch in (
            _merge_partial_contexts(batches, 2 * n_classes)
            if is_first_step
            else batches
        ):
            (lengths, contexts, counts), unit_ids = _entries(batch), units.of(
                batch["word"]
            )
            classes = np.array(
                unit_classes[unit_ids] if is_first_step else batch["class"], np.int32
            )
            starts = sizes_to_offsets(lengths)[:-1]
            pooled = np.flatnonzero(unit_ids >= len(units.words))
            entry_indices = concat_ranges(starts[pooled], lengths[pooled])
            offsets = sizes_to_offsets(lengths[pooled])
            classes[pooled] = exchange.reassign(
                joint_counts,
                classes[pooled],
                offsets,
                contexts[entry_indices],
                counts[entry_indices],
            )
            np.add.at(
                partition_counts,
                contexts * n_classes + np.repeat(classes, lengths),
                counts,
            )
            word_counts = np.add.reduceat(counts, starts) // 2
            null_tallies = pa.nulls(len(batch), pa.binary())
            yield pa.record_batch(
                [batch["word"], batch["entries"], word_counts, classes, null_tallies],
                schema=_CLASSIFIED_SCHEMA,
            )
        yield pa.RecordBatch.from_pylist(
            [{"tally": partition_counts.tobytes()}], _CLASSIFIED_SCHEMA
        )

    word_contexts, joint_counts = _count_partial_contexts(
        texts, encode_class_contexts, 2 * n_classes
    ), np.vstack([start, start.T])
    checkpoints, gain = [], np.inf
    while gain > min_gain * start.sum():
        is_first_step = not checkpoints
        checkpoints.append(
            materialize(
                word_contexts.mapInArrow(
                    reassign_partition, from_arrow_schema(_CLASSIFIED_SCHEMA)
                ),
                "classes",
            )
        )
        release(*checkpoints[:-1])
        word_contexts = checkpoints[-1].where(F.isnotnull("word")).drop("tally")
        prev_joint_counts = joint_counts
        joint_counts = _sum_count_matrices(checkpoints[-1], joint_counts.shape)
        gain = exchange.log_likelihood(joint_counts) - exchange.log_likelihood(
            prev_joint_counts
        )
    return word_contexts.select("word", "count", "class")


def _select_vocabulary_head(vocabulary: DataFrame, size: int) -> pa.Table:
    """Select up to ``size`` of the most frequent short words, using a count histogram to avoid a global sort.

    The end token is always included as well, so that no bigram with a tail word spans two texts.
    """
    short_words = vocabulary.where(F.length("word") <= _MAX_HEAD_WORD_BYTES)
    count_bin = F.floor(_LEVELS_PER_DOUBLING * F.log2("count"))
    histogram = sorted(short_words.groupBy(count_bin).count().collect(), reverse=True)
    running_totals = itertools.accumulate(n_words for _, n_words in histogram)
    cutoff_bin = next(
        (
            bin_id
            for (bin_id, _), total in zip(histogram, running_totals, strict=True)
            if total > size
        ),
        -1,
    )
    return short_words.where(
        (count_bin > cutoff_bin) | (F.length("word") == 0)
    ).toArrow()


def _lookup_head_words(
    texts: DataFrame, model: ClassModel, head_words: int
) -> DataFrame:
    """Score head words with a map-side lookup and list each text's tail words.

    ``plain`` and ``modelled`` are the head's contributions to the unigram and class model scores. Summed over all
    rows, ``tally`` gives the class bigram counts within the head. Each tail ``word`` has the class of its suffix
    (``ending``) and of its neighbours (``before`` and ``after``), with -1 for a neighbour that is also in the tail.
    """
    head = _select_vocabulary_head(model.vocabulary, head_words)
    head_vocabulary = head["word"].combine_chunks()
    counts, classes = (
        np.append(head[name].to_numpy(), default)
        for name, default in (("count", 1), ("class", -1))
    )
    units = model.units
    unit_classes = model.unit_classes
    log_weights = model.log_weights
    n_classes = len(log_weights)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BYTES_AT_ONCE):
            words, token_ids, offsets = _tokenize(batch["text"])
            head_indices = _lookup_indices(words, head_vocabulary)
            token_classes = classes[head_indices].astype(np.int16)[token_ids]
            prev_classes = np.roll(token_classes, 1)
            next_classes = np.roll(token_classes, -1)
            in_head = token_classes >= 0
            is_head_bigram = (token_classes >= 0) & (prev_classes >= 0)
            tail_positions = np.flatnonzero(token_classes < 0)
            unigram_scores = (
                np.log10(counts[head_indices] + SMOOTHING_PSEUDOCOUNT)[token_ids]
                * in_head
            )
            model_scores = (
                np.log10(counts[head_indices] - DISCOUNT)[token_ids] * in_head
                + log_weights[prev_classes, token_classes] * is_head_bigram
            )
            bigrams = np.bincount(
                prev_classes[is_head_bigram].astype(np.int64) * n_classes
                + token_classes[is_head_bigram],
                None,
                n_classes**2,
            )
            suffix_classes = unit_classes[units.of(words)].astype(np.int16)
            tail_offsets = np.searchsorted(tail_positions, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "plain": np.add.reduceat(unigram_scores, offsets[:-1]),
                    "modelled": np.add.reduceat(model_scores, offsets[:-1]),
                    "tally": [bigrams.tobytes(), *[None] * (len(batch) - 1)],
                    "word": to_list_array(
                        words.take(token_ids[tail_positions]), tail_offsets
                    ),
                    "ending": to_list_array(
                        suffix_classes[token_ids[tail_positions]], tail_offsets
                    ),
                    "before": to_list_array(prev_classes[tail_positions], tail_offsets),
                    "after": to_list_array(next_classes[tail_positions], tail_offsets),
                }
            )

    schema = """doc_id long, n_tokens long, plain double, modelled double, tally binary,
        word array<binary>, ending array<smallint>, before array<smallint>, after array<smallint>"""
    return materialize(
        texts.mapInArrow(score_partition, schema).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "head",
    )


def _lookup_tail_words(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join tail words to the vocabulary, returning the text's ``row`` and ``pairs`` of (``history``, ``class``).

    Rows with ``is_token`` set represent one occurrence and carry the word's ``count``, or null if it is unknown.
    The remaining rows represent the few bigrams in which both words are in the tail.
    """
    tail_words = rows.select(
        "row", F.inline(F.arrays_zip("word", "ending", "before", "after"))
    )
    hot_keys = HotKeys.of(tail_words, ["word"])
    incoming_expr = "struct(int(before) AS history, class)"
    outgoing_expr = "struct(coalesce(class, ending) AS history, int(after) AS class)"
    pairs_expr = f"array(if(before >= 0, {incoming_expr}, NULL), if(after >= 0, {outgoing_expr}, NULL)) AS pairs"
    tokens = skew_join(tail_words, vocabulary, ["word"], "left", hot_keys).selectExpr(
        "row", "true AS is_token", "count", pairs_expr
    )

    # Wrap around, since the end token is the history of a text's first word.
    next_words = F.concat(
        F.slice("word", 2, F.size("word")), F.slice("word", 1, 1)
    ).alias("next")
    word_pairs = rows.select(
        "row", F.inline(F.arrays_zip("word", "ending", "after", next_words))
    )
    first_words = skew_join(
        word_pairs.where("after < 0"), vocabulary, ["word"], "left", hot_keys
    )
    second_words = first_words.selectExpr(
        "row", "next AS word", "coalesce(class, ending) AS history"
    )
    tail_bigrams = skew_join(second_words, vocabulary, ["word"], "left", hot_keys)
    return tokens.unionAll(
        tail_bigrams.selectExpr(
            "row", "false", "NULL", "array(struct(history, class), NULL)"
        )
    )


def _estimate_log_weights(
    texts: DataFrame, model: ClassModel, head_words: int
) -> np.ndarray:
    """Estimate the log transition weights, smoothing each row towards the class unigram distribution.

    Absolute discounting reserves probability mass for the unknown-word class.
    """
    n_classes = len(model.log_weights)
    head_scores = _lookup_head_words(texts, model, head_words)
    joint_counts = _sum_count_matrices(head_scores, (n_classes, n_classes))
    words_per_class = np.zeros(n_classes)
    tail_pairs = (
        _lookup_tail_words(head_scores, model.vocabulary)
        .select(F.inline("pairs"))
        .dropna()
    )
    for history, word_class, n_pairs in (
        tail_pairs.groupBy("history", "class").count().collect()
    ):
        joint_counts[history, word_class] += n_pairs
    release(head_scores)
    for word_class, n_words in model.vocabulary.groupBy("class").count().collect():
        words_per_class[word_class] = n_words

    reserved_mass = (
        joint_counts
        * DISCOUNT
        * words_per_class
        / np.maximum(joint_counts.sum(axis=0), 1)
    )
    counts = np.column_stack(
        [joint_counts - reserved_mass, reserved_mass.sum(axis=1) + 1 / n_classes]
    )
    class_totals = counts.sum(axis=0)
    transitions = (counts + n_classes * class_totals / class_totals.sum()) / (
        counts.sum(axis=1, keepdims=True) + n_classes
    )
    # Assume as many unknown words as known ones, so that gibberish does not get a high probability.
    class_totals[-1] = (model.distinct_tokens + 1) * (1 - DISCOUNT)
    return np.log10(
        np.divide(
            transitions,
            class_totals,
            out=np.ones_like(transitions),
            where=class_totals > 0,
        )
    )


def train(
    documents: DataFrame,
    n_classes: int = 48,
    n_units: int = 1536,
    min_gain: float = 0.005,
    head_words: int = HEAD_WORDS,
) -> ClassModel:
    """Train a model on the ``text`` column. Duplicate rows all count, and a null text is a single end token.

    The initial clustering uses up to ``n_units`` words and suffix pools. Exchange steps then run over the whole
    vocabulary until one gains at most ``min_gain`` nats per token. Words with equal counts are ordered by their
    bytes. On a tie a word keeps its current class, and ties between other classes go to the first. With empty
    input the model gives every token probability 1. ``head_words`` affects performance but not the result.
    """
    if not (1 <= n_classes <= n_units <= 4096 and min_gain > 0):
        raise ValueError(
            "need 1 <= n_classes <= n_units <= 4096 and a positive min_gain"
        )
    texts = documents.select(
        F.lit(None).cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    units = _choose_units(texts, n_units)
    bigrams = _count_unit_bigrams(texts, units)
    unit_classes = exchange.cluster(bigrams, n_classes)
    initial_counts = exchange.class_bigrams(bigrams, unit_classes, n_classes)
    vocabulary = _run_exchange_steps(
        texts, units, unit_classes, initial_counts, min_gain
    )
    zero_weights = np.zeros((n_classes, n_classes + 1))
    model = ClassModel(
        units,
        unit_classes,
        zero_weights,
        vocabulary,
        int(initial_counts.sum()),
        vocabulary.count(),
    )
    return replace(model, log_weights=_estimate_log_weights(texts, model, head_words))


def score(
    documents: DataFrame, model: ClassModel, head_words: int = HEAD_WORDS
) -> DataFrame:
    """Score each ``text``, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``, ``perplexity``.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is that of a unigram
    model with ``SMOOTHING_PSEUDOCOUNT`` added to every count. A null text is a single end token. Rows with
    null or duplicate ids are scored independently, and empty input returns no rows. ``head_words`` affects
    performance but not the result.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    head_scores = _lookup_head_words(texts, model, head_words)
    weights = constant(model.log_weights.tolist(), "array<array<double>>")
    unknown_class = len(model.log_weights)
    pairs = (F.col("pairs")[side] for side in (0, 1))
    pair_weights = (
        weights[pair["history"]][F.coalesce(pair["class"], F.lit(unknown_class))]
        for pair in pairs
    )
    transition_score = sum(F.coalesce(weight, F.lit(0.0)) for weight in pair_weights)
    is_token = F.col("is_token").cast("int")
    tail_scores = (
        _lookup_tail_words(head_scores, model.vocabulary)
        .groupBy("row")
        .agg(
            F.count_if(F.col("is_token") & F.isnull("count")).alias("unknown"),
            F.sum(
                is_token
                * F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING_PSEUDOCOUNT)
            ).alias("tail_plain"),
            F.sum(
                is_token * F.log10(F.coalesce("count", F.lit(1)) - DISCOUNT)
                + transition_score
            ).alias("tail_modelled"),
        )
    )

    scored = head_scores.join(tail_scores, "row", "left").fillna(0, tail_scores.columns)
    log_total = F.log10(
        F.lit(model.tokens + SMOOTHING_PSEUDOCOUNT * (model.distinct_tokens + 1))
    )
    log_probability = F.col("modelled") + F.col("tail_modelled")
    return scored.select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.col("unknown")).alias("n_known"),
        (F.col("plain") + F.col("tail_plain") - F.col("n_tokens") * log_total).alias(
            "base_score"
        ),
        log_probability.alias("score"),
        F.pow(10, -log_probability / F.col("n_tokens")).alias("perplexity"),
    )
