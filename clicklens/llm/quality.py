"""Document quality classifier using gradient-boosted trees, with whole-text statistics as the only features."""

import string
from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm import boosting
from clicklens.llm.batches import to_list_array, to_padded_matrix
from clicklens.llm.rows import sample_by_hash, text_bytes

MAX_TRAINING_ROWS = 50_000
ACCEPT_THRESHOLD = 0.5

_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n",
    "sentence_ends": b".?",
    "exclamations": b"!",
    "commas": b",;:",
    "separators": b"|/\\_-=",
    "brackets": b"()[]{}<>\"'",
    "symbols": b"#$%&*+@^`~",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    *_BYTE_KINDS,
    "byte_entropy",
    "words",
    "mean_word_length",
    "longest_word",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_word_pairs",
    "words_per_line",
    "distinct_lines",
    "finished_lines",
)
_KIND_OF_BYTE = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_KINDS.values()],
    float,
)


def statistics(text: bytes) -> list[float]:
    """Compute the ``STATISTICS`` features, mostly byte, word and line ratios. All are 0 for empty text."""
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        1, len(text)
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    words = text.lower().split()
    word_counts = Counter(words)
    bigrams = set(zip(words, islice(words, 1, None), strict=False))
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_words = max(1, len(words))
    n_lines = max(1, len(lines))
    return [
        *(_KIND_OF_BYTE @ byte_freqs).tolist(),
        float(-nonzero_freqs @ np.log2(nonzero_freqs)),
        len(words),
        sum(map(len, words)) / n_words,
        max(map(len, word_counts), default=0),
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(bytes.__eq__, words, islice(words, 1, None))) / n_words,
        len(bigrams) / max(1, n_words - 1),
        len(words) / n_lines,
        len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"?", b"!")) for line in lines) / n_lines,
    ]


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    return np.array([statistics(text.as_py()) for text in texts], float).reshape(
        -1, len(STATISTICS)
    )


def train(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> boosting.BoostedTrees:
    """Train a classifier to predict the 0/1 ``label_column`` of ``labels`` from ``text``, joined on ``doc_id``.

    Uses at most ``max_rows`` labelled documents, sampled by a hash of the id. Null ids and labels are
    ignored, conflicting labels for an id are averaged, and duplicate documents count once.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _compute_statistics(texts).ravel(),
            np.arange(len(texts) + 1) * len(STATISTICS),
        )

    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    valid_labels = labels.select(
        "doc_id", F.col(label_column).cast("double").alias("label")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    matched_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(sample_by_hash(matched_labels, "doc_id", max_rows))
    examples = documents.select("doc_id", text_bytes().alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = examples.select(
        "doc_id", "label", extract_features("text").alias("features")
    ).distinct()
    sample = examples.orderBy(*sort_keys, "features").limit(max_rows).toArrow()
    return boosting.fit(
        to_padded_matrix(sample["features"]), sample["label"].to_numpy()
    )


def score(model: boosting.BoostedTrees, column: str = "text") -> Column:
    """Return the probability of label 1 for each text.

    Null text is scored as empty text. A model trained on no examples returns 0.5.
    """

    @F.arrow_udf("double")
    def probabilities(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_compute_statistics(texts)))

    return probabilities(text_bytes(column))


def drop_rejected(
    documents: DataFrame,
    model: boosting.BoostedTrees,
    threshold: float = ACCEPT_THRESHOLD,
) -> DataFrame:
    """Filter to rows scoring at least ``threshold``, without a shuffle. Rows are unchanged and duplicates are kept."""
    return documents.filter(score(model) >= threshold)
