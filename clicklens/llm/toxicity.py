"""A toxicity classifier: a sentence-level support vector machine with a subsequence string kernel.

The kernel of two sentences is the sum of the subsequence kernels of their words, which makes it robust to inserted,
dropped or spaced-out letters. It is approximated with the Nystrom method, using a few hundred landmark words.
The decision function then reduces to one weight per distinct word, and scoring requires no shuffle.

A text's score is its maximum sentence score. As in multiple-instance learning, a clean label applies to every sentence
and a toxic label to at least one, so training alternates between selecting positive sentences and fitting to them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.batches import bounded_spans, concat_ranges, splitmix64
from clicklens.llm.rows import sample_by_hash, text_or_empty
from clicklens.llm.subsequences import Landmarks, Sentences
from clicklens.sources.scratch import materialize, temporary_copies

LANDMARKS = 256
MAX_ROWS_PER_LABEL = 4_000
MAX_BYTES_PER_LABEL = 4 * 2**20
TOXICITY_THRESHOLD = 0.5

# Misclassification costs for toxic, obfuscated and clean sentences. A single false positive flags the whole text.
_COSTS = (1.0, 1.0, 30.0)
_PROOF = 0.8
_NUM_FITS = 3
_SENTENCES_PER_FIT = 2_000
_SUSPECT_RATIO = 8
_NEWTON_STEPS = 50
# Under squared hinge loss, a margin m estimates the probability (1 + m) / 2. Scale the logistic to match that slope.
_LOG_ODDS_PER_MARGIN = 2
_TEXT_BYTES_PER_BATCH = 16 * 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel SVM whose sentence margin is ``bias`` plus the coefficient-weighted sum of landmark kernel values."""

    bias: float
    landmarks: Landmarks | None = None
    coefficients: np.ndarray | None = None

    def weights(self, words: pa.Array) -> np.ndarray:
        """Return each word's contribution to the sentence margin."""
        return (
            self.landmarks.weigh(words, self.coefficients)
            if self.landmarks
            else np.zeros(len(words))
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        max_scores = np.zeros(len(texts))
        for start, stop in bounded_spans(
            pc.binary_length(texts).to_numpy(), _TEXT_BYTES_PER_BATCH
        ):
            sentences = Sentences.of(texts[start:stop])
            np.maximum.at(
                max_scores,
                start + sentences.texts,
                sentences.sums(self.weights(sentences.words)),
            )
        return (1 + np.tanh(_LOG_ODDS_PER_MARGIN * (max_scores + self.bias) / 2)) / 2


def _deduplicate_sentences(sentences: Sentences, mask: np.ndarray) -> np.ndarray:
    """Return the indices of the distinct sentences selected by ``mask``, so duplicates get no extra weight."""
    digests = sentences.sums(
        splitmix64(np.arange(1, len(sentences.words) + 1, dtype=np.uint64))
    )
    return np.flatnonzero(mask)[np.unique(digests[mask], return_index=True)[1]]


def _word_counts(sentences: Sentences, sentence_ids: np.ndarray) -> np.ndarray:
    word_ids = sentences.members[
        concat_ranges(
            sentences.offsets[sentence_ids], np.diff(sentences.offsets)[sentence_ids]
        )
    ]
    return np.bincount(word_ids, minlength=len(sentences.words))


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Return each word's log-likelihood ratio against the null hypothesis of equal frequency in both classes.

    A word scores 0 unless its frequency in toxic text exceeds ``_SUSPECT_RATIO`` times that in clean text.
    """
    toxic_share = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    ratio = sum(
        observed
        * np.log(
            np.maximum(observed, 1)
            / (np.maximum(toxic_counts + clean_counts, 1) * expected_share)
        )
        for observed, expected_share in (
            (toxic_counts, toxic_share),
            (clean_counts, 1 - toxic_share),
        )
    )
    return np.where(
        toxic_counts / toxic_share > _SUSPECT_RATIO * clean_counts / (1 - toxic_share),
        ratio,
        0,
    )


def _top_k_indices(
    values: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    return candidates[np.argsort(-values[candidates], kind="stable")[:count]]


def nystrom_map(landmarks: Landmarks) -> np.ndarray:
    """Return the projection from landmark kernel values to features whose inner products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmarks.kernel(landmarks.words))
    above_tolerance = eigenvalues > 1e-8 * eigenvalues[-1]
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def fit_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by minimizing ``|w|^2/2 + sum(cost * max(0, 1 - sign * margin)^2)`` with Newton's method."""
    signed_features = (
        np.column_stack([features, np.ones(len(features))]) * signs[:, None]
    )
    penalty = np.append(np.ones(features.shape[1]), 1e-6) / 2

    def compute_loss(weights: np.ndarray) -> float:
        return (
            penalty @ weights**2
            + costs @ np.maximum(0, 1 - signed_features @ weights) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(_NEWTON_STEPS):
        is_support = signed_features @ weights < 1
        weighted = signed_features[is_support].T * costs[is_support]
        step = (
            np.linalg.solve(
                weighted @ signed_features[is_support] + np.diag(penalty),
                weighted.sum(axis=1),
            )
            - weights
        )
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(12)), key=compute_loss
        )
        if compute_loss(next_weights) > compute_loss(weights) * (1 - 1e-9):
            break
        weights = next_weights
    return weights[:-1], float(weights[-1])


def _sentence_kernels(
    landmarks: Landmarks, words: pa.Array, sentences: list[np.ndarray]
) -> np.ndarray:
    word_ids = np.unique(np.concatenate(sentences))
    kernel = np.concatenate(
        [
            block.astype(np.float32)
            for block in landmarks.kernel_blocks(words.take(word_ids))
        ]
    )
    return np.array(
        [
            kernel[np.searchsorted(word_ids, sentence)].sum(axis=0)
            for sentence in sentences
        ],
        float,
    )


def _with_inserted_letters(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Insert a random letter from the alphabet of ``words`` into each word, at a random position after the first."""
    word_list = words.to_pylist()
    letters = rng.choice(sorted(set("".join(word_list))), len(word_list))
    positions = rng.integers(1, [max(2, len(word)) for word in word_list])
    return pa.array(
        [
            word[:pos] + letter + word[pos:]
            for word, pos, letter in zip(word_list, positions, letters, strict=True)
        ]
    )


def _fit_sentences(
    sentences: Sentences,
    landmarks: Landmarks,
    toxic_ids: np.ndarray,
    clean_ids: np.ndarray,
    weights: np.ndarray,
    seed: int,
) -> ToxicityModel:
    """Fit the SVM, augmenting each toxic sentence with a copy that has a letter inserted in its top-weighted word."""
    rng = np.random.default_rng(seed)
    toxic_sentences = [
        sentences.words_of(idx)
        for idx in rng.permutation(toxic_ids)[:_SENTENCES_PER_FIT]
    ]
    top_words = sentences.words.take(
        [word_ids[weights[word_ids].argmax()] for word_ids in toxic_sentences]
    )
    toxic_kernels = _sentence_kernels(landmarks, sentences.words, toxic_sentences)
    obfuscated_kernels = (
        toxic_kernels
        + landmarks.kernel(_with_inserted_letters(top_words, rng))
        - landmarks.kernel(top_words)
    )
    clean_kernels = _sentence_kernels(
        landmarks, sentences.words, [sentences.words_of(idx) for idx in clean_ids]
    )

    projection = nystrom_map(landmarks)
    sizes = [len(toxic_kernels), len(obfuscated_kernels), len(clean_kernels)]
    features = (
        np.concatenate([toxic_kernels, obfuscated_kernels, clean_kernels]) @ projection
    )
    svm_weights, bias = fit_svm(
        features, np.repeat([1, 1, -1], sizes), np.repeat(_COSTS, sizes)
    )
    return ToxicityModel(bias, landmarks, projection @ svm_weights)


def fit(
    texts: pa.Array, is_toxic: np.ndarray, num_landmarks: int = LANDMARKS, seed: int = 0
) -> ToxicityModel:
    """Fit a model on labelled sentences or longer texts. Return a constant model if no word indicates toxicity."""
    sentences = Sentences.of(texts)
    toxic_ids, clean_ids = (
        _deduplicate_sentences(sentences, mask[sentences.texts])
        for mask in (is_toxic, ~is_toxic)
    )
    toxic_counts = _word_counts(sentences, toxic_ids)
    clean_counts = _word_counts(sentences, clean_ids)
    weights = (
        _log_likelihood_ratio(toxic_counts, clean_counts)
        if len(toxic_ids) and len(clean_ids)
        else np.empty(0)
    )
    if not weights.any():
        return ToxicityModel(
            float(np.log((is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 1)))
            / _LOG_ODDS_PER_MARGIN
        )

    # Initialize the landmarks with words that remain significant after allowing for multiple comparisons.
    significant_ids = np.flatnonzero(
        weights >= min(_PROOF * np.log(len(weights)), weights.max() / 2)
    )
    landmark_ids = _top_k_indices(weights, significant_ids, max(1, num_landmarks // 2))
    positives = toxic_ids[
        sentences.sums(np.bincount(landmark_ids, minlength=len(weights)))[toxic_ids] > 0
    ]
    model = ToxicityModel(
        0, Landmarks(sentences.words.take(landmark_ids)), np.ones(len(landmark_ids))
    )
    hard_negatives = np.empty(0, np.int64)
    for remaining_fits in range(_NUM_FITS, 0, -1):
        # Hard negative mining: the top-scoring clean words and sentences define the boundary, so each fit adds more.
        weights = model.weights(sentences.words)
        margins = sentences.sums(weights) + model.bias
        candidates = np.setdiff1d(np.flatnonzero(clean_counts), landmark_ids)
        landmark_ids = np.append(
            landmark_ids,
            _top_k_indices(
                weights,
                candidates,
                (num_landmarks - len(landmark_ids)) // remaining_fits,
            ),
        )
        hard_negatives = np.append(
            hard_negatives,
            _top_k_indices(
                margins, np.setdiff1d(clean_ids, hard_negatives), _SENTENCES_PER_FIT
            ),
        )
        if remaining_fits < _NUM_FITS:
            positives = np.union1d(positives, toxic_ids[margins[toxic_ids] > 0])
        model = _fit_sentences(
            sentences,
            Landmarks(sentences.words.take(landmark_ids)),
            positives,
            hard_negatives,
            weights,
            seed,
        )
    return model


def _valid_utf8_text(column: str = "text") -> Column:
    return F.make_valid_utf8(text_or_empty(column))


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, label: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample full texts with their ``toxic`` flag. Only ids are shuffled until the sample is selected."""
    doc_labels = labels.select(
        "doc_id", F.col(label).cast("double").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(
        (F.avg("label") >= 0.5).alias("toxic")
    )
    matched_labels = materialize(
        doc_labels.join(documents.select("doc_id").distinct(), "doc_id", "left_semi"),
        "labels",
    )
    toxic, clean = (
        sample_by_hash(
            matched_labels.filter(F.col("toxic") == flag), "doc_id", max_rows
        )
        for flag in (True, False)
    )
    examples = documents.select("doc_id", _valid_utf8_text().alias("text")).join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    examples = examples.filter(F.octet_length("text") <= max_bytes).select(
        "toxic", "text"
    )
    examples = materialize(
        examples.withColumn("digest", F.xxhash64("text")), "examples"
    )

    sizes = examples.select(
        "toxic", "digest", (F.octet_length("text") + 1).alias("bytes")
    ).distinct()
    cumulative_sizes = sizes.withColumn(
        "bytes", F.sum("bytes").over(Window.partitionBy("toxic").orderBy("digest"))
    )
    sample = examples.join(
        F.broadcast(cumulative_sizes.filter(F.col("bytes") <= max_bytes)),
        ["toxic", "digest"],
        "left_semi",
    )
    return (
        sample.distinct()
        .toArrow()
        .sort_by([("digest", "ascending"), ("toxic", "ascending")])
    )


def train(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    num_landmarks: int = LANDMARKS,
    max_rows: int = MAX_ROWS_PER_LABEL,
    max_bytes: int = MAX_BYTES_PER_LABEL,
) -> ToxicityModel:
    """Train a model to predict the binary ``label`` column of ``labels`` from document ``text``, joined on ``doc_id``.

    Each class is sampled by hash, up to ``max_rows`` documents and ``max_bytes`` of untruncated text. Null ids
    and labels are ignored, conflicting labels for an id are resolved by majority vote (ties are toxic), and
    texts are deduplicated. A model trained without any labels classifies nothing as toxic.
    """
    with temporary_copies():
        sample = _sample_training_data(documents, labels, label, max_rows, max_bytes)
    return fit(
        sample["text"].combine_chunks(),
        np.array(sample["toxic"].to_pylist(), bool),
        num_landmarks,
    )


def score(model: ToxicityModel, column: str = "text") -> Column:
    """Return each text's toxicity probability, from 0 to 1, based on all of its sentences and no other columns.

    Null text is treated as empty and gets the minimum score. Identical texts get identical scores.
    """

    @F.arrow_udf("double")
    def probabilities(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return probabilities(_valid_utf8_text(column))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores below ``threshold``, preserving all columns and duplicates. Requires no shuffle."""
    return documents.filter(score(model) < threshold)
