"""Exchange clustering: greedily move each word to the class that maximises the bigram likelihood."""

import numpy as np

from clicklens.llm.batches import bounded_spans

_ENTRIES_PER_BATCH = 2**16


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(counts: np.ndarray, increment) -> np.ndarray:
    return _n_log_n(counts + increment) - _n_log_n(counts)


def class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    one_hot = np.eye(n_classes)[classes]
    return one_hot.T @ bigrams @ one_hot


def _add_word(
    joint_counts: np.ndarray,
    target_class: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> None:
    joint_counts[target_class] += outgoing
    joint_counts[:, target_class] += incoming
    joint_counts[target_class, target_class] += self_loops


def cluster(bigrams: np.ndarray, n_classes: int) -> np.ndarray:
    """Assign a class to each word of a square bigram count matrix (Kneser and Ney, Eurospeech 1993).

    The most frequent words start in singleton classes and all others in the last class. Iterates until no word moves.
    """
    word_counts = bigrams.sum(axis=1)
    frequency_order = np.argsort(-word_counts, kind="stable")
    classes = np.empty(len(bigrams), np.intp)
    classes[frequency_order] = np.minimum(np.arange(len(bigrams)), n_classes - 1)
    joint_counts = class_bigrams(bigrams, classes, n_classes)
    diagonal = np.diag_indices(n_classes)

    while True:
        prev_classes = classes.copy()
        for word in frequency_order[word_counts[frequency_order] > 0]:
            current_class = classes[word]
            self_loops = bigrams[word, word]
            outgoing, incoming = (
                np.bincount(classes, counts, n_classes)
                for counts in (bigrams[word], bigrams[:, word])
            )
            outgoing[current_class] -= self_loops
            incoming[current_class] -= self_loops
            _add_word(joint_counts, current_class, -outgoing, -incoming, -self_loops)
            row_gains = _n_log_n_delta(joint_counts, outgoing)
            column_gains = _n_log_n_delta(joint_counts, incoming[:, None])
            row_gains[diagonal], column_gains[diagonal] = (
                _n_log_n_delta(
                    joint_counts[diagonal], outgoing + incoming + self_loops
                ),
                0,
            )
            # Add back the removed word's incoming bigrams, which still count as occurrences of the preceding class.
            class_totals = joint_counts.sum(axis=1) + incoming
            gains = (
                row_gains.sum(axis=1)
                + column_gains.sum(axis=0)
                - 2 * _n_log_n_delta(class_totals, word_counts[word])
            )
            classes[word] = (
                gains.argmax()
                if gains.max() > gains[current_class] + 1e-6
                else current_class
            )
            _add_word(joint_counts, classes[word], outgoing, incoming, self_loops)
        if np.array_equal(prev_classes, classes):
            return classes


def log_likelihood(joint_counts: np.ndarray) -> float:
    """Compute the log-likelihood of all words given their contexts, up to a constant, from context-by-class counts."""
    return float(
        _n_log_n(joint_counts).sum() - _n_log_n(joint_counts.sum(axis=0)).sum()
    )


def reassign(
    joint_counts: np.ndarray,
    classes: np.ndarray,
    offsets: np.ndarray,
    contexts: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Run one batched exchange step against fixed class counts (Uszkoreit and Brants, ACL 2008).

    The contexts of word i are ``contexts[offsets[i]:offsets[i + 1]]``, given as row indices into ``joint_counts``,
    with their frequencies in ``counts``. A word moves only if the log-likelihood gain exceeds the cost of encoding
    a class, log(number of classes), which keeps rare words from being reassigned due to noise.
    """
    class_totals = joint_counts.sum(axis=0)
    lengths = np.diff(offsets)
    new_classes = classes.copy()
    for start, stop in bounded_spans(lengths, _ENTRIES_PER_BATCH):
        entry_slice = slice(offsets[start], offsets[stop])
        word_starts = offsets[start:stop] - offsets[start]
        current_classes = classes[start:stop]
        batch_contexts = contexts[entry_slice]
        batch_counts = counts[entry_slice]
        word_totals = np.add.reduceat(batch_counts, word_starts)
        # Small counts repeat often, so compute the delta once per distinct value.
        unique_entries, entry_inverse = np.unique(
            batch_counts * len(joint_counts) + batch_contexts, return_inverse=True
        )
        unique_totals, total_inverse = np.unique(word_totals, return_inverse=True)
        entry_gains = _n_log_n_delta(
            joint_counts[unique_entries % len(joint_counts)],
            unique_entries[:, None] // len(joint_counts),
        )
        gains = -_n_log_n_delta(class_totals, unique_totals[:, None])[total_inverse]
        for length in np.unique(lengths[start:stop]):
            word_indices = np.flatnonzero(lengths[start:stop] == length)
            gains[word_indices] += entry_gains[
                entry_inverse[np.arange(length)[:, None] + word_starts[word_indices]]
            ].sum(axis=0)

        current_gains = np.add.reduceat(
            _n_log_n_delta(
                joint_counts[
                    batch_contexts, np.repeat(current_classes, lengths[start:stop])
                ]
                - batch_counts,
                batch_counts,
            ),
            word_starts,
        )
        gains[np.arange(len(current_classes)), current_classes] = (
            current_gains
            - _n_log_n_delta(class_totals[current_classes] - word_totals, word_totals)
            + np.log(len(class_totals))
        )
        new_classes[start:stop] = gains.argmax(axis=1)
    return new_classes
