"""Embeddings as columns and as matrices."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: str) -> Column:
    """Whether a vector has a direction: it is not null, not zero, and all its components are finite."""
    finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    return F.coalesce(finite & F.exists(vector, lambda value: value != 0), F.lit(False))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1, without overflow or underflow on the way."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def sign_hashes(units: np.ndarray, strings: int, bits: int, seed: int) -> np.ndarray:
    """For each row, ``strings`` integers whose ``bits`` bits tell its side of as many random hyperplanes.

    The planes of a dimension do not depend on how many dimensions follow, so padding changes nothing.
    """
    planes = np.random.default_rng(seed).standard_normal(
        (units.shape[1], strings * bits)
    )
    hashes = np.empty((len(units), strings), np.int64)
    step = max(1, 2**20 // (strings * bits))
    for start in range(0, len(units), step):
        signs = np.zeros((min(step, len(units) - start), strings, 64), bool)
        signs[:, :, 64 - bits :] = (units[start : start + step] @ planes > 0).reshape(
            -1, strings, bits
        )
        hashes[start : start + step] = np.packbits(signs, axis=2).view(">i8")[:, :, 0]
    return hashes


def collision_probability(cosine: float) -> float:
    """How likely a random hyperplane leaves two vectors on one side."""
    return 1 - float(np.arccos(np.clip(cosine, -1, 1))) / np.pi
