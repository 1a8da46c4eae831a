"""A logistic scorer on hashed words and word shapes, as run inside a task."""

import string
from collections.abc import Sequence

import numpy as np

from wattledger.llm.words import WHITESPACE, Words

# Words and their shapes have this many buckets each. One more feature counts immediate repeats.
NUM_BUCKETS = 1 << 16
NUM_FEATURES = 2 * NUM_BUCKETS + 1

# In a shape, every run of small or non-ASCII letters becomes "a", of capitals "b", and of digits "0".
BYTE_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"b" * 26 + b"0" * 10 + b"a" * 128,
)
# Every text counts as having these plain words too, so that one odd word cannot condemn a short one.
PRIOR_SHAPES = b" a" * 12

TRAINING_STEPS = 100_000
INITIAL_LEARNING_RATE = 1.0

# The features that a text has, and their values.
SparseVector = tuple[np.ndarray, np.ndarray]


def hashed_features(texts: Sequence[bytes]) -> list[SparseVector]:
    """Each text's counts of words, word shapes and repeats, scaled to unit length."""
    words, shapes = (
        Words.split(form, WHITESPACE)
        for form in (texts, [_extract_word_shapes(text) for text in texts])
    )
    vectors = []
    for of_words, of_shapes in zip(
        words.by_text(words.hashes()), shapes.by_text(shapes.hashes())
    ):
        repeats = np.full(
            np.count_nonzero(of_words[1:] == of_words[:-1]), 2 * NUM_BUCKETS, np.uint64
        )
        terms = np.concatenate(
            [of_words % NUM_BUCKETS, of_shapes % NUM_BUCKETS + NUM_BUCKETS, repeats]
        )
        features, counts = np.unique(terms.astype(np.int32), return_counts=True)
        vectors.append((features, (counts / np.linalg.norm(counts)).astype(np.float32)))
    return vectors


def predict_probability(weights: np.ndarray, vector: SparseVector) -> float:
    """The last of the ``weights`` is the intercept."""
    features, values = vector
    return (1 + np.tanh((weights[features] @ values + weights[-1]) / 2)) / 2


def train_weights(
    vectors: Sequence[SparseVector], labels: Sequence[float]
) -> np.ndarray:
    """Minimise the log loss against labels between 0 and 1, by seeded stochastic gradient descent.

    The intercept is held at the labels' prior, so a text unlike all examples is not condemned for that.
    """
    weights = np.zeros(NUM_FEATURES + 1)
    steps = max(TRAINING_STEPS, 5 * len(vectors))
    weights[-1] = np.log((np.sum(labels) + 1) / (len(labels) - np.sum(labels) + 1))
    order = np.random.default_rng(0).permutation(steps) % len(vectors)
    for example, rate in zip(order, np.linspace(INITIAL_LEARNING_RATE, 0, steps)):
        features, values = vectors[example]
        weights[features] += (
            rate
            * (labels[example] - predict_probability(weights, vectors[example]))
            * values
        )
    return weights


def _extract_word_shapes(text: bytes) -> bytes:
    kinds = np.frombuffer(text.translate(BYTE_SHAPE_TABLE) + PRIOR_SHAPES, np.uint8)
    in_run = (kinds == ord("a")) | (kinds == ord("b")) | (kinds == ord("0"))
    return kinds.compress(
        np.append(True, ~in_run[1:] | (kinds[1:] != kinds[:-1]))
    ).tobytes()
