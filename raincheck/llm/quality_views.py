"""Content and metadata feature views for the quality classifier, and the logistic model fitted to each."""

import math
import string
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

# Three significant digits are sufficient, and keep the stored views and the collected sample small.
FEATURE_DTYPE = np.float16

_PUNCTUATION_CLASSES = (".,", "!?", "'\"()-:;", "#$%&*+<=>^_|~")
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    *_PUNCTUATION_CLASSES,
)
_CLASS_OF_BYTE = np.array(
    [[chr(byte) in members for members in _BYTE_CLASSES] for byte in range(256)], float
)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Added to the text length when computing ratios, so that very short texts do not produce extreme values.
_SMOOTHING_WORDS = 5
# A small value regularises individual term weights more strongly than those of document-level statistics.
_TERM_PRESENCE_WEIGHT = 0.3
_STEM_LENGTHS = (4, 6, 8)
_POOL_SLOTS = 64
_CATEGORY_SLOTS = 64
_NEWTON_STEPS = 50
_BLOCK_ROWS = 512


def extract_terms(text: bytes) -> set[str]:
    """Return a text's distinct lower-cased words, without ASCII punctuation, and their hyphen-suffixed stems.

    Stemming groups the inflections and compounds of a word that are too rare to learn individually.
    """
    return _with_stems(_distinct_words(text))


class Lexicon:
    """Maps selected terms from :func:`extract_terms` to feature indices.

    Each entry in ``terms`` gets a dedicated index. Each of ``pools`` maps any number of additional terms to a
    bounded number of indices, with adjacent terms sharing an index.
    """

    def __init__(self, terms: Iterable[str], pools: Iterable[Sequence[str]] = ()):
        self._places = {term: index for index, term in enumerate(sorted(set(terms)))}
        self._width = len(self._places)
        for pool in pools:
            new_terms = [term for term in pool if term not in self._places]
            slots = min(len(new_terms), _POOL_SLOTS)
            self._places |= {
                term: self._width + rank * slots // len(new_terms)
                for rank, term in enumerate(new_terms)
            }
            self._width += slots
        self._beginnings = {term[: min(_STEM_LENGTHS)] for term in self._places}

    def __len__(self) -> int:
        return self._width

    def places_in(self, text: bytes) -> list[int]:
        """Return the feature indices of the terms in a text. Only words sharing a prefix with a term are stemmed."""
        prefix_length = min(_STEM_LENGTHS)
        prefixes = self._beginnings
        words = {
            word for word in _distinct_words(text) if word[:prefix_length] in prefixes
        }
        return [self._places[term] for term in self._places.keys() & _with_stems(words)]


def _distinct_words(text: bytes) -> set[str]:
    return set(
        text.translate(_PUNCTUATION_TO_SPACE).decode(errors="replace").lower().split()
    )


def _with_stems(words: set[str]) -> set[str]:
    return words | {
        word[:length] + "-"
        for length in _STEM_LENGTHS
        for word in words
        if len(word) > length
    }


def family_of(text: bytes) -> int:
    """Return the MinHash of a text's word trigrams, shared by exact duplicates and most near-duplicates."""
    words = text.split()
    return min(
        map(zlib.crc32, map(b" ".join, zip(words, words[1:], words[2:]))),
        default=zlib.crc32(text),
    )


def content_view(text: bytes, lexicon: Lexicon) -> np.ndarray:
    """Build the content features: character class ratios, repetition ratios and lexicon term presence."""
    words = text.lower().split()
    counts = Counter(words)
    smoothed_length = len(words) + _SMOOTHING_WORDS
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF_BYTE
    )
    repeats = [
        len(words) - len(counts),
        max(counts.values(), default=1) - 1,
        max(len(words) - 1, 0) - len(set(zip(words, words[1:]))),
    ]
    ratios = np.concatenate(
        [
            class_counts / (len(text) + 6 * _SMOOTHING_WORDS),
            np.array(repeats) / smoothed_length,
        ]
    )
    term_presence = np.zeros(len(lexicon))
    term_presence[lexicon.places_in(text)] = _TERM_PRESENCE_WEIGHT
    return np.concatenate([ratios, np.sqrt(ratios), term_presence], dtype=FEATURE_DTYPE)


def metadata_view(
    categories: Sequence[str | None], sizes: Sequence[float | None]
) -> np.ndarray:
    """Build the metadata features: categories and log-scaled sizes. Feature hashing allows any cardinality."""
    slots = np.zeros(_CATEGORY_SLOTS)
    for column, value in enumerate(categories):
        slots[zlib.crc32(repr((column, value)).encode()) % _CATEGORY_SLOTS] += 1
    log_sizes = [
        math.log1p(size) if size and 0 < size < math.inf else 0.0 for size in sizes
    ]
    return np.concatenate([slots, log_sizes], dtype=FEATURE_DTYPE)


class Linear(NamedTuple):
    """A linear model that maps features to log odds."""

    weights: np.ndarray
    intercept: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, einsum avoids a double-precision copy of the features.
        return np.einsum("ij,j->i", features, self.weights) + self.intercept

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Linear":
        """Calibrate with Platt scaling on held-out rows. Fewer rows give a smaller correction."""
        logits = self(features)
        correction = fit_logistic(logits[:, None], labels, penalty=1.0, offset=logits)
        slope = max(1 + correction.weights[0], 0.0)
        return Linear(
            self.weights * slope, self.intercept * slope + correction.intercept
        )


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    offset: np.ndarray | float = 0.0,
) -> Linear:
    """Fit ridge logistic regression using Newton's method with step halving. Empty input gives zero weights."""
    feature_means = features.sum(axis=0, dtype=float) / max(len(features), 1)

    def build_model(params: np.ndarray) -> Linear:
        return Linear(params[:-1], params[-1] - feature_means @ params[:-1])

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = build_model(params)(features) + offset
        return np.sum(
            np.logaddexp(0, logits) - labels * logits
        ) + penalty * params @ params / 2, sigmoid(logits)

    weights = np.zeros(len(feature_means) + 1)
    loss, probs = evaluate(weights)
    for _ in range(_NEWTON_STEPS):
        gradient = penalty * weights
        hessian = penalty * np.eye(len(weights))
        for start in range(0, len(features), _BLOCK_ROWS):
            rows = slice(start, start + _BLOCK_ROWS)
            design = np.column_stack(
                [features[rows] - feature_means, np.ones(len(features[rows]))]
            )
            gradient += design.T @ (probs[rows] - labels[rows])
            design *= np.sqrt(probs[rows] * (1 - probs[rows]))[:, None]
            hessian += design.T @ design
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-2:
            break
        while (trial := evaluate(weights - step))[0] > loss:
            step /= 2
        weights, (loss, probs) = weights - step, trial
    return build_model(weights)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with the logistic function."""
    return (1 + np.tanh(logits / 2)) / 2
