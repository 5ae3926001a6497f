"""A support vector machine on strings, with a gap-weighted subsequence kernel and Nyström landmarks.

The kernel scores two strings by their shared subsequences, with a decay for each skipped character (Lodhi et
al. 2002; Leslie and Kuang 2004). The SVM is fitted in the span of the landmark strings (Williams and Seeger 2001).
Its decision function is a weighted sum of their subsequences, so it reduces to a single weight vector, and the cost
of scoring a string does not depend on the number of landmarks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from grantgraph.llm.arrays import flatten_code_points, lengths_to_offsets, run_indices
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

FEATURE_BITS = 21

# One odd multiplier per position in a subsequence.
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 31, size=16, dtype=np.uint32) * 2 + 1
)
# Lower bound on the norm, so the few subsequences of a short string do not outweigh those of a six-letter one.
_MIN_NORM = 5.0
_BATCH_CHARS = 32_768
_JOINED_STRINGS = 32
# Stop fitting when the relative improvement in loss falls below this value.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of the given ``lengths``, with up to ``max_skipped`` skips, each scaled by ``decay``."""

    lengths: tuple[int, ...] = (3, 4)
    max_skipped: int = 3
    decay: float = 0.8

    def __call__(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Compute the kernel matrix by joining both sides on their subsequence hashes."""
        right_rows, right_features, right_values = self._summed_features(right)
        offsets = lengths_to_offsets(
            np.bincount(right_features, minlength=1 << FEATURE_BITS)
        )
        matrix = np.zeros((len(left), len(right)))
        for start in range(0, len(left), _JOINED_STRINGS):
            block = matrix[start : start + _JOINED_STRINGS]
            left_rows, left_features, left_values = self._summed_features(
                left[start : start + _JOINED_STRINGS]
            )
            n_matches = offsets[left_features + 1] - offsets[left_features]
            matches = run_indices(offsets[left_features], n_matches)
            cells = np.repeat(left_rows * len(right), n_matches) + right_rows[matches]
            block += np.bincount(
                cells,
                np.repeat(left_values, n_matches) * right_values[matches],
                block.size,
            ).reshape(block.shape)
        return matrix

    def features(self, strings: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the row index, feature hash and value of every subsequence of every string."""
        parts = [
            (np.empty(0, np.int32), np.empty(0, np.uint32), np.empty(0, np.float32))
        ]
        for rows, code_points in _batch_by_length(strings):
            for _, value, hashes in self.by_shape(code_points, len(code_points)):
                parts.append(
                    (
                        np.tile(rows, len(hashes)),
                        hashes.ravel(),
                        np.full(hashes.size, value),
                    )
                )
        return tuple(map(np.concatenate, zip(*parts, strict=True)))

    def by_shape(
        self, code_points: np.ndarray, length: int
    ) -> Iterator[tuple[int, np.float32, np.ndarray]]:
        """Yield each gap pattern's span, feature value and hash at every start position along the first axis.

        Values are normalized so that a string of this ``length`` with no repeated subsequence has a self-similarity
        of 1, or less if it is short.
        """
        offset_ranges = {
            n: range(1, min(n + self.max_skipped, length)) for n in self.lengths
        }
        patterns = [
            (0, *rest)
            for n, offsets in offset_ranges.items()
            for rest in combinations(offsets, n - 1)
        ]
        spans = np.array([pattern[-1] + 1 for pattern in patterns], np.int64)
        values = self.decay ** (spans - [len(pattern) for pattern in patterns])
        values = (
            values / max(np.sqrt(values**2 @ (length + 1 - spans)), _MIN_NORM)
        ).astype(np.float32)
        hash_terms = [
            code_points * multiplier
            for multiplier in _HASH_MULTIPLIERS[: max(self.lengths)]
        ]
        for pattern, span, value in zip(patterns, spans, values, strict=True):
            hashes = hash_terms[0][: len(code_points) + 1 - span].copy()
            for term, offset in zip(hash_terms[1:], pattern[1:], strict=False):
                hashes += term[offset : offset + len(hashes)]
            yield span, value, hashes >> np.uint32(32 - FEATURE_BITS)

    def _summed_features(self, strings: pa.Array) -> tuple[np.ndarray, ...]:
        """Return ``features`` sorted by feature hash, with duplicates within each string summed."""
        rows, features, values = self.features(strings)
        keys, inverse = np.unique(
            features.astype(np.int64) * len(strings) + rows, return_inverse=True
        )
        return keys % len(strings), keys // len(strings), np.bincount(inverse, values)


@dataclass(frozen=True)
class SubsequenceSvm:
    """An SVM whose decision function is ``bias`` plus a weighted sum of similarities to the landmarks."""

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float

    @classmethod
    def untrained(cls, kernel: SubsequenceKernel) -> "SubsequenceSvm":
        """Create a model that assigns a margin of -1 to every string."""
        return cls(kernel, pa.array([], pa.string()), np.empty(0), -1.0)

    def margins(self, strings: pa.Array) -> np.ndarray:
        """Return each string's signed distance from the decision boundary."""
        weights = self._folded()
        margins = np.full(len(strings), self.bias)
        for rows, code_points in _batch_by_length(strings):
            patterns = self.kernel.by_shape(code_points, len(code_points))
            margins[rows] += sum(
                value * weights.take(hashes).sum(axis=0)
                for _, value, hashes in patterns
            )
        return margins

    def sliding_margins(self, code_points: np.ndarray, width: int) -> np.ndarray:
        """Return the ``margins`` of all sliding windows of ``width`` code points, at a cost independent of the width.

        Uses prefix sums: the subsequences that end by the end of a window, minus those that start before it.
        """
        weights = self._folded()
        margins = [np.empty(0, np.float32)]
        for start in range(0, len(code_points) - width + 1, _BATCH_CHARS):
            batch = code_points[start : start + _BATCH_CHARS + width - 1]
            by_start, by_end = np.zeros((2, len(batch) + 1), np.float32)
            for span, value, hashes in self.kernel.by_shape(batch, width):
                scores = value * weights.take(hashes)
                by_start[1 : 1 + len(scores)] += scores
                by_end[span:] += scores
            window_sums = (
                np.cumsum(by_end, dtype=np.float64)[width:]
                - np.cumsum(by_start, dtype=np.float64)[:-width]
            )
            margins.append((window_sums + self.bias).astype(np.float32))
        return np.concatenate(margins)

    def _folded(self) -> np.ndarray:
        rows, features, values = self.kernel.features(self.landmarks)
        return np.bincount(
            features, values * self.coefficients[rows], 1 << FEATURE_BITS
        ).astype(np.float32)


def fit_svm(
    kernel: SubsequenceKernel,
    strings: pa.Array,
    costs: np.ndarray,
    landmarks: pa.Array,
    ridge: float = 0.3,
) -> SubsequenceSvm:
    """Fit an SVM with squared hinge loss. A cost's sign is the class label and its magnitude is the sample weight."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel(landmarks, landmarks))
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    samples = (
        np.column_stack([kernel(strings, landmarks) @ whitening, np.ones(len(strings))])
        * np.sign(costs)[:, None]
    )

    def loss(weights: np.ndarray) -> float:
        return (
            ridge * weights @ weights
            + abs(costs) @ np.maximum(1 - samples @ weights, 0) ** 2
        )

    # Newton's method is exact once the active set (samples inside the margin) is stable (Keerthi and DeCoste 2005).
    weights = np.zeros(samples.shape[1])
    while True:
        active = samples @ weights < 1
        prev_loss = loss(weights)
        weighted = samples[active].T * abs(costs[active])
        solution = np.linalg.solve(
            weighted @ samples[active] + ridge * np.eye(len(weights)),
            weighted.sum(axis=1),
        )
        weights = min(
            (weights + (solution - weights) / 2**k for k in range(10)), key=loss
        )
        if (
            np.array_equal(samples @ solution < 1, active)
            or loss(weights) >= (1 - _TOLERANCE) * prev_loss
        ):
            return SubsequenceSvm(
                kernel, landmarks, whitening @ weights[:-1], float(weights[-1])
            )


def hash_ngrams(code_points: np.ndarray, length: int) -> np.ndarray:
    """Hash every contiguous n-gram of ``length`` code points."""
    hashes = np.zeros(len(code_points) + 1 - length, np.uint32)
    for offset, multiplier in enumerate(_HASH_MULTIPLIERS[:length]):
        hashes += code_points[offset : offset + len(hashes)] * multiplier
    return hashes >> np.uint32(32 - FEATURE_BITS)


def _batch_by_length(strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length strings as row indices and a code point matrix with one column per string."""
    lengths = pc.utf8_length(strings).to_numpy()
    code_points = flatten_code_points(strings)
    offsets = lengths_to_offsets(lengths)
    for length in np.unique(lengths[lengths > 0]).tolist():
        indices = np.flatnonzero(lengths == length).astype(np.int32)
        batch_size = max(1, _BATCH_CHARS // length)
        for rows in np.split(indices, range(batch_size, len(indices), batch_size)):
            yield rows, code_points[offsets[rows] + np.arange(length)[:, None]]
