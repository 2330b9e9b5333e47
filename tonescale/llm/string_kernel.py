"""Gap-weighted subsequence kernel for word similarity.

Two words are similar if they share three-character subsequences. A subsequence may skip characters, with a
penalty for each, so an inserted character weakens a match without breaking it (Lodhi et al., "Text
classification using string kernels", 2002).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tonescale.llm.arrays import mix64, group_indices, concat_ranges, slices

_SLICE_CHARS = 1 << 12
_CODE_BITS = 48


@dataclass(frozen=True)
class SubsequenceKernel:
    """Normalized subsequence kernel, raised to the power `degree`.

    A subsequence may skip up to `max_gap` characters in total, and each one multiplies its weight by `decay`.
    Word boundaries count as characters.
    """

    decay: float = 0.8
    max_gap: int = 2
    degree: int = 3

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse L2-normalized feature vectors as arrays of word index, subsequence hash and weight."""
        padded = "".join(f" {word} " for word in words.to_pylist())
        chars = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
        word_ids = group_indices(pc.utf8_length(words).to_numpy() + 2).astype(np.uint64)
        keys, weights = [], []
        for gap in range(self.max_gap + 1):
            starts = np.flatnonzero(word_ids[: -gap - 2] == word_ids[gap + 2 :])
            outer_chars = chars[starts] << 42 | chars[starts + gap + 2]
            word_bits = word_ids[starts] << _CODE_BITS
            for middle in range(1, gap + 2):
                keys.append(
                    word_bits
                    | mix64(outer_chars | chars[starts + middle] << 21)
                    >> (64 - _CODE_BITS)
                )
                weights.append(np.full(len(starts), self.decay**gap))
        keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        word_ids = (keys >> _CODE_BITS).astype(np.int64)
        weights = np.bincount(inverse, np.concatenate(weights))
        norms = np.sqrt(np.bincount(word_ids, weights**2))
        return word_ids, keys & ((1 << _CODE_BITS) - 1), weights / norms[word_ids]


class LandmarkIndex:
    """Inverted index by subsequence over a few hundred landmark words, for comparing a word with all at once."""

    def __init__(self, words: list[str], kernel: SubsequenceKernel):
        self.words, self._kernel = words, kernel
        word_ids, hashes, weights = kernel.features(pa.array(words, pa.string()))
        order = np.argsort(hashes, kind="stable")
        unique_hashes, self._first, self._n_holders = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self._codes = pd.Index(unique_hashes)
        self._holders = word_ids[order]
        self._weights = weights[order]

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        return np.vstack([np.empty((0, len(self.words))), *self._blocks(words)])

    def combine(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute `similarities(words) @ coefficients` without materializing the full matrix."""
        weighted_sums = (
            np.einsum("wl,l->w", block, coefficients) for block in self._blocks(words)
        )
        return np.concatenate([[], *weighted_sums])

    def whitening(self) -> np.ndarray:
        """Return the Nystrom projection matrix. Dot products of projected `similarities` rows approximate the
        kernel, and are exact when one of the two words is a landmark."""
        eigvals, eigvecs = np.linalg.eigh(
            self.similarities(pa.array(self.words, pa.string()))
        )
        return eigvecs[:, eigvals > 1e-8] / np.sqrt(eigvals[eigvals > 1e-8])

    def _blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        n_landmarks = len(self.words)
        for row_slice in slices(pc.utf8_length(words).to_numpy() + 2, _SLICE_CHARS):
            word_ids, hashes, weights = self._kernel.features(words[row_slice])
            hash_indices = self._codes.get_indexer(hashes)
            matched = np.flatnonzero(hash_indices >= 0)
            n_postings = self._n_holders[hash_indices[matched]]
            postings = concat_ranges(self._first[hash_indices[matched]], n_postings)
            flat_indices = (
                np.repeat(word_ids[matched] * n_landmarks, n_postings)
                + self._holders[postings]
            )
            products = np.repeat(weights[matched], n_postings) * self._weights[postings]
            n_words = row_slice.stop - row_slice.start
            cosines = np.bincount(
                flat_indices, products, n_words * n_landmarks
            ).reshape(n_words, n_landmarks)
            kernel_block = cosines.astype(float)
            for _ in range(self._kernel.degree - 1):
                kernel_block *= cosines
            yield kernel_block
