"""Vectorized tokenization and word hashing for batches of texts, with no per-word Python calls."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonescale.llm.arrays import hash_groups, mix64, concat_ranges, slices

SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, sized to limit the memory used by per-byte arrays."""
    return slices(pc.binary_length(texts).to_numpy(), max_bytes)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data and offset buffers of an array of non-null texts."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 `data` and `offsets` buffers."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def hash_whitespace_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the token hashes and per-text token counts."""
    data, offsets = to_utf8_buffers(pc.ascii_lower(texts))
    return _hash_word_runs(
        data, offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
    )


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase, split on whitespace and punctuation, and return the word hashes and per-text word counts.

    Scripts written without spaces are split only on ASCII, Latin-1 and general punctuation.
    """
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    in_word = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    # In UTF-8, U+0080 to U+00BF start with the byte C2, and U+2000 to U+203F with E2 80.
    c2_offsets = np.flatnonzero(data == 0xC2)
    e2_offsets = np.flatnonzero(data == 0xE2)
    in_word[c2_offsets[:, None] + np.arange(2)] = False
    in_word[e2_offsets[data[e2_offsets + 1] == 0x80][:, None] + np.arange(3)] = False
    return _hash_word_runs(data, offsets, in_word)


class WordCache:
    """Memoizes an expensive function per distinct word, caching up to `max_bytes` of words and results."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 64 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.cast(pa.large_string()).dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._results = pa.concat_arrays([self._results, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        results = self._results.take(cache_indices)
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            self._words, self._results = encoded.dictionary, results
        return results.take(encoded.indices)


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _hash_word_runs(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the runs of `in_word` bytes in each text, reading eight bytes at a time."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def read_chunks(positions: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]

    lengths = ends - starts
    hashes = mix64(read_chunks(starts, lengths)) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    positions = np.repeat(starts[long_words], n_extra_chunks) + 8 * concat_ranges(
        1, n_extra_chunks
    )
    hashes[long_words] += hash_groups(
        read_chunks(positions, np.repeat(ends[long_words], n_extra_chunks) - positions),
        n_extra_chunks,
    )
    return mix64(hashes), np.diff(np.searchsorted(starts, offsets))
