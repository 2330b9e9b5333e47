"""Tokenize a batch of texts into sentences of normalized words, reversing simple obfuscation."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonescale.llm.arrays import concat_ranges
from tonescale.llm.words import strings_from_buffers, to_utf8_buffers

MAX_SENTENCE_WORDS = 24
MAX_WORD_CHARS = 64


@dataclass(frozen=True)
class Sentences:
    """Texts tokenized into sentences and words. `codes` holds each word's index into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    n_words: np.ndarray
    n_sentences: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts at line breaks and terminal punctuation. Overlong sentences and words are split further.

        Words are lowercased and stripped of non-alphanumeric characters. Runs of space-separated single
        characters are merged into one word.
        """
        lines = pc.split_pattern(pc.utf8_lower(texts), "\n")
        tokens = pc.utf8_split_whitespace(lines.flatten())
        n_chars = pc.utf8_length(tokens.flatten()).to_numpy()
        data, offsets = to_utf8_buffers(tokens.flatten())
        starts = offsets[:-1][n_chars > 0]
        line_ids = pc.list_parent_indices(tokens).to_numpy()[n_chars > 0]
        ends_with_punct = np.isin(data[offsets[1:][n_chars > 0] - 1], list(b".!?,"))
        n_chars = n_chars[n_chars > 0]
        is_spelled_out = np.roll(n_chars == 1, 1) & (n_chars - ends_with_punct <= 1)
        is_word_start = ~is_spelled_out | (np.diff(line_ids, prepend=-1) > 0)
        offsets, n_parts = _split_long_words(
            data, np.append(starts[is_word_start], len(data))
        )
        line_ids = np.repeat(line_ids[is_word_start], n_parts)

        follows_terminator = np.roll(np.isin(data[offsets[1:] - 1], list(b".!?")), 1)
        sent_starts = np.flatnonzero(
            follows_terminator | (np.diff(line_ids, prepend=-1) > 0)
        )
        sent_starts = np.flatnonzero(
            concat_ranges(0, np.diff(sent_starts, append=len(line_ids)))
            % MAX_SENTENCE_WORDS
            == 0
        )
        text_ids = pc.list_parent_indices(lines).to_numpy()[line_ids[sent_starts]]

        raw_words = strings_from_buffers(data, offsets).dictionary_encode()
        normalized = pc.replace_substring_regex(
            raw_words.dictionary, r"[^\pL\pN]+", ""
        ).dictionary_encode()
        codes = normalized.indices.to_numpy()[raw_words.indices.to_numpy()]
        n_words = np.diff(sent_starts, append=len(codes))
        n_sentences = np.bincount(text_ids, minlength=len(texts))
        return cls(normalized.dictionary, codes, n_words, n_sentences)


def _split_long_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split words longer than `MAX_WORD_CHARS`. Return the new offsets and the number of parts per word."""
    n_parts = np.ones(len(offsets) - 1, int)
    split_offsets = [offsets]
    for i in np.flatnonzero(np.diff(offsets) > MAX_WORD_CHARS):
        char_offsets = offsets[i] + np.flatnonzero(
            data[offsets[i] : offsets[i + 1]] & 0xC0 != 0x80
        )
        split_offsets.append(char_offsets[MAX_WORD_CHARS::MAX_WORD_CHARS])
        n_parts[i] += len(split_offsets[-1])
    return np.sort(np.concatenate(split_offsets), kind="stable"), n_parts
