import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tonescale.llm import arrays
from tonescale.llm.words import WordCache, hash_whitespace_tokens, terms

TEXTS = st.lists(
    st.text("aaaaAbÉé1 \t\n,’\xa0\x00€", max_size=40), min_size=2, max_size=6
)


def assert_hashes_match_words(actual, expected):
    hashes, lengths = actual
    assert lengths.tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    assert (
        len(set(zip(all_words, hashes.tolist())))
        == len(set(all_words))
        == len(set(hashes.tolist()))
    )


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    sliced, texts = pa.array(texts)[1:], texts[1:]
    assert_hashes_match_words(
        hash_whitespace_tokens(sliced),
        [re.findall("[^ \t\n]+", t.replace("A", "a")) for t in texts],
    )
    assert_hashes_match_words(
        terms(sliced), [re.findall("[abé1€]+", text.lower()) for text in texts]
    )


@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 8))
def test_rolling_hashes_are_equal_iff_windows_are_equal(values, width):
    hashes = arrays.rolling_hashes(arrays.mix64(np.array(values, np.uint64) + 1), width)
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert_hashes_match_words((hashes, np.array([len(hashes)])), [windows])


def test_count_keys_is_exact_when_key_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(arrays, "_MAX_TALLIED_KEYS", 10)
    batches = [np.arange(n) % 7 for n in range(20)]
    totals = Counter()
    for keys, counts in arrays.count_keys(batches):
        totals.update(dict(zip(keys, counts)))
    assert totals == Counter(np.concatenate(batches))


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([len(word) for word in words.to_pylist()], pa.int64())

    cache = WordCache(compute_lengths, max_bytes=200)
    for batch in (["a", "bb", "a"], ["bb", "ccc"], [], ["x" * 300], ["a"]):
        assert cache(pa.array(batch, pa.string())).to_pylist() == [
            len(word) for word in batch
        ]
    assert cache_misses == ["a", "bb", "ccc", "x" * 300, "a"]
