"""Benchmark contamination detection using greedy string tiling.

Tiles are matching word spans that overlap in neither text, selected longest first. Their order does not
matter, so an item is still detected if its sentences are shuffled or interleaved with other text
(Wise, "String similarity via greedy string tiling and running Karp-Rabin matching", 1993).
"""

import bisect
import math
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tonescale.llm.arrays import (
    group_rolling_hashes,
    group_indices,
    concat_ranges,
    reduce_groups,
    group_starts,
    rolling_hashes,
)
from tonescale.llm.runtime import map_texts, broadcast_value, stored
from tonescale.llm.words import terms

_TILES_TYPE = "array<struct<item_start int, start int, length int>>"
_LEAKS_TYPE = f"array<struct<item_id long, coverage double, tiles {_TILES_TYPE}>>"


class Tile(NamedTuple):
    """A match of `length` words at word offset `item_start` in the item and `start` in the document."""

    item_start: int
    start: int
    length: int


@dataclass(frozen=True)
class LeakThresholds:
    """Leak detection thresholds. Tiles have at least `min_tile` words. An item has leaked if tiles cover
    `min_coverage` of its words, or if one tile reaches `verbatim` words, which catches excerpts of long items.
    """

    min_tile: int = 5
    min_coverage: float = 0.5
    verbatim: int = 13


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakThresholds = LeakThresholds(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per input row, with its columns in a `document` struct and its benchmark `leaks`.

    Each leak holds the `item_id`, the `coverage` of that item and the `tiles`. Leaks are sorted by descending
    coverage, then by id. Matching ignores case and punctuation. Null or empty texts have no leaks, and items
    that are null or shorter than the minimum tile never match. Duplicate items are counted once.

    The documents are not shuffled. The benchmark is broadcast, in blocks of about `block_bytes` if it is
    larger, and each block requires one pass over the documents.
    """
    leaks_df = documents.select(
        struct("*").alias("document"), array().cast(_LEAKS_TYPE).alias("leaks")
    )
    for block_index, block in enumerate(_blocks(benchmark, block_bytes)):
        if block_index > 0:
            leaks_df = stored(leaks_df, "leaks")
        leaks_df = leaks_df.withColumn(
            "leaks", concat("leaks", _find_block_leaks(block, rule))
        )

    def sort_key(leak: Column) -> Column:
        return struct((-leak["coverage"]).alias("lack"), leak.alias("leak"))

    return leaks_df.withColumn(
        "leaks", sort_array(transform("leaks", sort_key))["leak"]
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, leaving the rest unchanged."""
    return (
        find_leaks(documents, benchmark, rule)
        .where(size("leaks") == 0)
        .select("document.*")
    )


def greedy_tiles(item: np.ndarray, text: np.ndarray, min_tile: int) -> list[Tile]:
    """Run greedy string tiling on two sequences of word hashes. Ties in match length are broken by the
    earliest position in the item, then in the text."""
    item_unmarked = np.ones(len(item), bool)
    text_unmarked = np.ones(len(text), bool)

    def unmarked_windows(
        words: np.ndarray, unmarked: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        n_unmarked = np.append(0, np.cumsum(unmarked))
        starts = np.flatnonzero(n_unmarked[length:] - n_unmarked[:-length] == length)
        return starts, rolling_hashes(words, length)[starts]

    def has_no_match(length: int) -> bool:
        _, item_hashes = unmarked_windows(item, item_unmarked, length)
        _, text_hashes = unmarked_windows(text, text_unmarked, length)
        return not np.isin(item_hashes, text_hashes).any()

    tiles = []
    lengths = range(min_tile, min(len(item), len(text)) + 1)
    # Binary search for the longest match stays fast on repetitive text, where all pairs of positions match.
    while n_matching := bisect.bisect_left(lengths, True, key=has_no_match):
        length, lengths = lengths[n_matching - 1], lengths[: n_matching - 1]
        starts_by_hash = defaultdict(deque)
        for start, window_hash in zip(
            *map(np.ndarray.tolist, unmarked_windows(text, text_unmarked, length))
        ):
            starts_by_hash[window_hash].append(start)
        for item_start, window_hash in zip(
            *map(np.ndarray.tolist, unmarked_windows(item, item_unmarked, length))
        ):
            item_span = slice(item_start, item_start + length)
            while starts_by_hash[window_hash] and item_unmarked[item_start]:
                start = starts_by_hash[window_hash].popleft()
                text_span = slice(start, start + length)
                if text_unmarked[text_span].all() and np.array_equal(
                    item[item_span], text[text_span]
                ):
                    item_unmarked[item_span] = text_unmarked[text_span] = False
                    tiles.append(Tile(item_start, start, length))
    return tiles


class _SeedIndex:
    """An inverted index over a block of benchmark items, keyed by seed (an n-gram of `min_tile` words)."""

    def __init__(self, items: pa.Table, rule: LeakThresholds):
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        self._words, self._lengths = terms(items["text"].combine_chunks())
        self._starts = group_starts(self._lengths)
        seeds, n_seeds = group_rolling_hashes(self._words, self._lengths, rule.min_tile)
        order = np.argsort(seeds)
        unique_seeds, self._first_use, self._n_uses = np.unique(
            seeds[order], return_index=True, return_counts=True
        )
        self._seeds, self._uses = (
            pd.Index(unique_seeds),
            concat_ranges(self._starts, n_seeds)[order],
        )
        self._item_at = group_indices(self._lengths)

    def leaks(self, texts: pa.Array) -> pa.Array:
        words, lengths = terms(texts)
        window_hashes, n_windows = group_rolling_hashes(
            words, lengths, self._rule.min_tile
        )
        seed_ids = self._seeds.get_indexer(window_hashes)
        word_starts = group_starts(lengths)
        window_starts = group_starts(n_windows)
        leaks_by_row = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(
            reduce_groups(seed_ids >= 0, n_windows, np.logical_or)
        ):
            row_words = words[word_starts[row] :][: lengths[row]]
            leaks_by_row[row] = list(
                self._leaks_in(
                    row_words, seed_ids[window_starts[row] :][: n_windows[row]]
                )
            )
        tile_type = pa.struct(dict.fromkeys(Tile._fields, pa.int32()))
        leak_type = pa.struct(
            {
                "item_id": pa.int64(),
                "coverage": pa.float64(),
                "tiles": pa.list_(tile_type),
            }
        )
        return pa.array(leaks_by_row, pa.list_(leak_type))

    def _leaks_in(self, words: np.ndarray, seed_ids: np.ndarray) -> Iterator[tuple]:
        """Yield one text's leaks. Tiles consist of shared seeds, so items with too little seed coverage are skipped."""
        hits = np.flatnonzero(seed_ids >= 0)
        hits = hits[np.argsort(seed_ids[hits])]
        rule = self._rule
        hit_seeds = seed_ids[hits]
        shared_seeds = np.unique(seed_ids[hits])
        postings = self._uses[
            concat_ranges(self._first_use[shared_seeds], self._n_uses[shared_seeds])
        ]
        covered = np.unique(postings[:, None] + np.arange(rule.min_tile))
        items, n_covered = np.unique(self._item_at[covered], return_counts=True)
        is_candidate = (n_covered / self._lengths[items] >= rule.min_coverage) | (
            n_covered >= rule.verbatim
        )
        for item in items[is_candidate]:
            item_words = self._words[self._starts[item] :][: self._lengths[item]]
            tiles = self._tile_near_seeds(item_words, words, hits, hit_seeds)
            coverage = sum(tile.length for tile in tiles) / self._lengths[item]
            if coverage >= rule.min_coverage or any(
                tile.length >= rule.verbatim for tile in tiles
            ):
                yield self._item_ids[item], coverage, tiles

    def _tile_near_seeds(
        self,
        item: np.ndarray,
        words: np.ndarray,
        hits: np.ndarray,
        hit_seeds: np.ndarray,
    ) -> list[Tile]:
        """Tile only the spans where the item's seeds occur, since a long text may contain many items.

        `hits` holds the positions of all seed matches in `words`, aligned with the sorted `hit_seeds`.
        """
        min_tile = self._rule.min_tile
        item_seeds = np.unique(self._seeds.get_indexer(rolling_hashes(item, min_tile)))
        starts = np.searchsorted(hit_seeds, item_seeds)
        ends = np.searchsorted(hit_seeds, item_seeds, "right")
        positions = np.unique(
            hits[concat_ranges(starts, ends - starts), None] + np.arange(min_tile)
        )
        positions = np.insert(positions, np.flatnonzero(np.diff(positions) > 1) + 1, -1)
        tiles = greedy_tiles(
            item, np.where(positions >= 0, words[positions], 0), min_tile
        )
        return [tile._replace(start=positions[tile.start]) for tile in tiles]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .where(col("text") != "")
        .distinct()
    )
    n_blocks = math.ceil(
        (items.select(F.sum(octet_length("text"))).first()[0] or 0) / block_bytes
    )
    for block_index in range(n_blocks):
        yield items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_index
        )


def _find_block_leaks(block: DataFrame, rule: LeakThresholds) -> Column:
    get_index = broadcast_value(block.sparkSession, _SeedIndex(block.toArrow(), rule))
    return map_texts(
        "document.text", lambda texts: get_index().leaks(texts), _LEAKS_TYPE
    )
