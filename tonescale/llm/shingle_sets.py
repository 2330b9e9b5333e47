"""Build shingle sets for a prefix-filtered join: deduplicated, with shingles sorted by ascending frequency.

Most shingles occur only once in a corpus. These cannot match, so only their count is kept, and sets with
too many of them are filtered out before any join. Shingles and sets are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, desc, inline, lit, pmod, xxhash64

from tonescale.execution import get_shuffle_partitions
from tonescale.llm.arrays import (
    to_list_array,
    distinct_in_groups,
    group_rolling_hashes,
    hash_groups,
    mix64,
    concat_ranges,
    run_length_encode_groups,
    group_starts,
)
from tonescale.llm.expressions import or_empty
from tonescale.llm.runtime import broadcast_value, limit_batch_bytes, stored
from tonescale.llm.words import hash_whitespace_tokens

_SLICE_BYTES = 4 << 20
_SHINGLES_PER_SHARD = 1 << 21
_TASKS_PER_PARTITION = 4
_MAX_HOT_SHINGLES = 1 << 18


@dataclass(frozen=True)
class ShingleSets:
    """The shingle sets of a corpus.

    `members` has `(doc_id, text_hash, set_id, size)` for each document. `linkable` has `(set_id, size,
    shingles, frequencies)` for each distinct set with enough shared shingles to reach the similarity
    threshold. Its arrays contain only the shared shingles, sorted by ascending frequency and then hash.
    """

    members: DataFrame
    linkable: DataFrame


def build_shingle_sets(
    documents: DataFrame, width: int, percent: int, hot_threshold: int
) -> ShingleSets:
    """Build the shingle sets, counting all shingles in one shuffle of arrays rather than one row per shingle.

    A first pass finds hot shingles, whose within-batch repeats total at least `hot_threshold`. These use that
    count as their frequency and are salted by set id to avoid skewed shards.
    """
    spark = documents.sparkSession
    texts = documents.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        or_empty("text").alias("text"),
    )
    members, repeat_counts = _scan_members_and_repeats(texts, width)
    hot_shingles = repeat_counts.where(col("n") >= hot_threshold).orderBy(
        desc("n"), "shingle"
    )
    hot_counts = hot_shingles.limit(_MAX_HOT_SHINGLES).toArrow().to_pandas()
    get_hot_counts = broadcast_value(spark, hot_counts.set_index("shingle")["n"])
    n_shingles = members.select(F.sum("size")).first()[0] or 0
    n_shards = max(
        math.ceil(n_shingles / _SHINGLES_PER_SHARD),
        spark.sparkContext.defaultParallelism,
    )

    def group_by_shard(df: DataFrame) -> GroupedData:
        # Assign shards round-robin: hash partitioning so few keys would give some tasks several and others none.
        n_tasks = min(n_shards, _TASKS_PER_PARTITION * get_shuffle_partitions(spark))
        return df.repartitionById(n_tasks, "shard").groupBy("shard")

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, _SLICE_BYTES):
            shingles, set_ids = _build_postings(*hash_shingles(batch["text"], width))
            salts = np.where(
                get_hot_counts().index.get_indexer(shingles) >= 0, set_ids, 0
            )
            yield _pack_by_shard(
                (shingles ^ salts) % n_shards, set_ids, shingles=shingles
            )

    postings_schema = (
        "shard int, set_ids array<long>, run_lengths array<int>, shingles array<long>"
    )
    shared_postings = group_by_shard(
        texts.select("text").mapInArrow(emit_postings, postings_schema)
    ).applyInArrow(
        lambda shard: _filter_shared_shingles(shard, get_hot_counts, n_shards),
        f"{postings_schema}, frequencies array<long>",
    )
    sizes = members.select(
        pmod("set_id", lit(n_shards)).cast("int").alias("shard"), "set_id", "size"
    )
    linkable = (
        group_by_shard(shared_postings)
        .cogroup(group_by_shard(sizes.distinct()))
        .applyInArrow(
            lambda shard, set_sizes: _assemble_sets(shard, set_sizes, percent),
            "set_id long, size long, shingles array<long>, frequencies array<long>",
        )
    )
    return ShingleSets(members, linkable)


def hash_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes, the shingle count and the set hash of each text.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    word_hashes, lengths = hash_whitespace_tokens(texts)
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(word_hashes, np.repeat(np.cumsum(lengths), pad_lengths), 0)
    window_hashes, n_windows = group_rolling_hashes(
        padded, lengths + pad_lengths, width
    )
    shingles, _, sizes = distinct_in_groups(mix64(window_hashes), n_windows)
    return shingles.view(np.int64), sizes, hash_groups(shingles, sizes).view(np.int64)


def _scan_members_and_repeats(
    texts: DataFrame, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return the `members` table and `(shingle, n)` counts for shingles that repeat within a batch."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, _SLICE_BYTES):
            shingles, sizes, set_ids = hash_shingles(batch["text"], width)
            distinct, counts = np.unique(
                _build_postings(shingles, sizes, set_ids)[0], return_counts=True
            )
            columns = (
                batch["doc_id"],
                batch["text_hash"],
                set_ids,
                sizes,
                distinct[counts > 1],
                counts[counts > 1],
            )
            yield pa.record_batch(
                [to_list_array(column, [len(column)]) for column in columns], names
            )

    names = ["doc_id", "text_hash", "set_id", "size", "shingle", "n"]
    summaries = stored(
        texts.mapInArrow(
            summarize_batches, ", ".join(f"{name} array<long>" for name in names)
        ),
        "sets",
    )
    members, repeat_counts = (
        summaries.select(inline(arrays_zip(*cols))) for cols in (names[:4], names[4:])
    )
    return members, repeat_counts.groupBy("shingle").agg(F.sum("n").alias("n"))


def _build_postings(
    shingles: np.ndarray, sizes: np.ndarray, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the sets and return their postings as parallel arrays of shingles and set ids."""
    unique_ids, indices = np.unique(set_ids, return_index=True)
    return shingles[
        concat_ranges(group_starts(sizes)[indices], sizes[indices])
    ], np.repeat(unique_ids, sizes[indices])


def _filter_shared_shingles(
    shard: pa.Table, get_hot_counts: Callable[[], pd.Series], n_shards: int
) -> pa.Table:
    """Count a shard's shingles, keep those that occur in multiple sets, and reshard them by set id."""
    postings = _unpack_shard(shard)
    sorted_hashes = np.sort(postings["shingles"])
    hot_or_repeated = np.append(
        get_hot_counts().index,
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]],
    )
    postings = postings[postings["shingles"].isin(hot_or_repeated)].drop_duplicates()
    counts = postings.groupby("shingles", sort=False)["set_ids"].transform("size")
    postings = postings.assign(
        frequencies=postings["shingles"]
        .map(get_hot_counts())
        .fillna(counts)
        .astype(np.int64)
    )
    shared = {
        name: column.to_numpy()
        for name, column in postings[postings["frequencies"] > 1].items()
    }
    return pa.table(_pack_by_shard(shared["set_ids"] % n_shards, **shared))


def _assemble_sets(shard: pa.Table, sizes: pa.Table, percent: int) -> pa.Table:
    """Collect and sort the shared shingles of each set that shares at least `percent`% of its shingles."""
    postings = _unpack_shard(shard)
    set_ids = sizes["set_id"].to_numpy()
    sizes = sizes["size"].to_numpy()
    set_indices = pd.Index(set_ids).get_indexer(postings["set_ids"])
    n_shared = np.bincount(set_indices, minlength=len(set_ids))
    is_linkable = (n_shared > 0) & (100 * n_shared >= percent * sizes)
    linkable_postings = postings.assign(owner=set_indices)[is_linkable[set_indices]]
    ordered = linkable_postings.sort_values(["owner", "frequencies", "shingles"])
    list_columns = {
        name: to_list_array(ordered[name].to_numpy(), n_shared[is_linkable])
        for name in ("shingles", "frequencies")
    }
    return pa.table(
        {"set_id": set_ids[is_linkable], "size": sizes[is_linkable], **list_columns}
    )


def _pack_by_shard(
    shard_ids: np.ndarray, set_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack each column's values into lists, with one row per shard. Set ids are run-length encoded."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    counts = np.bincount(shard_ids)
    set_ids = set_ids[order]
    shards = np.flatnonzero(counts)
    lengths = counts[counts > 0]
    run_ids, run_lengths, n_runs = run_length_encode_groups(set_ids, lengths)
    return pa.record_batch(
        {
            "shard": shards.astype(np.int32),
            "set_ids": to_list_array(run_ids, n_runs),
            "run_lengths": to_list_array(run_lengths.astype(np.int32), n_runs),
            **{
                name: to_list_array(column[order], lengths)
                for name, column in columns.items()
            },
        }
    )


def _unpack_shard(shard: pa.Table) -> pd.DataFrame:
    """Flatten the output of `_pack_by_shard` into one row per posting."""
    columns = {
        name: pc.list_flatten(shard[name]).to_numpy()
        for name in shard.column_names
        if name != "shard"
    }
    columns["set_ids"] = np.repeat(columns["set_ids"], columns.pop("run_lengths"))
    return pd.DataFrame(columns, copy=False)
