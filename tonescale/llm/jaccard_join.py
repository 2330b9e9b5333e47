"""An exact Jaccard self-join on word shingles, using adaptive prefix filtering.

With shingles sorted by ascending frequency, two similar sets share at least one shingle in their minimal
prefixes. If both prefixes are extended by m - 1, they share at least m. Each set chooses its own m by
estimated cost, and a pair is verified only if its prefix overlap reaches the smaller m of the two (based on
Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
"""

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    floor,
    least,
    lit,
    row_number,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tonescale.llm.components import connected_components, relabel
from tonescale.llm.expressions import let, prefix_sums
from tonescale.llm.prefix_index import PrefixIndex
from tonescale.llm.runtime import stored
from tonescale.llm.shingle_sets import build_shingle_sets
from tonescale.llm.verification import merging_edges, verify_candidates

# Cost of verifying one shingle of a pair, relative to joining and counting one prefix match.
_VERIFY_COST = 0.1
# Switch to the full candidate join once a set matches at most this many cohorts on average.
_FEW_COHORTS = 8


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    A set holds the distinct n-grams of `width` words, split on ASCII whitespace and with A-Z lowercased. A
    shorter text forms a single shingle. A null text or one without words has an empty set and no links.
    Each row is a separate document, even if its `doc_id` is null or duplicated, and other columns are
    ignored. Empty input gives empty results. Results are exact barring 64-bit hash collisions, and do not
    depend on the tuning parameters `max_matches` (the largest m), `hot_from` (see `build_shingle_sets`) and
    `cohort_shingles` (see `PrefixIndex`).
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        percent: int = 75,
        max_matches: int = 8,
        hot_from: int = 1000,
        cohort_shingles: int = 1 << 17,
    ):
        if not 0 < percent <= 100:
            raise ValueError("percent must be above 0 and at most 100.")
        sets = build_shingle_sets(documents, width, percent, hot_from)
        self._percent = percent
        self._cohort_shingles = cohort_shingles
        self._members = sets.members
        self._sets = stored(
            choose_prefix_lengths(sets.linkable, percent, max_matches), "prefixed-sets"
        )

    def members(self) -> DataFrame:
        """Return `(doc_id, text_hash, set_id, size)` for each document. Identical sets share a `set_id`."""
        return self._members

    def links(self) -> DataFrame:
        """Return one `(a, b, jaccard)` row per linked pair of distinct `set_id`s.

        Near-duplicates produce a quadratic number of links. `components` avoids enumerating them.
        """
        index = self._index(self._no_classes())
        return verify_candidates(index.candidates(), index.blocks, self._percent)

    def components(self) -> DataFrame:
        """Return `(doc_id, n_shingles, component_id)` per document. A component's id is its smallest `doc_id`."""
        labeled = self.classes()
        min_ids = stored(
            labeled.groupBy("class_id").agg(F.min("doc_id").alias("first_id")),
            "first-ids",
        )
        component_id = when(col("size") > 0, col("first_id")).otherwise(col("doc_id"))
        return labeled.join(min_ids, "class_id").select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
        )

    def classes(self) -> DataFrame:
        """Return `members` with a `class_id` shared by identical and transitively linked sets.

        While the prefix posting lists are long, each is joined with only one of its cohorts, which merges a
        cluster of near-duplicates in linear time. This repeats as long as it reduces the estimated join cost
        enough. The full join then only compares pairs from different classes, and misses no link between them.
        """

        def merge_classes(candidates: DataFrame) -> DataFrame:
            edges = merging_edges(candidates, index.blocks, self._percent)
            return stored(connected_components(edges.union(classes)), "classes")

        n_entries = self._sets.select(F.sum("prefix_length")).first()[0] or 0
        classes, previous_cost, seeds = self._no_classes(), math.inf, itertools.count()
        index = self._index(classes)
        while _FEW_COHORTS * n_entries < (cost := index.work()) < 0.9 * previous_cost:
            classes, previous_cost = (
                merge_classes(index.leader_candidates(next(seeds))),
                cost,
            )
            index = self._index(classes)
        classes = merge_classes(index.candidates())
        unmerged = self._members.withColumn("class_id", col("set_id"))
        return stored(relabel(unmerged, "class_id", classes), "classed")

    def _no_classes(self) -> DataFrame:
        return self._sets.select(
            col("set_id").alias("node"), col("set_id").alias("label")
        ).limit(0)

    def _index(self, classes: DataFrame) -> PrefixIndex:
        return PrefixIndex(self._sets, classes, self._percent, self._cohort_shingles)


def choose_prefix_lengths(
    linkable_sets: DataFrame, percent: int, max_matches: int
) -> DataFrame:
    """Add each set's lowest-cost number of required `matches` and the corresponding `prefix_length`.

    A prefix hits one index entry for each other set containing each of its shingles. A candidate needs m
    hits, so there are at most hits / m candidates, and the cost of verifying one is proportional to the set size.
    """
    min_overlap = floor((col("size") * percent + 99) / 100).cast("int")
    min_prefix_length = size("shingles") - min_overlap + 1

    def hits_per_shingle(start: Column | int, length: Column) -> Column:
        return transform(F.slice("frequencies", start, length), lambda n: n - 1)

    def choose_matches(base_hits: Column) -> Column:
        extra_hits = prefix_sums(
            hits_per_shingle(min_prefix_length, least(min_overlap, lit(max_matches)))
        )
        costs = transform(
            extra_hits,
            lambda n, i: (base_hits + n) * (1 + _VERIFY_COST * col("size") / (i + 1)),
        )
        return let(
            costs, lambda values: array_position(values, array_min(values)).cast("int")
        )

    base_hits = aggregate(
        hits_per_shingle(1, min_prefix_length - 1), lit(0.0), lambda acc, n: acc + n
    )
    with_matches = linkable_sets.withColumn(
        "matches", let(base_hits, choose_matches)
    ).drop("frequencies")
    return with_matches.withColumn(
        "prefix_length", min_prefix_length + col("matches") - 1
    )


def drop_near_duplicates(documents: DataFrame, **join_options: int) -> DataFrame:
    """Keep one unmodified row per near-duplicate cluster found by a `JaccardJoin` with `join_options`.

    The row with the smallest `doc_id` is kept, with nulls last and ties broken by text hash. Rows without
    words have no links and are only deduplicated on id and text.
    """
    labeled = JaccardJoin(documents, **join_options).classes()
    empty_doc_key = when(col("size") == 0, struct("doc_id", "text_hash"))
    min_sort_key = F.min(struct(col("doc_id").isNull(), "doc_id", "text_hash"))
    representatives = labeled.groupBy("class_id", empty_doc_key).agg(
        min_sort_key.alias("first")
    )
    keys_to_keep = stored(
        representatives.select(struct("first.doc_id", "first.text_hash").alias("key")),
        "kept-rows",
    )

    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )
    keyed = documents.select(join_key.alias("key"), struct("*").alias("document"))
    tiebreaker = to_json(col("document").dropFields("text"))
    ranked = keyed.withColumn(
        "copy", row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    )
    return (
        ranked.filter(col("copy") == 1).join(keys_to_keep, "key").select("document.*")
    )
