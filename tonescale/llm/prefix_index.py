"""Inverted index and candidate generation for a prefix-filtered similarity join.

Near-duplicates share the same posting lists, so pairing individual sets would be quadratic. Instead, sets
with the same longest posting list are grouped into cohorts of bounded size, and the index pairs cohorts,
treating each as one set with the union of its members' prefixes. Most cohorts hold one or two sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    max_by,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tonescale.llm.components import relabel
from tonescale.llm.runtime import stored

# Minimum size that a set contributes to its cohort, which bounds the number of sets per cohort.
_MIN_SET_SIZE = 256


class PrefixIndex:
    """Posting lists for the prefix shingles of `sets` that span several of the `components` found so far.

    `blocks` has one row per `cohort` with its `sets`, which total at most about `cohort_shingles` shingles.
    """

    def __init__(
        self, sets: DataFrame, components: DataFrame, percent: int, cohort_shingles: int
    ):
        self._percent = percent
        members = stored(
            _assign_cohorts(_explode_prefix_entries(sets, components), cohort_shingles),
            "cohort-members",
        )
        postings = (
            members.select("cohort", inline("entries"))
            .groupBy("shingle", "cohort")
            .agg(
                count("*").alias("n_sets"),
                F.min("size").alias("size"),
                F.min("matches").alias("min_matches"),
                F.max("matches").alias("max_matches"),
                F.max("n_left").alias("n_left"),
                F.max("is_outside").alias("is_outside"),
            )
        )
        self._lists = stored(postings, "prefix-lists")
        member_sets = members.drop("entries").join(sets, "set_id")
        blocks = member_sets.groupBy("cohort").agg(
            collect_list(struct("class_id", *sets.columns)).alias("sets")
        )
        self.blocks = stored(blocks, "cohorts")

    def work(self) -> float:
        """Estimate the cost of comparing all candidates, as the number of entry-to-cohort comparisons."""
        n_comparisons = count_if("is_outside") * F.sum("n_sets").cast("double")
        return (
            self._lists.groupBy("shingle")
            .agg(n_comparisons.alias("n"))
            .select(F.sum("n"))
            .first()[0]
            or 0
        )

    def candidates(self) -> DataFrame:
        """Return all cohort pairs `(small, large)` that may connect components, including self-pairs."""
        # If two sets are in different components, at least one is outside the posting list's largest component.
        return self._pairs(
            self._lists, expr("NOT y.is_outside OR x.cohort <= y.cohort")
        )

    def leader_candidates(self, seed: int) -> DataFrame:
        """Return the `candidates` involving each posting list's leader, a random one of its largest cohorts."""
        rank = struct(floor(log(4.0, "n_sets")), xxhash64("cohort", lit(seed)))
        leaders = self._lists.groupBy("shingle").agg(
            max_by(struct("*"), rank).alias("leader")
        )
        return self._pairs(stored(leaders.select("leader.*"), "leaders"), lit(True))

    def _pairs(self, right_postings: DataFrame, pair_filter: Column) -> DataFrame:
        entry = struct(
            "cohort",
            "n_sets",
            "size",
            "min_matches",
            "max_matches",
            "n_left",
            "is_outside",
        )
        left_postings = self._lists.filter("is_outside").select(
            "shingle", entry.alias("x")
        )
        # Positional filter: if this is among a pair's first m matches, the rest of the overlap follows it in both sets.
        max_overlap = (
            least("x.n_left", "y.n_left") + least("x.max_matches", "y.max_matches") - 1
        )
        matches = left_postings.join(
            right_postings.select("shingle", entry.alias("y")), "shingle"
        ).filter(
            pair_filter
            & expr("x.cohort <> y.cohort OR x.n_sets > 1")
            & (
                (100 + self._percent) * max_overlap
                >= self._percent * expr("x.size + y.size")
            )
        )
        sides = [func("x", "y") for func in (least, greatest)]
        size_keys = [
            struct(F.max(side["n_sets"]).alias("n"), F.max(side["cohort"]).alias("id"))
            for side in sides
        ]
        pairs = matches.groupBy(*(side["cohort"] for side in sides)).agg(
            least(*size_keys)["id"].alias("small"),
            greatest(*size_keys)["id"].alias("large"),
            (count("*") >= F.min(least("x.min_matches", "y.min_matches"))).alias(
                "has_matches"
            ),
        )
        return pairs.filter("has_matches").select("small", "large")


def _explode_prefix_entries(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return one row per prefix `shingle`. `n_left` counts the set's remaining shingles, including this one."""
    set_columns = ("set_id", "class_id", "size", "matches")
    prefixes = sets.withColumn("class_id", col("set_id")).select(
        *set_columns,
        size("shingles").cast("long").alias("n_shared"),
        F.slice("shingles", 1, col("prefix_length")).alias("prefix"),
    )
    labeled = relabel(prefixes, "class_id", components)
    exploded = labeled.select("*", posexplode("prefix").alias("place", "shingle"))
    return exploded.select(
        "shingle", *set_columns, (col("n_shared") - col("place")).alias("n_left")
    )


def _assign_cohorts(entries: DataFrame, cohort_shingles: int) -> DataFrame:
    """Return `(set_id, class_id, cohort, entries)` for sets that share a posting list with another component.

    The largest component in a posting list gets separate cohorts, which need not be compared with each other.
    """
    shingle_stats = (
        entries.groupBy("shingle", "class_id")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("n_sets"),
            F.max("count").alias("n_largest"),
            max_by("class_id", "count").alias("largest"),
        )
    )
    shared_entries = entries.join(
        stored(shingle_stats.filter("n_sets > n_largest"), "contested"), "shingle"
    )
    flagged = shared_entries.withColumn("is_outside", col("class_id") != col("largest"))
    members = flagged.groupBy("set_id", "class_id", "size").agg(
        F.max(struct("n_sets", "shingle", "n_largest", "is_outside")).alias("longest"),
        collect_list(
            struct("shingle", "size", "matches", "n_left", "is_outside")
        ).alias("entries"),
    )
    in_largest_component = expr("longest.n_largest > 1 AND NOT longest.is_outside")
    n_group_sets = when(in_largest_component, col("longest.n_largest")).otherwise(
        expr("longest.n_sets - longest.n_largest + 1")
    )
    rounded_size = F.pow(2, ceil(log2(greatest("size", lit(_MIN_SET_SIZE)))))
    n_cohorts = ceil(n_group_sets * rounded_size / cohort_shingles)
    cohort = xxhash64(
        "longest.shingle", in_largest_component, n_cohorts, pmod("set_id", n_cohorts)
    )
    return members.select("set_id", "class_id", cohort.alias("cohort"), "entries")
