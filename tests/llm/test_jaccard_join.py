import random
from unittest import mock

import pytest

from tests.llm import brute_force
from tests.llm.support import sort_rows, edge_case_rows, random_text, table, words
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tonescale.execution import create_local_df
from tonescale.llm import jaccard_join
from tonescale.llm.components import connected_components
from tonescale.llm.jaccard_join import (
    JaccardJoin,
    choose_prefix_lengths,
    drop_near_duplicates,
)
from tonescale.llm.jobs import near_duplicate_groups
from tonescale.llm.jobs_sql import NEAR_DUPLICATE_GROUPS
from tonescale.llm.prefix_index import PrefixIndex
from tonescale.llm.verification import verify_candidates


def make_near_duplicate_rows() -> list[tuple]:
    """Generate texts by applying small random edits, so that many pairs are near the similarity threshold."""
    rng = random.Random(0)
    texts = [words(length, length) for length in (1, 4, 5, 8, 12, 30, 45, 70)]
    for step in range(500):
        text = list(rng.choice(texts if step % 2 else texts[:8]))
        pos = rng.choice([0, len(text), rng.randint(0, len(text))])
        text[pos : pos + rng.randint(0, 2)] = words(
            rng.randint(0, 3), f"edit {step % 40}"
        )
        texts.append(text)
    rng.shuffle(texts)
    rows = [
        (n, rng.choice([" ", "\n", " \t"]).join(text)) for n, text in enumerate(texts)
    ]
    return rows + [
        (600, rows[0][1].upper()),
        (None, rows[1][1]),
        (601, "É"),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "settings",
    [{}, {"cohort_shingles": 600}, {"percent": 50, "max_matches": 3, "hot_from": 5}],
)
def test_links_and_components_match_brute_force(spark, settings):
    rows = make_near_duplicate_rows()
    percent = settings.get("percent", 75)
    join = JaccardJoin(table(spark, rows), **settings)
    assert collect_sorted_rows(join.components()) == sort_rows(
        brute_force.near_duplicate_groups(rows, percent)
    )
    expected = brute_force.links(
        list({brute_force.shingles(text) for _, text in rows}), percent
    )
    assert sorted(link.jaccard for link in join.links().collect()) == sorted(
        expected.values()
    )
    assert percent / 100 in expected.values()


def find_links_with_index(spark, rows):
    schema = (
        "set_id long, size long, shingles array<long>, matches int, prefix_length int"
    )
    empty_labels_df = create_local_df(spark, [], "node long, label long")
    index = PrefixIndex(
        create_local_df(spark, rows, schema), empty_labels_df, 75, 1 << 17
    )
    return {
        frozenset(link[:2])
        for link in verify_candidates(index.candidates(), index.blocks, 75).collect()
    }


def test_finds_all_links_when_cohort_mixes_required_match_counts(spark):
    rng, rows, expected = random.Random(0), [], set()
    for start in range(0, 150_000, 100):
        sets = [
            frozenset(n for n in range(start, start + 14) if rng.random() < 0.85)
            for _ in range(4)
        ]
        expected |= {
            frozenset(len(rows) + i for i in pair) for pair in brute_force.links(sets)
        }
        for shingles in sets:
            size, matches = len(shingles), rng.randint(1, 4)
            rows.append(
                (len(rows), size, sorted(shingles), matches, size // 4 + matches)
            )
    assert find_links_with_index(spark, rows) == expected


def test_set_requiring_fewer_matches_does_not_mask_last_prefix_match_of_link(spark):
    shingles = list(range(33))
    rows = [
        (1, 38, shingles, 3, 7),
        (2, 38, shingles, 3, 7),
        (3, 38, shingles[2:], 2, 4),
    ]
    assert find_links_with_index(spark, rows) == {frozenset([1, 2])}


def test_large_near_duplicate_group_needs_few_comparisons_per_cohort(spark):
    original = words(200, "original")
    rows = [
        (n, " ".join([*original[: n % 200], f"edit{n}", *original[n % 200 + 1 :]]))
        for n in range(1500)
    ]
    with mock.patch.object(
        jaccard_join, "merging_edges", wraps=jaccard_join.merging_edges
    ) as spy:
        components_df = JaccardJoin(
            table(spark, rows), cohort_shingles=1024
        ).components()
    assert components_df.where("component_id = 0").count() == len(rows)
    n_cohorts = spy.call_args_list[0].args[1].count()
    assert (
        n_cohorts > 300
        and sum(call.args[0].count() for call in spy.call_args_list) < 10 * n_cohorts
    )


def test_prefix_extension_stops_before_frequent_shingles(spark):
    frequencies = [
        [2] * 40,
        [2] * 13 + [10**6] * 27,
        [2] * 11 + [10**6] * 29,
        [2] + [10**6] * 29,
    ]
    rows = [
        (n, 40, list(range(len(counts))), counts)
        for n, counts in enumerate(frequencies)
    ]
    sets_df = create_local_df(
        spark,
        rows,
        "set_id long, size long, shingles array<long>, frequencies array<long>",
    )
    prefixes_df = (
        choose_prefix_lengths(sets_df, 75, 8)
        .orderBy("set_id")
        .select("matches", "prefix_length")
    )
    # With equal shingle frequencies, the cost of m matches is (10 + m) * (1 + 4 / m), minimized at m = 6.
    assert prefixes_df.collect() == [(6, 16), (3, 13), (1, 11), (1, 1)]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(80, "copied")
    duplicates = [(7, text), (5, f"{text} more"), (6, text.upper()), (None, text)]
    deduped_df = drop_near_duplicates(table(spark, edge_case_rows() + duplicates))
    assert_same_rows(deduped_df, table(spark, [*set(edge_case_rows()), duplicates[1]]))


def test_empty_input_returns_empty_results(spark):
    join = JaccardJoin(table(spark, []))
    assert join.components().count() == join.links().count() == 0


def test_job_matches_reference_sql(spark, typical_data):
    assert_same_rows(
        near_duplicate_groups(spark, typical_data),
        run_sql(NEAR_DUPLICATE_GROUPS, typical_data),
    )


def test_connected_components_on_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(900, 1100)]
        + [(5, 4), (2000, 2000)]
    )
    labels = connected_components(
        create_local_df(spark, edges, "a long, b long")
    ).toPandas()
    groups = sorted(sorted(group.node) for _, group in labels.groupby("label"))
    assert groups == [list(range(301)), list(range(900, 1100))]
