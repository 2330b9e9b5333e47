import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    edge_case_rows,
    random_text,
    load_shared_rows,
    table,
    words,
)
from tests.support import assert_same_rows
from tonescale.llm.arrays import mix64
from tonescale.llm.decontamination import drop_contaminated, find_leaks, greedy_tiles
from tonescale.llm.jobs import benchmark_contamination

ITEM = words(24, "item")
LONG_ITEM = words(100, "long item")
BENCHMARK_ITEMS = [
    *[(1, " ".join(ITEM))] * 2,
    (2, " ".join(LONG_ITEM)),
    (3, None),
    (4, ""),
    (5, "too short"),
    (None, "z " * 9),
]
SEQUENCES = st.lists(st.integers(1, 3), max_size=25)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, "item_id bigint, text string")


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, text, min_tile):
    hashed = (mix64(np.array(sequence, np.uint64)) for sequence in (item, text))
    assert greedy_tiles(*hashed, min_tile) == brute_force.greedy_string_tiling(
        item, text, min_tile
    )


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_detects_reordered_and_partial_items_but_ignores_incidental_overlap(
    spark, block_bytes
):
    texts = {
        1: [random_text(50_000, "filler"), ", ".join(ITEM).upper()],
        2: [*ITEM[18:], "and", *ITEM[6:12], *ITEM[:6], "so", *ITEM[12:18]],
        3: [*ITEM[:6], "gap", *ITEM[10:16]],
        4: [*ITEM[:6], "gap", *ITEM[10:15]] * 3,
        5: LONG_ITEM[40:53],
        6: LONG_ITEM[40:52] + sorted(ITEM) + ["too short"],
        7: ["z"] * 50_000,
        8: LONG_ITEM[:60] + ITEM,
    }
    df = table(spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()])
    leaks_by_doc = dict(
        find_leaks(df, benchmark(spark), block_bytes=block_bytes)
        .select("document.doc_id", "leaks")
        .collect()
    )
    assert {
        doc_id: [leak[:2] for leak in leaks]
        for doc_id, leaks in leaks_by_doc.items()
        if leaks
    } == {
        1: [(1, 1.0)],
        2: [(1, 1.0)],
        3: [(1, 0.5)],
        5: [(2, 0.13)],
        7: [(None, 1.0)],
        8: [(1, 1.0), (2, 0.6)],
    }
    assert leaks_by_doc[2][0].tiles == [(0, 13, 6), (6, 7, 6), (12, 20, 6), (18, 0, 6)]


def test_detects_all_items_when_document_contains_entire_benchmark(spark):
    items = [(n, random_text(40, n)) for n in range(3000)]
    df = table(spark, [(1, "\n".join(text for _, text in items))])
    [row] = find_leaks(df, benchmark(spark, items)).select("leaks").collect()
    assert row.leaks == [(n, 1.0, [(0, 40 * n, 40)]) for n in range(3000)]


def test_preserves_uncontaminated_edge_case_rows(spark):
    leaked_rows = [(None, " ".join(ITEM)), *[(9008, " ".join(ITEM))] * 2]
    assert_same_rows(
        drop_contaminated(
            table(spark, edge_case_rows() + leaked_rows), benchmark(spark)
        ),
        table(spark, edge_case_rows()),
    )
    assert (
        drop_contaminated(table(spark, leaked_rows), benchmark(spark, [])).count() == 3
    )
    assert (
        drop_contaminated(
            table(spark, leaked_rows), benchmark(spark, [(1, "?")])
        ).count()
        == 3
    )
    assert drop_contaminated(table(spark, []), benchmark(spark)).count() == 0


def test_job_flags_documents_containing_benchmark_items(spark, typical_data):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for (text,) in load_shared_rows(typical_data, "text", "benchmark")
    ]
    texts = {doc_id: normalize(text) for doc_id, text in load_shared_rows(typical_data)}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    report_df = benchmark_contamination(spark, typical_data)
    assert (
        any(expected.values())
        and dict(report_df.select("doc_id", "contaminated").collect()) == expected
    )
