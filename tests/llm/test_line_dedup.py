import pytest

from tests.llm import brute_force
from tests.llm.support import sort_rows, edge_case_rows, random_text, table
from tests.support import assert_same_rows, executed_plans, collect_sorted_rows, run_sql
from tonescale.llm.jobs import shared_line_removal
from tonescale.llm.jobs_sql import SHARED_LINE_REMOVAL
from tonescale.llm.line_dedup import dedup_lines, line_keys, strip_duplicate_lines
from tonescale.llm.line_runs import LineRunStore

FOOTER = "This made-up footer is exactly forty: é!"


def collect_dedup_results(deduped_df):
    return collect_sorted_rows(
        deduped_df.select("document.doc_id", "kept_text", "n_lines", "n_dropped")
    )


@pytest.mark.parametrize("batches", [1, 5])
def test_dedup_matches_brute_force_on_edge_cases(spark, batches):
    variants = [
        FOOTER,
        f"\t {FOOTER}\v\r",
        FOOTER.replace("made", "MADE"),
        FOOTER.upper(),
        f" {FOOTER}",
    ]
    rows = edge_case_rows() + [
        (n, f"{FOOTER[1:]}\n{variants[n % 5]}\n\n{random_text(12, n)}\n")
        for n in range(12)
    ]
    rows += [
        (20, FOOTER),
        (20, FOOTER),
        (None, FOOTER),
        (30, f"{FOOTER}\nkeeper\n{FOOTER}"),
    ]
    rows += [
        (40 + n // 2, f"{random_text(12, 'in four documents')}\n{n}") for n in range(8)
    ]
    rows += [(50 + n, random_text(12, "in five documents")) for n in range(5)] + [
        (-1, f"{FOOTER}\nx\n" * 20_000)
    ]
    assert collect_dedup_results(
        dedup_lines(table(spark, rows), batches=batches)
    ) == sort_rows(brute_force.dedup_lines(rows))


@pytest.mark.parametrize("rows", [[], [(None, FOOTER)]])
def test_handles_empty_input_and_null_ids(spark, rows):
    assert collect_dedup_results(
        dedup_lines(table(spark, rows))
    ) == brute_force.dedup_lines(rows)


def test_job_matches_reference_sql(spark, typical_data):
    assert_same_rows(
        shared_line_removal(spark, typical_data),
        run_sql(SHARED_LINE_REMOVAL, typical_data),
    )


def test_store_compacts_runs_and_keeps_first_occurrences_across_restarts(
    spark, tmp_path
):
    run_ranges = []
    (tmp_path / "run-0-9-2-unfinished").mkdir()
    for batch_id in range(6):
        store = LineRunStore(spark, str(tmp_path), buckets=2 + batch_id, fan_out=2)
        batch_df = table(
            spark, [(batch_id, f"{FOOTER}\n{random_text(12, batch_id // 2)}")]
        )
        for submitted_id in {batch_id, 0}:
            store.add(submitted_id, line_keys(batch_df))
        run_ranges.append([(run.first, run.end) for run in store.runs()])
    assert run_ranges == [
        [(0, 1)],
        [(0, 2)],
        [(0, 2), (2, 3)],
        [(0, 4)],
        [(0, 4), (4, 5)],
        [(0, 4), (4, 6)],
    ]
    assert collect_sorted_rows(store.shared_keys(1).drop("key")) == [
        (0, 2),
        (0, 6),
        (2, 2),
        (4, 2),
    ]
    assert collect_dedup_results(
        strip_duplicate_lines(batch_df, line_keys(batch_df), store, min_docs=2)
    ) == [(5, "", 2, 2)]
    with pytest.raises(ValueError, match="Batch 6"):
        store.add(7, line_keys(batch_df))


def test_batch_merge_uses_bucketed_join_without_python_udfs(spark, tmp_path):
    store = LineRunStore(spark, str(tmp_path), fan_out=2)
    store.add(0, line_keys(table(spark, [(0, FOOTER)])))
    with executed_plans(spark) as plans:
        store.add(1, line_keys(table(spark, [(1, FOOTER)])))
    join_plans = [plan for plan in plans if "SortMergeJoin LeftAnti" in plan]
    assert join_plans and all(
        "Bucketed: true" in plan and "Python" not in plan for plan in join_plans
    )
    assert len(list(tmp_path.iterdir())) == 1
