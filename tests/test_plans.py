"""Plan shape: no Python in the hot path, no cartesian products, windows always
partitioned, tap-scale joins broadcast, and date bounds pushed into stored-table scans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from ridership.operators import batches, matching
from ridership.plans.study import Study
from ridership.settings import StudySettings


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def study(spark, data_dir, tmp_path_factory):
    return Study(spark, f"{data_dir}/sf0.001", store_root=str(tmp_path_factory.mktemp("plan_store")))


def test_tap_snapshot_joins_are_broadcast(study):
    text = plan_text(study.build_tap_snapshot())
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("attr", ["matched", "compare", "combined"])
def test_no_python_and_no_cartesian(study, attr):
    text = plan_text(getattr(study, attr))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_windows_are_partitioned(study):
    text = plan_text(study.top_days(10)) + plan_text(study.ranked("Bus"))
    windows = [line for line in text.splitlines() if line.startswith("Arguments:") and "specifiedwindowframe" in line.lower()]
    assert "Window" in text
    assert "WindowGroupLimit" in plan_text(study.top_days(10))
    for line in windows:
        assert "partition" in line.lower() or "[" in line


def test_baseline_bounds_reach_the_stored_scan(study):
    text = plan_text(matching.baseline_period(study.daily_area_totals, study.outages))
    assert "PushedFilters" in text and "day" in text.split("PushedFilters")[1][:400]


def test_rollup_is_read_from_the_stored_copy(study):
    text = plan_text(study.daily_area_totals)
    assert "daily_area_rollup" in text
    assert "tap_counts" not in text


def test_rollup_aggregates_before_the_lookup_join(study):
    from ridership.operators import batches, rollups

    kept = batches.keep_latest_files(study.extracts)
    text = plan_text(rollups.daily_area_rollup_from_extracts(kept, study.lookup))
    tree = text.split("\n\n")[0]
    join_at = tree.index("BroadcastHashJoin LeftOuter")
    # Below the lookup join (further down the printed tree) sits the first aggregation.
    assert "HashAggregate" in tree[join_at:]
    assert "SortMergeJoin" not in tree


def test_no_sort_based_aggregation_over_tap_rows(study):
    # The winning file per batch must not be found with a string maximum over every row.
    assert "SortAggregate" not in plan_text(study.build_tap_snapshot())
    text = plan_text(batches.winning_files(study.extracts))
    assert "SortAggregate" not in text
    assert "WindowGroupLimit" in text


def test_band_change_and_resend_corrections_stay_in_the_jvm(study):
    """Both read the kept or resent extract rows through a hash aggregation with a partial
    step, and join only aggregated tables, without Python or cartesian products."""
    from ridership.operators import batches, rollups

    s = study.settings
    totals = rollups.daily_band_totals(batches.keep_latest_files(study.extracts, s))
    texts = [
        plan_text(matching.band_change(totals, matching.outage_days(totals, s), s)),
        plan_text(batches.resend_corrections(study.extracts, s)),
    ]
    for text in texts:
        for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SortAggregate"):
            assert bad not in text
        assert "HashAggregate" in text


def test_pooled_outages_rebuild_only_small_tables(study):
    """The wider outage rule reuses the stored roll-up: the tap table is not scanned again."""
    pooled = matching.pooled_outage_days(study.outages, study.settings)
    text = plan_text(study.compare_with_outages(pooled))
    assert "tap_counts" not in text


def test_zone_share_report_reads_only_the_stored_counts(study):
    """The report reads the per-zone counts three times (top zones, total, lookup check);
    from the stored counts none of those reads reaches the tap table."""
    from ridership.operators import batches, quality

    kept = batches.keep_latest_files(study.extracts, study.settings)
    per_zone = study.store(quality.rows_per_zone(kept), "rows_per_zone")
    text = plan_text(quality.zone_row_shares(per_zone, study.lookup))
    assert "tap_counts" not in text
    assert "TakeOrderedAndProject" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_a_large_lookup_reads_the_taps_once_in_full(spark, data_dir, tmp_path):
    """Besides one full read there are only narrow ones: the files per batch (stored before) and
    the rows per zone (stored too)."""
    study = Study(spark, f"{data_dir}/sf0.001", StudySettings(broadcast_row_limit=0), str(tmp_path))
    text = plan_text(study.build_tap_snapshot())
    reads = [line for line in text.splitlines() if line.startswith("Location") and "tap_counts" in line]
    assert len(reads) == 1
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
