"""Properties of the matching that must hold on any data."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridership.functions import week_of_year, weekday
from ridership.operators import matching, rollups
from ridership.plans.study import Study


def test_rollup_preserves_the_grand_total(spark, data_dir, tmp_path):
    study = Study(spark, f"{data_dir}/odd", store_root=str(tmp_path))
    taps_total = study.taps.agg(F.sum("taps")).first()[0]
    rolled = rollups.daily_area_totals(study.rollup).agg(F.sum("total")).first()[0]
    assert taps_total == rolled


def test_matched_days_share_week_and_weekday(spark, data_dir, tmp_path):
    study = Study(spark, f"{data_dir}/sf0.001", store_root=str(tmp_path))
    m = study.matched
    bad = m.where(
        (week_of_year("day") != week_of_year("base_day")) | (weekday("day") != weekday("base_day"))
    ).count()
    assert m.count() > 0 and bad == 0
    assert m.groupBy("day", "area", "mode", "direction").count().where("count > 1").count() == 0


def test_scaling_counts_leaves_change_unchanged(spark, data_dir, tmp_path):
    study = Study(spark, f"{data_dir}/sf0.001", store_root=str(tmp_path / "a"))
    a1 = study.daily_area_totals
    scaled = a1.withColumn("total", F.col("total") * 3)
    plain = matching.matched_change(matching.baseline_period(a1, study.outages), matching.current_period(a1, study.outages))
    tripled = matching.matched_change(
        matching.baseline_period(scaled, study.outages), matching.current_period(scaled, study.outages)
    )
    keys = ["day", "area", "mode", "direction"]
    joined = plain.alias("p").join(tripled.alias("t"), keys)
    assert joined.count() == plain.count()
    # Spark's equality holds for NaN = NaN and Infinity = Infinity (zero baselines).
    assert joined.where("NOT (p.change = t.change) AND abs(p.change - t.change) > 1e-9 * abs(p.change)").count() == 0


def test_result_does_not_depend_on_partitioning(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = Study(spark, folder, store_root=str(tmp_path / "a")).distances().collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = Study(spark, folder, store_root=str(tmp_path / "b")).distances().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

    def counts(rows):
        return sorted(((r.series, r.area), r["count"]) for r in rows)

    assert counts(a) == counts(b)


@settings(max_examples=30, deadline=None)
@given(st.dates(min_value=dt.date(2018, 1, 1), max_value=dt.date(2022, 12, 31)))
def test_week_rule_counts_seven_day_blocks_from_new_year(spark, day):
    row = spark.range(1).select(week_of_year(F.lit(day)).alias("w"), weekday(F.lit(day)).alias("d")).first()
    assert row.w == (day.timetuple().tm_yday - 1) // 7 + 1
    assert row.d == day.isoweekday() % 7 + 1


def test_large_lookup_path_gives_the_same_snapshot(spark, data_dir):
    from ridership import StudySettings

    folder = f"{data_dir}/odd"
    broadcast = Study(spark, folder).build_tap_snapshot()
    split = Study(spark, folder, StudySettings(broadcast_row_limit=0)).build_tap_snapshot()
    assert broadcast.count() == split.count()
    assert broadcast.exceptAll(split).count() == 0 and split.exceptAll(broadcast).count() == 0


def test_rollup_from_extracts_equals_rollup_of_snapshot(spark, data_dir):
    from ridership.operators import batches

    study = Study(spark, f"{data_dir}/odd")
    of_snapshot = rollups.daily_area_rollup(study.build_tap_snapshot())
    kept = batches.keep_latest_files(study.extracts)
    of_extracts = rollups.daily_area_rollup_from_extracts(kept, study.lookup)
    assert of_snapshot.exceptAll(of_extracts).count() == 0
    assert of_extracts.exceptAll(of_snapshot).count() == 0
