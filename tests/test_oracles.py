"""Every job against its DuckDB statement, as multisets of rows with doubles compared to
nine significant digits and Infinity and NaN compared by name."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb
import pytest

from ridership.plans import checks, exploration, ingest, scoring
from ridership.plans.sql_oracles import oracle_statements

STATEMENTS = oracle_statements()
MODULES = (checks, exploration, ingest, scoring)

# Jobs on the core path, also checked on the copy of the tables with nulls, repeats and
# repeated keys.
CORE = (
    "tap_snapshot", "latest_file_per_batch", "unparsed_tap_dates", "mobility_snapshot",
    "daily_area_totals", "mode_direction_totals", "daily_network_totals", "outage_days",
    "matched_change", "align_periods", "compare_sources", "distance_by_area",
    "distance_by_weekday", "top_change_days_per_area", "rank_by_value", "rank_trend_by_area",
    "count_distinct_zones", "tap_value_lists", "clean_area_names", "area_coverage",
    "profile_tap_snapshot", "profile_mobility_snapshot", "date_extent", "complete_calendar",
    "quality_run", "arrival_completeness", "repeated_deliveries",
)


def job(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.date):
        return v.isoformat()[:10]
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("tap_counts", "zone_lookup", "mobility_reports"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _check(spark, folder: str, name: str, con) -> None:
    df = job(name)(spark, folder)
    got = df.collect()
    rel = con.execute(STATEMENTS[name])
    want = rel.fetchall()
    assert df.columns == [d[0] for d in rel.description]
    a, b = _bag(got), _bag(want)
    assert a == b, f"{name}: only in Spark {list((a - b).items())[:3]}; only in DuckDB {list((b - a).items())[:3]}"


@pytest.fixture(scope="module")
def small(data_dir):
    folder = f"{data_dir}/sf0.001"
    return folder, _duck(folder)


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = f"{data_dir}/odd"
    return folder, _duck(folder)


def test_every_statement_names_a_job():
    for name in STATEMENTS:
        assert callable(job(name))


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, small, name):
    folder, con = small
    _check(spark, folder, name, con)


@pytest.mark.parametrize("name", CORE)
def test_job_matches_statement_on_odd_rows(spark, odd, name):
    folder, con = odd
    _check(spark, folder, name, con)
