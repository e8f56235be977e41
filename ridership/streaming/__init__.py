"""Streaming ingest: weekly tap extracts added to a stored snapshot as they are delivered.

The study itself reads finished files once (see :mod:`ridership.plans`); this package keeps
a snapshot current as new weekly files land, without rescanning the files already taken in.
"""

from ridership.streaming.daily_totals import apply_delivery, read_daily_totals, run_daily_totals
from ridership.streaming.files import RAW_TAP_SCHEMA
from ridership.streaming.incremental import (
    INCREMENTAL_SNAPSHOT_SCHEMA,
    apply_new_extracts,
    read_incremental_snapshot,
    run_tap_ingest,
    start_tap_ingest,
)

__all__ = [
    "INCREMENTAL_SNAPSHOT_SCHEMA",
    "RAW_TAP_SCHEMA",
    "apply_delivery",
    "apply_new_extracts",
    "read_daily_totals",
    "read_incremental_snapshot",
    "run_daily_totals",
    "run_tap_ingest",
    "start_tap_ingest",
]
