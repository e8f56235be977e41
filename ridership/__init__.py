"""ridership: baseline matching and cross-source comparison of daily count panels on Spark.

Daily passenger tap counts per small zone are rolled up to areas, each day of a current
period is paired with the same week and weekday of a baseline year, and the percentage
change is compared with an independent daily mobility index, by area and by weekday.

Subpackages:
    functions  column expressions (dates, text, numbers)
    sources    readers and writers (tap extracts, zone lookup, mobility reports, stored tables)
    operators  DataFrame -> DataFrame steps (roll-ups, matching, comparison, quality, series)
    plans      jobs over a folder of raw tables, composed by :class:`ridership.plans.Study`
    streaming  incremental ingest of newly delivered weekly extracts (Structured Streaming)
"""

from ridership.settings import DEFAULT_SETTINGS, BaselineWindow, StudySettings

__all__ = ["DEFAULT_SETTINGS", "BaselineWindow", "StudySettings"]
