"""Jobs over a folder of raw tables. Each job takes ``(spark, folder)`` and returns a
DataFrame; :class:`Study` composes the operators for one run."""

from ridership.plans.study import Study

__all__ = ["Study"]
