"""Defaults shared by the jobs.

``REPORT_AS_OF`` is the pinned job clock of the report jobs.  Pinning it makes a
rerun over the same input produce the same rows (recency, ``last_updated`` and
run-time stamps included); pass ``now=None`` to a job to use the wall clock.
"""

REPORT_AS_OF = "2025-01-01 00:00:00"
