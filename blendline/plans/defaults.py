"""Default run parameters of the packaged daily jobs.

The jobs evaluate a snapshot of the tables as of a reporting day. Pass
``today`` (and ``now`` for run-state jobs) to evaluate another day; the
defaults are the reporting day of the bundled snapshot.
"""

from __future__ import annotations

from datetime import date, datetime

REPORT_DAY = date(2025, 7, 4)
REPORT_TIME = datetime(2025, 7, 4, 6, 5, 0)
# Forecasts start a month earlier, so that the snapshot's last days show how good they are.
FORECAST_DAY = date(2025, 6, 3)

# The calendar month before the reporting day and the first half-year,
# used by the monthly and half-year reports.
LAST_MONTH = (date(2025, 6, 1), date(2025, 6, 30))
FIRST_HALF = (date(2025, 1, 1), date(2025, 6, 30))
