"""Report parameters shared by the jobs.

The reports are defined over a local-time range in one management zone.
Ranges are half-open ``[start, end)`` in local time; the time zone turns
them into UTC bounds that filter the UTC timestamps of the data, so the
bounds are literals and reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ReportParams:
    """Parameters of the band reports and the daily scorecard.

    zone_name      management zone whose endpoints are reported
    tz             IANA time zone of the report (days start at local midnight)
    band_day       local day of the one-day band reports
    scorecard_from first local day of the scorecard
    scorecard_days number of local days in the scorecard
    series_limit   keep only the first N series (None: all series)
    """

    zone_name: str = "retail-api"
    tz: str = "Asia/Jakarta"
    band_day: dt.date = dt.date(2024, 9, 10)
    scorecard_from: dt.date = dt.date(2024, 9, 10)
    scorecard_days: int = 16
    series_limit: int | None = None

    @property
    def band_range(self) -> tuple[dt.datetime, dt.datetime]:
        """Local ``[start, end)`` of the one-day band reports."""
        start = dt.datetime.combine(self.band_day, dt.time())
        return start, start + dt.timedelta(days=1)

    @property
    def scorecard_range(self) -> tuple[dt.datetime, dt.datetime]:
        """Local ``[start, end)`` of the scorecard."""
        start = dt.datetime.combine(self.scorecard_from, dt.time())
        return start, start + dt.timedelta(days=self.scorecard_days)

    def required_limit(self) -> int:
        """The series limit, for jobs that are defined by one."""
        if self.series_limit is None:
            raise ValueError("a limited job needs a series_limit; use the unlimited job for all series")
        return self.series_limit

    def with_(self, **changes) -> "ReportParams":
        return replace(self, **changes)


DEFAULT = ReportParams()
