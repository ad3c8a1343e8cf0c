"""latscope: API latency and service-health analytics on Spark.

The library turns request logs (one row per served request) or exported
metric series (one row per metric, endpoint and time bucket) into
one-minute and local-day metric points, latency band reports and daily
scorecards.  Every step is a DataFrame -> DataFrame function, so a report
is one lazy plan that Catalyst optimises as a whole.

Packages:

* ``functions``  Column -> Column helpers: time zones, rounding, bands.
* ``sources``    table readers, CSV payload parsing, the metrics-service
                 data source and file/table sinks.
* ``operators``  request scoping, deduplication, roll-ups, exact and
                 approximate percentiles, band counting, data checks.
* ``plans``      complete jobs over a data folder, one function per report.
* ``streaming``  Structured Streaming versions of the roll-ups and checks.
"""

from latscope.params import ReportParams

__all__ = ["ReportParams"]
