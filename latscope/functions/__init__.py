"""Column -> Column helpers used by every report.

All of them are native Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from latscope.functions.measures import (
    date_range_label,
    format_percent,
    latency_band,
    latency_to_ms,
    round2,
    scorecard_status,
    usable,
)
from latscope.functions.timefuncs import (
    local_day,
    local_to_utc,
    local_to_utc_text,
    micros_between,
    minute_bucket,
    ntz_literal,
    parse_utc_text,
    utc_bounds,
    utc_to_local,
)

__all__ = [
    "date_range_label", "format_percent", "latency_band", "latency_to_ms", "round2",
    "scorecard_status", "usable", "local_day", "local_to_utc", "local_to_utc_text",
    "micros_between", "minute_bucket", "ntz_literal", "parse_utc_text", "utc_bounds", "utc_to_local",
]
