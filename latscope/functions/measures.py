"""Measures, rounding, bands and labels.

Rounding follows NumPy's ``round(x, 2)``: scale by 100, round half to even in
binary (``rint``), unscale.  ``F.round`` rounds half up on the decimal form
and ``F.bround`` rounds the decimal form, both of which differ from it on
some microsecond latencies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report band edges in milliseconds: green below the first, red above the second.
BAND_EDGES_MS = (1000.0, 2000.0)

# Band names in report column order.
BANDS = ("green", "yellow", "red")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(latency_us) -> Column:
    """The latency when it is finite and >= 0, else NULL.

    NULL, NaN, negative sentinels and infinities are not usable.  In Spark NaN
    sorts above +inf, so ``< inf`` also rules NaN out.
    """
    c = _col(latency_us)
    return F.when((c >= F.lit(0.0)) & (c < F.lit(float("inf"))), c)


def round2(x) -> Column:
    """Round half to even to two decimals, as NumPy does."""
    return F.rint(_col(x) * 100) / 100


def latency_to_ms(latency_us) -> Column:
    """Microseconds to milliseconds rounded to 2 decimals; NaN becomes NULL."""
    c = _col(latency_us)
    return F.when(~F.isnan(c), F.rint(c / 1000 * 100) / 100)


def latency_band(ms) -> Column:
    """Report band of a millisecond value.

    green below 1000, yellow strictly between 1000 and 2000, red above 2000;
    exactly 1000, exactly 2000, NULL and NaN get no band (NULL).
    """
    c = _col(ms)
    low, high = BAND_EDGES_MS
    valid = ~F.isnan(c)
    return (F.when(valid & (c < low), F.lit("green"))
            .when(valid & (c > low) & (c < high), F.lit("yellow"))
            .when(valid & (c > high), F.lit("red")))


def scorecard_status(ms) -> Column:
    """Scorecard cell status with inclusive edges.

    green for 0..999, yellow for 1000..1999, red above 1999; negative values,
    values strictly between 999 and 1000, NaN and NULL get NULL.
    """
    c = _col(ms)
    valid = ~F.isnan(c)
    return (F.when(valid & c.between(0, 999), F.lit("green"))
            .when(valid & c.between(1000, 1999), F.lit("yellow"))
            .when(valid & (c > 1999), F.lit("red")))


def format_percent(rate) -> Column:
    """A 0-100 rate rounded to 2 decimals as text: ``3 %`` when whole, else ``2.50 %``.

    The rate is rounded before the whole-number test, so 2.999 prints as
    ``3 %``.  NULL stays NULL.
    """
    r = round2(_col(rate))
    return (F.when(r == F.rint(r), F.format_string("%.0f %%", r))
            .when(r.isNotNull(), F.format_string("%.2f %%", r)))


def date_range_label(start_date, end_date) -> Column:
    """``Date Range: <start> - <end>`` from two dates (the end is exclusive)."""
    return F.format_string("Date Range: %s - %s", _col(start_date).cast("string"),
                           _col(end_date).cast("string"))
