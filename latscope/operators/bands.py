"""Band counting.

A report counts *points*, not requests: each (endpoint, minute) point falls in
one band, and endpoints sharing a display name are pooled, so a name's counts
can exceed the minutes in the range.  Counting is one aggregation with one
``count_if`` per band, which fuses the count and the pivot; a band that occurs
nowhere gives zeros rather than a missing column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latscope.functions import latency_band, latency_to_ms
from latscope.functions.measures import BANDS


def banded(points: DataFrame, value_us: str, band_col: str = "band") -> DataFrame:
    """Add ``<band_col>`` from a microsecond column via rounded milliseconds."""
    return points.withColumn(band_col, latency_band(latency_to_ms(value_us)))


def band_counts(points: DataFrame, group_cols: Sequence[str], band_col: str = "band") -> DataFrame:
    """green, yellow, red point counts per group.

    Points with a NULL group key or no band are dropped first, so a group with
    no banded point gives no row.
    """
    cond = F.col(band_col).isNotNull()
    for g in group_cols:
        cond = cond & F.col(g).isNotNull()
    return (points.where(cond).groupBy(*group_cols)
            .agg(*[F.count_if(F.col(band_col) == b).alias(b) for b in BANDS]))


def side_by_side_band_counts(points: DataFrame, group_cols: Sequence[str],
                             band_cols: Mapping[str, str], others: Sequence[Column] = ()) -> DataFrame:
    """Band counts of several measures of the same points, one column set each.

    ``band_cols`` maps a suffix (``'50'``) to a band column.  For each suffix
    the output has ``green_<s>, yellow_<s>, red_<s>``; they are all NULL for a
    group with no banded point of that measure, and a group with no banded
    point of any measure gives no row.  One aggregation replaces the three
    band tables and their outer joins.  ``others`` are further aggregates over the
    points with a band in any measure.
    """
    cond = F.lit(True)
    for g in group_cols:
        cond = cond & F.col(g).isNotNull()
    any_band = F.lit(False)
    for bcol in band_cols.values():
        any_band = any_band | F.col(bcol).isNotNull()
    aggs = []
    for suffix, bcol in band_cols.items():
        has = F.count(F.col(bcol)) > 0
        for b in BANDS:
            aggs.append(F.when(has, F.count_if(F.col(bcol) == b)).alias(f"{b}_{suffix}"))
    return points.where(cond & any_band).groupBy(*group_cols).agg(*aggs, *others)
