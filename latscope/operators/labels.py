"""Display labels of report columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column labels that readers of the saved reports know, in file order.
SCORECARD_LABELS = {"day": "Timestamp", "api_name": "API Name", "p50": "Percentile 50", "p70": "Percentile 70",
                    "p90": "Percentile 90", "error_rate": "Error Rate", "total_requests": "Total Request"}


def label_columns(report: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """The labelled columns in the order of ``labels``; others are left out."""
    return report.select(*[F.col(name).alias(label) for name, label in labels.items()])
