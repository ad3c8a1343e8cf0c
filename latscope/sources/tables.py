"""Readers for the monitoring tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Reading with
an explicit schema skips inference, and the plans select only the columns
they use, so the scan's ReadSchema stays narrow and filters are pushed down.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from latscope.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one monitoring table by name with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Tables:
    """The monitoring tables of one data folder, read lazily."""

    spark: SparkSession
    data_dir: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def zones(self) -> DataFrame:
        return self._read("zones")

    @property
    def service_methods(self) -> DataFrame:
        return self._read("service_methods")

    @property
    def api_requests(self) -> DataFrame:
        return self._read("api_requests")

    @property
    def metric_points(self) -> DataFrame:
        return self._read("metric_points")

    @property
    def metric_responses(self) -> DataFrame:
        return self._read("metric_responses")
