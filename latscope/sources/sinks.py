"""Writers for reports and tables.

Reports are small (one row per name or per name and day) but they still
grow with the number of endpoints, so they are written by Spark as ordered
part files rather than collected: after ``orderBy`` the part files are in
key order, and reading them in name order gives the report's row order.
Tables are Parquet, optionally partitioned.  Reports and whole tables only go
to paths where nothing lies yet: a writer never deletes what it finds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from latscope.operators.labels import label_columns
from latscope.operators.materialize import fresh_path, stored


def save_report(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a report (already ordered) as headed CSV or as Parquet.

    A report with no rows is still written; CSV then holds the header only.
    """
    writer = df.write
    if fmt == "csv":
        (writer.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a whole Parquet table to a new path."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A Parquet table by its schema; without rows if nothing was written to it yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def written_report(report: DataFrame, path: str | None, name: str, *keys: str,
                   labels: Mapping[str, str] | None = None) -> DataFrame:
    """Work out a report once, save it as CSV in the order of ``keys`` and return its rows.

    Without a path the file goes to a fresh folder in the session's shared storage.
    ``labels`` are the headings of the saved columns; the returned ones keep their names.
    """
    rows = stored(report, name)
    ordered = rows.orderBy(*keys)
    save_report(label_columns(ordered, labels) if labels else ordered, path or fresh_path(report.sparkSession, f"{name}-csv"))
    return rows.orderBy(*keys)


def written_table(df: DataFrame, path: str | None, name: str) -> DataFrame:
    """Write a whole table, to a fresh shared folder without a path, and read it back."""
    path = path or fresh_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
