"""Bounded samples of labelled rows for training, and column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def held_out(doc_id: str | Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def per_label_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, with the rows each stands for.

    Rows are chosen by a hash of ``key``, so reruns choose the same ones, and
    the choice needs no shuffle of the rows.  ``stands_for`` is the number of
    rows of the label divided by the number expected in the sample.  Rows
    without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    sizes = rows.groupBy(F.col(label).alias("_label")).agg(F.count(F.lit(1)).alias("_rows"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    # A classifier has an output for every label, so a row for every label is smaller than any model.
    return (rows.join(F.broadcast(sizes), F.col(label) == F.col("_label"))
            .withColumn("stands_for", F.greatest(F.lit(1.0), F.col("_rows") / float(per_label)))
            .where(draw * F.col("stands_for") < 1.0)
            .drop("_label", "_rows"))
