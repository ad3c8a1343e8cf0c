"""How often the values of one sample exceed those of another.

The chance that a value of the second sample exceeds one of the first, with equal
values counted half, follows from counts by value: pairs are never listed.  Values fall
into coarse bins, so that a group's values are ranked bin by bin in different tasks;
pairs from different bins follow from the bins' counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latscope.operators.quantiles import value_bin


def chance_of_higher(df: DataFrame, keys: Sequence[str], value: str, second: str) -> DataFrame:
    """``keys``, n_first, n_second and ``higher``, NULL where a sample is empty.

    ``second`` is a boolean column that tells which sample a value belongs to.
    """
    keys = list(keys)
    counts = (df.select(*keys, F.col(value).alias("_v"), F.col(second).alias("_second"))
              .withColumn("_bin", value_bin("_v")).groupBy(*keys, "_bin", "_v")
              .agg(F.count_if(~F.col("_second")).alias("_a"), F.count_if("_second").alias("_b")))
    below = F.sum("_a").over(Window.partitionBy(*keys, "_bin").orderBy("_v")) - F.col("_a") / 2
    bins = (counts.withColumn("_pairs", F.col("_b") * below).groupBy(*keys, "_bin")
            .agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"), F.sum("_pairs").alias("_pairs")))
    lower_bins = F.sum("_a").over(Window.partitionBy(*keys).orderBy("_bin")) - F.col("_a")
    total = (bins.withColumn("_pairs", F.col("_pairs") + F.col("_b").cast("double") * lower_bins).groupBy(*keys)
             .agg(F.sum("_a").alias("n_first"), F.sum("_b").alias("n_second"), F.sum("_pairs").alias("_pairs")))
    all_pairs = F.col("n_first").cast("double") * F.col("n_second")
    return total.select(*keys, "n_first", "n_second",
                        F.when(all_pairs > 0, F.col("_pairs") / F.nullif(all_pairs, F.lit(0.0))).alias("higher"))
