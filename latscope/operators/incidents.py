"""Runs of successive red points of an endpoint, joined to incidents.

Points are cut into time slices, so that a long history of one endpoint is
spread over tasks.  Inside a slice, every point that isn't red starts a new
piece, which holds that point and the red ones behind it.  Points that neither are
red, nor lie next to a red one, nor open a slice, are left out before pieces are
aggregated.  Only pieces with red points and the first piece of a slice go on: a few
rows for each slice and endpoint.  In their order, a slice that begins with a red point continues
the run that the slice before it ended with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def red_runs(points: DataFrame, time_slice: Column | None = None) -> DataFrame:
    """The longest runs of red points in time order, with no other point between them.

    ``points`` has endpoint_id, bucket_ts, red, requests and ms, one row per endpoint and
    minute.  ``time_slice`` must not fall over time (default: the UTC date).

    Columns: endpoint_id, started, last_red, ended (the next point, NULL if there is
    none), red_minutes, requests, peak_ms.
    """
    ts, red = F.col("bucket_ts"), F.col("red")
    sliced = points.withColumn("_slice", F.to_date("bucket_ts") if time_slice is None else time_slice)
    in_slice = Window.partitionBy("endpoint_id", "_slice")
    by_time = in_slice.orderBy("bucket_ts")
    near_red = red | F.lag("red").over(by_time) | F.lead("red").over(by_time) | (F.row_number().over(by_time) == 1)
    pieces = (sliced.withColumns({"_piece": F.sum((~red).cast("int")).over(by_time), "_near": near_red}).where("_near")
              .groupBy("endpoint_id", "_slice", "_piece")
              .agg(F.min(F.when(~red, ts)).alias("_other"), F.min(F.when(red, ts)).alias("started"),
                   F.max(F.when(red, ts)).alias("last_red"), F.count_if(red).alias("red_minutes"),
                   F.sum(F.when(red, F.col("requests"))).alias("requests"), F.max(F.when(red, F.col("ms"))).alias("peak_ms")))
    kept = (pieces.withColumn("_next", F.lead("_other").over(in_slice.orderBy("_piece")))
            .withColumn("_first", F.min("_piece").over(in_slice) == F.col("_piece"))
            .where((F.col("red_minutes") > 0) | F.col("_first")))

    in_time = Window.partitionBy("endpoint_id").orderBy("_slice", "_piece")
    opens = F.col("_other").isNotNull() | F.lag("_next").over(in_time).isNotNull()
    runs = (kept.withColumn("_opens", opens.cast("int")).withColumn("_run", F.sum("_opens").over(in_time))
            .groupBy("endpoint_id", "_run")
            .agg(F.min("_other").alias("_other"), F.max("_next").alias("_next"), F.min("started").alias("started"),
                 F.max("last_red").alias("last_red"), F.sum("red_minutes").alias("red_minutes"),
                 F.sum("requests").alias("requests"), F.max("peak_ms").alias("peak_ms")))
    after = F.lead("_other").over(Window.partitionBy("endpoint_id").orderBy("_run"))
    return runs.withColumn("ended", F.coalesce("_next", after)).where(F.col("red_minutes") > 0).select(
        "endpoint_id", "started", "last_red", "ended", "red_minutes", "requests", "peak_ms")
