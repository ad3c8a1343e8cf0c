"""How many requests run at once, counted without comparing requests with each other.

Every request steps the count up at its start and down right after its end.
Steps are cut into minutes: a running sum inside each minute starts from the
sum of all minutes before it, so that a busy key is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latscope.functions import minute_bucket

_LONGEST_US = 1e15  # about 31 years, longer than any table; keeps the end a valid timestamp


def with_in_flight(requests: DataFrame, key: str, start: str = "ts", latency: str = "latency_us") -> DataFrame:
    """Each request with ``in_flight``: the requests of its key that run when it starts, itself included.

    A request runs from ``start`` for ``latency`` microseconds (finite, not negative), both
    ends included.  Rows with a NULL in one of the three columns are left out.
    """
    whole = F.floor(F.least(F.col(latency), F.lit(_LONGEST_US))) + 1  # starts are whole microseconds
    seconds = (whole.cast("decimal(18,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    over = F.col(start) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    row = F.struct(*requests.columns)
    steps = (requests.dropna(subset=[key, start, latency])
             .select(F.col(key).alias("_key"), F.explode(F.array(
                 F.struct(F.col(start).alias("at"), F.lit(1).alias("step"), row.alias("row")),
                 F.struct(over.alias("at"), F.lit(-1).alias("step"), F.lit(None).cast(requests.schema).alias("row")))).alias("_s"))
             .select("_key", "_s.*").withColumn("_minute", minute_bucket("at")))
    before = Window.partitionBy("_key").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (steps.groupBy("_key", "_minute").agg(F.sum("step").alias("_sum"))
               .select("_key", "_minute", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    inside = F.sum("step").over(Window.partitionBy("_key", "_minute").orderBy("at"))  # equal times count together
    return (steps.withColumn("_inside", inside).where("step > 0").join(minutes, ["_key", "_minute"])
            .select("row.*", (F.col("_before") + F.col("_inside")).alias("in_flight")))
