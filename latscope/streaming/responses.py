"""Streaming ingestion of metrics-service responses.

Responses arrive in fetch order.  Each batch stores its responses once, then
for every fetch it touches picks the current winner among all stored copies
(the latest successful one), records it, and writes its parsed points.  Only
the points of each fetch's last recorded winner are read back, so the points of
superseded copies are gone even if the newer copy has no good line.  Bad lines
and failed fetches are quarantined per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from latscope.schemas import METRIC_RESPONSES
from latscope.sources.responses import FETCH_KEY, bad_lines, good_points, latest_successful, parse_lines, payload_lines
from latscope.streaming.requests import StreamPaths, _start
from latscope.streaming.store import FirstSeenStore, VersionedTable, read_batches, write_batch

#: Responses are stored in so many parts by fetch; a batch reads those of its own fetches.
PARTS = 32
STORED = StructType([*METRIC_RESPONSES.fields, StructField("fetch", StringType()), StructField("part", IntegerType())])
WINNERS = StructType([StructField("fetch", StringType()), StructField("response_id", LongType())])


def response_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(METRIC_RESPONSES).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _points(responses: DataFrame) -> DataFrame:
    return good_points(parse_lines(payload_lines(responses)))


def quarantined_lines(batch: DataFrame) -> DataFrame:
    """The bad lines of a batch's successful responses.

    A batch may be one small file of very long, well compressed bodies, which one task
    would read; they are dealt out to all cores before they are parsed.
    """
    cores = batch.sparkSession.sparkContext.defaultParallelism
    successful = batch.where(F.col("http_status") == 200).repartition(cores, "response_id")
    return bad_lines(parse_lines(payload_lines(successful)))


def _winners(spark: SparkSession, paths: StreamPaths) -> VersionedTable:
    return VersionedTable(spark, paths.winners, ["fetch"], WINNERS)


def run_ingest_responses(spark: SparkSession, stream: DataFrame, paths: StreamPaths,
                         trigger: dict | None = None):
    """Keep parsed points of the latest successful copy of each fetch; returns the query."""
    store = FirstSeenStore(spark, paths.responses, "response_id", "part", STORED)

    def step(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("fetch", F.to_json(F.struct(*FETCH_KEY)))  # never null, unlike its parts
        keyed = keyed.withColumn("part", F.pmod(F.hash("fetch"), F.lit(PARTS)))
        parts = store.add(keyed, batch_id)
        copies = store.read(parts).join(keyed.select("fetch").distinct(), "fetch", "left_semi")
        winners = latest_successful(copies)
        write_batch(_points(winners), paths.points, batch_id)
        _winners(spark, paths).put(winners.select("fetch", "response_id"), batch_id)
        write_batch(quarantined_lines(batch), paths.quarantine, batch_id)
        write_batch(batch.where(F.col("http_status") != 200).drop("payload"), paths.failed, batch_id)

    return _start(stream, step, paths, trigger)


def current_points(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The points of each fetch's winner, as written by the batch that last chose it."""
    schema = _points(spark.createDataFrame([], METRIC_RESPONSES)).schema
    return (read_batches(spark, paths.points, schema)
            .join(_winners(spark, paths).current(), ["response_id", "batch_id"], "left_semi")
            .select(*schema.names))
