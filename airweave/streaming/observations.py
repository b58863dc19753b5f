"""Observation polling as a Structured Streaming job over landed responses.

Responses of the six-hourly poll are landed as files; the stream reads them
with a processing-time trigger of six hours (or everything available, then
stops) and merges each batch's pairs first-write-wins. Known keys keep their
value whatever their age: nothing is dropped for lateness. The merge keeps
the smallest delivery order among polls, so any split into batches and any
replay after a restart gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airweave.plans import feed_jobs as FJ
from airweave.plans.warehouse import Warehouse
from airweave.schemas import OBSERVATION_RESPONSES

SIX_HOURS = "6 hours"


def stream_observations(spark: SparkSession, source: str, catalogue: DataFrame, warehouse: Warehouse,
                        checkpoint: str, trigger: str | None = SIX_HOURS,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge landed poll responses into the observation table; ``trigger=None`` runs what is available."""
    reader = spark.readStream.schema(OBSERVATION_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    polls = reader.parquet(source).where(F.col("mode") == "poll")

    def apply(batch: DataFrame, epoch: int) -> None:
        FJ.poll_observations_job(spark, warehouse, batch, catalogue)

    writer = polls.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()
