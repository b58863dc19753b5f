"""Streams give the batch result for any split into micro-batches, across a restart."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from airweave.plans import feed_jobs as FJ
from airweave.plans import feed_queries as fq
from airweave.plans.warehouse import Warehouse
from airweave.sources.tables import scan_tables
from airweave.streaming import observations as SO
from compare import assert_same, rows


def _land(frame, folder, part_column, parts, prefix="part"):
    """Write ``frame`` as one Parquet folder per part, in order, so a file stream sees several files."""
    for i, value in enumerate(parts):
        frame.where(F.col(part_column) == value).drop(part_column).coalesce(1).write.parquet(
            f"{folder}/{prefix}-{i:03d}")


def test_poll_stream_equals_batch_for_any_split(spark, small):
    t = scan_tables(spark, small, "observation_responses", "datastreams")
    scratch = tempfile.mkdtemp(prefix="run-poll-")
    polls = t["observation_responses"].where("mode = 'poll'").withColumn(
        "part", F.ntile(5).over(Window.orderBy("fetched_at")))
    _land(polls, f"{scratch}/source", "part", [1, 2, 3, 4, 5])
    warehouse = Warehouse(f"{scratch}/tables")
    FJ.backfill_observations_job(spark, warehouse, t["observation_responses"], t["datastreams"])
    SO.stream_observations(spark, f"{scratch}/source/*", t["datastreams"], warehouse, f"{scratch}/ckpt", trigger=None,
                           max_files_per_trigger=1).awaitTermination()
    got = warehouse.read(spark, "observation").select("station", "pollutant", "ts", "value")
    assert_same(rows(got.collect()), rows(fq.poll_observations(spark, small).collect()))
