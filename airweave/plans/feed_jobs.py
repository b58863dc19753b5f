"""Jobs that load the two station feeds into the observation table.

Bulletins (CSV lines) and observation responses (JSON pairs) are normalised,
reduced to one row per key by their policy and merged into the table,
which is partitioned by month: first-write-wins loads append only new keys,
the last-write-wins backfill rewrites only the months it touches. Rejected
lines and pairs go to quarantine. Every job can be rerun without effect.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.functions.joins import without_keys
from airweave.operators import feeds as FD
from airweave.plans.warehouse import Warehouse, quarantine
from airweave.sources import bulletins as B
from airweave.sources import observations as O
from airweave.sources import requests as RQ
from airweave.sources.fetch import land_responses


def _table(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The stored observation table, with its ``month`` partition column for pruning."""
    return warehouse.read(spark, "observation")


def _months_of(spark: SparkSession, warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """The stored rows of the months a reduced batch touches, read with partition pruning.

    The list of months is bounded by the calendar span of one batch, so it
    is collected and applied as a partition filter on the scan.
    """
    months = [row["month"] for row in batch.select("month").distinct().collect()]
    return _table(spark, warehouse).where(F.col("month").isin(months))


def insert_observations_job(spark: SparkSession, warehouse: Warehouse, rows: DataFrame,
                            origin: str = "bulletin") -> None:
    """First write wins: append the keys the table does not hold, each with its earliest value."""
    batch = FD.reduce_first(rows, origin).checkpoint(eager=True)
    current = _months_of(spark, warehouse, batch)
    new = without_keys(batch, current, ["month", *FD.KEY])
    warehouse.write(new, "observation", "append")


def upsert_observations_job(spark: SparkSession, warehouse: Warehouse, rows: DataFrame,
                            origin: str = "observation_backfill") -> None:
    """Last write wins: replace the months the batch touches with their merged contents."""
    # The reduced batch is used several times (months, keys, rows): materialise it once.
    batch = FD.reduce_last(rows, origin).checkpoint(eager=True)
    merged = FD.merge_last(_months_of(spark, warehouse, batch), batch)
    # Materialised first: the merge reads the very partitions it replaces.
    warehouse.write(merged.checkpoint(eager=True), "observation", "overwrite")


def merge_polls_job(spark: SparkSession, warehouse: Warehouse, pairs: DataFrame) -> None:
    """Merge poll pairs first-write-wins, rewriting only the months they touch."""
    batch = FD.reduce_first(pairs, "poll").checkpoint(eager=True)
    merged = FD.merge_first_polls(_months_of(spark, warehouse, batch), batch)
    warehouse.write(merged.checkpoint(eager=True), "observation", "overwrite")


def backfill_fetches(rows: DataFrame, days: int = B.BACKFILL_DAYS) -> DataFrame:
    """Backfill fetches with ``kept``: false from the first fetch without data lines onwards."""
    fetches = B.fetch_summary(rows).where(F.col("span_days") == days)
    first_empty = fetches.where(F.col("lines") == 0).agg(F.min("fetch_seq").alias("cut"))
    return fetches.crossJoin(first_empty).select(
        "fetch_seq", "window_start", "window_end", "lines",
        (F.col("cut").isNull() | (F.col("fetch_seq") < F.col("cut"))).alias("kept"))


def backfill_lines(rows: DataFrame) -> DataFrame:
    """Bulletin lines of the backfill fetches before the first empty one."""
    kept = backfill_fetches(rows).where("kept").select("fetch_seq")
    return rows.join(kept, "fetch_seq", "left_semi")


def refresh_lines(rows: DataFrame) -> DataFrame:
    refresh = B.fetch_summary(rows).where(F.col("span_days") == B.REFRESH_DAYS).select("fetch_seq")
    return rows.join(refresh, "fetch_seq", "left_semi")


def load_bulletins_job(spark: SparkSession, warehouse: Warehouse, lines: DataFrame, tz: str = "UTC",
                       hour24: str = "same_day", origin: str = "bulletin") -> None:
    accepted, rejects = B.normalize_bulletin(lines, tz, hour24)
    insert_observations_job(spark, warehouse, accepted, origin)
    quarantine(spark, warehouse, "bulletin",
               rejects.withColumn("key", F.concat_ws(":", "fetch_seq", "pos")), "key")


def backfill_bulletins_job(spark: SparkSession, warehouse: Warehouse, rows: DataFrame, **options) -> None:
    """Load the bulletin backfill, stopping at the first empty window; first write wins."""
    load_bulletins_job(spark, warehouse, backfill_lines(rows), origin="bulletin_backfill", **options)


def refresh_bulletins_job(spark: SparkSession, warehouse: Warehouse, rows: DataFrame, **options) -> None:
    """Add the weekly refreshes; keys already stored keep their value (a stored -1 stays)."""
    load_bulletins_job(spark, warehouse, refresh_lines(rows), origin="bulletin_refresh", **options)


def _pairs(responses: DataFrame, catalogue: DataFrame, warehouse: Warehouse, spark: SparkSession) -> DataFrame:
    good, rejects = O.observation_pairs(responses, catalogue)
    quarantine(spark, warehouse, "observation", rejects.withColumn("key", F.concat_ws(":", "fetch_seq", "pos")), "key")
    return good


def backfill_pairs(responses: DataFrame, catalogue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Backfill pairs whose time lies strictly inside their request window, and the rejected pairs."""
    good, rejects = O.observation_pairs(responses.where(F.col("mode") == "backfill"), catalogue)
    inside = (F.col("window_start") < F.col("ts")) & (F.col("ts") < F.col("window_end"))
    return good.where(inside), rejects


def backfill_observations_job(spark: SparkSession, warehouse: Warehouse, responses: DataFrame,
                              catalogue: DataFrame) -> None:
    """Load the yearly backfill responses, last write wins; flag responses at the row cap."""
    pairs, rejects = backfill_pairs(responses, catalogue)
    upsert_observations_job(spark, warehouse, pairs)
    quarantine(spark, warehouse, "observation", rejects.withColumn("key", F.concat_ws(":", "fetch_seq", "pos")), "key")
    capped = O.response_rows(responses.where(F.col("mode") == "backfill")).where("at_cap")
    quarantine(spark, warehouse, "observation_cap",
               capped.select("fetch_seq", F.lit("possibly cut at the row cap").alias("reason")), "fetch_seq")


def poll_observations_job(spark: SparkSession, warehouse: Warehouse, responses: DataFrame,
                          catalogue: DataFrame) -> None:
    """Apply polls of the latest observations: new keys only, first write wins."""
    pairs = _pairs(responses.where(F.col("mode") == "poll"), catalogue, warehouse, spark)
    merge_polls_job(spark, warehouse, pairs)


def rename_pollutants_job(spark: SparkSession, warehouse: Warehouse) -> None:
    """Rename Italian pollutant names in place, rewriting only the months that hold them."""
    table = _table(spark, warehouse)
    italian = F.col("pollutant").isin(*FD.POLLUTANT_ALIASES)
    months = table.where(italian).select("month").distinct()
    # Materialised first: the renamed months replace the partitions they are read from.
    touched = table.join(months, "month", "left_semi").checkpoint(eager=True)
    renamed, dropped = FD.rename_pollutants(touched.drop("month"))
    warehouse.write(FD.with_month(renamed), "observation", "overwrite")
    quarantine(spark, warehouse, "rename", dropped.withColumn(
        "key", F.concat_ws("|", "station", "pollutant", F.col("ts").cast("string"))), "key")


def combine_feeds_job(spark: SparkSession, warehouse: Warehouse, t: dict[str, DataFrame]) -> None:
    """Both feeds in load order: bulletin backfill, bulletin refresh, observation backfill, polls."""
    backfill_bulletins_job(spark, warehouse, t["bulletin_rows"])
    refresh_bulletins_job(spark, warehouse, t["bulletin_rows"])
    backfill_observations_job(spark, warehouse, t["observation_responses"], t["datastreams"])
    poll_observations_job(spark, warehouse, t["observation_responses"], t["datastreams"])


def _land(spark: SparkSession, requests: DataFrame, transport: Callable[[str], bytes], landing: str) -> DataFrame:
    """The answers to ``requests`` (with ``fetch_seq`` and ``url``), each fetched and landed once, with their requests.

    An address names its window, so it also identifies the answer in the landing table. A new
    landing folder asks for everything anew.
    """
    plan = requests.withColumn("request_id", F.col("url"))
    landed = land_responses(spark, plan.select("request_id", "url"), transport, landing)
    answers = landed.select("request_id", "body").dropDuplicates(["request_id"])
    return plan.join(answers, "request_id").drop("request_id", "url")


def load_planned_bulletins_job(spark: SparkSession, warehouse: Warehouse, windows: DataFrame, base: str, stations: str,
                               transport: Callable[[str], bytes], landing: str, tz: str = "UTC",
                               hour24: str = "same_day") -> None:
    """Fetch every planned backfill window and load the answers, newest window first, first write wins.

    The first answer without lines ends the history: older windows are landed but not loaded.
    Windows whose request failed are asked again by the next run; unreadable answers go to
    quarantine. A run that finds nothing new changes nothing.
    """
    backfill = RQ.bulletin_requests(windows.where(F.col("kind") == "backfill"), base, stations)
    requests = RQ.with_url(backfill).withColumn("fetch_seq", F.col("i").cast("bigint"))
    answers = _land(spark, requests, transport, landing)
    lines, unread = B.parse_bulletin_answers(answers)
    first_empty = lines.groupBy("fetch_seq").agg(F.max("pos").alias("lines")).where(F.col("lines") == 0).agg(
        F.min("fetch_seq").alias("cut"))
    kept = lines.join(first_empty, F.col("cut").isNull() | (F.col("fetch_seq") < F.col("cut")), "left_semi")
    load_bulletins_job(spark, warehouse, kept, tz, hour24, "bulletin_backfill")
    quarantine(spark, warehouse, "bulletin_answer", unread.join(requests, "fetch_seq").select("url", "reason"), "url")


def load_planned_observations_job(spark: SparkSession, warehouse: Warehouse, windows: DataFrame, catalogue: DataFrame,
                                  base: str, transport: Callable[[str], bytes], landing: str) -> None:
    """Fetch every planned datastream year and load the answers, last write wins.

    Answers count in the order of the plan: by datastream, then year. Empty and unreadable
    ones load nothing and stop nothing; those at the service's row cap are flagged in quarantine.
    """
    requests = RQ.with_url(RQ.observation_backfill_requests(windows, base))
    # A number that grows with datastream and year, whatever else is planned.
    planned = requests.withColumn("fetch_seq", F.col("datastream_id") * 10_000 + F.year("window_start"))
    answers = _land(spark, planned, transport, landing).select(
        "fetch_seq", "datastream_id", "mode", "window_start", "window_end",
        F.expr("try_validate_utf8(CAST(body AS STRING))").alias("body"))
    backfill_observations_job(spark, warehouse, answers, catalogue)
