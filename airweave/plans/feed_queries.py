"""Queries over the bulletin and observation feeds and the observation table.

Each function takes a session and the folder holding the tables. Loads run
as jobs into a fresh warehouse folder under the session's checkpoint root,
in the project's load order, and return the table read back.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airweave.operators import feeds as FD
from airweave.plans import feed_jobs as FJ
from airweave.plans.warehouse import Warehouse, quarantine
from airweave.session import checkpoint_root, configure, work_dir
from airweave.sources import bulletins as B
from airweave.sources import observations as O
from airweave.sources import planning as PL
from airweave.sources import requests as RQ
from airweave.sources.tables import scan_tables


def _tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    configure(spark)
    checkpoint_root(spark)
    return scan_tables(spark, root, *names)


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(work_dir(spark, name))


def _observation(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return warehouse.read(spark, "observation").select(*FD.KEY, "value")


def _report(spark: SparkSession, source: str, rejects: DataFrame, warehouse: Warehouse | None) -> None:
    """Write rejected lines or pairs with their reason to the quarantine of ``warehouse``, or of a new one."""
    keyed = rejects.withColumn("key", F.concat_ws(":", "fetch_seq", "pos"))
    quarantine(spark, warehouse or _warehouse(spark, "rejects"), source, keyed, "key")


# ------------------------------------------------------------------ bulletins

def normalize_bulletin(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every readable bulletin line as station, pollutant, UTC timestamp and integer value; others are quarantined."""
    accepted, rejects = B.normalize_bulletin(_tables(spark, root, "bulletin_rows")["bulletin_rows"])
    _report(spark, "bulletin", rejects, warehouse)
    return accepted


def insert_observations(spark: SparkSession, root: str) -> DataFrame:
    """All normalised bulletin lines merged first-write-wins into an empty observation table."""
    rows = _tables(spark, root, "bulletin_rows")["bulletin_rows"]
    warehouse = _warehouse(spark, "insert")
    FJ.load_bulletins_job(spark, warehouse, rows)
    return _observation(spark, warehouse)


def resolve_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per measurement key, first and last delivered bulletin value and how many versions disagree."""
    accepted, _ = B.normalize_bulletin(_tables(spark, root, "bulletin_rows")["bulletin_rows"])
    return FD.resolve_duplicates(accepted)


DEFAULT_STATIONS = ("Piazza Duomo", "Via dei Mulini", "Parco Nord")


def filter_stations(spark: SparkSession, root: str, stations: tuple[str, ...] = DEFAULT_STATIONS) -> DataFrame:
    """Normalised bulletin lines of the configured stations (exact names)."""
    accepted, _ = B.normalize_bulletin(_tables(spark, root, "bulletin_rows")["bulletin_rows"])
    return accepted.where(F.col("station").isin(*stations))


def stop_at_first_empty(spark: SparkSession, root: str) -> DataFrame:
    """Backfill fetches with their line counts; the first empty one and every later one are not kept."""
    return FJ.backfill_fetches(_tables(spark, root, "bulletin_rows")["bulletin_rows"])


def backfill_bulletins(spark: SparkSession, root: str) -> DataFrame:
    """The observation table after the bulletin backfill (first write wins, cut at the first empty window)."""
    rows = _tables(spark, root, "bulletin_rows")["bulletin_rows"]
    warehouse = _warehouse(spark, "bulletin-backfill")
    FJ.backfill_bulletins_job(spark, warehouse, rows)
    return _observation(spark, warehouse)


def refresh_bulletins(spark: SparkSession, root: str) -> DataFrame:
    """The backfilled table after adding the weekly refreshes without changing stored keys."""
    rows = _tables(spark, root, "bulletin_rows")["bulletin_rows"]
    warehouse = _warehouse(spark, "bulletin-refresh")
    FJ.backfill_bulletins_job(spark, warehouse, rows)
    FJ.refresh_bulletins_job(spark, warehouse, rows)
    return _observation(spark, warehouse)


def bulletin_missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per station, pollutant and month: stored keys, missing ones and those a later line could fill."""
    accepted, _ = B.normalize_bulletin(_tables(spark, root, "bulletin_rows")["bulletin_rows"])
    return FD.missing_report(accepted)


def plan_bulletin_windows(spark: SparkSession, root: str) -> DataFrame:
    """The bulletin request plan: 90-day backfill windows from the latest window end, and the refresh."""
    rows = _tables(spark, root, "bulletin_rows")["bulletin_rows"]
    bounds = rows.agg(F.max("window_end").alias("as_of"), F.min("window_start").alias("earliest"))
    return PL.bulletin_windows(bounds)


# ------------------------------------------------------------------ observations

def skip_empty_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every observation response marked usable or not, with the reason."""
    return O.skip_empty_responses(_tables(spark, root, "observation_responses")["observation_responses"])


def flatten_observations(spark: SparkSession, root: str) -> DataFrame:
    """One row per pair in each usable response's first data array."""
    return O.flatten_observations(_tables(spark, root, "observation_responses")["observation_responses"])


def label_datastreams(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Observation pairs with the station and pollutant of their datastream; uncatalogued ones are quarantined."""
    t = _tables(spark, root, "observation_responses", "datastreams")
    labelled, rejects = O.label_datastreams(O.flatten_pairs(t["observation_responses"]), t["datastreams"])
    _report(spark, "observation", rejects, warehouse)
    return labelled.select("fetch_seq", "pos", "datastream_id", "station", "pollutant", "phenomenon_time", "result")


DEFAULT_RANGE = (datetime(2024, 1, 1, tzinfo=timezone.utc), datetime(2024, 3, 1, tzinfo=timezone.utc))


def filter_time_range(spark: SparkSession, root: str, start: datetime = DEFAULT_RANGE[0],
                      end: datetime = DEFAULT_RANGE[1], inclusive_end: bool = False) -> DataFrame:
    """Labelled pairs whose interval ends strictly after ``start`` and before (or at) ``end``."""
    t = _tables(spark, root, "observation_responses", "datastreams")
    pairs, _ = O.observation_pairs(t["observation_responses"], t["datastreams"])
    upper = (F.col("ts") <= F.lit(end)) if inclusive_end else (F.col("ts") < F.lit(end))
    return pairs.where((F.col("ts") > F.lit(start)) & upper).select(
        "fetch_seq", "pos", "station", "pollutant", "ts", "value")


def upsert_observations(spark: SparkSession, root: str) -> DataFrame:
    """All observation pairs of both modes merged last-write-wins into an empty table."""
    t = _tables(spark, root, "observation_responses", "datastreams")
    pairs, _ = O.observation_pairs(t["observation_responses"], t["datastreams"])
    warehouse = _warehouse(spark, "upsert")
    FJ.upsert_observations_job(spark, warehouse, pairs)
    return _observation(spark, warehouse)


def backfill_observations(spark: SparkSession, root: str) -> DataFrame:
    """The observation table after the yearly backfill responses, last write wins."""
    t = _tables(spark, root, "observation_responses", "datastreams")
    warehouse = _warehouse(spark, "observation-backfill")
    FJ.backfill_observations_job(spark, warehouse, t["observation_responses"], t["datastreams"])
    return _observation(spark, warehouse)


def poll_observations(spark: SparkSession, root: str) -> DataFrame:
    """The backfilled table after the six-hourly polls, keeping values already stored."""
    t = _tables(spark, root, "observation_responses", "datastreams")
    warehouse = _warehouse(spark, "observation-poll")
    FJ.backfill_observations_job(spark, warehouse, t["observation_responses"], t["datastreams"])
    FJ.poll_observations_job(spark, warehouse, t["observation_responses"], t["datastreams"])
    return _observation(spark, warehouse)


def _deduplicated_pairs(t: dict[str, DataFrame]) -> DataFrame:
    pairs, _ = O.observation_pairs(t["observation_responses"], t["datastreams"])
    return pairs.groupBy("datastream_id", "ts").agg(F.max_by("value", F.struct("fetch_seq", "pos")).alias("value"))


def latest_observations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` newest observations of every datastream, newest first.

    The rank filter runs as a partial top-n in each task before the shuffle,
    so a datastream with many observations sends only ``n`` rows per task.
    """
    pairs = _deduplicated_pairs(_tables(spark, root, "observation_responses", "datastreams"))
    rank = F.row_number().over(Window.partitionBy("datastream_id").orderBy(F.desc("ts")))
    return pairs.withColumn("rank_no", rank).where(F.col("rank_no") <= n).select(
        "datastream_id", "ts", "value", F.col("rank_no").cast("int").alias("rank_no"))


def earliest_observations(spark: SparkSession, root: str, n: int = O.ROW_CAP) -> DataFrame:
    """The ``n`` oldest observations of every datastream in every calendar year, oldest first.

    A time exactly at New Year belongs to no year, as the service's strict
    bounds exclude it.
    """
    pairs = _deduplicated_pairs(_tables(spark, root, "observation_responses", "datastreams"))
    year_start = F.make_timestamp(F.year("ts"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    dated = pairs.where(F.col("ts") != year_start).withColumn("year", F.year("ts").cast("int"))
    rank = F.row_number().over(Window.partitionBy("datastream_id", "year").orderBy("ts"))
    return dated.withColumn("rank_no", rank).where(F.col("rank_no") <= n).select(
        "datastream_id", "year", "ts", "value", F.col("rank_no").cast("int").alias("rank_no"))


def observation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per datastream and year: distinct observation times, their span and contributing responses."""
    t = _tables(spark, root, "observation_responses", "datastreams")
    pairs, _ = O.observation_pairs(t["observation_responses"], t["datastreams"], require_result=False)
    return pairs.groupBy("datastream_id", F.year("ts").cast("int").alias("year")).agg(
        F.first("station").alias("station"), F.first("pollutant").alias("pollutant"),
        F.countDistinct("ts").alias("times"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.countDistinct("fetch_seq").alias("responses"))


def response_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per bulletin fetch and per observation response, zeros included, with the row-cap flag."""
    t = _tables(spark, root, "bulletin_rows", "observation_responses")
    bulletins = B.fetch_summary(t["bulletin_rows"]).select(
        F.lit("bulletin").alias("source"), "fetch_seq", F.col("lines").alias("row_count"), F.lit(False).alias("at_cap"))
    responses = O.response_rows(t["observation_responses"]).select(
        F.lit("observation").alias("source"), "fetch_seq", "row_count", "at_cap")
    return bulletins.unionByName(responses)


def plan_observation_windows(spark: SparkSession, root: str) -> DataFrame:
    """The observation backfill plan: every datastream times every year from 2018 begun by the latest fetch."""
    t = _tables(spark, root, "datastreams", "observation_responses")
    as_of = t["observation_responses"].agg(F.max("fetched_at").alias("as_of_ts"))
    return PL.observation_windows(t["datastreams"].crossJoin(as_of), F.col("as_of_ts"))


BULLETIN_BASE = "https://bulletin.invalid/csv"
OBSERVATION_BASE = "https://observation.invalid/v1.1"
# Numbers of the stations whose bulletins are asked for.
STATION_NUMBERS = "2,4,6,8,9,15,22,23"


def plan_feed_requests(spark: SparkSession, root: str, bulletin_base: str = BULLETIN_BASE,
                       observation_base: str = OBSERVATION_BASE, stations: str = STATION_NUMBERS) -> DataFrame:
    """Every request that both feeds need, backfills, refresh and polls, before any URL encoding."""
    catalogue = _tables(spark, root, "datastreams")["datastreams"]
    parts = [RQ.bulletin_requests(plan_bulletin_windows(spark, root), bulletin_base, stations),
             RQ.observation_backfill_requests(plan_observation_windows(spark, root), observation_base),
             RQ.observation_poll_requests(catalogue, observation_base)]
    return reduce(DataFrame.unionByName, [part.select(*RQ.REQUEST_COLUMNS) for part in parts])


# ------------------------------------------------------------------ combined table

def combine_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The single observation table built from both feeds, each under its own policy."""
    t = _tables(spark, root, "bulletin_rows", "observation_responses", "datastreams")
    warehouse = _warehouse(spark, "combined")
    FJ.combine_feeds_job(spark, warehouse, t)
    return _observation(spark, warehouse)


def _renamed_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    t = _tables(spark, root, "bulletin_rows", "observation_responses", "datastreams")
    warehouse = _warehouse(spark, name)
    FJ.combine_feeds_job(spark, warehouse, t)
    FJ.rename_pollutants_job(spark, warehouse)
    return _observation(spark, warehouse)


def rename_pollutants(spark: SparkSession, root: str) -> DataFrame:
    """The combined table with the four Italian pollutant names rewritten to acronyms."""
    return _renamed_table(spark, root, "renamed")


def daily_station_means(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean concentration per station and pollutant, missing values left out."""
    return FD.daily_means(_renamed_table(spark, root, "daily"))


def monthly_station_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate monthly median and 95th percentile per station and pollutant."""
    return FD.monthly_percentiles(_renamed_table(spark, root, "monthly"))


def station_exceedance_days(spark: SparkSession, root: str,
                            limits: dict[str, float] = FD.DAILY_LIMITS) -> DataFrame:
    """Days per station, pollutant and year whose daily mean exceeds the pollutant's 24-hour limit."""
    return FD.exceedance_days(daily_station_means(spark, root), limits)
