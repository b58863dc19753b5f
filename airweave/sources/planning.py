"""Request plans for the two feeds, built as DataFrames.

Bulletins are requested in 90-day windows going back from ``as_of``,
newest first, neighbours sharing a boundary date, plus one 7-day refresh
window. Observations are requested per datastream and calendar year from
2018. The bounds live in the plan, so the services filter before sending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airweave.sources.bulletins import BACKFILL_DAYS, REFRESH_DAYS

FIRST_OBSERVATION_YEAR = 2018


def bulletin_windows(bounds: DataFrame, days: int = BACKFILL_DAYS, refresh_days: int = REFRESH_DAYS) -> DataFrame:
    """Backfill and refresh windows from a one-row ``(as_of, earliest)`` DataFrame.

    Backfill window ``i`` is ``[as_of - days*(i+1), as_of - days*i]`` for
    every ``i`` whose end is after ``earliest``; the refresh window is
    ``[as_of - refresh_days, as_of]``.
    """
    span = F.datediff("as_of", "earliest")
    backfill = bounds.select(
        "as_of", F.explode(F.sequence(F.lit(0), F.greatest(F.floor(span / days).cast("int"), F.lit(0)))).alias("i"),
        span.alias("span"),
    ).where(F.col("i") * days < F.col("span")).select(
        F.lit("backfill").alias("kind"), F.col("i").cast("int").alias("i"),
        F.date_sub("as_of", (F.col("i") + 1) * days).alias("window_start"),
        F.date_sub("as_of", F.col("i") * days).alias("window_end"),
    )
    refresh = bounds.select(F.lit("refresh").alias("kind"), F.lit(0).alias("i"),
                            F.date_sub("as_of", refresh_days).alias("window_start"),
                            F.col("as_of").alias("window_end"))
    return backfill.unionByName(refresh)


def observation_windows(catalogue: DataFrame, as_of: Column, first_year: int = FIRST_OBSERVATION_YEAR) -> DataFrame:
    """Every catalogued datastream times every calendar year from ``first_year`` begun before ``as_of``.

    ``as_of`` is a column of a one-row frame joined in by the caller, or a
    literal timestamp.
    """
    years = F.explode(F.sequence(F.lit(first_year), F.year(as_of)))
    planned = catalogue.select("datastream_id", "station", "pollutant", as_of.alias("as_of"), years.alias("y"))
    start = F.make_timestamp(F.col("y"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    end = F.make_timestamp(F.col("y") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return planned.where(start < F.col("as_of")).select(
        "datastream_id", "station", "pollutant", start.alias("window_start"), end.alias("window_end"))
