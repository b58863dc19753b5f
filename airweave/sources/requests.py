"""What the two station feeds are asked: addresses and query options, one row per request.

The bulletin service takes a range of dates and station numbers in the path
and answers with CSV. The observation service takes one datastream in the path
and query options that select, filter, order and limit its pairs. Requests are
data, so a plan can be read, filtered and compared before anything is fetched;
:func:`with_url` turns its rows into the addresses to fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airweave.sources.observations import ROW_CAP

# A poll asks for so many of the newest pairs.
POLL_ROWS = 10
# Query options of the observation service, by the column that holds them.
OPTIONS = {"result_format": "$resultFormat", "selected": "$select", "order_by": "$orderby", "filter": "$filter",
           "top": "$top"}
REQUEST_COLUMNS = ["feed", "mode", "address", *OPTIONS]

_INSTANT = "date_format({}, \"yyyy-MM-dd'T'HH:mm:ss'Z'\")"


def bulletin_requests(windows: DataFrame, base: str, stations: str) -> DataFrame:
    """One request per bulletin window (``kind, window_start, window_end``), with the window's own columns."""
    address = F.concat_ws("/", F.lit(base), F.concat_ws(",", F.col("window_start").cast("string"),
                                                        F.col("window_end").cast("string")), F.lit(stations))
    return windows.select(
        "*", F.lit("bulletin").alias("feed"), F.col("kind").alias("mode"), address.alias("address"),
        *[F.lit(None).cast("int" if name == "top" else "string").alias(name) for name in OPTIONS])


def _observation_requests(rows: DataFrame, base: str, mode: str, direction: str, condition: str, top: int) -> DataFrame:
    return rows.select(
        "*", F.lit("observation").alias("feed"), F.lit(mode).alias("mode"),
        F.concat(F.lit(f"{base}/Datastreams("), F.col("datastream_id").cast("string"), F.lit(")/Observations"))
        .alias("address"),
        F.lit("dataArray").alias("result_format"), F.lit("phenomenonTime, result").alias("selected"),
        F.lit(f"phenomenonTime {direction}").alias("order_by"), F.expr(condition).alias("filter"),
        F.lit(top).cast("int").alias("top"))


def observation_backfill_requests(windows: DataFrame, base: str) -> DataFrame:
    """One request per datastream window: its oldest pairs strictly between the bounds."""
    condition = (f"concat('(phenomenonTime gt ', {_INSTANT.format('window_start')}, ') and (phenomenonTime lt ', "
                 f"{_INSTANT.format('window_end')}, ')')")
    return _observation_requests(windows, base, "backfill", "asc", condition, ROW_CAP)


def observation_poll_requests(catalogue: DataFrame, base: str) -> DataFrame:
    """One request per catalogued datastream: its newest pairs."""
    return _observation_requests(catalogue, base, "poll", "desc", "CAST(NULL AS STRING)", POLL_ROWS)


def with_url(requests: DataFrame) -> DataFrame:
    """``requests`` with ``url``: the address and those query options that are set, URL-encoded."""
    options = [F.when(F.col(name).isNotNull(),
                      F.concat(F.lit(f"{option}="), F.url_encode(F.col(name).cast("string"))))
               for name, option in OPTIONS.items()]
    query = F.concat_ws("&", *options)
    return requests.withColumn("url", F.concat("address", F.when(query != "", F.concat(F.lit("?"), query))
                                               .otherwise(F.lit(""))))
