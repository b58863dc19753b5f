"""Hourly bulletin lines: reading the landed CSV files and normalising each line.

A bulletin line carries station, pollutant, a ``YYYY-MM-DD`` date, an hour
``1``..``24`` (local clock, hour 24 meaning midnight), a value or ``n.d.``
and a unit. Normalising gives one (station, pollutant, ts, value) row per
readable line; everything else is rejected with a reason.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.functions.numeric import round_half_away

MISSING_TEXT = "n.d."
# Column names of the bulletin CSV header, mapped to the stored field names.
CSV_HEADER = {
    "Stazione": "stazione",
    "Inquinante": "inquinante",
    "Data": "data",
    "Ora": "ora",
    "Valore": "valore",
    "Unità di misura": "unita_di_misura",
}
BACKFILL_DAYS = 90
REFRESH_DAYS = 7


def bulletin_hour(ora: Column) -> Column:
    """The hour as an integer 1..24 (leading zeros allowed), else NULL."""
    hour = F.when(ora.rlike(r"^[0-9]+$"), ora.try_cast("int"))
    return F.when(hour.between(1, 24), hour)


def bulletin_date(data: Column) -> Column:
    return F.when(data.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(data, "yyyy-MM-dd"))


def bulletin_value(valore: Column, missing: int | None = -1) -> Column:
    """``n.d.`` as ``missing``; a decimal number rounded half away from zero; else NULL."""
    number = round_half_away(valore.try_cast("decimal(38,10)"))
    return F.when(valore == F.lit(MISSING_TEXT), F.lit(missing).cast("bigint")).otherwise(number)


def bulletin_ts(date: Column, hour: Column, tz: str = "UTC", hour24: str = "same_day") -> Column:
    """The instant of (date, hour) on the local clock of ``tz``.

    Hour 24 is midnight: of the same date by default, as the source feed is
    read, or of the next date with ``hour24='next_day'``.
    """
    day = F.when((hour == 24) & F.lit(hour24 == "next_day"), F.date_add(date, 1)).otherwise(date)
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), hour % 24, F.lit(0), F.lit(0),
                            F.lit(tz))


def normalize_bulletin(rows: DataFrame, tz: str = "UTC", hour24: str = "same_day",
                       missing: int | None = -1) -> tuple[DataFrame, DataFrame]:
    """Bulletin lines to ``(fetch_seq, pos, station, pollutant, ts, value)`` and rejected lines.

    Station and pollutant are kept exactly as given, missing ones too. Lines with pos 0 (a
    fetch that returned nothing) are not lines and are skipped.
    """
    lines = rows.where(F.col("pos") >= 1)
    hour = bulletin_hour(F.col("ora"))
    date = bulletin_date(F.col("data"))
    value = bulletin_value(F.col("valore"), missing)
    reason = (
        F.when(F.col("valore").isNull(), F.lit("missing value"))
        .when((F.col("valore") != F.lit(MISSING_TEXT)) & value.isNull(), F.lit("bad value"))
        .when(date.isNull(), F.lit("bad date"))
        .when(hour.isNull(), F.lit("bad hour"))
    )
    checked = lines.withColumn("reason", reason)
    accepted = checked.where(F.col("reason").isNull()).select(
        "fetch_seq", "pos", F.col("stazione").alias("station"), F.col("inquinante").alias("pollutant"),
        bulletin_ts(date, hour, tz, hour24).alias("ts"), value.alias("value"),
    )
    rejects = checked.where(F.col("reason").isNotNull()).select(
        "fetch_seq", "pos", "reason",
        F.concat_ws(",", F.coalesce("data", F.lit("")), F.coalesce("ora", F.lit("")),
                    F.coalesce("valore", F.lit(""))).alias("detail"),
    )
    return accepted, rejects


def _csv_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for seq, body in zip(batch["fetch_seq"], batch["body"]):
            records = csv.reader(io.StringIO(bytes(body).decode("cp1252", "replace"), newline=""))
            header = next(records, [])
            if not set(CSV_HEADER) <= set(header):
                rows.append((seq, None, *[None] * len(CSV_HEADER)))
                continue
            # One row in front tells that the answer was readable, whether or not lines follow.
            rows.append((seq, 0, *[None] * len(CSV_HEADER)))
            places = [header.index(name) for name in CSV_HEADER]
            lines = ([record[i] or None if i < len(record) else None for i in places] for record in records if record)
            rows += [(seq, pos, *line) for pos, line in enumerate(lines, 1)]
        yield pd.DataFrame(rows, columns=["fetch_seq", "pos", *CSV_HEADER.values()]).astype({"pos": "Int64"})


def parse_bulletin_answers(answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fetched CSV bodies (``fetch_seq, body``) as bulletin lines, and the answers that aren't bulletins.

    Lines are numbered by ``pos`` from 1, every field as text, empty ones NULL. Each readable
    answer also has a row with ``pos`` 0, so an answer without lines is still seen. An answer
    without the feed's header, such as an error page, is rejected.
    """
    schema = "fetch_seq BIGINT, pos BIGINT, " + ", ".join(f"{name} STRING" for name in CSV_HEADER.values())
    rows = answers.select("fetch_seq", "body").mapInPandas(_csv_records, schema).checkpoint(eager=True)
    unread = rows.where(F.col("pos").isNull()).select("fetch_seq", F.lit("not a bulletin").alias("reason"))
    return rows.where(F.col("pos").isNotNull()), unread


def fetch_summary(rows: DataFrame) -> DataFrame:
    """One row per fetch: its requested window, span in days and number of data lines."""
    return rows.groupBy("fetch_seq").agg(
        F.min("window_start").alias("window_start"), F.max("window_end").alias("window_end"),
        F.count(F.when(F.col("pos") >= 1, 1)).alias("lines"),
    ).withColumn("span_days", F.datediff("window_end", "window_start"))


def read_bulletin_csv(spark: SparkSession, path: str, encoding: str = "windows-1252") -> DataFrame:
    """Read landed bulletin CSV files: one row per data line, every field as text.

    Files are decoded from ``encoding`` (Windows-1252 needs the session's
    legacy charset flag, set by :func:`airweave.session.configure`). Fields
    are addressed by header name; empty fields are NULL and spaces are kept.
    ``fetch_seq`` comes from the file name (``<fetch_seq>.csv``) or from a
    ``fetch_seq=<n>`` folder. Multi-line parsing keeps every file in one task,
    in order, so ``pos`` is the record's place in its file.
    """
    raw = (
        spark.read.option("header", True).option("multiLine", True).option("encoding", encoding)
        .option("quote", '"').option("escape", '"').option("inferSchema", False)
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("file_path"))
    )
    named = raw.select(*[F.col(f"`{header}`").alias(name) for header, name in CSV_HEADER.items()],
                       *(["fetch_seq"] if "fetch_seq" in raw.columns else []), "file_path")
    if "fetch_seq" not in named.columns:
        named = named.withColumn("fetch_seq", F.regexp_extract("file_path", r"([0-9]+)\.csv$", 1).cast("bigint"))
    numbered = named.withColumn("row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    starts = numbered.groupBy("file_path").agg(F.min("row_id").alias("first_id"))
    return numbered.join(starts, "file_path").select(
        F.col("fetch_seq").cast("bigint").alias("fetch_seq"),
        (F.col("row_id") - F.col("first_id") + 1).alias("pos"),
        *CSV_HEADER.values(),
    )
