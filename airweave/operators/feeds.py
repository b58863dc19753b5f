"""Conflict policies and reports of the station observation table.

The table holds one value per (station, pollutant, ts), compared as exact
text. Bulletin loads and observation polls keep the **first** write of a
key; the yearly observation backfill keeps the **last**. Inside one batch,
"first" and "last" follow the delivery order ``(fetch_seq, pos)``. Every
policy is one aggregation on the key (partial aggregation before the
shuffle), never an arbitrary ``dropDuplicates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airweave.functions.joins import without_keys

KEY = ["station", "pollutant", "ts"]
ORDER = ["fetch_seq", "pos"]
MISSING = -1

# Italian pollutant names of the bulletin feed and the acronyms the observation feed uses.
POLLUTANT_ALIASES = {
    "Biossido di Azoto": "NO2",
    "Biossido Zolfo": "SO2",
    "Ozono": "O3",
    "Ossido di Carbonio": "CO",
}


def first_write_wins(rows: DataFrame, order: list[str] = ORDER) -> DataFrame:
    """One row per key holding its earliest delivery (value and the delivery's order columns)."""
    best = F.min_by(F.struct("value", *order), F.struct(*order))
    return rows.groupBy(*KEY).agg(best.alias("w")).select(*KEY, "w.*")


def last_write_wins(rows: DataFrame, order: list[str] = ORDER) -> DataFrame:
    """One row per key holding its latest delivery (value and the delivery's order columns)."""
    best = F.max_by(F.struct("value", *order), F.struct(*order))
    return rows.groupBy(*KEY).agg(best.alias("w")).select(*KEY, "w.*")


def with_month(rows: DataFrame) -> DataFrame:
    """Rows with the partition column ``month``, the first day of the UTC month of ``ts``.

    A stored table already carries it as its partition column and keeps it,
    so joins on ``month`` prune the partitions read.
    """
    if "month" in rows.columns:
        return rows
    return rows.withColumn("month", F.trunc(F.to_date("ts"), "month"))


def reduce_first(rows: DataFrame, origin: str) -> DataFrame:
    """A batch reduced first-write-wins, tagged with its origin and month."""
    return with_month(first_write_wins(rows)).withColumn("origin", F.lit(origin))


def reduce_last(rows: DataFrame, origin: str) -> DataFrame:
    """A batch reduced last-write-wins, tagged with its origin and month."""
    return with_month(last_write_wins(rows)).withColumn("origin", F.lit(origin))


def insert_new(table: DataFrame, rows: DataFrame, origin: str) -> DataFrame:
    """The rows a first-write-wins insert adds: keys absent from ``table``, earliest delivery each.

    Joining on the month as well lets partition pruning read only the months
    the batch falls in. Each row records its ``origin`` and delivery order.
    """
    batch = reduce_first(rows, origin)
    return without_keys(batch, with_month(table), ["month", *KEY])


def _touched(table: DataFrame, batch: DataFrame) -> DataFrame:
    months = batch.select("month").distinct()
    return with_month(table).join(months, "month", "left_semi")


def merge_last(table: DataFrame, batch: DataFrame) -> DataFrame:
    """The new contents of the months a :func:`reduce_last` batch touches; the batch's values win.

    Other months are neither read nor returned, so writing the result with
    dynamic partition overwrite leaves them as they are.
    """
    current = _touched(table, batch)
    kept = without_keys(current, batch, ["month", *KEY])
    return kept.unionByName(batch.select(*kept.columns))


def merge_first_polls(table: DataFrame, batch: DataFrame, origin: str = "poll") -> DataFrame:
    """The new contents of the months a :func:`reduce_first` poll batch touches.

    A key loaded before the polls keeps its value. Among poll deliveries of a
    key (stored or new) the smallest ``(fetch_seq, pos)`` wins, so the table
    is the same whichever batches the polls arrive in.
    """
    current = _touched(table, batch)
    both = current.unionByName(batch.select(*current.columns))
    rank = F.struct((F.col("origin") == F.lit(origin)).alias("later_load"), *[F.col(c) for c in ORDER])
    best = both.groupBy("month", *KEY).agg(F.min_by(F.struct("value", "origin", *ORDER), rank).alias("w"))
    return best.select("month", *KEY, "w.*").select(*current.columns)


def upsert(table: DataFrame, rows: DataFrame, origin: str) -> DataFrame:
    """A last-write-wins merge of raw deliveries: the new contents of the touched months."""
    return merge_last(table, reduce_last(rows, origin))


def merge_polls(table: DataFrame, rows: DataFrame, origin: str = "poll") -> DataFrame:
    """A first-write-wins merge of poll deliveries: the new contents of the touched months."""
    return merge_first_polls(table, reduce_first(rows, origin), origin)


def rename_pollutants(table: DataFrame, aliases: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Rewrite exact Italian names to acronyms; ``(renamed table, rows dropped by a collision)``.

    When a renamed row meets a row already holding the acronym for the same
    station and time, the acronym row stays. Renaming a renamed table
    changes nothing.
    """
    aliases = aliases or POLLUTANT_ALIASES
    mapping = F.create_map(*[F.lit(x) for pair in aliases.items() for x in pair])
    renamed = F.coalesce(F.element_at(mapping, F.col("pollutant")), F.col("pollutant"))
    carried = [c for c in table.columns if c not in KEY]
    tagged = table.select("station", renamed.alias("pollutant"), "ts", *carried,
                          F.col("pollutant").alias("original"),
                          F.coalesce(renamed != F.col("pollutant"), F.lit(False)).alias("was_renamed"))
    ranked = tagged.groupBy(*KEY).agg(
        F.min_by(F.struct(*carried), F.col("was_renamed")).alias("keep"),
        F.count(F.lit(1)).alias("rows"),
        F.collect_list(F.when(F.col("was_renamed"), F.struct("original", "value"))).alias("renamed_rows"),
    )
    result = ranked.select(*KEY, "keep.*")
    dropped = ranked.where((F.col("rows") > 1)).select(
        *KEY, F.explode("renamed_rows").alias("r")).select(
        "station", F.col("r.original").alias("pollutant"), "ts", F.col("r.value").alias("value"),
        F.lit("acronym row exists").alias("reason"))
    return result, dropped


def resolve_duplicates(lines: DataFrame) -> DataFrame:
    """Per key: first and last delivered value, number of deliveries and of different values."""
    order = F.struct(*ORDER)
    return lines.groupBy(*KEY).agg(
        F.min_by("value", order).alias("first_value"), F.max_by("value", order).alias("last_value"),
        F.count(F.lit(1)).alias("versions"), F.countDistinct("value").alias("distinct_values"),
    )


def missing_report(lines: DataFrame) -> DataFrame:
    """Per station, pollutant and month: stored keys, keys stored missing, and those a later line could fix.

    The stored value of a key is its first delivery; a later delivery (any
    other line of the key) with a real value could have filled a missing one.
    """
    per_key = lines.groupBy(*KEY).agg(
        F.min_by("value", F.struct(*ORDER)).alias("stored"),
        F.count(F.when(F.col("value") != MISSING, 1)).alias("real_values"),
    )
    missing = F.col("stored") == MISSING
    return with_month(per_key).groupBy("station", "pollutant", "month").agg(
        F.count(F.lit(1)).alias("keys"), F.count(F.when(missing, 1)).alias("missing"),
        F.count(F.when(missing & (F.col("real_values") > 0), 1)).alias("fixable"),
    )


# Default 24-hour limits per pollutant (WHO 2021 air-quality guideline levels,
# µg/m³ and mg/m³ for CO); O3 has only an 8-hour guideline, so it has no entry.
DAILY_LIMITS = {"PM2.5": 15.0, "PM10": 45.0, "NO2": 25.0, "SO2": 40.0, "CO": 4.0}


def exceedance_days(daily: DataFrame, limits: dict[str, float] = DAILY_LIMITS) -> DataFrame:
    """Per station, pollutant and year: days with a daily mean, days above the pollutant's limit.

    Input is ``daily_means`` (one row per station, pollutant and day). The
    limits are a map literal looked up per row, so no join is planned;
    pollutants without a limit are left out. The yearly groupBy runs over
    daily rows only, so its shuffle is bounded by stations x days.
    """
    pairs = [x for name, value in sorted(limits.items()) for x in (F.lit(name), F.lit(float(value)))]
    limit = F.try_element_at(F.create_map(*pairs), F.col("pollutant")) if pairs else F.lit(None).cast("double")
    above = F.col("mean_value") > F.col("limit_value")
    return (daily.withColumn("limit_value", limit).where(F.col("limit_value").isNotNull())
            .groupBy("station", "pollutant", F.year("day").alias("year"), "limit_value").agg(
                F.count("mean_value").alias("days"),
                F.count(F.when(above, 1)).alias("exceedance_days"),
                F.max("mean_value").alias("max_mean_value"),
                F.min(F.when(above, F.col("day"))).alias("first_exceedance")))


def daily_means(table: DataFrame) -> DataFrame:
    """Daily mean per station and pollutant over real values; hours with values and hours missing."""
    real = F.col("value") != MISSING
    return table.groupBy("station", "pollutant", F.to_date("ts").alias("day")).agg(
        F.avg(F.when(real, F.col("value"))).cast("double").alias("mean_value"),
        F.count(F.when(real, 1)).alias("hours"), F.count(F.when(~real, 1)).alias("missing"),
    )


def monthly_percentiles(table: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per station, pollutant and month over real values.

    ``percentile_approx`` merges per-task sketches, so a hot station costs
    one sketch per task, never a sort of all its values.
    """
    real = with_month(table.where(F.col("value") != MISSING))
    return real.groupBy("station", "pollutant", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("value").cast("double"), [0.5, 0.95], accuracy).alias("q"),
    ).select("station", "pollutant", "month", "n", F.col("q")[0].cast("double").alias("p50"),
             F.col("q")[1].cast("double").alias("p95"))
