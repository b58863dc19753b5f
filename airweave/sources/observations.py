"""Observation service responses: usability, flattening and labelling.

A response body is ``{"value": [{"dataArray": [["start/end", result], ...]}]}``;
only the first ``value`` entry counts. Each pair becomes one row with its
1-based position, so the order a response listed its pairs in is kept for
the conflict rules. Broken bodies (not JSON, no value, empty data) give no
rows and never fail a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airweave.functions import json as J

# The service returns at most this many pairs per request, without paging.
ROW_CAP = 10_000


# value[0].dataArray as an array of variants, NULL when missing or not an array.
DATA_ARRAY = f"try_variant_get({J.parse_variant('body')}, '$.value[0].dataArray', 'array<variant>')"
# NULL for a usable response, else the first of: invalid json, no value, empty data.
RESPONSE_REASON = f"""CASE
  WHEN {J.parse_variant('body')} IS NULL THEN 'invalid json'
  WHEN coalesce(size(try_variant_get({J.parse_variant('body')}, '$.value', 'array<variant>')), 0) <= 0 THEN 'no value'
  WHEN coalesce(size({DATA_ARRAY}), 0) <= 0 THEN 'empty data'
END"""


def skip_empty_responses(responses: DataFrame) -> DataFrame:
    """Every response with ``usable`` and the reason it is not."""
    return responses.selectExpr("fetch_seq", "datastream_id", "mode", f"({RESPONSE_REASON}) IS NULL AS usable",
                                f"{RESPONSE_REASON} AS reason")


def flatten_pairs(responses: DataFrame) -> DataFrame:
    """One row per pair of each usable response.

    Columns: the response's own columns except ``body``, ``pos`` (1-based),
    ``phenomenon_time`` (the first item when it is a string), ``result`` (the
    second item as a double when it is a number) and ``result_exact``.
    """
    keep = [c for c in responses.columns if c != "body"]
    exploded = responses.selectExpr(*keep, f"posexplode({DATA_ARRAY}) AS (i, item)").selectExpr(
        *keep, "i", "try_variant_get(item, '$[0]', 'variant') AS item0", "try_variant_get(item, '$[1]', 'variant') AS item1")
    return exploded.selectExpr(
        *keep, "CAST(i + 1 AS BIGINT) AS pos", f"{J.string_value('item0')} AS phenomenon_time",
        f"{J.number_as_double('item1')} AS result", f"{J.number_as_decimal('item1')} AS result_exact")


def flatten_observations(responses: DataFrame) -> DataFrame:
    """``(fetch_seq, datastream_id, pos, phenomenon_time, result)`` for every pair."""
    return flatten_pairs(responses).select("fetch_seq", "datastream_id", "pos", "phenomenon_time", "result")


def label_datastreams(pairs: DataFrame, catalogue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attach station and pollutant through the datastream catalogue; uncatalogued pairs are rejected."""
    labels = catalogue.select("datastream_id", "station", "pollutant")
    joined = pairs.join(labels.withColumn("catalogued", F.lit(True)), "datastream_id", "left")
    labelled = joined.where(F.col("catalogued").isNotNull()).drop("catalogued")
    rejects = joined.where(F.col("catalogued").isNull()).select(
        "fetch_seq", "pos", "datastream_id", F.lit("uncatalogued datastream").alias("reason"))
    return labelled, rejects


# The instant after '/' in an ISO interval, rounded half up to a whole second.
INTERVAL_END = ("timestamp_seconds(floor((unix_micros(try_to_timestamp(get(split(phenomenon_time, '/'), 1))) "
                "+ 500000) / 1000000))")


def pair_reason(require_result: bool = True) -> str:
    """Why a pair cannot become an observation: no interval end, unreadable end, or no numeric result."""
    result_rule = "WHEN result IS NULL THEN 'no numeric result' " if require_result else ""
    return (f"CASE WHEN phenomenon_time IS NULL OR NOT contains(phenomenon_time, '/') THEN 'no interval end' "
            f"WHEN {INTERVAL_END} IS NULL THEN 'bad interval end' {result_rule}END")


def observation_pairs(responses: DataFrame, catalogue: DataFrame,
                      require_result: bool = True) -> tuple[DataFrame, DataFrame]:
    """Labelled pairs with ``ts`` and integer ``value``, and every rejected pair with its reason."""
    labelled, uncatalogued = label_datastreams(flatten_pairs(responses), catalogue)
    checked = labelled.withColumn("reason", J.col(pair_reason(require_result)))
    good = checked.where("reason IS NULL").selectExpr(
        *[c for c in labelled.columns], f"{INTERVAL_END} AS ts",
        "try_cast(round(result_exact, 0) AS BIGINT) AS value")
    rejects = checked.where("reason IS NOT NULL").select("fetch_seq", "pos", "datastream_id", "reason")
    return good, rejects.unionByName(uncatalogued)


def response_rows(responses: DataFrame) -> DataFrame:
    """Pairs per response (0 when unusable) and whether the service's row cap was hit."""
    count = f"CAST(greatest(coalesce(size({DATA_ARRAY}), 0), 0) AS BIGINT)"
    return responses.selectExpr("fetch_seq", "datastream_id", "mode", f"{count} AS row_count",
                                f"{count} = {ROW_CAP} AS at_cap")
