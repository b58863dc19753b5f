"""Packet ingest: headers, free attributes, binding to fitted sensors, readings.

A packet binds to the sensor versions fitted on its node **when it arrived**
(by ``seq``), whatever its device time. Each node's version history travels
with the node lookup as one small array, so a packet is checked against its
fitted slots and fanned out to readings inside the task that holds it: a bad
packet is rejected whole without a shuffle, and the hot node costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airweave.functions import json as J
from airweave.operators.registry import bindable_at_sql, node_id_sql, version_id_sql
from airweave.sources.messages import BODY_DETAIL, BODY_REASON, SLOT_PATTERN_SQL, with_body, without_replays
from airweave.sources.tables import saved

# Header keys that never go to the packet's free attributes (case-sensitive).
HEADER_KEYS = ["timestamp", "node_id", "P", "T", "RH"]

# Keys kept as free attributes: not a slot (prefix S or a slot suffix) and not a header key.
RESIDUAL_ATTRS = ("map_filter(m, (k, v) -> NOT (startswith(k, 'S') OR endswith(k, '_R1') OR endswith(k, '_R2') "
                  "OR endswith(k, '_Voltage') OR k IN (" + ", ".join(J.quote(k) for k in HEADER_KEYS) + ")))")

NODE_NAME = J.string_value(J.field("m", "node_id"))
# Device time: epoch milliseconds rounded half up to a whole second, UTC.
DEVICE_MS = J.number_as_decimal(J.field("m", "timestamp"), 6)
# First and last epoch millisecond of the years 1 to 9999; a time outside them is no device time.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_499
SENSOR_TS = (f"CASE WHEN device_ms BETWEEN {FIRST_MS} AND {LAST_MS} "
             f"THEN timestamp_seconds(floor((device_ms + 500) / 1000)) END")
HEADER_VALUES = {name: J.number_as_double(J.field("m", key)) for name, key in (("p", "P"), ("t", "T"), ("rh", "RH"))}
# Why a packet object has no usable header, or NULL.
HEADER_REASON = (f"CASE WHEN node_name IS NULL THEN 'missing key' "
                 f"WHEN device_ms IS NULL AND NOT {J.is_number(J.field('m', 'timestamp'))} THEN 'missing key' "
                 f"WHEN NOT ({J.has_key('m', 'P')} AND {J.has_key('m', 'T')} AND {J.has_key('m', 'RH')}) "
                 f"THEN 'missing key' WHEN ({SENSOR_TS}) IS NULL THEN 'bad timestamp' END")


# A node has up to eight slots. Their values are read from the body in one typed pass, which is far
# cheaper than a lookup and a cast for each; other slot numbers are looked up in the parsed object.
USUAL_SLOTS = range(1, 9)
NUMBERS = "from_json(body, '" + ", ".join(
    f"S{k}_{name} DOUBLE" for k in USUAL_SLOTS for name in ("R1", "R2", "Voltage")) + "')"
# Whole numbers of this size are exact as doubles; only bodies with others are read again for exact decimals.
EXACT_R2 = ("CASE WHEN exists(array(" + ", ".join(f"numbers.S{k}_R2" for k in USUAL_SLOTS)
            + "), x -> x <> floor(x) OR abs(x) >= 1e9) THEN from_json(body, '"
            + ", ".join(f"S{k}_R2 DECIMAL(38,10)" for k in USUAL_SLOTS) + "') END")
# Texts such as "NaN" would be read as doubles, so only finite values count.
_FINITE = "CASE WHEN abs({0}) < double('Infinity') THEN {0} END"
MEASURES = "array(" + ", ".join(
    f"named_struct('r1', {_FINITE.format(f'numbers.S{k}_R1')}, 'r2', {_FINITE.format(f'numbers.S{k}_R2')}, "
    f"'exact_r2', CASE WHEN exact IS NULL THEN CAST(numbers.S{k}_R2 AS DECIMAL(38,10)) ELSE exact.S{k}_R2 END, "
    f"'volt', {_FINITE.format(f'numbers.S{k}_Voltage')})" for k in USUAL_SLOTS) + ")"


def _looked_up(suffix: str) -> str:
    return f"element_at(m, concat('S', v.digits, '{suffix}'))"


OTHER_MEASURES = (f"named_struct('r1', {J.number_as_double(_looked_up('_R1'))}, 'r2', {J.number_as_double(_looked_up('_R2'))}, "
                  f"'exact_r2', {J.number_as_decimal(_looked_up('_R2'))}, 'volt', {J.number_as_double(_looked_up('_Voltage'))})")

# The fitted versions with their slot's values ``n``, each NULL unless a JSON number; r2 is also kept exact, for rounding.
SLOT_VALUES = ("transform(fitted, v -> named_struct('slot', v.slot, 'sensor_id', v.sensor_id, "
               "'sensor_description', v.description, "
               f"'n', CASE WHEN v.place > 0 THEN measures[v.place - 1] ELSE {OTHER_MEASURES} END))")

# Every fitted slot has numeric S{k}_R1, S{k}_R2 and S{k}_Voltage.
SLOTS_COMPLETE = "forall(slot_values, s -> s.n.r1 IS NOT NULL AND s.n.r2 IS NOT NULL AND s.n.volt IS NOT NULL)"

# First failing rule of packet ingest: invalid body, unknown node, missing key.
INGEST_REASON = (f"CASE WHEN body_reason IS NOT NULL THEN body_reason WHEN NOT known THEN 'unknown node' "
                 f"ELSE coalesce({HEADER_REASON}, CASE WHEN NOT {SLOTS_COMPLETE} THEN 'missing key' END) END")

# One struct per fitted slot: label as it ends, r1, r2 rounded half away from zero, volt.
READINGS = ("transform(slot_values, s -> named_struct('slot', s.slot, 'sensor_id', s.sensor_id, "
            "'sensor_description', s.sensor_description, 'r1', s.n.r1, "
            "'r2', try_cast(round(s.n.exact_r2, 0) AS BIGINT), 'volt', s.n.volt))")


# Logs in fewer partitions than this may be dealt out anew; larger ones are read in enough tasks anyway.
SMALL_LOG_PARTITIONS = 32


def spread(messages: DataFrame, log: DataFrame) -> DataFrame:
    """``messages`` of a small ``log`` dealt to all cores: a log of a single row group would be parsed by one task."""
    wanted = min(messages.sparkSession.sparkContext.defaultParallelism, SMALL_LOG_PARTITIONS)
    return messages if log.rdd.getNumPartitions() >= wanted else messages.repartition(wanted)


def packet_messages(messages: DataFrame) -> DataFrame:
    """Packet messages with the parsed body ``m``, ``measures`` of the usual slots, ``node_name`` and ``device_ms``.

    ``body_reason`` tells why a body can't be used. Each seq comes once.
    """
    log = messages.where(F.col("kind") == "packet")
    packets = with_body(spread(without_replays(log), log))
    return packets.selectExpr(
        "*", f"{NUMBERS} AS numbers", f"{BODY_REASON} AS body_reason",
        f"{NODE_NAME} AS node_name", f"{DEVICE_MS} AS device_ms",
    ).withColumn("exact", J.col(EXACT_R2)).withColumn("measures", J.col(MEASURES)).drop("numbers", "exact")


def extract_packet_headers(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each packet's node name, device time and P, T, RH, and the packets without them."""
    packets = saved(packet_messages(messages).selectExpr(
        "seq", "kind", f"coalesce(body_reason, {HEADER_REASON}) AS reason", "node_name",
        f"{SENSOR_TS} AS sensor_ts", "received_at AS insert_ts",
        *[f"{sql} AS {name}" for name, sql in HEADER_VALUES.items()],
        f"CASE WHEN body_reason IS NOT NULL THEN {BODY_DETAIL} "
        "ELSE 'node_id, timestamp, P, T or RH missing or timestamp out of range' END AS detail"), "packet-headers")
    good = packets.where("reason IS NULL").select("seq", "node_name", "sensor_ts", "insert_ts", *HEADER_VALUES)
    return good, packets.where("reason IS NOT NULL").select("seq", "kind", "reason", "detail")


def daily_uptime(messages: DataFrame, cadence_seconds: int = 10) -> DataFrame:
    """Per node and UTC day: received packets, filled send slots and their share of the day's slots.

    Every packet with a node name and a device time counts, once per seq
    (replays are copies). A slot is one ``cadence_seconds`` interval of
    device time; two packets in one slot fill it once. The first groupBy
    spreads a busy node over its slots; the second sees at most one row per
    slot of a day, so no task holds a node's packets.
    """
    per_day = 86400 // cadence_seconds
    seconds = F.unix_seconds(F.col("sensor_ts"))
    parsed = packet_messages(messages).selectExpr("node_name", f"{SENSOR_TS} AS sensor_ts")
    # A generator between parse and filter: below it, every condition would parse the body again.
    timed = parsed.selectExpr("inline(array(struct(node_name, sensor_ts)))").where(F.col("node_name").isNotNull() & F.col("sensor_ts").isNotNull())
    slots = timed.groupBy("node_name", F.to_date("sensor_ts").alias("day"),
                          F.floor(seconds / cadence_seconds).alias("slot")).agg(F.count(F.lit(1)).alias("packets"))
    return slots.groupBy("node_name", "day").agg(
        F.sum("packets").alias("packets"), F.count(F.lit(1)).alias("filled_slots"),
    ).select("node_name", "day", "packets", "filled_slots", F.lit(per_day).cast("bigint").alias("expected_slots"),
             (F.col("filled_slots") / F.lit(float(per_day))).alias("uptime"))


def node_lookup(nodes: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per named node: its id, when it became known and its version history.

    ``known_from`` is NULL for stored nodes (always known) and otherwise the
    seq of the first valid registration. The history array holds one node's
    versions, bounded by the replacements that node has had.
    """
    digits = f"regexp_extract(slot, {SLOT_PATTERN_SQL}, 1)"
    usual = ", ".join(f"'{k}'" for k in USUAL_SLOTS)
    history = versions.where("node_name IS NOT NULL").selectExpr(
        "node_name",
        f"named_struct('slot', slot, 'digits', {digits}, 'place', array_position(array({usual}), {digits}), "
        f"'sensor_id', {version_id_sql()}, 'stored_id', stored_id, 'valid_from_seq', valid_from_seq, "
        "'valid_to_seq', valid_to_seq, 'active', active, 'description', description) AS v",
    ).groupBy("node_name").agg(F.collect_list("v").alias("versions"))
    named = nodes.where("node_name IS NOT NULL").selectExpr(
        "node_name", f"{node_id_sql()} AS node_id", "CASE WHEN stored_id IS NULL THEN first_seq END AS known_from")
    return named.dropDuplicates(["node_name"]).join(history, "node_name", "left")


def bind_packets(packets: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach node id, known flag and the versions fitted at each packet's seq."""
    return packets.join(lookup, "node_name", "left").selectExpr(
        "*", "node_id IS NOT NULL AND (known_from IS NULL OR known_from < seq) AS known",
        f"filter(coalesce(versions, array()), v -> {bindable_at_sql('seq', 'v')}) AS fitted",
    ).drop("versions").withColumn("slot_values", J.col(SLOT_VALUES))


def ingest_table(messages: DataFrame, nodes: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per packet seq: its ``reason`` (NULL when accepted), header fields and readings.

    ``nodes`` and ``versions`` are the registry after the whole message log;
    a version's validity range on ``seq`` decides which packets it receives,
    and its label is the one it ends with. ``readings`` holds one struct per
    fitted slot of an accepted packet. Materialise this once and split it
    with :func:`split_ingest`.
    """
    lookup = saved(node_lookup(nodes, versions), "node-lookup")
    return judge_packets(bind_packets(packet_messages(messages), lookup))


def judge_packets(bound: DataFrame) -> DataFrame:
    """Bound packets with their ``reason`` and, when accepted, their header fields and readings."""
    accepted = "reason IS NULL"
    return bound.withColumn("reason", J.col(INGEST_REASON)).selectExpr(
        "seq", "kind", "node_id", "node_name", "received_at", "reason",
        f"CASE WHEN body_reason IS NOT NULL THEN {BODY_DETAIL} END AS detail",
        f"CASE WHEN {accepted} THEN {SENSOR_TS} END AS sensor_ts",
        f"CASE WHEN {accepted} THEN to_json({RESIDUAL_ATTRS}) END AS attrs",
        *[f"CASE WHEN {accepted} THEN {sql} END AS {name}" for name, sql in HEADER_VALUES.items()],
        f"CASE WHEN {accepted} THEN {READINGS} END AS readings",
    )


def recover_table(messages: DataFrame, nodes: DataFrame, versions: DataFrame) -> DataFrame:
    """Packets that came before their node was registered, judged as if they had come right after.

    Same columns as :func:`ingest_table`. The fitted slots are those that the node's first valid
    registration lists.
    """
    later = saved(node_lookup(nodes, versions).where("known_from IS NOT NULL"), "late-nodes")
    # A generator between parse and join: below it, the join's conditions would parse each body again.
    packets = packet_messages(messages).selectExpr("inline(array(struct(*)))")
    early = packets.join(later, "node_name").where("seq < known_from").selectExpr(
        "*", "true AS known", "filter(coalesce(versions, array()), v -> v.valid_from_seq = known_from) AS fitted",
    ).withColumn("slot_values", J.col(SLOT_VALUES))
    return judge_packets(early)


def split_ingest(table: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(headers, readings, rejects)`` of an :func:`ingest_table`."""
    accepted = table.where("reason IS NULL")
    headers = accepted.selectExpr("seq AS id", "node_id", "node_name", "received_at AS insert_ts", "sensor_ts",
                                  "attrs", "p", "t", "rh")
    readings = accepted.selectExpr("seq AS packet_id", "node_name", "sensor_ts", "explode(readings) AS r") \
        .selectExpr("packet_id", "node_name", "sensor_ts", "r.*")
    rejects = table.where("reason IS NOT NULL").select("seq", "kind", "node_name", "reason", "detail")
    return headers, readings, rejects


def ingest(messages: DataFrame, nodes: DataFrame, versions: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Packets -> ``(headers, readings, rejects)`` against the registry history (headers keyed ``id = seq``)."""
    return split_ingest(ingest_table(messages, nodes, versions))
