"""Queries over the device message log and the stored sensor tables.

Each function takes a session and the folder holding the tables and returns
a DataFrame. Jobs that write tables do so in a fresh folder under the
session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airweave.functions import json as J
from airweave.operators import calibration as C
from airweave.operators import neighbours as N
from airweave.operators import packets as P
from airweave.operators import readings as RD
from airweave.operators import registry as R
from airweave.operators import validation as V
from airweave.plans import device_jobs as D
from airweave.plans.warehouse import Warehouse, append_new, quarantine
from airweave.plans.warehouse import create_tables as create_tables_at
from airweave.session import checkpoint_root, configure, work_dir
from airweave.sources import messages as M
from airweave.sources.tables import saved, scan_tables

STORED = ("node_registry", "sensor_versions", "packet_headers", "packet_readings")


def _tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    configure(spark)
    checkpoint_root(spark)
    return scan_tables(spark, root, *names)


def _report(spark: SparkSession, source: str, rejects: DataFrame, warehouse: Warehouse | None) -> None:
    """Write rejected messages with their reason to the quarantine of ``warehouse``, or of a new one."""
    quarantine(spark, warehouse or Warehouse(work_dir(spark, "rejects")), source, rejects, "seq")


# ------------------------------------------------------------------ stored tables

def readings_detail(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored reading with node and sensor labels and the packet's measures, by time."""
    t = _tables(spark, root, *STORED)
    return RD.readings_detail(t["packet_readings"], t["packet_headers"], t["sensor_versions"], t["node_registry"])


def readings_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means of the reading and packet measures per node and sensor labels."""
    t = _tables(spark, root, *STORED)
    return RD.readings_hourly(t["packet_readings"], t["packet_headers"], t["sensor_versions"], t["node_registry"])


def sensor_signal_drift(spark: SparkSession, root: str, baseline_days: int = 7) -> DataFrame:
    """Per sensor version and day, mean signal resistance against the version's first full week."""
    t = _tables(spark, root, "packet_headers", "packet_readings")
    return RD.signal_drift(t["packet_readings"], t["packet_headers"], baseline_days)


def sensor_drift_alerts(spark: SparkSession, root: str, band: float = 0.2, min_days: int = 3) -> DataFrame:
    """Sensor versions whose relative signal stays outside a band for several consecutive days."""
    return RD.drift_alerts(sensor_signal_drift(spark, root), band, min_days)


def extract_attrs(spark: SparkSession, root: str) -> DataFrame:
    """The eleven environment measures of every stored packet as numbers."""
    return RD.extract_attrs(_tables(spark, root, "packet_headers")["packet_headers"])


def join_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every stored reading with its packet time, node labels and sensor labels."""
    t = _tables(spark, root, *STORED)
    return RD.join_readings(t["packet_readings"], t["packet_headers"], t["sensor_versions"], t["node_registry"])


def order_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Stored packets with their 1-based place in device-time order, missing times last."""
    return RD.order_by_time(_tables(spark, root, "packet_headers")["packet_headers"])


def active_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Sensors currently fitted according to the stored registry."""
    t = _tables(spark, root, "sensor_versions", "node_registry")
    return V.active_sensors(t["sensor_versions"], t["node_registry"])


def node_geography(spark: SparkSession, root: str) -> DataFrame:
    """Each stored node's point, longitude first, SRID 4326, with its WKT text."""
    return V.node_geography(_tables(spark, root, "node_registry")["node_registry"])


def check_required(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows with NULL in a column the schema declares NOT NULL."""
    return V.check_required(_tables(spark, root, *STORED))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one stored row."""
    return V.check_unique(_tables(spark, root, *STORED))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows whose referenced parent row is missing."""
    return V.check_references(_tables(spark, root, *STORED))


# ------------------------------------------------------------------ packet messages

def parse_packets(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Packet messages decoded into one row per top-level key; the others are quarantined."""
    fields, rejects = M.parse_packets(_tables(spark, root, "device_messages")["device_messages"])
    _report(spark, "packet", rejects, warehouse)
    return fields


def extract_packet_headers(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Node name, device time and P, T, RH of every readable packet; the others are quarantined."""
    headers, rejects = P.extract_packet_headers(_tables(spark, root, "device_messages")["device_messages"])
    _report(spark, "packet", rejects, warehouse)
    return headers


def residual_attrs(spark: SparkSession, root: str) -> DataFrame:
    """The free attributes of every packet whose body is a JSON object."""
    packets = P.packet_messages(_tables(spark, root, "device_messages")["device_messages"])
    attrs = packets.selectExpr(
        "seq", f"to_json({P.RESIDUAL_ATTRS}) AS attrs", f"CAST(size({P.RESIDUAL_ATTRS}) AS INT) AS key_count")
    # A generator between parse and filter: below it, the condition would parse the body again.
    return attrs.selectExpr("inline(array(struct(*)))").where("attrs IS NOT NULL")


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Packet bodies delivered more than once, replayed under one seq or resent under new ones.

    A first pass counts deliveries per 64-bit hash of the body, shuffling
    only (hash, seq); the exact grouping by body text then runs on the few
    rows whose hash repeats.
    """
    rows = _tables(spark, root, "device_messages")["device_messages"].where(
        (F.col("kind") == "packet") & F.col("body").isNotNull()).withColumn("h", F.xxhash64("body"))
    repeated = rows.groupBy("h").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("h")
    candidates = rows.join(repeated, "h", "left_semi")
    grouped = candidates.groupBy("h", "body").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("seq").alias("distinct_seqs"))
    return grouped.where("deliveries > 1").select(
        "first_seq", J.col(J.string_value(J.field(J.parse_object("body"), "node_id"))).alias("node_name"),
        "deliveries", "distinct_seqs")


def approx_active_nodes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reporting nodes per UTC day (HyperLogLog++, 1% rsd) and exact packet rows."""
    rows = _tables(spark, root, "device_messages")["device_messages"].where(F.col("kind") == "packet")
    parsed = rows.selectExpr(f"{J.parse_object('body')} AS m").selectExpr(
        f"{J.string_value(J.field('m', 'node_id'))} AS node", f"{J.number_as_decimal(J.field('m', 'timestamp'), 6)} AS ms")
    # A generator between parse and filter: below it, every condition would parse the body again.
    once = parsed.selectExpr("inline(array(struct(node, ms)))")
    usable = once.where(F.col("node").isNotNull() & F.col("ms").between(P.FIRST_MS, P.LAST_MS))
    day = F.to_date(F.timestamp_seconds(F.floor(F.col("ms") / 1000)))
    return usable.groupBy(day.alias("day")).agg(
        F.approx_count_distinct("node", 0.01).alias("nodes"), F.count(F.lit(1)).alias("packets"))


def node_uptime_daily(spark: SparkSession, root: str, cadence_seconds: int = 10) -> DataFrame:
    """Share of each node's expected send slots per UTC day that a packet filled, replays removed."""
    return P.daily_uptime(_tables(spark, root, "device_messages")["device_messages"], cadence_seconds)


# ------------------------------------------------------------------ registry

def parse_control_messages(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Registration and replacement messages with typed fields; unreadable ones are quarantined."""
    accepted, rejects = M.parse_control_messages(_tables(spark, root, "device_messages")["device_messages"])
    _report(spark, "control", rejects, warehouse)
    return accepted


def unpivot_slots(spark: SparkSession, root: str) -> DataFrame:
    """One row per slot listed in a registration or replacement."""
    return M.unpivot_slots(_tables(spark, root, "device_messages")["device_messages"])


def check_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Registration coordinates rounded to the node table's precision and checked against its ranges."""
    control = M.parse_control(_tables(spark, root, "device_messages")["device_messages"])
    regs = control.where("kind = 'register' AND m IS NOT NULL")
    rounded = regs.selectExpr("seq", "node_name", f"{V.round_coordinate_sql('lat_exact', 9)} AS lat4",
                              f"{V.round_coordinate_sql('lon_exact', 9)} AS lon4",
                              f"{V.round_coordinate_sql('lat_exact', 38)} AS lat_wide",
                              f"{V.round_coordinate_sql('lon_exact', 38)} AS lon_wide")
    reason = V.coordinate_reason_sql("lat_wide", "lon_wide")
    return rounded.selectExpr("seq", "node_name", "lat4", "lon4", f"({reason}) IS NULL AS ok", f"{reason} AS reason")


def _registry_after(t: dict[str, DataFrame], messages: DataFrame,
                    kinds: tuple[str, ...] = ("register", "replace")):
    nodes0 = R.initial_nodes(t["node_registry"])
    versions0 = R.initial_versions(t["sensor_versions"], t["node_registry"])
    # Control messages are few; materialised once, they feed every later step.
    validated = R.validate_batch(nodes0, messages, kinds).checkpoint(eager=True)
    nodes, versions = R.apply_validated(nodes0, versions0, validated, kinds)
    return nodes, versions, R.control_rejects(validated), validated


def _registry_job(spark: SparkSession, root: str, kinds: tuple[str, ...]):
    t = _tables(spark, root, "device_messages", "node_registry", "sensor_versions")
    warehouse = Warehouse(work_dir(spark, "registry"))
    D.seed_registry(spark, warehouse, t["node_registry"], t["sensor_versions"])
    D.apply_registry_job(spark, warehouse, t["device_messages"], kinds)
    return D.read_registry(spark, warehouse)


def _history_columns(versions: DataFrame, with_end: bool = True) -> DataFrame:
    columns = ["node_name", "slot", "stored_id", "valid_from_seq"] + (["valid_to_seq"] if with_end else [])
    return versions.select(*columns, "description", "active", "attrs")


def upsert_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The node table after applying valid registrations by exact name, written and read back."""
    nodes, _ = _registry_job(spark, root, ("register",))
    return nodes.select("node_name", "stored_id", "description", "active", "lat", "lon", "attrs",
                        "first_seq", "last_seq")


def upsert_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Sensor versions after the slot lists of registrations (in-place relabel or first fit)."""
    _, versions = _registry_job(spark, root, ("register",))
    return _history_columns(versions, with_end=False)


def replace_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Sensor versions after replacements (retire the fitted version, fit a stamped new one)."""
    _, versions = _registry_job(spark, root, ("replace",))
    return _history_columns(versions)


def apply_registry(spark: SparkSession, root: str) -> DataFrame:
    """Every sensor version after the whole control log, from the written registry."""
    _, versions = _registry_job(spark, root, ("register", "replace"))
    return _history_columns(versions)


def sensors_to_retire(spark: SparkSession, root: str) -> DataFrame:
    """For each replacement, the stored active sensors of its node in the slots it lists."""
    t = _tables(spark, root, "device_messages", "node_registry", "sensor_versions")
    control = M.parse_control(t["device_messages"])
    slots = control.where((F.col("kind") == "replace") & F.col("m").isNotNull()).select(
        "seq", "node_name", F.explode("slots.slot").alias("slot"))
    nodes = t["node_registry"].where(F.col("node_name").isNotNull()).select(
        F.col("id").alias("node_id"), "node_name")
    fitted = t["sensor_versions"].where(F.col("active") == F.lit(True)).select(
        "node_id", F.col("name").alias("slot"), F.col("id").alias("sensor_id"), "description")
    return slots.join(nodes, "node_name").join(fitted, ["node_id", "slot"]).select(
        "seq", "node_name", "sensor_id", "slot", "description")


def resolve_nodes(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Each packet's node looked up by exact name, and whether it is known at the packet's seq.

    Packets of nodes that aren't are also quarantined.
    """
    t = _tables(spark, root, "device_messages", "node_registry")
    # Written before it is filtered: below the parse, every condition would parse the body again.
    packets = saved(P.packet_messages(t["device_messages"]).selectExpr(
        "seq", "node_name", "body_reason"), "packet-nodes").where("body_reason IS NULL")
    nodes0 = R.initial_nodes(t["node_registry"])
    validated = R.validate_control(M.parse_control(t["device_messages"]), nodes0, ("register",))
    first_valid = validated.where(F.col("reason").isNull()).groupBy("node_name").agg(
        F.min("seq").alias("registered_from"))
    stored = t["node_registry"].where(F.col("node_name").isNotNull()).groupBy("node_name").agg(
        F.min("id").alias("stored_id"))
    lookup = stored.join(first_valid, "node_name", "full")
    out = packets.join(saved(lookup, "known-nodes"), "node_name", "left")
    known = F.col("stored_id").isNotNull() | F.coalesce(F.col("registered_from") < F.col("seq"), F.lit(False))
    resolved = out.select("seq", "node_name", "stored_id", known.alias("known"))
    _report(spark, "packet", resolved.where("NOT known").select(
        "seq", F.lit("unknown node").alias("reason"), F.col("node_name").alias("detail")), warehouse)
    return resolved


def _bound_packets(t: dict[str, DataFrame], *columns: str) -> DataFrame:
    """``columns`` of the packets of known nodes, each bound to the sensor versions fitted at its seq."""
    nodes, versions, _, _ = _registry_after(t, t["device_messages"])
    lookup = saved(P.node_lookup(nodes, versions), "node-lookup")
    bound = P.bind_packets(P.packet_messages(t["device_messages"]), lookup).selectExpr("known", *columns)
    # Written before it is filtered and used: every condition and every use would parse the bodies again.
    return saved(bound, "bound-packets").where("known").drop("known")


def bind_active_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Each packet of a known node fanned out to the versions fitted at its seq."""
    t = _tables(spark, root, "device_messages", "node_registry", "sensor_versions")
    bound = _bound_packets(t, "seq", "node_name", "fitted")
    return bound.selectExpr("seq", "node_name", "explode(fitted) AS v").selectExpr(
        "seq", "node_name", "v.slot AS slot", "v.stored_id AS stored_id", "v.valid_from_seq AS valid_from_seq")


def unpivot_readings(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One reading per fitted slot of each bound packet; packets missing a fitted slot's values are quarantined."""
    t = _tables(spark, root, "device_messages", "node_registry", "sensor_versions")
    bound = _bound_packets(t, "seq", f"CASE WHEN {P.SLOTS_COMPLETE} THEN {P.READINGS} END AS readings")
    _report(spark, "packet", bound.where("readings IS NULL").select("seq", F.lit("missing key").alias("reason")), warehouse)
    return bound.selectExpr("seq", "explode(readings) AS r").selectExpr(
        "seq", "r.slot AS slot", "r.r1 AS r1", "r.r2 AS r2", "r.volt AS volt")


def _ingested(t: dict[str, DataFrame]):
    nodes, versions, _, validated = _registry_after(t, t["device_messages"])
    nodes = nodes.checkpoint(eager=True)
    versions = versions.checkpoint(eager=True)
    headers, readings, rejects = P.ingest(t["device_messages"], nodes, versions)
    return nodes, versions, headers, readings, rejects, validated


def _log_job(spark: SparkSession, root: str, t: dict[str, DataFrame]):
    warehouse = Warehouse(work_dir(spark, "device-log"))
    D.seed_registry(spark, warehouse, t["node_registry"], t["sensor_versions"])
    D.message_log_job(spark, warehouse, t["device_messages"])
    return warehouse


def ingest_packets(spark: SparkSession, root: str) -> DataFrame:
    """Readings of accepted packets, one per fitted slot, from the written packet tables."""
    t = _tables(spark, root, "device_messages", "node_registry", "sensor_versions")
    warehouse = _log_job(spark, root, t)
    return _ingest_output(spark, warehouse)


def _ingest_output(spark: SparkSession, warehouse) -> DataFrame:
    readings = warehouse.read(spark, "packet_data")
    packets = warehouse.read(spark, "packet").select(F.col("id").alias("packet_id"), "node_id", "sensor_ts")
    sensors = warehouse.read(spark, "sensor").select(
        F.col("id").alias("sensor_id"), F.col("name").alias("slot"), F.col("description").alias("sensor_description"))
    nodes = warehouse.read(spark, "node").select(F.col("id").alias("node_id"), "node_name")
    return readings.join(packets, "packet_id").join(sensors, "sensor_id", "left").join(nodes, "node_id", "left").select(
        F.col("packet_id").alias("seq"), "node_name", "sensor_ts", "slot", "sensor_description", "r1", "r2", "volt")


def recover_early_packets(spark: SparkSession, root: str) -> DataFrame:
    """Readings of packets that came before their node was registered, from the tables they were added to."""
    t = _tables(spark, root, "device_messages", "node_registry", "sensor_versions")
    warehouse = Warehouse(work_dir(spark, "early-packets"))
    D.seed_registry(spark, warehouse, t["node_registry"], t["sensor_versions"])
    D.apply_registry_job(spark, warehouse, t["device_messages"])
    # Twice: the second run finds every recovered packet stored.
    for _ in range(2):
        D.recover_packets_job(spark, warehouse, t["device_messages"])
    first = warehouse.read(spark, "node").select("node_name", F.col("first_seq").alias("registered_seq"))
    return _ingest_output(spark, warehouse).join(first, "node_name").select(
        "seq", "node_name", "registered_seq", "sensor_ts", "slot", "sensor_description", "r1", "r2", "volt")


def append_packets(spark: SparkSession, root: str) -> DataFrame:
    """The packet table after appending accepted deliveries to the stored headers."""
    t = _tables(spark, root, "device_messages", *STORED)
    warehouse = Warehouse(work_dir(spark, "packets"))
    stored = t["packet_headers"].withColumn("sensor_date", F.to_date("sensor_ts"))
    append_new(spark, warehouse, "packet", stored, ["id"])
    D.seed_registry(spark, warehouse, t["node_registry"], t["sensor_versions"])
    D.apply_registry_job(spark, warehouse, t["device_messages"])
    D.ingest_packets_job(spark, warehouse, t["device_messages"])
    names = t["node_registry"].select(F.col("id").alias("node_id"), "node_name").unionByName(
        warehouse.read(spark, "node").where(F.col("stored_id").isNull()).select(F.col("id").alias("node_id"),
                                                                                "node_name"))
    return warehouse.read(spark, "packet").join(names, "node_id", "left").select(
        "id", "node_name", "sensor_ts", "insert_ts", "p", "t", "rh", "attrs")


def upsert_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings plus the new ones, one row per (packet, slot); the newer row wins."""
    t = _tables(spark, root, "device_messages", *STORED)
    warehouse = _log_job(spark, root, t)
    slots = warehouse.read(spark, "sensor").select(F.col("id").alias("sensor_id"), F.col("name").alias("slot"))
    dates = t["packet_headers"].select(F.col("id").alias("packet_id"), F.to_date("sensor_ts").alias("sensor_date"))
    stored = t["packet_readings"].join(dates, "packet_id", "left").join(slots, "sensor_id", "left")
    D.keep_older_readings(warehouse, stored, warehouse.read(spark, "packet_data").join(slots, "sensor_id"))
    return warehouse.read(spark, "packet_data").join(slots, "sensor_id", "left").select(
        "packet_id", "slot", "r1", "r2", "volt")


def late_packets(spark: SparkSession, root: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Accepted packets that arrived more than ``max_lag_seconds`` after their device time."""
    t = _tables(spark, root, "device_messages", "node_registry", "sensor_versions")
    _, _, headers, _, _, _ = _ingested(t)
    lag = (F.unix_micros("insert_ts") - F.unix_micros("sensor_ts")) / F.lit(1_000_000.0)
    return headers.select(F.col("id").alias("seq"), "node_name", "sensor_ts",
                          F.col("insert_ts").alias("received_at"), lag.alias("lag_seconds")).where(
        F.col("lag_seconds") > max_lag_seconds)


def node_packet_gaps(spark: SparkSession, root: str, min_gap_seconds: int = 600) -> DataFrame:
    """Silences longer than ``min_gap_seconds`` between consecutive packet times of each node.

    Times are split by (node, hour): consecutive pairs inside an hour come
    from a window over that hour's times, and the pair that crosses into an
    hour comes from a window over the small per-(node, hour) summary. No
    task ever holds all of a node's packets.
    """
    t = _tables(spark, root, "device_messages", "node_registry", "sensor_versions")
    _, _, headers, _, _, _ = _ingested(t)
    times = headers.select("node_name", "sensor_ts").where(F.col("sensor_ts").isNotNull()).distinct().withColumn(
        "hour", F.date_trunc("hour", "sensor_ts")).repartition("node_name", "hour")
    within = times.withColumn(
        "prev", F.lag("sensor_ts").over(Window.partitionBy("node_name", "hour").orderBy("sensor_ts")))
    spans = times.groupBy("node_name", "hour").agg(F.min("sensor_ts").alias("first"), F.max("sensor_ts").alias("last"))
    crossing = spans.withColumn("prev", F.lag("last").over(Window.partitionBy("node_name").orderBy("hour"))).select(
        "node_name", F.col("first").alias("sensor_ts"), "prev")
    pairs = within.where(F.col("prev").isNotNull()).select("node_name", "sensor_ts", "prev").unionByName(
        crossing.where(F.col("prev").isNotNull()))
    gap = F.unix_seconds("sensor_ts") - F.unix_seconds("prev")
    return pairs.where(gap > min_gap_seconds).select(
        "node_name", F.col("prev").alias("gap_start"), F.col("sensor_ts").alias("gap_end"),
        gap.cast("bigint").alias("gap_seconds"))


def ingest_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected device messages counted by kind and first failing reason."""
    t = _tables(spark, root, "device_messages", "node_registry", "sensor_versions")
    _, _, _, _, packet_rejects, validated = _ingested(t)
    other = M.once_per_seq(t["device_messages"].where(
        ~F.col("kind").isin(*M.MESSAGE_KINDS) | F.col("kind").isNull())).select(
        "seq", "kind", F.lit("unknown kind").alias("reason"))
    rejected = other.unionByName(validated.where(F.col("reason").isNotNull()).select("seq", "kind", "reason")) \
        .unionByName(packet_rejects.select("seq", "kind", "reason"))
    return rejected.groupBy("kind", "reason").agg(F.count(F.lit(1)).alias("messages"))


DEFAULT_AS_OF = datetime(2024, 3, 24, tzinfo=timezone.utc)


def sensor_history_as_of(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The version fitted in every named node slot at ``as_of``, from messages received by then."""
    t = _tables(spark, root, "device_messages", "node_registry", "sensor_versions")
    received = t["device_messages"].where(F.col("received_at") <= F.lit(as_of))
    _, versions, _, _ = _registry_after(t, received)
    return versions.where(F.col("active") & F.col("node_name").isNotNull()).select(
        "node_name", "slot", "description", "stored_id", "valid_from_seq")


def sensor_swap_log(spark: SparkSession, root: str) -> DataFrame:
    """Every applied replacement per slot, with the label it removed and the label it fitted."""
    t = _tables(spark, root, "device_messages", "node_registry", "sensor_versions")
    versions0 = R.initial_versions(t["sensor_versions"], t["node_registry"])
    _, _, _, validated = _registry_after(t, t["device_messages"])
    return R.swap_log(versions0, R.slot_events(validated))


def assign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stable 64-bit ids of every node, sensor version and accepted packet."""
    t = _tables(spark, root, "device_messages", "node_registry", "sensor_versions")
    nodes, versions, headers, _, _, _ = _ingested(t)
    node_keys = nodes.select(F.lit("node").alias("entity"), F.col("node_name").alias("natural_key"),
                             J.col(R.node_id_sql()).alias("id"))
    version_keys = versions.select(
        F.lit("sensor").alias("entity"),
        F.concat_ws("|", "node_name", "slot", F.coalesce(F.col("stored_id"), F.col("valid_from_seq")).cast("string"))
        .alias("natural_key"),
        J.col(R.version_id_sql()).alias("id"))
    packet_keys = headers.select(F.lit("packet").alias("entity"), F.col("id").cast("string").alias("natural_key"), "id")
    return node_keys.unionByName(version_keys).unionByName(packet_keys)


def registry_batch_replay(spark: SparkSession, root: str) -> DataFrame:
    """The registry after applying control messages day by day, each day on the previous state.

    The days are the distinct UTC dates of control messages (a list bounded
    by the calendar, not by the data). Each day's state is written and read
    back, so that the next day plans from the files' real size: a checkpoint
    keeps the estimate, constraints and partitions of its plan, and joining
    and uniting them day after day multiplies all three.
    """
    t = _tables(spark, root, "device_messages", "node_registry", "sensor_versions")
    # Control messages are few: saved once, so that no day reads the whole log again.
    control = saved(t["device_messages"].where(F.col("kind").isin(*M.CONTROL_KINDS)).withColumn(
        "day", F.to_date("received_at")), "control-messages")
    days = [row["day"] for row in control.select("day").distinct().orderBy("day").collect()]
    nodes = R.initial_nodes(t["node_registry"])
    versions = R.initial_versions(t["sensor_versions"], t["node_registry"])
    for day in days:
        batch = control.where(F.col("day") == F.lit(day)).drop("day")
        # A day's validated messages feed every change to the registry, so they are computed once.
        validated = R.validate_batch(nodes, batch).checkpoint(eager=True)
        nodes, versions = R.apply_validated(nodes, versions, validated)
        nodes, versions = saved(nodes, "replayed-nodes"), saved(versions, "replayed-versions")
    return _history_columns(versions)


def messages_to_hourly(spark: SparkSession, root: str, ordered: bool = True) -> DataFrame:
    """Apply the message log to the stored registry and facts, then hourly means over old and new readings."""
    t = _tables(spark, root, "device_messages", *STORED)
    warehouse = _log_job(spark, root, t)
    headers = t["packet_headers"].select("id", "node_id", "sensor_ts", "attrs", "p", "t", "rh").unionByName(
        warehouse.read(spark, "packet").select("id", "node_id", "sensor_ts", "attrs", "p", "t", "rh"))
    readings = t["packet_readings"].select("packet_id", "sensor_id", "r1", "r2", "volt").unionByName(
        warehouse.read(spark, "packet_data").select("packet_id", "sensor_id", "r1", "r2", "volt"))
    sensors = warehouse.read(spark, "sensor")
    nodes = warehouse.read(spark, "node")
    return RD.readings_hourly(readings, headers, sensors, nodes, ordered)


def compare_neighbours(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Each node's daily mean temperature beside that of its ``k`` nearest nodes."""
    t = _tables(spark, root, "node_registry", "packet_headers")
    return N.compare_neighbours(t["node_registry"], t["packet_headers"], k)


def calibration_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Hourly sensor averages paired with the official concentration at the same place and hour."""
    t = _tables(spark, root, "observation_responses", "datastreams")
    hourly = saved(messages_to_hourly(spark, root, ordered=False), "hourly")
    return C.calibration_pairs(hourly, t["observation_responses"], t["datastreams"])


def calibrate_sensors(spark: SparkSession, root: str, split: datetime = C.DEFAULT_SPLIT) -> DataFrame:
    """A calibration line for every sensor beside a station, and its error on later hours."""
    return C.calibrate_sensors(calibration_pairs(spark, root), split)


def cascade_delete_nodes(spark: SparkSession, root: str, names: tuple[str, ...] = ("aqn-central",)) -> DataFrame:
    """Delete the named nodes with their sensors, packets and readings; row counts per table."""
    from airweave.plans.maintenance import cascade_delete

    t = _tables(spark, root, *STORED)
    return cascade_delete(spark, t, list(names), work_dir(spark, "cascade"))


def rebuild_tables(spark: SparkSession, root: str) -> DataFrame:
    """Fill all tables with stored rows, rebuild them from the raw inputs, and count what they hold per day."""
    from airweave.plans.maintenance import daily_counts, fill_tables, rebuild_job

    t = _tables(spark, root, "device_messages", *STORED, "bulletin_rows", "observation_responses", "datastreams")
    warehouse = Warehouse(work_dir(spark, "rebuilt"))
    fill_tables(spark, warehouse, t)
    rebuild_job(spark, warehouse, t)
    return daily_counts(spark, warehouse)


def create_tables(spark: SparkSession, root: str, reset: bool = False) -> DataFrame:
    """Create the stored tables in a fresh folder, load the stored registry, and describe them."""
    from airweave.plans.warehouse import describe_tables

    t = _tables(spark, root, "node_registry", "sensor_versions")
    folder = work_dir(spark, "tables")
    warehouse = create_tables_at(spark, folder, reset)
    D.seed_registry(spark, warehouse, t["node_registry"], t["sensor_versions"])
    create_tables_at(spark, folder)
    return describe_tables(spark, warehouse)
