"""The node and sensor registry as a history ordered by message ``seq``.

Registrations upsert a node by exact name and relabel the fitted version of
each listed slot in place (or fit a first one); replacements retire the
fitted version of each listed slot and fit a new one. Arrival order decides
everything, so every change is keyed by ``seq`` and each sensor version
carries a half-open validity ``[valid_from_seq, valid_to_seq)``.

All of it is set-based. Per node slot, the change events are numbered by a
running count of replacements (one window over that slot's few control
messages); each number is one version, whose label and attrs come from its
latest event and whose end is the next version's start. Packets are far more
numerous than control messages and never enter these windows: they meet the
finished history through a join on ``seq`` ranges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airweave.functions import json as J
from airweave.operators.validation import coordinate_reason_sql, round_coordinate_sql
from airweave.schemas import SENSOR_HISTORY
from airweave.sources.messages import parse_control

ACTIVE_SINCE = "active since"
HISTORY_COLUMNS = SENSOR_HISTORY.fieldNames()
SLOT_KEY = ["node_name", "slot"]


# ---------------------------------------------------------------- state

def initial_nodes(node_registry: DataFrame) -> DataFrame:
    """Stored nodes as registry state: no registration applied yet."""
    return node_registry.selectExpr(
        "node_name", "id AS stored_id", "description", "coalesce(active, true) AS active", "lat", "lon",
        "coalesce(attrs, '{}') AS attrs", "CAST(NULL AS BIGINT) AS first_seq", "CAST(NULL AS BIGINT) AS last_seq",
    )


def initial_versions(sensor_versions: DataFrame, node_registry: DataFrame) -> DataFrame:
    """Stored sensor versions as history rows; retired ones (active NULL) become false."""
    names = node_registry.selectExpr("id AS node_id", "node_name")
    return sensor_versions.join(names, "node_id", "left").selectExpr(
        "node_id", "node_name", "name AS slot", "id AS stored_id", "CAST(NULL AS BIGINT) AS valid_from_seq",
        "CAST(NULL AS BIGINT) AS valid_to_seq", "description", "coalesce(active, false) AS active", "attrs",
        "CAST(NULL AS BIGINT) AS last_seq",
    )


# ----------------------------------------------------------- validation

# With messages of one kind alone, misspelt slot keys count as unlisted and missing attrs as empty.
_REGISTER_REASON = f"""CASE
  WHEN m IS NULL THEN 'invalid body'
  WHEN both_kinds AND bad_slot_keys > 0 THEN 'bad slot key'
  WHEN ({coordinate_reason_sql('lat4', 'lon4')}) IS NOT NULL THEN 'bad coordinates'
  WHEN node_name IS NULL OR NOT has_description THEN 'missing key'
  WHEN both_kinds AND size(slots) > 0 AND attrs_obj IS NULL THEN 'missing key'
END"""

_REPLACE_REASON = """CASE
  WHEN m IS NULL THEN 'invalid body'
  WHEN both_kinds AND bad_slot_keys > 0 THEN 'bad slot key'
  WHEN NOT (coalesce(in_state, false) OR coalesce(registered_from < seq, false)) THEN 'unknown node'
  WHEN size(slots) = 0 THEN 'no slots'
  WHEN attrs_obj IS NULL THEN 'missing key'
END"""


def validate_control(control: DataFrame, known_nodes: DataFrame,
                     kinds: tuple[str, ...] = ("register", "replace")) -> DataFrame:
    """Attach ``reason`` (NULL when the message applies) to parsed control messages.

    ``known_nodes`` holds the names already in the registry state. A
    replacement must name a node that is known, or registered by a valid
    registration with a lower seq in the same batch. Reasons, first that
    applies: invalid body, bad slot key, unknown node, bad coordinates, no
    slots, missing key. With one kind alone, slot keys and a registration's
    attrs reject nothing.
    """
    control = control.where(F.col("kind").isin(*kinds)).selectExpr(
        "*", f"{round_coordinate_sql('lat_exact', 9)} AS lat4", f"{round_coordinate_sql('lon_exact', 9)} AS lon4",
        f"{str(len(kinds) > 1).lower()} AS both_kinds")
    control = control.withColumn("pre_reason", J.col(f"CASE WHEN kind = 'register' THEN {_REGISTER_REASON} END"))
    registered = (control.where("kind = 'register' AND pre_reason IS NULL")
                  .groupBy("node_name").agg(F.min("seq").alias("registered_from")))
    known = known_nodes.where("node_name IS NOT NULL").select("node_name").distinct().withColumn("in_state", F.lit(True))
    lookup = known.join(registered, "node_name", "full")
    checked = control.join(lookup, "node_name", "left").withColumn(
        "reason", J.col(f"CASE WHEN kind = 'register' THEN pre_reason ELSE {_REPLACE_REASON} END"))
    return checked.drop("both_kinds", "pre_reason", "in_state", "registered_from")


def control_rejects(validated: DataFrame) -> DataFrame:
    return validated.where("reason IS NOT NULL").select("seq", "kind", "node_name", "reason")


# ---------------------------------------------------------------- nodes

def apply_nodes(nodes: DataFrame, validated: DataFrame) -> DataFrame:
    """Upsert nodes by exact name: the last valid registration sets location and description."""
    regs = validated.where("kind = 'register' AND reason IS NULL")
    latest = regs.groupBy("node_name").agg(
        F.expr("max_by(named_struct('description', description, 'lat4', lat4, 'lon4', lon4), seq)").alias("r"),
        F.min("seq").alias("r_first"), F.max("seq").alias("r_last"),
    )
    merged = nodes.where("node_name IS NOT NULL").join(latest, "node_name", "full").selectExpr(
        "node_name", "stored_id",
        "CASE WHEN r IS NOT NULL THEN r.description ELSE description END AS description",
        "coalesce(active, true) AS active",
        "CAST(CASE WHEN r IS NOT NULL THEN r.lat4 ELSE lat END AS DECIMAL(6,4)) AS lat",
        "CAST(CASE WHEN r IS NOT NULL THEN r.lon4 ELSE lon END AS DECIMAL(7,4)) AS lon",
        "coalesce(attrs, '{}') AS attrs", "coalesce(first_seq, r_first) AS first_seq",
        "coalesce(r_last, last_seq) AS last_seq",
    )
    return merged.unionByName(nodes.where("node_name IS NULL"))


# -------------------------------------------------------------- sensors

# A replacement's attrs with 'active since' set to the arrival time (UTC), replacing any supplied value.
STAMPED_ATTRS = (f"to_json(map_concat(map_filter(attrs_obj, (k, v) -> k != {J.quote(ACTIVE_SINCE)}), "
                 f"map({J.quote(ACTIVE_SINCE)}, CAST(date_format(received_at, 'yyyy-MM-dd HH:mm:ss') AS VARIANT))))")


def slot_events(validated: DataFrame) -> DataFrame:
    """One change event per applied message and listed slot."""
    applied = validated.where("reason IS NULL").selectExpr(
        "seq", "kind", "received_at", "node_name",
        f"CASE WHEN kind = 'replace' THEN {STAMPED_ATTRS} ELSE coalesce(to_json(attrs_obj), '{{}}') END AS attrs",
        "explode(slots) AS s")
    return applied.selectExpr("node_name", "s.slot AS slot", "seq", "kind", "received_at",
                              f"{J.value_as_text('s.value')} AS description", "attrs")


_VERSION_NUMBER = ("sum(CASE WHEN kind = 'replace' THEN 1 ELSE 0 END) OVER (PARTITION BY node_name, slot "
                   "ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")


def apply_versions(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Apply slot events to the version history; one row per version afterwards.

    ``versions`` is history state (``SENSOR_HISTORY`` columns); its active
    rows are the fitted versions the events start from.
    """
    open_rows = versions.where("active")
    closed_rows = versions.where("NOT active")
    numbered = events.selectExpr("*", f"{_VERSION_NUMBER} AS ver")
    groups = numbered.groupBy(*SLOT_KEY, "ver").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.expr("max_by(named_struct('description', description, 'attrs', attrs), seq)").alias("latest"),
    ).selectExpr("*", "lead(first_seq) OVER (PARTITION BY node_name, slot ORDER BY ver) AS next_seq")

    seeded = open_rows.where("node_name IS NOT NULL").select(*SLOT_KEY).distinct().withColumn("seeded", F.lit(True))
    first_replace = groups.where("ver = 1").selectExpr("node_name", "slot", "first_seq AS retired_at")
    ver0 = groups.where("ver = 0").selectExpr("node_name", "slot", "latest AS relabel", "last_seq AS relabel_seq")

    updated_open = open_rows.join(ver0, SLOT_KEY, "left").join(first_replace, SLOT_KEY, "left").selectExpr(
        "node_id", "node_name", "slot", "stored_id", "valid_from_seq",
        "coalesce(valid_to_seq, retired_at) AS valid_to_seq",
        "CASE WHEN relabel IS NOT NULL THEN relabel.description ELSE description END AS description",
        "retired_at IS NULL AS active",
        "CASE WHEN relabel IS NOT NULL THEN relabel.attrs ELSE attrs END AS attrs",
        "greatest(last_seq, relabel_seq) AS last_seq",
    )
    created = groups.join(seeded, SLOT_KEY, "left").where("ver > 0 OR seeded IS NULL").selectExpr(
        "CAST(NULL AS BIGINT) AS node_id", "node_name", "slot", "CAST(NULL AS BIGINT) AS stored_id",
        "first_seq AS valid_from_seq", "next_seq AS valid_to_seq", "latest.description AS description",
        "next_seq IS NULL AS active", "latest.attrs AS attrs", "last_seq",
    )
    return reduce(lambda a, b: a.unionByName(b),
                  [closed_rows.select(*HISTORY_COLUMNS), updated_open.select(*HISTORY_COLUMNS),
                   created.select(*HISTORY_COLUMNS)])


def swap_log(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Each applied replacement per listed slot, with the label it removed and the one it fitted."""
    numbered = events.selectExpr("*", f"{_VERSION_NUMBER} AS ver")
    groups = numbered.groupBy(*SLOT_KEY, "ver").agg(
        F.expr("max_by(description, seq)").alias("prev_label"), F.lit(True).alias("relabelled")) \
        .withColumnRenamed("ver", "prev")
    seeds = versions.where("active AND node_name IS NOT NULL").groupBy(*SLOT_KEY).agg(
        F.min("description").alias("seed_label"))
    swaps = numbered.where("kind = 'replace'").selectExpr(
        "node_name", "slot", "seq", "received_at", "description AS new_description", "ver - 1 AS prev")
    return swaps.join(groups, [*SLOT_KEY, "prev"], "left").join(seeds, SLOT_KEY, "left").selectExpr(
        "seq", "received_at", "node_name", "slot",
        "CASE WHEN prev = 0 AND relabelled IS NULL THEN seed_label ELSE prev_label END AS old_description",
        "new_description",
    ).selectExpr("*", "coalesce(old_description = new_description, false) AS same_label")


# ------------------------------------------------------------ the batch

def validate_batch(nodes: DataFrame, messages: DataFrame,
                   kinds: tuple[str, ...] = ("register", "replace")) -> DataFrame:
    """The batch's control messages of ``kinds``, parsed, with ``reason`` NULL for those that apply."""
    return validate_control(parse_control(messages), nodes, kinds)


def apply_validated(nodes: DataFrame, versions: DataFrame, validated: DataFrame,
                    kinds: tuple[str, ...] = ("register", "replace")) -> tuple[DataFrame, DataFrame]:
    """Apply validated control messages to registry state; ``(nodes, versions)`` afterwards.

    Each node and node slot remembers the last seq applied to it, so a batch
    that is applied again (a retry after a failure) changes nothing.
    """
    # A node's messages arrive in seq order, so one at or below the node's mark was applied
    # (or rejected) before, whatever the current state would now say about it.
    node_marks = nodes.where("node_name IS NOT NULL").groupBy("node_name").agg(F.max("last_seq").alias("mark"))
    fresh = validated.join(node_marks, "node_name", "left").where("mark IS NULL OR seq > mark").drop("mark")
    new_nodes = apply_nodes(nodes, fresh) if "register" in kinds else nodes
    slot_marks = versions.where("node_name IS NOT NULL").groupBy(*SLOT_KEY).agg(
        F.expr("max(greatest(valid_from_seq, valid_to_seq, last_seq))").alias("mark"))
    events = slot_events(fresh).join(slot_marks, SLOT_KEY, "left").where("mark IS NULL OR seq > mark").drop("mark")
    return new_nodes, apply_versions(versions, events)


def apply_batch(nodes: DataFrame, versions: DataFrame, messages: DataFrame,
                kinds: tuple[str, ...] = ("register", "replace")) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Apply one batch of control messages to registry state.

    Returns ``(nodes, versions, rejects, validated)``. Only messages of
    ``kinds`` are applied; with ``kinds=("register",)`` replacements are
    ignored and with ``("replace",)`` only stored and earlier-state nodes are
    known.
    """
    validated = validate_batch(nodes, messages, kinds)
    new_nodes, new_versions = apply_validated(nodes, versions, validated, kinds)
    return new_nodes, new_versions, control_rejects(validated), validated


def version_id_sql(node_name: str = "node_name", slot: str = "slot", stored_id: str = "stored_id",
                   valid_from_seq: str = "valid_from_seq") -> str:
    """Stable 64-bit id of a sensor version: the stored id, else a hash of its natural key."""
    return f"coalesce({stored_id}, xxhash64('sensor', {node_name}, {slot}, {valid_from_seq}))"


def node_id_sql(node_name: str = "node_name", stored_id: str = "stored_id") -> str:
    """Stable 64-bit id of a node: the stored id, else a hash of its name."""
    return f"coalesce({stored_id}, xxhash64('node', {node_name}))"


def bindable_at_sql(seq: str, version: str) -> str:
    """True when a version is the fitted one at ``seq``.

    Versions made by messages are fitted on ``valid_from < seq < valid_to``;
    stored versions have no start and are fitted until retired, unless they
    were already retired in the stored table.
    """
    start, end = f"{version}.valid_from_seq", f"{version}.valid_to_seq"
    return (f"(CASE WHEN {start} IS NULL THEN {version}.active OR {end} IS NOT NULL ELSE {start} < {seq} END) "
            f"AND ({end} IS NULL OR {seq} < {end})")
