"""Decoding of the device message log.

The log holds one row per delivery: ``(seq, received_at, kind, body)``. A
replayed delivery repeats a row under the same ``seq``; each seq is handled
once. Bodies are JSON objects with an open, case-sensitive set of keys,
parsed once into ``map<string, variant>`` so values keep their JSON types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airweave.functions import json as J
from airweave.sources.tables import saved

SLOT_PATTERN = r"^S(\d+)_ID$"
SLOT_PATTERN_SQL = J.quote(SLOT_PATTERN)
CONTROL_KINDS = ("register", "replace")
MESSAGE_KINDS = ("packet", "register", "replace")

# Why a body cannot be used (NULL when it is a JSON object), and a finer detail.
BODY_REASON = "CASE WHEN m IS NULL THEN 'invalid body' END"
BODY_DETAIL = (f"CASE WHEN body IS NULL THEN 'null body' WHEN {J.parse_variant('body')} IS NULL THEN 'invalid json' "
               f"ELSE 'not an object' END")

# Slot keys of a parsed body: struct(slot, digits, slot_no, value) per key matching the slot pattern.
SLOT_ENTRIES = (f"transform(map_entries(map_filter(m, (k, v) -> k RLIKE {SLOT_PATTERN_SQL})), e -> named_struct("
                f"'slot', e.key, 'digits', regexp_extract(e.key, {SLOT_PATTERN_SQL}, 1), "
                f"'slot_no', try_cast(regexp_extract(e.key, {SLOT_PATTERN_SQL}, 1) AS INT), 'value', e.value))")
# Keys that look like slots (start S, end _ID) but do not match the slot pattern.
BAD_SLOT_KEYS = (f"size(filter(map_keys(m), k -> startswith(k, 'S') AND endswith(k, '_ID') "
                 f"AND NOT k RLIKE {SLOT_PATTERN_SQL}))")


def once_per_seq(messages: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Messages of the given kinds, one row per seq (copies of a seq are identical)."""
    if kinds is not None:
        messages = messages.where(F.col("kind").isin(*kinds))
    return messages.dropDuplicates(["seq"])


def without_replays(messages: DataFrame) -> DataFrame:
    """Messages once per seq, with only the seqs shuffled.

    The seqs that repeat are listed first and just their rows are grouped; all other
    messages stay in the tasks that read them, whatever the size of their bodies.
    """
    repeated = saved(messages.groupBy("seq").count().where("count > 1").select(F.col("seq").alias("repeated_seq")),
                     "repeated-seqs")
    copies = messages.join(repeated, F.col("seq").eqNullSafe(F.col("repeated_seq")), "left_semi")
    single = messages.join(repeated, F.col("seq").eqNullSafe(F.col("repeated_seq")), "left_anti")
    return single.unionByName(once_per_seq(copies))


def with_body(messages: DataFrame) -> DataFrame:
    """Add ``m``, the parsed body object (NULL unless the body is a JSON object)."""
    return messages.withColumn("m", J.col(J.parse_object("body")))


def parse_packets(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Packet messages as one row per top-level key, and the rejected messages.

    Keys are kept exactly as written; ``value_json`` is the value as JSON
    text. A key repeated inside one object keeps its last value.
    """
    packets = with_body(once_per_seq(messages, ("packet",))).withColumn("reason", J.col(BODY_REASON))
    accepted = packets.where("reason IS NULL").selectExpr("seq", "received_at", "explode(m) AS (field, value)")
    fields = accepted.selectExpr("seq", "received_at", "field", "to_json(value) AS value_json")
    rejects = packets.where("reason IS NOT NULL").selectExpr("seq", "kind", "reason", f"{BODY_DETAIL} AS detail")
    return fields, rejects


def parse_control(messages: DataFrame) -> DataFrame:
    """Registration and replacement messages with their typed fields.

    One row per seq of kind ``register`` or ``replace``; ``m`` is NULL when
    the body is not a JSON object. Validation against the registry happens
    in :mod:`airweave.operators.registry`.
    """
    control = with_body(once_per_seq(messages, CONTROL_KINDS))
    return control.selectExpr(
        "seq", "kind", "received_at", "body", "m",
        f"{J.string_value(J.field('m', 'node_id'))} AS node_name",
        f"{J.has_key('m', 'description')} AS has_description",
        f"CASE WHEN kind = 'register' THEN {J.string_value(J.field('m', 'description'))} END AS description",
        f"{J.number_as_double(J.field('m', 'lat'))} AS lat",
        f"{J.number_as_double(J.field('m', 'lon'))} AS lon",
        f"{J.number_as_decimal(J.field('m', 'lat'))} AS lat_exact",
        f"{J.number_as_decimal(J.field('m', 'lon'))} AS lon_exact",
        f"{SLOT_ENTRIES} AS slots",
        f"{BAD_SLOT_KEYS} AS bad_slot_keys",
        f"{J.as_object(J.field('m', 'attrs'))} AS attrs_obj",
    )


def parse_control_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed registration and replacement fields, and the messages that cannot be read.

    A message is readable when its body is a JSON object with a string
    ``node_id``.
    """
    control = parse_control(messages).withColumn(
        "reason", J.col("CASE WHEN m IS NULL THEN 'invalid body' WHEN node_name IS NULL THEN 'missing key' END"))
    accepted = control.where("reason IS NULL").selectExpr(
        "seq", "kind", "received_at", "node_name", "description", "lat", "lon",
        "CAST(size(slots) AS INT) AS slot_count", "CAST(bad_slot_keys AS INT) AS bad_slot_keys",
        "attrs_obj IS NOT NULL AS has_attrs",
    )
    rejects = control.where("reason IS NOT NULL").selectExpr(
        "seq", "kind", "reason", f"CASE WHEN m IS NULL THEN {BODY_DETAIL} ELSE 'node_id is not a string' END AS detail")
    return accepted, rejects


def unpivot_slots(messages: DataFrame) -> DataFrame:
    """One row per slot key listed in a registration or replacement, sharing the message's attrs."""
    control = parse_control(messages).where("m IS NOT NULL")
    exploded = control.selectExpr("seq", "kind", "node_name", "coalesce(to_json(attrs_obj), '{}') AS attrs",
                                  "explode(slots) AS s")
    return exploded.selectExpr("seq", "kind", "node_name", "s.slot AS slot", "s.slot_no AS slot_no",
                               f"{J.value_as_text('s.value')} AS description", "attrs")
