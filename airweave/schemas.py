"""Explicit schemas of the raw inputs and the stored tables.

Stored tables follow the node / sensor / packet / reading / observation model:
``node`` is overwritten in place, ``sensor`` keeps every version, ``packet``
and ``packet_data`` are date-partitioned facts, ``observation`` is a long
time series keyed on (station, pollutant, ts).
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


DEVICE_MESSAGES = _struct(
    ("seq", LongType()), ("received_at", TimestampType()), ("kind", StringType()), ("body", StringType())
)

BULLETIN_ROWS = _struct(
    ("fetch_seq", LongType()),
    ("window_start", DateType()),
    ("window_end", DateType()),
    ("pos", LongType()),
    ("stazione", StringType()),
    ("inquinante", StringType()),
    ("data", StringType()),
    ("ora", StringType()),
    ("valore", StringType()),
    ("unita_di_misura", StringType()),
)

OBSERVATION_RESPONSES = _struct(
    ("fetch_seq", LongType()),
    ("datastream_id", LongType()),
    ("mode", StringType()),
    ("fetched_at", TimestampType()),
    ("window_start", TimestampType()),
    ("window_end", TimestampType()),
    ("body", StringType()),
)

DATASTREAMS = _struct(("datastream_id", LongType()), ("station", StringType()), ("pollutant", StringType()))

NODE_REGISTRY = _struct(
    ("id", LongType()),
    ("node_name", StringType()),
    ("description", StringType()),
    ("active", BooleanType()),
    ("lat", DecimalType(6, 4)),
    ("lon", DecimalType(7, 4)),
    ("attrs", StringType()),
)

SENSOR_VERSIONS = _struct(
    ("id", LongType()),
    ("node_id", LongType()),
    ("name", StringType()),
    ("description", StringType()),
    ("active", BooleanType()),
    ("attrs", StringType()),
)

PACKET_HEADERS = _struct(
    ("id", LongType()),
    ("node_id", LongType()),
    ("insert_ts", TimestampType()),
    ("sensor_ts", TimestampType()),
    ("attrs", StringType()),
    ("p", DoubleType()),
    ("t", DoubleType()),
    ("rh", DoubleType()),
)

PACKET_READINGS = _struct(
    ("id", LongType()),
    ("packet_id", LongType()),
    ("sensor_id", LongType()),
    ("r1", DoubleType()),
    ("r2", LongType()),
    ("volt", DoubleType()),
)

OBSERVATION = _struct(
    ("station", StringType()), ("pollutant", StringType()), ("ts", TimestampType()), ("value", LongType())
)

# Columns the sensor history carries: one row per version of a node slot.
SENSOR_HISTORY = _struct(
    ("node_id", LongType()),
    ("node_name", StringType()),
    ("slot", StringType()),
    ("stored_id", LongType()),
    ("valid_from_seq", LongType()),
    ("valid_to_seq", LongType()),
    ("description", StringType()),
    ("active", BooleanType()),
    ("attrs", StringType()),
    ("last_seq", LongType()),
)

NODE_STATE = _struct(
    ("node_name", StringType()),
    ("stored_id", LongType()),
    ("description", StringType()),
    ("active", BooleanType()),
    ("lat", DecimalType(6, 4)),
    ("lon", DecimalType(7, 4)),
    ("attrs", StringType()),
    ("first_seq", LongType()),
    ("last_seq", LongType()),
)

REJECTS = _struct(
    ("source", StringType()), ("record_key", StringType()), ("reason", StringType()), ("detail", StringType())
)

INPUT_SCHEMAS = {
    "device_messages": DEVICE_MESSAGES,
    "bulletin_rows": BULLETIN_ROWS,
    "observation_responses": OBSERVATION_RESPONSES,
    "datastreams": DATASTREAMS,
    "node_registry": NODE_REGISTRY,
    "sensor_versions": SENSOR_VERSIONS,
    "packet_headers": PACKET_HEADERS,
    "packet_readings": PACKET_READINGS,
}
