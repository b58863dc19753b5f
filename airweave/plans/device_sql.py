"""DuckDB SQL stating what the stored-table and message-decoding queries return.

Independent statements of the same rules, used to check the Spark jobs;
each constant is one SQL statement named for what it computes. JSON text is
guarded with ``json_valid`` before any path is read, and a JSON value counts
as a number only when its JSON type is numeric.
"""

_NUMERIC = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"


def _number(doc: str, key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (f"CASE WHEN json_type({doc}, {path}) IN {_NUMERIC} "
            f"THEN CAST(json_extract_string({doc}, {path}) AS DOUBLE) END")


_ATTR_KEYS = [("g", "G"), ("h", "H"), ("th", "TH"), ("cfg", "CFG"), ("co2", "CO2"), ("iaq", "IAQ"),
              ("voc", "VOC"), ("iac_comp", "IAC_comp")]

_MEASURES = f"""
packet_doc AS (
  SELECT id, node_id, timezone('UTC', sensor_ts) AS ts, p, t, rh,
         CASE WHEN json_valid(attrs) THEN attrs END AS a0
  FROM packet_headers
),
packet_measures AS (
  SELECT id, node_id, ts,
         {", ".join(f"{_number('a', key)} AS {name}" for name, key in _ATTR_KEYS)},
         coalesce(p, {_number('a', 'P')}) AS p, coalesce(t, {_number('a', 'T')}) AS t,
         coalesce(rh, {_number('a', 'RH')}) AS rh
  FROM (SELECT *, CASE WHEN json_type(a0) = 'OBJECT' THEN a0 END AS a FROM packet_doc)
),
detail AS (
  SELECT n.node_name, n.description AS node_description, s.name AS sensor_name,
         s.description AS sensor_description, m.ts, r.r1 AS signal_res, r.r2 AS heater_res, r.volt,
         m.g, m.h, m.p, m.t, m.rh, m.th, m.cfg, m.co2, m.iaq, m.voc, m.iac_comp
  FROM packet_readings r
  LEFT JOIN packet_measures m ON m.id = r.packet_id
  LEFT JOIN sensor_versions s ON s.id = r.sensor_id
  LEFT JOIN node_registry n ON n.id = m.node_id
)"""

READING_DETAIL_SQL = f"""WITH {_MEASURES}
SELECT * FROM detail ORDER BY ts NULLS LAST"""

_MEASURE_NAMES = ["signal_res", "heater_res", "volt", "g", "h", "p", "t", "rh", "th", "cfg", "co2", "iaq", "voc",
                  "iac_comp"]

HOURLY_AVERAGES_SQL = f"""WITH {_MEASURES}
SELECT date_trunc('hour', ts) AS ts, node_name, node_description, sensor_name, sensor_description,
       {", ".join(f"CAST(avg({m}) AS DOUBLE) AS {m}" for m in _MEASURE_NAMES)}
FROM detail GROUP BY date_trunc('hour', ts), node_name, node_description, sensor_name, sensor_description
ORDER BY 1 NULLS LAST"""

PACKET_MEASURES_SQL = f"""WITH {_MEASURES}
SELECT id, g, h, p, t, rh, th, cfg, co2, iaq, voc, iac_comp FROM packet_measures"""

READING_LABELS_SQL = """SELECT r.id AS reading_id, r.packet_id, r.sensor_id, timezone('UTC', h.sensor_ts) AS ts,
       n.node_name, n.description AS node_description, s.name AS sensor_name, s.description AS sensor_description
FROM packet_readings r
LEFT JOIN packet_headers h ON h.id = r.packet_id
LEFT JOIN sensor_versions s ON s.id = r.sensor_id
LEFT JOIN node_registry n ON n.id = h.node_id"""

FITTED_SENSORS_SQL = """SELECT s.id AS sensor_id, s.node_id, n.node_name, s.name AS slot, s.description
FROM sensor_versions s LEFT JOIN node_registry n ON n.id = s.node_id WHERE s.active"""

NODE_POINTS_SQL = """SELECT id, node_name, lon, lat, 4326 AS srid,
       'POINT(' || CAST(lon AS VARCHAR) || ' ' || CAST(lat AS VARCHAR) || ')' AS wkt
FROM node_registry"""

NULL_REQUIRED_SQL = """SELECT 'node_registry' AS table_name, id AS row_id, c AS column_name FROM (
  SELECT id, unnest([CASE WHEN active IS NULL THEN 'active' END, CASE WHEN lat IS NULL THEN 'lat' END,
                     CASE WHEN lon IS NULL THEN 'lon' END, CASE WHEN attrs IS NULL THEN 'attrs' END]) AS c
  FROM node_registry) WHERE c IS NOT NULL
UNION ALL
SELECT 'sensor_versions', id, c FROM (
  SELECT id, unnest([CASE WHEN node_id IS NULL THEN 'node_id' END, CASE WHEN name IS NULL THEN 'name' END,
                     CASE WHEN description IS NULL THEN 'description' END,
                     CASE WHEN active IS NULL THEN 'active' END, CASE WHEN attrs IS NULL THEN 'attrs' END]) AS c
  FROM sensor_versions) WHERE c IS NOT NULL
UNION ALL
SELECT 'packet_headers', id, c FROM (
  SELECT id, unnest([CASE WHEN node_id IS NULL THEN 'node_id' END, CASE WHEN insert_ts IS NULL THEN 'insert_ts' END,
                     CASE WHEN sensor_ts IS NULL THEN 'sensor_ts' END, CASE WHEN attrs IS NULL THEN 'attrs' END]) AS c
  FROM packet_headers) WHERE c IS NOT NULL
UNION ALL
SELECT 'packet_readings', id, c FROM (
  SELECT id, unnest([CASE WHEN packet_id IS NULL THEN 'packet_id' END, CASE WHEN sensor_id IS NULL THEN 'sensor_id' END,
                     CASE WHEN r1 IS NULL THEN 'r1' END, CASE WHEN r2 IS NULL THEN 'r2' END,
                     CASE WHEN volt IS NULL THEN 'volt' END]) AS c
  FROM packet_readings) WHERE c IS NOT NULL"""

REPEATED_KEYS_SQL = """SELECT 'node_registry' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value,
       count(*) AS row_count FROM node_registry GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'node_registry', 'node_name', node_name, count(*) FROM node_registry WHERE node_name IS NOT NULL
GROUP BY node_name HAVING count(*) > 1
UNION ALL
SELECT 'sensor_versions', 'id', CAST(id AS VARCHAR), count(*) FROM sensor_versions GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'sensor_versions', 'node_id,name', CAST(node_id AS VARCHAR) || '|' || name, count(*) FROM sensor_versions
WHERE active GROUP BY node_id, name HAVING count(*) > 1
UNION ALL
SELECT 'packet_headers', 'id', CAST(id AS VARCHAR), count(*) FROM packet_headers GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'packet_readings', 'id', CAST(id AS VARCHAR), count(*) FROM packet_readings GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'packet_readings', 'packet_id,sensor_id', CAST(packet_id AS VARCHAR) || '|' || CAST(sensor_id AS VARCHAR),
       count(*) FROM packet_readings GROUP BY packet_id, sensor_id HAVING count(*) > 1"""

ORPHAN_ROWS_SQL = """SELECT 'sensor_versions' AS table_name, id AS row_id, 'node_id' AS column_name,
       node_id AS missing_value
FROM sensor_versions WHERE node_id IS NOT NULL AND node_id NOT IN (SELECT id FROM node_registry WHERE id IS NOT NULL)
UNION ALL
SELECT 'packet_headers', id, 'node_id', node_id FROM packet_headers
WHERE node_id IS NOT NULL AND node_id NOT IN (SELECT id FROM node_registry WHERE id IS NOT NULL)
UNION ALL
SELECT 'packet_readings', id, 'packet_id', packet_id FROM packet_readings
WHERE packet_id IS NOT NULL AND packet_id NOT IN (SELECT id FROM packet_headers WHERE id IS NOT NULL)
UNION ALL
SELECT 'packet_readings', id, 'sensor_id', sensor_id FROM packet_readings
WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT id FROM sensor_versions WHERE id IS NOT NULL)"""

_PACKETS = """
packet_once AS (
  SELECT DISTINCT ON (seq) seq, received_at, CASE WHEN json_valid(body) THEN body END AS b0
  FROM device_messages WHERE kind = 'packet'
),
packet_objects AS (
  SELECT seq, received_at, b0 AS b FROM packet_once WHERE json_type(b0) = 'OBJECT'
)"""

PACKET_HEADERS_SQL = f"""WITH {_PACKETS}
SELECT seq, json_extract_string(b, '$.node_id') AS node_name,
       make_timestamp(CAST(floor((CAST(json_extract_string(b, '$.timestamp') AS DECIMAL(38,6)) + 500) / 1000)
                           AS BIGINT) * 1000000) AS sensor_ts,
       timezone('UTC', received_at) AS insert_ts,
       {_number('b', 'P')} AS p, {_number('b', 'T')} AS t, {_number('b', 'RH')} AS rh
FROM packet_objects
WHERE json_type(b, '$.node_id') = 'VARCHAR' AND json_type(b, '$.timestamp') IN {_NUMERIC}
  AND json_type(b, '$.P') IS NOT NULL AND json_type(b, '$.T') IS NOT NULL AND json_type(b, '$.RH') IS NOT NULL"""

REPEATED_BODIES_SQL = """SELECT min(seq) AS first_seq,
       CASE WHEN json_type(any_value(b), '$.node_id') = 'VARCHAR'
            THEN json_extract_string(any_value(b), '$.node_id') END AS node_name,
       count(*) AS deliveries, count(DISTINCT seq) AS distinct_seqs
FROM (SELECT seq, body, CASE WHEN json_valid(body) THEN body END AS b FROM device_messages
      WHERE kind = 'packet' AND body IS NOT NULL)
GROUP BY body HAVING count(*) > 1"""

_CONTROL = """
control_once AS (
  SELECT DISTINCT ON (seq) seq, kind, received_at, CASE WHEN json_valid(body) THEN body END AS b0
  FROM device_messages WHERE kind IN ('register', 'replace')
),
control_objects AS (
  SELECT seq, kind, received_at, b0 AS b, list_distinct(json_keys(b0)) AS keys
  FROM control_once WHERE json_type(b0) = 'OBJECT'
)"""

COORDINATE_CHECK_SQL = f"""WITH {_CONTROL},
coords AS (
  SELECT seq, CASE WHEN json_type(b, '$.node_id') = 'VARCHAR' THEN json_extract_string(b, '$.node_id') END AS node_name,
         CASE WHEN json_type(b, '$.lat') IN {_NUMERIC}
              THEN TRY_CAST(ROUND(CAST(json_extract_string(b, '$.lat') AS DECIMAL(38,10)), 4) AS DECIMAL(9,4)) END AS lat4,
         CASE WHEN json_type(b, '$.lon') IN {_NUMERIC}
              THEN TRY_CAST(ROUND(CAST(json_extract_string(b, '$.lon') AS DECIMAL(38,10)), 4) AS DECIMAL(9,4)) END AS lon4
  FROM control_objects WHERE kind = 'register'
)
SELECT seq, node_name, lat4, lon4,
       lat4 IS NOT NULL AND lon4 IS NOT NULL AND lat4 BETWEEN -90 AND 90 AND lon4 BETWEEN -180 AND 180 AS ok,
       CASE WHEN lat4 IS NULL OR lon4 IS NULL THEN 'missing coordinate'
            WHEN lat4 NOT BETWEEN -90 AND 90 THEN 'lat out of range'
            WHEN lon4 NOT BETWEEN -180 AND 180 THEN 'lon out of range' END AS reason
FROM coords"""

CONTROL_FIELDS_SQL = f"""WITH {_CONTROL}
SELECT seq, kind, timezone('UTC', received_at) AS received_at, json_extract_string(b, '$.node_id') AS node_name,
       CASE WHEN kind = 'register' AND json_type(b, '$.description') = 'VARCHAR'
            THEN json_extract_string(b, '$.description') END AS description,
       {_number('b', 'lat')} AS lat, {_number('b', 'lon')} AS lon,
       CAST(len(list_filter(keys, lambda k: regexp_full_match(k, 'S[0-9]+_ID'))) AS INTEGER) AS slot_count,
       CAST(len(list_filter(keys, lambda k: starts_with(k, 'S') AND ends_with(k, '_ID')
                                        AND NOT regexp_full_match(k, 'S[0-9]+_ID'))) AS INTEGER) AS bad_slot_keys,
       coalesce(json_type(b, '$.attrs') = 'OBJECT', false) AS has_attrs
FROM control_objects WHERE json_type(b, '$.node_id') = 'VARCHAR'"""

RETIRING_SENSORS_SQL = f"""WITH {_CONTROL},
listed AS (
  SELECT seq, json_extract_string(b, '$.node_id') AS node_name, unnest(list_filter(keys,
         lambda k: regexp_full_match(k, 'S[0-9]+_ID'))) AS slot
  FROM control_objects WHERE kind = 'replace' AND json_type(b, '$.node_id') = 'VARCHAR'
)
SELECT l.seq, l.node_name, s.id AS sensor_id, l.slot, s.description
FROM listed l JOIN node_registry n ON n.node_name = l.node_name
JOIN sensor_versions s ON s.node_id = n.id AND s.name = l.slot AND s.active"""

# Filled 10-second send slots of device time per node and UTC day, packets once per seq.
NODE_UPTIME_SQL = f"""WITH {_PACKETS},
timed AS (
  SELECT json_extract_string(b, '$.node_id') AS node_name,
         CAST(floor((CAST(json_extract_string(b, '$.timestamp') AS DECIMAL(38,6)) + 500) / 1000) AS BIGINT) AS s
  FROM packet_objects
  WHERE json_type(b, '$.node_id') = 'VARCHAR' AND json_type(b, '$.timestamp') IN {_NUMERIC}
)
SELECT node_name, CAST(make_timestamp(s * 1000000) AS DATE) AS day, count(*) AS packets,
       count(DISTINCT floor(s / 10)) AS filled_slots, CAST(8640 AS BIGINT) AS expected_slots,
       count(DISTINCT floor(s / 10)) / 8640.0 AS uptime
FROM timed GROUP BY ALL"""

# Daily mean r1 per sensor version (one reading per sensor and device time)
# against the mean over the seven days after its first reading day.
SIGNAL_DRIFT_SQL = """WITH r AS (
  SELECT pr.sensor_id, h.sensor_ts AS ts, avg(pr.r1) AS r1
  FROM packet_readings pr JOIN packet_headers h ON pr.packet_id = h.id
  WHERE pr.sensor_id IS NOT NULL AND h.sensor_ts IS NOT NULL AND pr.r1 IS NOT NULL GROUP BY ALL
),
d AS (SELECT sensor_id, CAST(ts AS DATE) AS day, count(*) AS readings, sum(r1) AS total FROM r GROUP BY ALL),
f AS (SELECT sensor_id, CAST(min(day) + 1 AS DATE) AS baseline_start FROM d GROUP BY ALL),
b AS (
  SELECT d.sensor_id, sum(total) / sum(readings) AS baseline FROM d JOIN f USING (sensor_id)
  WHERE d.day BETWEEN f.baseline_start AND CAST(f.baseline_start + 6 AS DATE) GROUP BY ALL
)
SELECT d.sensor_id, d.day, d.readings, d.total / d.readings AS mean_signal_res, f.baseline_start,
       b.baseline AS baseline_signal_res,
       CASE WHEN b.baseline <> 0 THEN (d.total / d.readings) / b.baseline END AS relative_signal_res
FROM d JOIN f USING (sensor_id) LEFT JOIN b USING (sensor_id)"""

# Runs of three or more consecutive days with relative signal outside 0.8..1.2.
DRIFT_ALERTS_SQL = """WITH o AS (
  SELECT sensor_id, day, relative_signal_res AS rel FROM (""" + SIGNAL_DRIFT_SQL + """) WHERE abs(relative_signal_res - 1) > 0.2
),
n AS (SELECT *, CAST(day - CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY day) AS INTEGER) AS DATE) AS run FROM o)
SELECT sensor_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days, min(rel) AS min_relative,
       max(rel) AS max_relative
FROM n GROUP BY sensor_id, run HAVING count(*) >= 3"""
