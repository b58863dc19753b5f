"""DuckDB SQL stating what the feed queries return, over the raw tables as views.

These are independent statements of the same rules, used to check the Spark
jobs: each constant is one SQL statement named for what it computes. Times
are compared as naive UTC timestamps.
"""

# Bulletin lines normalised: hour 1..24 (24 is midnight of the same date),
# 'n.d.' as -1, values rounded half away from zero; unreadable lines dropped.
_LINES = """
norm AS (
  SELECT fetch_seq, pos, stazione AS station, inquinante AS pollutant,
         CASE WHEN regexp_full_match(ora, '[0-9]+') THEN TRY_CAST(ora AS INTEGER) END AS hour,
         CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(data, '%Y-%m-%d') AS DATE) END AS d,
         CASE WHEN valore = 'n.d.' THEN CAST(-1 AS BIGINT)
              ELSE CAST(ROUND(TRY_CAST(valore AS DECIMAL(38,10))) AS BIGINT) END AS value
  FROM bulletin_rows WHERE pos >= 1
),
lines AS (
  SELECT fetch_seq, pos, station, pollutant, CAST(d AS TIMESTAMP) + to_hours(hour % 24) AS ts, value
  FROM norm
  WHERE value IS NOT NULL AND d IS NOT NULL
    AND hour BETWEEN 1 AND 24
),
fetches AS (
  SELECT fetch_seq, min(window_start) AS window_start, max(window_end) AS window_end,
         count(*) FILTER (WHERE pos >= 1) AS lines, datediff('day', min(window_start), max(window_end)) AS span
  FROM bulletin_rows GROUP BY fetch_seq
),
backfill_fetches AS (
  SELECT f.*, (f.fetch_seq < coalesce((SELECT min(fetch_seq) FROM fetches WHERE span = 90 AND lines = 0),
                                      9223372036854775807)) AS kept
  FROM fetches f WHERE span = 90
)"""

# Observation pairs: first data array of each JSON body, 1-based position, the
# interval end rounded half up to a second, the result rounded half away from zero.
_PAIRS = """
resp AS (
  SELECT fetch_seq, datastream_id, mode, timezone('UTC', window_start) AS window_start,
         timezone('UTC', window_end) AS window_end,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.value[0].dataArray') END AS da
  FROM observation_responses
),
items AS (
  SELECT fetch_seq, datastream_id, mode, window_start, window_end,
         unnest(CAST(da AS JSON[])) AS item, generate_subscripts(CAST(da AS JSON[]), 1) AS pos
  FROM resp WHERE json_type(da) = 'ARRAY'
),
flat AS (
  SELECT fetch_seq, datastream_id, mode, window_start, window_end, CAST(pos AS BIGINT) AS pos,
         CASE WHEN json_type(item, '$[0]') = 'VARCHAR' THEN json_extract_string(item, '$[0]') END AS phenomenon_time,
         CASE WHEN json_type(item, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract_string(item, '$[1]') AS DOUBLE) END AS result,
         CASE WHEN json_type(item, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN TRY_CAST(json_extract_string(item, '$[1]') AS DECIMAL(38,10)) END AS result_exact
  FROM items
),
labelled AS (
  SELECT f.*, d.station, d.pollutant FROM flat f JOIN datastreams d USING (datastream_id)
),
timed AS (
  SELECT *, make_timestamp(CAST(floor((epoch_us(timezone('UTC',
              TRY_CAST(split_part(phenomenon_time, '/', 2) AS TIMESTAMPTZ))) + 500000) / 1000000) AS BIGINT)
              * 1000000) AS ts,
         CAST(ROUND(result_exact) AS BIGINT) AS value
  FROM labelled WHERE phenomenon_time LIKE '%/%'
),
pairs AS (SELECT * FROM timed WHERE ts IS NOT NULL AND result IS NOT NULL)"""

NORMALIZE_BULLETIN_SQL = f"""WITH {_LINES}
SELECT fetch_seq, pos, station, pollutant, ts, value FROM lines"""

FIRST_WRITE_BULLETIN_TABLE_SQL = f"""WITH {_LINES}
SELECT station, pollutant, ts, arg_min(value, (fetch_seq, pos)) AS value FROM lines GROUP BY ALL"""

BULLETIN_DUPLICATES_SQL = f"""WITH {_LINES}
SELECT station, pollutant, ts, arg_min(value, (fetch_seq, pos)) AS first_value,
       arg_max(value, (fetch_seq, pos)) AS last_value, count(*) AS versions,
       count(DISTINCT value) AS distinct_values
FROM lines GROUP BY station, pollutant, ts"""

STATION_LINES_SQL = f"""WITH {_LINES}
SELECT fetch_seq, pos, station, pollutant, ts, value FROM lines
WHERE station IN ('Piazza Duomo', 'Via dei Mulini', 'Parco Nord')"""

BACKFILL_CUTOFF_SQL = f"""WITH {_LINES}
SELECT fetch_seq, window_start, window_end, lines, kept FROM backfill_fetches"""

_BACKFILL_TABLE = """
backfill_table AS (
  SELECT station, pollutant, ts, arg_min(value, (fetch_seq, pos)) AS value
  FROM lines WHERE fetch_seq IN (SELECT fetch_seq FROM backfill_fetches WHERE kept)
  GROUP BY station, pollutant, ts
),
refresh_new AS (
  SELECT station, pollutant, ts, arg_min(value, (fetch_seq, pos)) AS value
  FROM lines WHERE fetch_seq IN (SELECT fetch_seq FROM fetches WHERE span = 7)
  GROUP BY station, pollutant, ts
),
bulletin_table AS (
  SELECT * FROM backfill_table
  UNION ALL
  SELECT r.* FROM refresh_new r ANTI JOIN backfill_table b USING (station, pollutant, ts)
)"""

BULLETIN_BACKFILL_TABLE_SQL = f"""WITH {_LINES}, {_BACKFILL_TABLE}
SELECT station, pollutant, ts, value FROM backfill_table"""

BULLETIN_REFRESHED_TABLE_SQL = f"""WITH {_LINES}, {_BACKFILL_TABLE}
SELECT station, pollutant, ts, value FROM bulletin_table"""

BULLETIN_MISSING_SQL = f"""WITH {_LINES},
per_key AS (
  SELECT station, pollutant, ts, arg_min(value, (fetch_seq, pos)) AS stored,
         count(*) FILTER (WHERE value <> -1) AS real_values
  FROM lines GROUP BY station, pollutant, ts
)
SELECT station, pollutant, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS keys,
       count(*) FILTER (WHERE stored = -1) AS missing,
       count(*) FILTER (WHERE stored = -1 AND real_values > 0) AS fixable
FROM per_key GROUP BY ALL"""

BULLETIN_WINDOWS_SQL = """WITH bounds AS (
  SELECT max(window_end) AS as_of, min(window_start) AS earliest FROM bulletin_rows
)
SELECT 'backfill' AS kind, CAST(i AS INTEGER) AS i, CAST(as_of - INTERVAL (90 * (i + 1)) DAY AS DATE) AS window_start,
       CAST(as_of - INTERVAL (90 * i) DAY AS DATE) AS window_end
FROM bounds, range(0, 100000) r(i) WHERE 90 * i < datediff('day', earliest, as_of)
UNION ALL
SELECT 'refresh', 0, CAST(as_of - INTERVAL 7 DAY AS DATE), as_of FROM bounds"""

RESPONSE_USABILITY_SQL = """SELECT fetch_seq, datastream_id, mode,
  CASE WHEN NOT coalesce(json_valid(body), false) THEN false
       WHEN json_type(body, '$.value') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$.value') = 0 THEN false
       WHEN json_type(body, '$.value[0].dataArray') IS DISTINCT FROM 'ARRAY'
            OR json_array_length(body, '$.value[0].dataArray') = 0 THEN false
       ELSE true END AS usable,
  CASE WHEN NOT coalesce(json_valid(body), false) THEN 'invalid json'
       WHEN json_type(body, '$.value') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$.value') = 0 THEN 'no value'
       WHEN json_type(body, '$.value[0].dataArray') IS DISTINCT FROM 'ARRAY'
            OR json_array_length(body, '$.value[0].dataArray') = 0 THEN 'empty data'
  END AS reason
FROM observation_responses"""

FLAT_PAIRS_SQL = f"""WITH {_PAIRS}
SELECT fetch_seq, datastream_id, pos, phenomenon_time, result FROM flat"""

LABELLED_PAIRS_SQL = f"""WITH {_PAIRS}
SELECT fetch_seq, pos, datastream_id, station, pollutant, phenomenon_time, result FROM labelled"""

PAIRS_IN_RANGE_SQL = f"""WITH {_PAIRS}
SELECT fetch_seq, pos, station, pollutant, ts, value FROM pairs
WHERE ts > TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2024-03-01 00:00:00'"""

LAST_WRITE_OBSERVATION_TABLE_SQL = f"""WITH {_PAIRS}
SELECT station, pollutant, ts, arg_max(value, (fetch_seq, pos)) AS value FROM pairs GROUP BY ALL"""

_OBSERVATION_TABLES = """
obs_backfill AS (
  SELECT station, pollutant, ts, arg_max(value, (fetch_seq, pos)) AS value FROM pairs
  WHERE mode = 'backfill' AND window_start < ts AND ts < window_end GROUP BY ALL
),
poll_first AS (
  SELECT station, pollutant, ts, arg_min(value, (fetch_seq, pos)) AS value FROM pairs
  WHERE mode = 'poll' GROUP BY ALL
),
obs_table AS (
  SELECT * FROM obs_backfill
  UNION ALL
  SELECT p.* FROM poll_first p ANTI JOIN obs_backfill b USING (station, pollutant, ts)
)"""

OBSERVATION_BACKFILL_TABLE_SQL = f"""WITH {_PAIRS}, {_OBSERVATION_TABLES}
SELECT station, pollutant, ts, value FROM obs_backfill"""

OBSERVATION_POLLED_TABLE_SQL = f"""WITH {_PAIRS}, {_OBSERVATION_TABLES}
SELECT station, pollutant, ts, value FROM obs_table"""

_COMBINED = """
combined AS (
  SELECT * FROM obs_backfill
  UNION ALL
  SELECT b.* FROM bulletin_table b ANTI JOIN obs_backfill o USING (station, pollutant, ts)
  UNION ALL
  SELECT p.* FROM poll_first p
  ANTI JOIN obs_backfill o USING (station, pollutant, ts)
  ANTI JOIN bulletin_table b USING (station, pollutant, ts)
),
renamed AS (
  SELECT station,
         CASE pollutant WHEN 'Biossido di Azoto' THEN 'NO2' WHEN 'Biossido Zolfo' THEN 'SO2'
                        WHEN 'Ozono' THEN 'O3' WHEN 'Ossido di Carbonio' THEN 'CO' ELSE pollutant END AS pollutant,
         ts, value,
         coalesce(pollutant IN ('Biossido di Azoto', 'Biossido Zolfo', 'Ozono', 'Ossido di Carbonio'), false) AS was_renamed
  FROM combined
),
renamed_table AS (
  SELECT station, pollutant, ts, arg_min(value, was_renamed) AS value FROM renamed GROUP BY ALL
)"""

COMBINED_OBSERVATIONS_SQL = f"""WITH {_LINES}, {_BACKFILL_TABLE}, {_PAIRS}, {_OBSERVATION_TABLES}, {_COMBINED}
SELECT station, pollutant, ts, value FROM combined"""

RENAMED_OBSERVATIONS_SQL = f"""WITH {_LINES}, {_BACKFILL_TABLE}, {_PAIRS}, {_OBSERVATION_TABLES}, {_COMBINED}
SELECT station, pollutant, ts, value FROM renamed_table"""

DAILY_MEANS_SQL = f"""WITH {_LINES}, {_BACKFILL_TABLE}, {_PAIRS}, {_OBSERVATION_TABLES}, {_COMBINED}
SELECT station, pollutant, CAST(ts AS DATE) AS day, CAST(avg(value) FILTER (WHERE value <> -1) AS DOUBLE) AS mean_value,
       count(*) FILTER (WHERE value <> -1) AS hours, count(*) FILTER (WHERE value = -1) AS missing
FROM renamed_table GROUP BY ALL"""

_DEDUPLICATED = """
dedup AS (
  SELECT datastream_id, ts, arg_max(value, (fetch_seq, pos)) AS value FROM pairs GROUP BY datastream_id, ts
)"""

LATEST_PER_DATASTREAM_SQL = f"""WITH {_PAIRS}, {_DEDUPLICATED}
SELECT datastream_id, ts, value, CAST(rank_no AS INTEGER) AS rank_no FROM (
  SELECT *, row_number() OVER (PARTITION BY datastream_id ORDER BY ts DESC) AS rank_no FROM dedup
) WHERE rank_no <= 10"""

EARLIEST_PER_YEAR_SQL = f"""WITH {_PAIRS}, {_DEDUPLICATED}
SELECT datastream_id, year, ts, value, CAST(rank_no AS INTEGER) AS rank_no FROM (
  SELECT *, CAST(year(ts) AS INTEGER) AS year,
         row_number() OVER (PARTITION BY datastream_id, year(ts) ORDER BY ts) AS rank_no
  FROM dedup WHERE ts <> date_trunc('year', ts)
) WHERE rank_no <= 10000"""

OBSERVATION_COVERAGE_SQL = f"""WITH {_PAIRS}
SELECT datastream_id, CAST(year(ts) AS INTEGER) AS year, any_value(station) AS station,
       any_value(pollutant) AS pollutant, count(DISTINCT ts) AS times, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT fetch_seq) AS responses
FROM timed WHERE ts IS NOT NULL GROUP BY datastream_id, year(ts)"""

RESPONSE_ROW_COUNTS_SQL = """SELECT 'bulletin' AS source, fetch_seq, count(*) FILTER (WHERE pos >= 1) AS row_count,
       false AS at_cap
FROM bulletin_rows GROUP BY fetch_seq
UNION ALL
SELECT 'observation', fetch_seq, n, n = 10000 FROM (
  SELECT fetch_seq, CAST(CASE WHEN json_valid(body) AND json_type(body, '$.value[0].dataArray') = 'ARRAY'
                         THEN json_array_length(body, '$.value[0].dataArray') ELSE 0 END AS BIGINT) AS n
  FROM observation_responses)"""

OBSERVATION_WINDOWS_SQL = """WITH as_of AS (SELECT timezone('UTC', max(fetched_at)) AS t FROM observation_responses)
SELECT d.datastream_id, d.station, d.pollutant, make_timestamp(y, 1, 1, 0, 0, 0) AS window_start,
       make_timestamp(y + 1, 1, 1, 0, 0, 0) AS window_end
FROM datastreams d, as_of, range(2018, 3000) r(y) WHERE make_timestamp(y, 1, 1, 0, 0, 0) < as_of.t"""

# Daily means of the renamed table against the default 24-hour limits.
STATION_EXCEEDANCE_SQL = """SELECT d.station, d.pollutant, CAST(year(d.day) AS INTEGER) AS year, l.limit_value,
       count(d.mean_value) AS days, count(*) FILTER (WHERE d.mean_value > l.limit_value) AS exceedance_days,
       max(d.mean_value) AS max_mean_value, min(d.day) FILTER (WHERE d.mean_value > l.limit_value) AS first_exceedance
FROM (""" + DAILY_MEANS_SQL + """) d
JOIN (VALUES ('PM2.5', 15.0::DOUBLE), ('PM10', 45.0::DOUBLE), ('NO2', 25.0::DOUBLE), ('SO2', 40.0::DOUBLE),
             ('CO', 4.0::DOUBLE)) AS l(pollutant, limit_value) ON d.pollutant = l.pollutant
GROUP BY ALL"""
