"""Query names mapped to the DuckDB SQL that states their results (see ``device_sql`` and ``feed_sql``)."""

from airweave.plans import device_sql as DS
from airweave.plans import feed_sql as FS

ORACLE_SQL = {
    "readings_detail": DS.READING_DETAIL_SQL,
    "readings_hourly": DS.HOURLY_AVERAGES_SQL,
    "extract_attrs": DS.PACKET_MEASURES_SQL,
    "join_readings": DS.READING_LABELS_SQL,
    "active_sensors": DS.FITTED_SENSORS_SQL,
    "node_geography": DS.NODE_POINTS_SQL,
    "check_required": DS.NULL_REQUIRED_SQL,
    "check_unique": DS.REPEATED_KEYS_SQL,
    "check_references": DS.ORPHAN_ROWS_SQL,
    "extract_packet_headers": DS.PACKET_HEADERS_SQL,
    "duplicate_deliveries": DS.REPEATED_BODIES_SQL,
    "check_coordinates": DS.COORDINATE_CHECK_SQL,
    "parse_control_messages": DS.CONTROL_FIELDS_SQL,
    "sensors_to_retire": DS.RETIRING_SENSORS_SQL,
    "normalize_bulletin": FS.NORMALIZE_BULLETIN_SQL,
    "insert_observations": FS.FIRST_WRITE_BULLETIN_TABLE_SQL,
    "resolve_duplicates": FS.BULLETIN_DUPLICATES_SQL,
    "filter_stations": FS.STATION_LINES_SQL,
    "stop_at_first_empty": FS.BACKFILL_CUTOFF_SQL,
    "backfill_bulletins": FS.BULLETIN_BACKFILL_TABLE_SQL,
    "refresh_bulletins": FS.BULLETIN_REFRESHED_TABLE_SQL,
    "bulletin_missing_report": FS.BULLETIN_MISSING_SQL,
    "plan_bulletin_windows": FS.BULLETIN_WINDOWS_SQL,
    "skip_empty_responses": FS.RESPONSE_USABILITY_SQL,
    "flatten_observations": FS.FLAT_PAIRS_SQL,
    "label_datastreams": FS.LABELLED_PAIRS_SQL,
    "filter_time_range": FS.PAIRS_IN_RANGE_SQL,
    "upsert_observations": FS.LAST_WRITE_OBSERVATION_TABLE_SQL,
    "backfill_observations": FS.OBSERVATION_BACKFILL_TABLE_SQL,
    "poll_observations": FS.OBSERVATION_POLLED_TABLE_SQL,
    "combine_feeds": FS.COMBINED_OBSERVATIONS_SQL,
    "rename_pollutants": FS.RENAMED_OBSERVATIONS_SQL,
    "daily_station_means": FS.DAILY_MEANS_SQL,
    "latest_observations": FS.LATEST_PER_DATASTREAM_SQL,
    "earliest_observations": FS.EARLIEST_PER_YEAR_SQL,
    "observation_coverage": FS.OBSERVATION_COVERAGE_SQL,
    "response_counts": FS.RESPONSE_ROW_COUNTS_SQL,
    "plan_observation_windows": FS.OBSERVATION_WINDOWS_SQL,
    "station_exceedance_days": FS.STATION_EXCEEDANCE_SQL,
    "node_uptime_daily": DS.NODE_UPTIME_SQL,
    "sensor_signal_drift": DS.SIGNAL_DRIFT_SQL,
    "sensor_drift_alerts": DS.DRIFT_ALERTS_SQL,
}
