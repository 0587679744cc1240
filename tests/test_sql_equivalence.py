"""Every query with a SQL statement of its result returns the same rows as
DuckDB running that statement over the same tables.

Runs on the smallest generated tables and on the copy with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from frames import assert_same_rows, duck_rows, duck_views, spark_rows
from telemetra.queries import snapshot as S
from telemetra.queries import metrics as Q
from telemetra.queries import dedupe as D
from telemetra.queries import landing as L
from telemetra.queries import quality as QU
from telemetra.queries import series as SE
from telemetra.queries import sketches as SK
from telemetra.queries import tables as T
from telemetra.queries import streams as ST
from telemetra.queries import sensors as SN
from telemetra.queries import maintenance as MT

CASES = [
    ("latest_per_vehicle", S.latest_per_vehicle, S.LATEST_PER_VEHICLE_SQL),
    ("recency_rank", S.recency_rank, S.RECENCY_RANK_SQL),
    ("reading_time", S.reading_time_query, S.READING_TIME_SQL),
    ("iso_weekday", S.iso_weekday_query, S.ISO_WEEKDAY_SQL),
    ("day_class", S.day_class_query, S.DAY_CLASS_SQL),
    ("daily_avg_speed", Q.daily_avg_speed, Q.DAILY_AVG_SPEED_SQL),
    ("daily_avg_temperature", Q.daily_avg_temperature, Q.DAILY_AVG_TEMPERATURE_SQL),
    ("daily_avg_tire_pressure", Q.daily_avg_tire_pressure, Q.DAILY_AVG_TIRE_PRESSURE_SQL),
    ("daily_gas_composition_count", Q.daily_gas_composition_count, Q.DAILY_GAS_COMPOSITION_COUNT_SQL),
    ("daily_metrics_wide", Q.daily_metrics_wide, Q.DAILY_METRICS_WIDE_SQL),
    ("daily_analytics", Q.daily_analytics, Q.DAILY_ANALYTICS_SQL),
    ("weekday_weekend_speed", Q.weekday_weekend_speed, Q.WEEKDAY_WEEKEND_SPEED_SQL),
    ("fleet_daily_summary", Q.fleet_daily_summary, Q.FLEET_DAILY_SUMMARY_SQL),
    ("hourly_vehicle_speed", Q.hourly_vehicle_speed, Q.HOURLY_VEHICLE_SPEED_SQL),
    ("date_hour_rollup", Q.date_hour_rollup, Q.DATE_HOUR_ROLLUP_SQL),
    ("gas_composition_frequency", Q.gas_composition_frequency, Q.GAS_COMPOSITION_FREQUENCY_SQL),
    ("top_speed_vehicles_per_day", Q.top_speed_vehicles_per_day, Q.TOP_SPEED_VEHICLES_PER_DAY_SQL),
    ("landing_manifest", L.landing_manifest, L.LANDING_MANIFEST_SQL),
    ("archive_key", L.archive_key, L.ARCHIVE_KEY_SQL),
    ("landing_archive_reconcile", L.landing_archive_reconcile, L.LANDING_ARCHIVE_RECONCILE_SQL),
    ("run_manifest_status", L.run_manifest_status, L.RUN_MANIFEST_STATUS_SQL),
    ("archive_audit", L.archive_audit, L.ARCHIVE_AUDIT_SQL),
    ("archive_size_reconcile", L.archive_size_reconcile, L.ARCHIVE_SIZE_RECONCILE_SQL),
    ("all_truthy", QU.all_truthy, QU.ALL_TRUTHY_SQL),
    ("row_count", QU.row_count, QU.ROW_COUNT_SQL),
    ("daily_validation", QU.daily_validation, QU.DAILY_VALIDATION_SQL),
    ("validation_gate", QU.validation_gate, QU.VALIDATION_GATE_SQL),
    ("analytics_database", MT.analytics_database, MT.ANALYTICS_DATABASE_SQL),
    ("double_load_repair", MT.double_load_repair, MT.DOUBLE_LOAD_REPAIR_SQL),
    ("history_retention", MT.history_retention, MT.HISTORY_RETENTION_SQL),
    ("metric_restatement", MT.metric_restatement, MT.METRIC_RESTATEMENT_SQL),
    ("daily_analytics_backfill", MT.daily_analytics_backfill, MT.DAILY_ANALYTICS_BACKFILL_SQL),
    ("untimed_readings", QU.untimed_readings, QU.UNTIMED_READINGS_SQL),
    ("gas_label_variants", QU.gas_label_variants, QU.GAS_LABEL_VARIANTS_SQL),
    ("vehicle_id_variants", QU.vehicle_id_variants, QU.VEHICLE_ID_VARIANTS_SQL),
    ("vehicle_first_last_seen", SE.vehicle_first_last_seen, SE.VEHICLE_FIRST_LAST_SEEN_SQL),
    ("stale_vehicles", SE.stale_vehicles, SE.STALE_VEHICLES_SQL),
    ("late_readings", SE.late_readings, SE.LATE_READINGS_SQL),
    ("speed_change", SE.speed_change, SE.SPEED_CHANGE_SQL),
    ("rolling_speed_15min", SE.rolling_speed_15min, SE.ROLLING_SPEED_15MIN_SQL),
    ("distance_travelled", SE.distance_travelled, SE.DISTANCE_TRAVELLED_SQL),
    ("trip_sessions", SE.trip_sessions, SE.TRIP_SESSIONS_SQL),
    ("minute_gaps", SE.minute_gaps, SE.MINUTE_GAPS_SQL),
    ("tire_pressure_drop_alerts", SE.tire_pressure_drop_alerts, SE.TIRE_PRESSURE_DROP_ALERTS_SQL),
    ("speed_zscore_outliers", SE.speed_zscore_outliers, SE.SPEED_ZSCORE_OUTLIERS_SQL),
    ("speed_percentiles_exact", SK.speed_percentiles_exact, SK.SPEED_PERCENTILES_EXACT_SQL),
    ("duplicate_readings", D.duplicate_readings, D.DUPLICATE_READINGS_SQL),
    ("history_dedupe", D.history_dedupe, D.HISTORY_DEDUPE_SQL),
    ("double_loaded_files", D.double_loaded_files, D.DOUBLE_LOADED_FILES_SQL),
    ("readings_per_file", D.readings_per_file, D.READINGS_PER_FILE_SQL),
    ("metric_table_dedupe", D.metric_table_dedupe, D.METRIC_TABLE_DEDUPE_SQL),
    ("history_scan", T.history_scan, T.HISTORY_SCAN_SQL),
    ("latest_rebuild", T.latest_rebuild, S.LATEST_PER_VEHICLE_SQL),
    ("latest_merge", T.latest_merge, S.LATEST_PER_VEHICLE_SQL),
    ("metrics_refresh_dates", T.metrics_refresh_dates, T.METRICS_REFRESH_DATES_SQL),
    ("history_csv_roundtrip", T.history_csv_roundtrip, T.HISTORY_CSV_ROUNDTRIP_SQL),
    ("stream_latest", ST.stream_latest, S.LATEST_PER_VEHICLE_SQL),
    ("stream_daily_means", ST.stream_daily_means, ST.STREAM_DAILY_MEANS_SQL),
    ("stream_gas_distinct", ST.stream_gas_distinct, Q.DAILY_GAS_COMPOSITION_COUNT_SQL),
    ("stream_metric_refresh", ST.stream_metric_refresh, Q.DAILY_METRICS_WIDE_SQL),
    ("stream_dedupe", ST.stream_dedupe, D.HISTORY_DEDUPE_SQL),
    ("stream_overspeed_alerts", ST.stream_overspeed_alerts, ST.STREAM_OVERSPEED_ALERTS_SQL),
    ("stream_tumbling_speed", ST.stream_tumbling_speed, ST.STREAM_TUMBLING_SPEED_SQL),
    ("stream_hourly_fleet_counts", ST.stream_hourly_fleet_counts, ST.STREAM_HOURLY_FLEET_COUNTS_SQL),
    ("stream_trip_sessions", ST.stream_trip_sessions, SE.TRIP_SESSIONS_SQL),
    ("sensor_glitch_report", SN.sensor_glitch_report, SN.SENSOR_GLITCH_REPORT_SQL),
    ("placeholder_id_activity", SN.placeholder_id_activity, SN.PLACEHOLDER_ID_ACTIVITY_SQL),
    ("load_lag_per_run", SN.load_lag_per_run, SN.LOAD_LAG_PER_RUN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, folder, name, query, sql):
    tables_dir = f"{data_root}/{folder}"
    con = duck_views(tables_dir)
    expected = duck_rows(con, sql)
    actual = spark_rows(query(spark, tables_dir))
    assert_same_rows(actual, expected)
