"""Schemas of the input and stored tables, as ordered mappings of column name to SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def select_columns(columns: Columns, *names: str) -> Columns:
    return {name: columns[name] for name in names}


OBSERVATIONS = {
    "country": "string",
    "bidding_zone": "string",
    "ts_utc": "timestamp",
    "ts_local": "string",
    "series_id": "string",
    "series_name": "string",
    "value": "double",
    "unit": "string",
    "interval_minutes": "bigint",
    "source": "string",
    "source_url": "string",
    "schema_version": "string",
    "available_until": "string",
    "generated_at": "string",
    "payload_sha256": "string",
    "ingested_at": "timestamp",
}
REQUIRED_OBSERVATION_COLUMNS = (
    "country",
    "ts_utc",
    "series_id",
    "source",
    "ingested_at",
)

FEED_PAYLOADS = {
    "payload_id": "bigint",
    "request_id": "bigint",
    "country": "string",
    "source": "string",
    "url": "string",
    "fetched_at": "timestamp",
    "body": "string",
}

INGEST_REQUESTS = {
    "request_id": "bigint",
    "country": "string",
    "start_date": "date",
    "end_date": "date",
    "dry_run": "boolean",
    "requested_at": "timestamp",
}

CHALLENGER_FORECASTS = {
    "country": "string",
    "hour_utc": "timestamp",
    "predicted_mw": "double",
    "issued_at": "timestamp",
}

SECOND_SOURCE_LOAD = select_columns(
    OBSERVATIONS,
    "country",
    "ts_utc",
    "source",
    "value",
    "interval_minutes",
    "ingested_at",
)

WEATHER_FORECASTS = {
    "country": "string",
    "hour_utc": "timestamp",
    "issued_at": "timestamp",
    "irradiance_wm2": "double",
    "temperature_c": "double",
    "wind_speed_ms": "double",
}

COUNTRY_ZONES = {
    "country_code": "string",
    "time_zone": "string",
    "calendar_name": "string",
}

HOLIDAY_RULES = {
    "rule_id": "bigint",
    "calendar_name": "string",
    "holiday_name": "string",
    "fixed_month": "int",
    "fixed_day": "int",
    "easter_offset": "int",
    "first_year": "int",
    "last_year": "int",
}

RESPONSE = {
    "payload_id": "bigint",
    "country": "string",
    "source": "string",
    "fetched_at": "timestamp",
}
QUARANTINE = {**FEED_PAYLOADS, "reason": "string"}
SCHEMA_WARNINGS = {
    "payload_id": "bigint",
    "warning": "string",
    **RESPONSE,
    "schema_version": "string",
}
DROPPED_RECORDS = {
    "payload_id": "bigint",
    "record_no": "bigint",
    **select_columns(FEED_PAYLOADS, "country", "source", "url", "fetched_at"),
    "rows_lost": "bigint",
    "has_load": "boolean",
}

LEDGER = {
    "payload_id": "bigint",
    "country": "string",
    "source": "string",
    "deliveries": "bigint",
    "status": "string",
    "rows_stored": "bigint",
    "first_ts": "timestamp",
    "last_ts": "timestamp",
}

STAGED_LOAD = {
    "observation_key": "string",
    "country": "string",
    "ts_utc": "timestamp",
    "ts_local": "string",
    "series_type": "string",
    "load_mw": "double",
    "interval_minutes": "bigint",
    "available_until": "string",
    "ingested_at": "timestamp",
}

# Store the payload hash with each latest version as a tiebreaker against versions that arrive later.
LATEST_LOAD = {
    **{
        name: data_type
        for name, data_type in STAGED_LOAD.items()
        if name != "observation_key"
    },
    "payload_sha256": "string",
}

HOURLY_LOAD = {
    "load_hour_key": "string",
    "country": "string",
    "series_type": "string",
    "hour_utc": "timestamp",
    "load_mw": "double",
    "load_mw_min": "double",
    "load_mw_max": "double",
    "readings_present": "bigint",
    "readings_expected": "bigint",
    "is_complete_hour": "boolean",
    "hour_of_day_local": "bigint",
    "day_of_week_local": "bigint",
    "month_local": "bigint",
    "date_local": "date",
    "is_weekend": "boolean",
    "ingested_at": "timestamp",
}

FORECAST_ACCURACY = {
    "accuracy_key": "string",
    "country": "string",
    "hour_utc": "timestamp",
    "date_local": "date",
    "actual_mw": "double",
    "forecast_mw": "double",
    "error_mw": "double",
    "abs_error_mw": "double",
    "abs_pct_error": "double",
    "hour_of_day_local": "bigint",
    "day_of_week_local": "bigint",
    "month_local": "bigint",
    "is_weekend": "boolean",
    "is_complete_hour": "boolean",
}

LOAD_REVISIONS = {
    "country": "string",
    "ts_utc": "timestamp",
    "series_type": "string",
    "previous_mw": "double",
    "revised_mw": "double",
    "revision_mw": "double",
    "revision_pct": "double",
    "previous_ingested_at": "timestamp",
    "revised_at": "timestamp",
    "hours_after_observation": "bigint",
}

VERSION_HISTORY = {
    "country": "string",
    "series_type": "string",
    "ts_utc": "timestamp",
    "version_no": "bigint",
    "load_mw": "double",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "fetches": "bigint",
}

FORECASTS = {
    "country": "string",
    "hour_utc": "timestamp",
    "horizon_hours": "bigint",
    "train_rows": "bigint",
    "tso_forecast_mw": "double",
    "model_mw": "double",
}
