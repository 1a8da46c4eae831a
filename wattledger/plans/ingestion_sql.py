"""DuckDB SQL for the ingestion queries."""

TIMESTAMP_PATTERN = (
    r"(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d(?::[0-5]\d(?:\.\d+)?)?)"
    r"(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?"
)
NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"


def parse_timestamp_sql(column: str) -> str:
    local_ts, offset = (
        f"regexp_extract({column}, '^{TIMESTAMP_PATTERN}$', {group})"
        for group in (1, 2)
    )
    offset_minutes = (
        f"try_cast({offset}[2:3] as int) * 60 + try_cast({offset}[5:6] as int)"
    )
    return f"""timezone('UTC',
        try_cast(rpad(nullif({local_ts}, ''), greatest(length({local_ts}), 19)::int, ':00') as timestamp)
        - to_minutes(ifnull(if({offset}[1] = '-', -1, 1) * ({offset_minutes}), 0)))"""


DOCUMENTS = """
select *, case when json_valid(body) then case when json_type(body) = 'OBJECT' then body::json end
    end as doc
from (select *, count(*) as deliveries from feed_payloads group by all)"""

RECORDS = f"""
select payload_id, record, record ->> 'timestamp' as ts_local, {parse_timestamp_sql("ts_local")} as ts_utc
from (select payload_id, unnest(json_extract(doc, '$.data[*]')) as record from ({DOCUMENTS}))"""

ENTRIES = f"""
select payload_id, ts_local, ts_utc, unnest(json_keys(record, '$.values')) as series_id,
    unnest(json_extract_string(record, '$.values.*')) as text
from ({RECORDS}) where ts_local is not null"""

REJECTED_PAYLOADS = f"""
select payload_id, country, source, fetched_at, min(reason) as reason
from feed_payloads join (
    select payload_id, 'bad_body' as reason from ({DOCUMENTS})
    where doc is null
        or json_type(doc, '$.data') not in ('ARRAY', 'NULL')
        or json_type(doc, '$.series') not in ('ARRAY', 'NULL')
        or json_type(doc, '$.interval_minutes') not in ('BIGINT', 'UBIGINT', 'NULL')
        or len(list_filter(json_type(doc, '$.series[*]'), lambda kind: kind != 'OBJECT')) > 0
    union all
    select payload_id, 'bad_body' from ({RECORDS})
    where ifnull(json_type(record), 'NULL') != 'OBJECT'
        or json_type(record, '$.values') not in ('OBJECT', 'NULL')
    union all
    select payload_id, 'bad_timestamp' from ({RECORDS}) where ts_local is not null and ts_utc is null
    union all
    select payload_id, 'bad_value' from ({ENTRIES}) where not regexp_full_match(text, '{NUMBER_PATTERN}')
) using (payload_id)
group by all"""

# Rows of accepted responses, deduplicated across deliveries. SQL cannot reproduce the content hash, so it is null.
RESPONSE_ROWS = f"""
with accepted as (from ({DOCUMENTS}) anti join ({REJECTED_PAYLOADS}) using (payload_id)),
headers as (
    select * exclude (doc, body), doc ->> 'bidding_zone' as bidding_zone, doc ->> 'unit' as body_unit,
        try_cast(doc ->> 'interval_minutes' as bigint) as interval_minutes,
        doc ->> 'schema_version' as schema_version, doc ->> 'available_until' as available_until,
        doc ->> 'generated_at' as generated_at
    from accepted),
declared as (
    select payload_id, item ->> 'id' as series_id, arg_max(item, n) as declaration
    from (
        select payload_id, unnest(items) as item, generate_subscripts(items, 1) as n
        from (select payload_id, json_extract(doc, '$.series[*]') as items from accepted))
    group by all)
select payload_id, request_id, deliveries, country, bidding_zone, ts_utc, ts_local, series_id,
    declaration ->> 'name' as series_name, try_cast(text as double) as value,
    case when 'unit' in json_keys(declaration) then declaration ->> 'unit' else body_unit end as unit,
    interval_minutes, source, url as source_url, schema_version, available_until, generated_at,
    null::varchar as payload_sha256, fetched_at as ingested_at
from headers join ({ENTRIES}) using (payload_id) left join declared using (payload_id, series_id)"""

LANDED_ROWS = f"""
select * exclude (payload_id, request_id, deliveries, delivery)
from (select *, unnest(range(deliveries)) as delivery from ({RESPONSE_ROWS}))"""

LANDED_READINGS = f"select country, source, ts_utc, series_id, value, unit, ingested_at from ({LANDED_ROWS})"
LANDED_ACTUALS = f"{LANDED_READINGS} where source = 'public_power'"
LANDED_FORECASTS = f"{LANDED_READINGS} where source = 'public_power_forecast'"

REQUESTED_ROWS = f"""
select r.* from ({RESPONSE_ROWS}) r join ingest_requests using (request_id)
where source in ('public_power', 'public_power_forecast')
    and ts_local[:10] between start_date::varchar and end_date::varchar"""

REQUEST_OUTCOMES = f"""
select request_id, country,
    case when ifnull(feeds, 0) < 2 or rejected > 0 then 'failed'
        when actuals is null then 'refused' when dry_run then 'dry_run' else 'loaded' end as status,
    ifnull(actuals, 0) as actual_rows, ifnull(forecasts, 0) as forecast_rows,
    if(status = 'loaded', actuals + forecasts, 0) as rows_appended
from ingest_requests
left join (
    select request_id, count(distinct p.source) as feeds, count(reason) as rejected
    from feed_payloads p left join ({REJECTED_PAYLOADS}) using (payload_id)
    where p.source in ('public_power', 'public_power_forecast') group by all) using (request_id)
left join (
    select request_id, count(*) filter (source = 'public_power') as actuals,
        count(*) filter (source = 'public_power_forecast') as forecasts
    from ({REQUESTED_ROWS}) group by all) using (request_id)"""

RETRIED_REQUESTS = f"""
with runs as (from ingest_requests join ({REQUEST_OUTCOMES}) using (request_id, country) where not dry_run)
select failure.request_id, failure.country, failure.status, count(retry.request_id) as retries,
    last(retry.request_id order by retry.requested_at, retry.request_id) as last_retry_id,
    last(retry.rows_appended order by retry.requested_at, retry.request_id) as last_retry_rows,
    greatest(failure.end_date - failure.start_date + 1, 0) - list_unique(flatten(list(
        generate_series(greatest(retry.start_date, failure.start_date), least(retry.end_date, failure.end_date),
            if(retry.request_id is null, null, interval 1 day)))))::bigint as open_days,
    retries > 0 and open_days = 0 as is_superseded
from runs failure
left join runs retry on retry.status = 'loaded' and retry.country = failure.country
    and retry.requested_at > failure.requested_at
    and greatest(retry.start_date, failure.start_date) <= least(retry.end_date, failure.end_date)
where failure.status != 'loaded'
group by failure.request_id, failure.country, failure.status, failure.start_date, failure.end_date"""

RECORDS_WITHOUT_TIMESTAMP = f"""
select payload_id, record_no, country, source, url, fetched_at,
    ifnull(len(json_keys(record, '$.values')), 0) as rows_lost,
    ifnull('load' in json_keys(record, '$.values'), false) as has_load
from (
    select * exclude (records), unnest(records) as record, generate_subscripts(records, 1) as record_no
    from (select * exclude (doc, body), json_extract(doc, '$.data[*]') as records from ({DOCUMENTS})))
anti join ({REJECTED_PAYLOADS}) using (payload_id)
where (record ->> 'timestamp') is null"""

DRY_RUN_SAMPLES = f"""
select request_id,
    row_number() over (partition by request_id order by source, ts_utc, series_id, country,
        ingested_at, value nulls first, unit nulls first) as row_no,
    country, source, ts_utc, series_id, value, unit, ingested_at
from ({REQUESTED_ROWS})
semi join (from ({REQUEST_OUTCOMES}) where status = 'dry_run') using (request_id)
qualify row_no <= 200"""

LEDGER = f"""
select payload_id, d.country, d.source, deliveries,
    case when reason is not null then 'rejected' when stored is null then 'empty' else 'loaded' end
        as status,
    ifnull(stored, 0) as rows_stored, first_ts, last_ts
from ({DOCUMENTS}) d
left join ({REJECTED_PAYLOADS}) using (payload_id)
left join (
    select payload_id, count(*) as stored, min(ts_utc) as first_ts, max(ts_utc) as last_ts
    from ({RESPONSE_ROWS}) group by all) using (payload_id)"""

RAW_TABLE_SUMMARY = """
select timezone('UTC', ts_utc)::date as ts_date, country, count(*) as row_count,
    count(*) filter (value is null or not isfinite(value)) as missing_values,
    count(distinct series_id) as series_count, count(distinct ingested_at) as fetches,
    max(ingested_at) as last_ingested_at
from observations group by all"""

SCHEMA_WARNINGS = f"""
select payload_id, warning, country, source, fetched_at, doc ->> 'schema_version' as schema_version
from (select *, unnest(['schema_version', 'deprecated']) as warning from ({DOCUMENTS}))
where doc is not null and if(warning = 'deprecated',
    json_extract(doc, '$.deprecated')::varchar = 'true', schema_version is distinct from '2.0')"""

SERIES_CATALOG = f"""
select c.*,
    not exists (from observations o where (o.source, o.series_id) = (c.source, c.series_id))
        as is_new_series,
    not exists (from observations o where (o.source, o.series_id) = (c.source, c.series_id)
        and o.unit is not distinct from c.unit) as is_new_unit
from (
    select source, series_id, series_name, unit, count(*) as row_count,
        count(distinct country) as countries, min(ingested_at) as first_seen,
        max(ingested_at) as last_seen
    from ({LANDED_ROWS}) group by all) c"""

BATCH_PROFILE = f"""
select country, source, count(*) as row_count, count(*) filter (series_id = 'load') as load_rows,
    count(*) - count(value) as null_values, count(distinct series_id) as series_count,
    list_sort(list_distinct(list(unit))) as units, min(ts_utc) as first_ts, max(ts_utc) as last_ts
from ({LANDED_ROWS}) group by all"""
