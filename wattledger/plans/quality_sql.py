"""DuckDB SQL for the data quality queries."""

from wattledger.plans.ingestion_sql import parse_timestamp_sql
from wattledger.plans.warehouse_sql import (
    FORECAST_ACCURACY,
    HOURLY_LOAD,
    LATEST_VALUES,
    LOAD_REVISIONS,
    REPORT_TIMESTAMP,
    STAGED_LOAD,
    to_berlin_time,
    cleaned_observations_sql,
    hourly_load_sql,
    hours_between,
    add_hours,
)

HOUR_SPINE = f"""
with hours as ({HOURLY_LOAD})
select country, series_type, hour_utc, n, load_mw, load_hour_key is null as is_absent
from (
    select *, {add_hours("origin", "n")} as hour_utc
    from (
        select country, series_type, min(hour_utc) as origin,
            unnest(generate_series({hours_between("min(hour_utc)", "max(hour_utc)")}::bigint)) as n
        from hours group by country, series_type))
left join hours using (country, series_type, hour_utc)"""

MISSING_HOURS = f"""
select country, series_type, hour_utc as missing_hour from ({HOUR_SPINE}) where is_absent"""

OUTAGES = f"""
select country, series_type, min(hour_utc) as first_hour, max(hour_utc) as last_hour,
    count(*) filter (is_absent) as absent_hours, count(*) filter (not is_absent) as empty_hours,
    {to_berlin_time("first_hour")}::date as refetch_start, {to_berlin_time("last_hour")}::date as refetch_end
from (
    select *, n - row_number() over (partition by country, series_type order by n) as run
    from ({HOUR_SPINE}) where load_mw is null)
group by country, series_type, run"""

REFETCH_RANGES = f"""
with outages as (from ({OUTAGES}) where series_type in ('actual', 'forecast')),
dates as (
    select distinct country, unnest(generate_series(refetch_start, refetch_end, interval 1 day))::date as d
    from outages),
ranges as (
    select country, min(d) as start_date, max(d) as end_date
    from (select *, d - (row_number() over (partition by country order by d))::int as run from dates)
    group by country, run)
select ranges.*, count(*) as outages, sum(absent_hours + empty_hours)::bigint as lost_hours
from ranges join outages
    on outages.country = ranges.country and refetch_start between start_date and end_date
group by all"""

HOURLY_ALL_SOURCES = hourly_load_sql(
    "(from observations union all by name select *, 'load' as series_id from second_source_load)"
)

FILLED_ACTUALS = f"""
with hours as (from ({HOURLY_ALL_SOURCES}) where load_mw is not null),
actuals as (select country, hour_utc, load_mw as actual_mw from hours where series_type = 'actual'),
others as (
    select *, if(actual_mw > 0, actual_mw / load_mw, null) as ratio
    from hours left join actuals using (country, hour_utc)
    where series_type not in ('actual', 'forecast') and load_mw > 0),
scales as (
    select country, series_type, median(ratio) as scale,
        (quantile_cont(ratio, 0.75) - quantile_cont(ratio, 0.25)) / scale as spread
    from others group by country, series_type having count(ratio) >= 24)
select country, hour_utc, actual_mw as load_mw, null::varchar as filled_from from actuals
union all
select country, hour_utc, load_mw * scale, series_type from others join scales using (country, series_type)
where actual_mw is null qualify row_number() over (partition by country, hour_utc order by spread, series_type) = 1"""

SOURCE_RECONCILIATION = f"""
with hours as ({HOURLY_ALL_SOURCES})
select country, series_type as source, count(load_mw - actual_mw) as shared_hours,
    count(*) filter (abs(load_mw - actual_mw) * 100 <= abs(actual_mw)) as agreeing_hours,
    count(load_mw) filter (actual_mw is null) as extra_hours,
    avg(load_mw - actual_mw) as mean_gap_mw, max(abs(load_mw - actual_mw)) as max_abs_gap_mw
from hours
left join (select country, hour_utc, load_mw as actual_mw from hours where series_type = 'actual')
    using (country, hour_utc)
where series_type not in ('actual', 'forecast') group by all"""

COVERAGE = f"""
select country, series_type, min(hour_utc) as first_hour, max(hour_utc) as last_hour,
    {hours_between("first_hour", "last_hour")}::bigint + 1 as span_hours, count(*) as present_hours,
    count(*) - count(load_mw) as empty_hours, count(*) filter (is_complete_hour) as complete_hours,
    complete_hours / span_hours as complete_share,
    count(distinct date_trunc('month', date_local)) as months
from ({HOURLY_LOAD}) group by country, series_type"""


def components(source_sql: str, group_keys: str = "country, ts_utc") -> str:
    return f"""
    select {group_keys}, max(value) filter (series_id = 'load') as load_mw,
        max(value) filter (series_id = 'residual_load') as residual_mw,
        max(value) filter (series_id = 'solar') as solar_mw,
        max(value) filter (series_id = 'wind_onshore') as wind_on_mw,
        max(value) filter (series_id = 'wind_offshore') as wind_off_mw
    from ({source_sql})
    where source = 'public_power'
        and series_id in ('load', 'residual_load', 'solar', 'wind_onshore', 'wind_offshore')
    group by {group_keys}"""


def residual_discrepancies_sql(
    source_sql: str, group_keys: str = "country, ts_utc"
) -> str:
    return f"""
    select {group_keys}, residual_mw, load_mw - solar_mw - wind_on_mw - wind_off_mw as expected_residual_mw,
        residual_mw - expected_residual_mw as discrepancy_mw
    from ({components(source_sql, group_keys)})"""


GENERATION_COMPONENTS = f"""
select *, (solar_mw + wind_on_mw + wind_off_mw) / nullif(load_mw, 0) as wind_solar_share
from ({components(LATEST_VALUES)})"""

IDENTITY_VIOLATIONS = f"select * from ({residual_discrepancies_sql(cleaned_observations_sql())}) where abs(discrepancy_mw) > 1"

IDENTITY_DRIFT = f"""
select country, {to_berlin_time("ts_utc")}::date as date_local, count(*) as checked,
    count(*) filter (abs(discrepancy_mw) > 1) as violations,
    max(abs(discrepancy_mw)) filter (abs(discrepancy_mw) > 1) as max_abs_discrepancy_mw,
    violations > checked / 2 as is_drifted
from ({residual_discrepancies_sql(LATEST_VALUES)}) where discrepancy_mw is not null group by 1, 2"""

DEFINITION_MISMATCH = f"""
with latest as (from ({LATEST_VALUES}) where value is not null)
select country, candidate, count(*) as pairs, min(gap) as min_gap_mw, max(gap) as max_gap_mw,
    avg(gap) as mean_gap_mw, avg((gap > 0)::int) as positive_share,
    bool_and(gap > 0) or bool_and(gap < 0) as is_one_signed
from (
    select country, c.series_id as candidate, c.value - f.value as gap
    from latest c join latest f using (country, ts_utc)
    where f.source = 'public_power_forecast' and f.series_id = 'load'
        and (c.source, c.series_id) in
            (('public_power', 'load'), ('total_power', 'load_incl_self_consumption')))
group by all"""

# CTEs that give each model uniform key and timestamp columns, followed by the column checks to run on them.
CHECKED_MODELS = f"""
staged as (select *, observation_key as row_key, ts_utc as at_utc from ({STAGED_LOAD})),
hourly as (select *, load_hour_key as row_key, hour_utc as at_utc from ({HOURLY_LOAD})),
accuracy as (select *, accuracy_key as row_key, hour_utc as at_utc from ({FORECAST_ACCURACY}))"""
COLUMN_CHECKS = (
    ("staged", "unique", "observation_key", "error"),
    ("staged", "not_null", "observation_key", "error"),
    ("staged", "not_null", "country", "error"),
    ("staged", "not_null", "ts_utc", "error"),
    ("staged", "not_null", "series_type", "error"),
    ("staged", "not_null", "load_mw", "warn"),
    ("staged", "accepted_values", "series_type", "error"),
    ("staged", "accepted_values", "interval_minutes", "warn"),
    ("hourly", "unique", "load_hour_key", "error"),
    ("hourly", "not_null", "load_hour_key", "error"),
    ("hourly", "not_null", "hour_utc", "error"),
    ("hourly", "not_null", "is_complete_hour", "error"),
    ("hourly", "not_null", "load_mw", "warn"),
    ("accuracy", "unique", "accuracy_key", "error"),
    ("accuracy", "not_null", "accuracy_key", "error"),
    ("accuracy", "not_null", "actual_mw", "error"),
    ("accuracy", "not_null", "forecast_mw", "error"),
    ("accuracy", "not_null", "abs_pct_error", "error"),
)


def failing_rows_sql(model: str, check_type: str, column: str, severity: str) -> str:
    accepted_values = (
        "('actual', 'forecast')" if column == "series_type" else "(15, 60)"
    )
    failure_conditions = {
        "unique": f"{column} in (select {column} from {model} group by 1 having count(*) > 1)",
        "not_null": f"{column} is null",
        "accepted_values": f"{column} not in {accepted_values}",
    }
    return f"""
    select '{model}' as model, '{check_type}:{column}' as check_name, country, row_key, at_utc,
        '{severity}' as severity, {column}::varchar as bad_value
    from {model} where {failure_conditions[check_type]}"""


FAILING_ROWS = f"""
with {CHECKED_MODELS} {" union all ".join(failing_rows_sql(*check) for check in COLUMN_CHECKS)}"""

CHECK_OUTCOMES = f"""
select *, if(failures = 0, 'pass', severity) as status from (
    select model, check_name, declared.severity,
        if(check_name like 'not_null%', count(at_utc), count(distinct bad_value)) as failures
    from (
        select col0 as model, col1 || ':' || col2 as check_name, col3 as severity
        from (values {", ".join(map(str, COLUMN_CHECKS))})) declared
    left join ({FAILING_ROWS}) using (model, check_name)
    group by 1, 2, 3
    union all select 'hourly', 'no_missing_hours', 'warn', count(*) from ({MISSING_HOURS})
    union all select 'raw', 'residual_identity', 'warn', count(*) from ({IDENTITY_VIOLATIONS}))"""

FRESHNESS = f"""
select country, source, max(ingested_at) as last_ingested_at,
    {hours_between("last_ingested_at", REPORT_TIMESTAMP)} as age_hours,
    case when age_hours > 48 then 'error' when age_hours > 26 then 'warn' else 'pass' end as status,
    first(status) over (order by age_hours) as table_status
from observations group by country, source"""

GRAIN_DUPLICATES = f"""
select country, source, series_id, ts_utc, ingested_at, count(*) as copies,
    count(distinct value) + (count(value) < copies)::int as distinct_values,
    min(value) as min_value, max(value) as max_value, distinct_values > 1 as is_conflict
from ({cleaned_observations_sql()}) group by 1, 2, 3, 4, 5 having copies > 1"""

UNUSUAL_UNITS = """
select country, source, series_id, unit, usual_unit, count(*) as row_count, min(ts_utc) as first_ts,
    max(ts_utc) as last_ts
from observations left join (
    select distinct on (series_id) series_id, unit as usual_unit from observations
    where unit is not null group by series_id, unit order by count(*) desc, unit) using (series_id)
where unit is null or unit != usual_unit group by all"""

INTERVAL_CHANGES = f"""
select country, series_type, ts_utc, interval_minutes, lag(ts_utc) over series as previous_ts,
    lag(interval_minutes) over series as previous_interval,
    ifnull(interval_minutes, 0) in (15, 60) as is_accepted
from ({STAGED_LOAD}) window series as (partition by country, series_type order by ts_utc)
qualify previous_ts is not null and interval_minutes is distinct from previous_interval"""

LOCAL_TIME_PROBLEMS = f"""
select country, source,
    case when ts_local is null then 'missing' when named is null then 'malformed'
        when not regexp_matches(ts_local, '(Z|[+-]..:..)$') then 'no_offset'
        when named != ts_utc then 'other_instant' end as problem,
    count(*) as row_count, min(ts_utc) as first_ts, max(ts_utc) as last_ts
from (select *, {parse_timestamp_sql("ts_local")} as named from observations)
where problem is not null group by all"""

FETCH_COMPLETENESS = f"""
select country, ingested_at, available_at,
    trunc((epoch_us(ingested_at) - epoch_us(available_at)) / 60e6)::bigint as lag_minutes,
    count(distinct ts_utc) as readings,
    case when available_at is not null then count(distinct due) end as readings_due,
    readings_due - count(distinct due) filter (isfinite(value)) as due_without_value
from (
    select *, case when ts_utc <= available_at then ts_utc end as due
    from (
        select *, max({parse_timestamp_sql("available_until")}) over (partition by country, ingested_at)
            as available_at
        from observations where source = 'public_power' and series_id = 'load'))
group by country, ingested_at, available_at"""

MODEL_STATUSES = f"""
with failed as (
    select distinct country, model, check_name, severity from ({FAILING_ROWS})
    qualify check_name not like 'unique%'
        or count(*) over (partition by country, model, check_name, bad_value) > 1
    union select country, 'hourly', 'no_missing_hours', 'warn' from ({MISSING_HOURS})),
sizes as (
    select country, 'staged' as model, count(*) as size from ({STAGED_LOAD}) group by 1
    union all select country, 'hourly', count(*) from ({HOURLY_LOAD}) group by 1
    union all select country, 'accuracy', count(*) from ({FORECAST_ACCURACY}) group by 1
    union all select country, 'revisions', count(*) from ({LOAD_REVISIONS}) group by 1),
judged as (
    select country, model, step, ifnull(any_value(size), 0) as held, count(check_name) as failures,
        count(*) filter (severity = 'error') as errors
    from (
        select country, unnest(['revisions', 'staged', 'hourly', 'accuracy']) as model,
            unnest(range(4)) as step
        from (select distinct country from sizes))
    left join sizes using (country, model) left join failed using (country, model)
    group by all)
select country, model,
    case when blocked then 'skipped' when errors > 0 then 'error' when failures > 0 then 'warn'
        else 'pass' end as status,
    if(blocked, 0, held) as row_count, if(blocked, 0, failures) as failed_checks
from (select *, sum(errors) over (partition by country order by step) > errors as blocked from judged)"""
