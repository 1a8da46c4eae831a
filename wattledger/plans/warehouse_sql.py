"""DuckDB SQL for the warehouse queries, plus fragments shared by the other SQL modules."""

from wattledger.plans.ingestion_sql import LANDED_ROWS, RESPONSE_ROWS

MICROS_PER_HOUR = 3_600_000_000
REPORT_TIMESTAMP = "timestamptz '2025-05-11 06:00:00+00'"
VERSION_ORDER = (
    "ingested_at",
    "payload_sha256",
    "value",
    "interval_minutes",
    "ts_local",
    "available_until",
)
OLDEST_FIRST = ", ".join(f"{column} asc nulls first" for column in VERSION_ORDER)
NEWEST_FIRST = ", ".join(f"{column} desc nulls last" for column in VERSION_ORDER)


def to_berlin_time(ts: str) -> str:
    return f"timezone('Europe/Berlin', {ts})"


def berlin_midnight(date: str) -> str:
    return f"timezone('Europe/Berlin', ({date})::timestamp)"


def truncate_to_hour(ts: str) -> str:
    return f"timezone('UTC', date_trunc('hour', timezone('UTC', {ts})))"


def add_hours(ts: str, hours: str | int) -> str:
    return f"timezone('UTC', timezone('UTC', {ts}) + to_hours({hours}))"


def hours_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / {MICROS_PER_HOUR})"


def qualify_latest(partition_by: str, order_by: str = NEWEST_FIRST) -> str:
    return f"qualify row_number() over (partition by {partition_by} order by {order_by}) = 1"


def cleaned_observations_sql(relation: str = "observations") -> str:
    return f"""
    select * replace (case when isfinite(value) then value end as value),
        case source when 'public_power' then 'actual' when 'public_power_forecast' then 'forecast'
            else source end as series_type
    from {relation}"""


def load_versions_sql(relation: str = "observations") -> str:
    return (
        f"select * from ({cleaned_observations_sql(relation)}) where series_id = 'load'"
    )


def staged_load_sql(relation: str = "observations") -> str:
    return f"""
    select country || '|' || series_type || '|' || strftime(timezone('UTC', ts_utc), '%Y%m%d%H%M')
            as observation_key,
        country, ts_utc, ts_local, series_type, value as load_mw, interval_minutes,
        available_until, ingested_at
    from ({load_versions_sql(relation)}) {qualify_latest("country, series_type, ts_utc")}"""


def hourly_load_sql(relation: str = "observations") -> str:
    return f"""
    select country || '|' || series_type || '|' || strftime(timezone('UTC', hour_utc), '%Y%m%d%H')
            as load_hour_key,
        country, series_type, hour_utc,
        avg(mw) as load_mw, min(mw) as load_mw_min, max(mw) as load_mw_max,
        count(mw) as readings_present,
        60 // nullif(max(interval_minutes), 0) as readings_expected,
        readings_present = readings_expected as is_complete_hour,
        hour(clock) as hour_of_day_local, dayofweek(clock) + 1 as day_of_week_local,
        month(clock) as month_local, clock::date as date_local, isodow(clock) > 5 as is_weekend,
        max(ingested_at) as ingested_at
    from (
        select * rename (load_mw as mw), {truncate_to_hour("ts_utc")} as hour_utc,
            {to_berlin_time("hour_utc")} as clock
        from ({staged_load_sql(relation)}))
    group by country, series_type, hour_utc, clock"""


def forecast_accuracy_sql(relation: str = "observations") -> str:
    return f"""
    with hours as ({hourly_load_sql(relation)})
    select country || '|' || right(a.load_hour_key, 10) as accuracy_key, country, hour_utc,
        a.date_local, a.load_mw as actual_mw, f.load_mw as forecast_mw,
        actual_mw - forecast_mw as error_mw, abs(error_mw) as abs_error_mw,
        abs_error_mw / nullif(actual_mw, 0) as abs_pct_error,
        a.hour_of_day_local, a.day_of_week_local, a.month_local, a.is_weekend, a.is_complete_hour
    from hours a join hours f using (country, hour_utc)
    where a.series_type = 'actual' and f.series_type = 'forecast'"""


def load_revisions(relation: str = "observations") -> str:
    return f"""
    with numbered as (
        select *, row_number() over (partition by country, series_type, ts_utc
            order by {OLDEST_FIRST}) as n
        from ({load_versions_sql(relation)}))
    select country, ts_utc, series_type, older.value as previous_mw, newer.value as revised_mw,
        revised_mw - previous_mw as revision_mw,
        revision_mw / nullif(previous_mw, 0) as revision_pct,
        older.ingested_at as previous_ingested_at, newer.ingested_at as revised_at,
        trunc({hours_between("ts_utc", "revised_at")})::bigint as hours_after_observation
    from numbered newer
    join (select * replace (n + 1 as n) from numbered) older using (country, series_type, ts_utc, n)
    where if(previous_mw is null, revised_mw is not null,
        abs(ifnull(revised_mw, 0) - previous_mw) > 0.001)"""


OBSERVATIONS_WITH_LANDED = f"(from observations union all by name from ({LANDED_ROWS}))"

LOAD_VERSIONS = load_versions_sql()
STAGED_LOAD = staged_load_sql()
HOURLY_LOAD = hourly_load_sql()
FORECAST_ACCURACY = forecast_accuracy_sql()
LOAD_REVISIONS = load_revisions()

LATEST_VALUES = f"""
select * from ({cleaned_observations_sql()})
{qualify_latest("country, source, series_id, ts_utc", f"{NEWEST_FIRST}, unit desc nulls last")}"""

DAILY_SUMMARY = f"""
select days.*, ifnull(revisions, 0) as revisions
from (
    select country, date_local, count(*) as hours, count(error_mw) as scored_hours,
        count(*) filter (is_complete_hour) as complete_hours, avg(abs_error_mw) as mae_mw,
        100 * avg(abs_pct_error) as mape_pct, avg(error_mw) as bias_mw
    from ({forecast_accuracy_sql(OBSERVATIONS_WITH_LANDED)}) group by all) days
left join (
    select country, {to_berlin_time("ts_utc")}::date as date_local, count(*) as revisions
    from ({load_revisions(OBSERVATIONS_WITH_LANDED)}) where series_type = 'actual' group by all)
using (country, date_local)"""


def days_after_batch(number: int) -> str:
    def daily_keys_sql(ts: str) -> str:
        return f"country, timezone('UTC', {ts})::date as ts_date"

    batch_expr = "2 + sign(timezone('UTC', ingested_at)::date - date '2025-05-12')"
    relation = f"(from observations union all by name from landed where {batch_expr} <= {number})"
    return f"""
    select {number}::bigint as batch_no, country, ts_date, rows_appended, ifnull(hourly_rows, 0) as hourly_rows,
        ifnull(revisions, 0) as revisions, actual_mwh, mae_mw
    from (select {daily_keys_sql("ts_utc")}, count(*) as rows_appended from landed where {batch_expr} = {number} group by all)
    left join (
        select {daily_keys_sql("hour_utc")}, count(*) as hourly_rows, sum(load_mw) filter (series_type = 'actual') as actual_mwh
        from ({hourly_load_sql(relation)}) group by all) using (country, ts_date)
    left join (
        select {daily_keys_sql("ts_utc")}, count(*) as revisions
        from ({load_revisions(relation)}) group by all) using (country, ts_date)
    left join (
        select {daily_keys_sql("hour_utc")}, avg(abs_error_mw) as mae_mw
        from ({forecast_accuracy_sql(relation)}) group by all) using (country, ts_date)"""


DAILY_SUMMARY_BY_BATCH = f"""
with landed as materialized ({RESPONSE_ROWS}) {" union all ".join(map(days_after_batch, (1, 2, 3)))}"""

MERGE_ACTIONS = f"""
select country, series_type, ts_utc,
    case when held.ingested_at is null then 'inserted'
        when batch.ingested_at <= held.ingested_at then 'ignored'
        when batch.load_mw is not distinct from held.load_mw then 'confirmed'
        else 'updated' end as action,
    held.load_mw as previous_mw,
    if(action = 'ignored', held.load_mw, batch.load_mw) as load_mw,
    if(action = 'ignored', held.ingested_at, batch.ingested_at) as ingested_at
from ({staged_load_sql(f"({LANDED_ROWS})")}) batch
left join ({STAGED_LOAD}) held using (country, series_type, ts_utc)"""

REFRESHED_HOURS = f"""
select fresh.*, held.load_hour_key is null as is_new
from ({hourly_load_sql(OBSERVATIONS_WITH_LANDED)}) fresh
semi join (select *, {truncate_to_hour("ts_utc")} as hour_utc from ({load_versions_sql(f"({LANDED_ROWS})")}))
    using (country, series_type, hour_utc)
left join ({HOURLY_LOAD}) held using (country, series_type, hour_utc)"""

REVISION_CHANGES = f"""
with held as ({LOAD_REVISIONS}), fresh as ({load_revisions(OBSERVATIONS_WITH_LANDED)})
select 'added' as change, * from (from fresh except all from held)
union all
select 'removed', * from (from held except all from fresh)"""

HOURLY_MEANS = f"""
select country, source, series_id, unit, {truncate_to_hour("ts_utc")} as hour_utc, avg(value) as mean_value,
    min(value) as min_value, max(value) as max_value, count(value) as readings_present
from ({LATEST_VALUES}) group by all"""

DAILY_ENERGY = f"""
select country, series_type, date_local,
    {hours_between(berlin_midnight("date_local"), berlin_midnight("date_local + 1"))}::bigint
        as hours_in_day,
    count(load_mw) as hours_with_load, sum(load_mw) as energy_mwh, max(load_mw) as peak_mw,
    min(load_mw) as base_mw,
    first(hour_utc order by load_mw desc, hour_utc) filter (load_mw is not null) as peak_hour,
    count(*) filter (is_complete_hour) = hours_in_day as is_complete_day
from ({HOURLY_LOAD}) group by country, series_type, date_local"""
