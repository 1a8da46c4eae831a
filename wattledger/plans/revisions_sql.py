"""DuckDB SQL for the point-in-time and revision queries."""

from wattledger.plans.warehouse_sql import (
    DAILY_ENERGY,
    FORECAST_ACCURACY,
    LOAD_REVISIONS,
    LOAD_VERSIONS,
    NEWEST_FIRST,
    OLDEST_FIRST,
    REPORT_TIMESTAMP,
    STAGED_LOAD,
    to_berlin_time,
    berlin_midnight,
    truncate_to_hour,
    hours_between,
    add_hours,
    staged_load_sql,
)

OBSERVATIONS_AS_OF = (
    "(from observations where ingested_at <= timestamptz '2025-05-09 00:00:00+00')"
)

LOAD_AS_OF = f"""
select country, series_type, ts_utc, past.load_mw as known_mw, past.ingested_at as known_since,
    today.load_mw as current_mw,
    (known_mw is null) != (current_mw is null) or ifnull(abs(known_mw - current_mw) > 0.001, false)
        as has_changed
from ({staged_load_sql(OBSERVATIONS_AS_OF)}) past join ({STAGED_LOAD}) today using (country, series_type, ts_utc)"""

VERSION_HISTORY = f"""
with fetches as (
    select distinct on (country, series_type, ts_utc, ingested_at) * from ({LOAD_VERSIONS})
    order by {NEWEST_FIRST}),
runs as (
    select country, series_type, ts_utc, value, min(ingested_at) as valid_from, count(*) as fetches
    from (
        select *, row_number() over (partition by country, series_type, ts_utc order by ingested_at)
            - row_number() over (partition by country, series_type, ts_utc, value
                order by ingested_at) as run
        from fetches)
    group by country, series_type, ts_utc, value, run)
select country, series_type, ts_utc, row_number() over reading as version_no, value as load_mw,
    valid_from, lead(valid_from) over reading as valid_to, fetches
from runs window reading as (partition by country, series_type, ts_utc order by valid_from)"""

SETTLEMENT_PERCENTILES = f"""
select country, series_type, count(*) as revisions,
    quantile_cont(hours_after_observation, 0.5) as p50_hours,
    quantile_cont(hours_after_observation, 0.95) as p95_hours,
    max(hours_after_observation) as max_hours, any_value(pooled) as p95_all_hours
from (
    select *, quantile_cont(hours_after_observation, 0.95) over (partition by series_type) as pooled
    from ({LOAD_REVISIONS}))
group by all"""

REVISION_PROFILE = f"""
select country, series_type,
    case when hours_after_observation < 0 then 'ahead' when hours_after_observation <= 23 then 'day_1'
        when hours_after_observation <= 47 then 'day_2'
        when hours_after_observation <= 119 then 'days_3_to_5' else 'later' end as delay_band,
    count(*) as revisions, count(distinct ts_utc) as readings,
    count(*) - count(previous_mw) as filled, count(*) - count(revised_mw) as withdrawn,
    avg(revision_mw) as mean_revision_mw, avg(abs(revision_mw)) as mean_abs_revision_mw,
    max(abs(revision_mw)) as max_abs_revision_mw
from ({LOAD_REVISIONS}) group by all"""

DAY_FINALITY = f"""
with restated as (
    select *, {to_berlin_time("ts_utc")}::date as date_local from ({LOAD_REVISIONS})
    where series_type = 'actual'),
waits as (
    select country, list_sort(list(hours_after_observation))[(count(*) * 95 + 99) // 100] as wait
    from restated group by all),
days as (
    select country, date_local, is_complete_day, greatest(ifnull(wait, 0), 0) as wait_hours,
        {add_hours(berlin_midnight("date_local + 1"), "wait_hours")} as final_at
    from ({DAILY_ENERGY}) left join waits using (country) where series_type = 'actual')
select country, date_local, wait_hours, final_at,
    case when final_at > {REPORT_TIMESTAMP} then 'provisional' when is_complete_day then 'final'
        else 'incomplete' end as status,
    count(*) filter (revised_at > final_at) as late_revisions
from days left join restated using (country, date_local) group by all"""

FIRST_RELEASE_SCORES = f"""
select country, count(*) as hours, count(*) filter (abs(first_mw - actual_mw) > 0.001) as changed_hours,
    avg(abs(first_mw - forecast_mw)) as first_mae_mw, avg(first_mw - forecast_mw) as first_bias_mw,
    avg(abs_error_mw) as latest_mae_mw, avg(error_mw) as latest_bias_mw
from ({FORECAST_ACCURACY}) join (
    select country, {truncate_to_hour("ts_utc")} as hour_utc, avg(value) as first_mw
    from (
        select distinct on (country, ts_utc) * from ({LOAD_VERSIONS})
        where series_type = 'actual' and value is not null order by {OLDEST_FIRST})
    group by all) using (country, hour_utc)
where error_mw is not null group by all"""

FORECAST_LEAD = f"""
select country, date_trunc('month', {to_berlin_time("ts_utc")})::date as month_start, count(*) as readings,
    count(since) as held_ahead, avg({hours_between("since", "ts_utc")}) as mean_lead_hours,
    count(since) filter (load_mw is null or abs(load_mw - promised) > 0.001) as rewritten
from ({STAGED_LOAD}) left join (
    select country, series_type, ts_utc, min(ingested_at) as since,
        first(value order by {NEWEST_FIRST}) as promised
    from ({LOAD_VERSIONS}) where value is not null and ingested_at < ts_utc group by all)
using (country, series_type, ts_utc)
where series_type = 'forecast' group by all"""
