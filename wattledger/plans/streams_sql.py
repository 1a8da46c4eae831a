"""DuckDB SQL for the output of the monitoring streams once all available input is processed."""

from wattledger.plans.quality_sql import residual_discrepancies_sql
from wattledger.plans.warehouse_sql import (
    LOAD_VERSIONS,
    REPORT_TIMESTAMP,
    cleaned_observations_sql,
    truncate_to_hour,
    hourly_load_sql,
    hours_between,
)

IS_LATE = f"{hours_between('ts_utc', 'ingested_at')} > 120"

SETTLED_HOURS = f"""
select country, hour_utc, load_mw, ifnull(readings_present, 0) as readings_present, late_versions
from (
    select country, series_type, {truncate_to_hour("ts_utc")} as hour_utc,
        count(distinct (ts_utc, ingested_at)) filter ({IS_LATE}) as late_versions
    from ({LOAD_VERSIONS}) where series_type = 'actual' group by all)
left join ({hourly_load_sql(f"(from observations where not {IS_LATE})")})
    using (country, series_type, hour_utc)"""

FEED_OUTAGES = f"""
select *, {hours_between("silent_from", f"ifnull(resumed_at, {REPORT_TIMESTAMP})")} as silent_hours,
    if(silent_hours > 48, 'error', 'warn') as status
from (
    select country, source, ingested_at as silent_from,
        lead(ingested_at) over (partition by country, source order by ingested_at) as resumed_at
    from (select distinct country, source, ingested_at from observations))
where silent_hours > 26"""

RESIDUAL_ALERTS = f"""
select * from ({residual_discrepancies_sql(cleaned_observations_sql(), "country, ts_utc, ingested_at")})
where abs(discrepancy_mw) > 1"""
