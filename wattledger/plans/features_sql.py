"""DuckDB SQL for the calendar, lag and fold queries."""

from wattledger.plans.warehouse_sql import (
    HOURLY_LOAD,
    LOAD_VERSIONS,
    NEWEST_FIRST,
    to_berlin_time,
    truncate_to_hour,
    hours_between,
    add_hours,
)

LAG_DAYS = (1, 2, 7, 14)

WIDE_HOURS = f"""
select country, hour_utc, date_local, hour_of_day_local, day_of_week_local, month_local, is_weekend,
    any_value(load_mw) filter (series_type = 'actual') as actual_mw,
    any_value(load_mw) filter (series_type = 'forecast') as tso_forecast_mw
from ({HOURLY_LOAD}) where series_type in ('actual', 'forecast') and load_mw is not null
group by all"""


def easter_dates_sql(margin_years: int) -> str:
    """Build SQL for Easter Sunday in each year of the data, padded by ``margin_years`` on both sides.

    Uses the anonymous Gregorian algorithm of 1876.
    """
    return f"""
    select y, make_date(y, 3, 22) + (h + l - 7 * ((y % 19 + 11 * h + 22 * l) // 451))::int as easter
    from (
        select y, y // 100 as b,
            (19 * (y % 19) + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 as h,
            (32 + 2 * (b % 4) + 2 * (y % 100 // 4) - h - y % 4) % 7 as l
        from (
            select unnest(generate_series(year({to_berlin_time("min(ts_utc)")}) - {margin_years},
                year({to_berlin_time("max(ts_utc)")}) + {margin_years})) as y
            from observations))"""


SPECIAL_DAYS = f"""
with off as (
    select unnest([make_date(y, 1, 1), make_date(y, 5, 1), make_date(y, 10, 3), make_date(y, 12, 25),
        make_date(y, 12, 26), easter - 2, easter + 1, easter + 39, easter + 50, date '2017-10-31'])
    from ({easter_dates_sql(1)}))
select *, greatest(is_holiday, is_bridge_day, is_easter_period, is_christmas_period) as is_special_day
from (
    select d as date_local, (d in (from off))::int as is_holiday,
        (d not in (from off) and (isodow(d) = 5 and d - 1 in (from off)
            or isodow(d) = 1 and d + 1 in (from off)))::int as is_bridge_day,
        (d - easter in (-2, 0, 1))::int as is_easter_period,
        (strftime(d, '%m-%d') not between '01-02' and '12-23')::int as is_christmas_period
    from (
        select easter,
            unnest(range(make_date(y, 1, 1), make_date(y + 1, 1, 1), interval 1 day))::date as d
        from ({easter_dates_sql(0)})))"""


def holiday_dates_sql(margin_years: int) -> str:
    return f"""
    select calendar_name,
        if(easter_offset is null, try_cast(y || '-' || fixed_month || '-' || fixed_day as date),
            easter + easter_offset) as holiday_date,
        first(holiday_name order by rule_id) as holiday_name, count(distinct rule_id) as rule_count
    from holiday_rules join ({easter_dates_sql(margin_years)})
        on y >= ifnull(first_year, 0) and y <= ifnull(last_year, 9999)
    where holiday_date is not null group by all"""


HOLIDAY_DATES = holiday_dates_sql(0)

LOCALIZED_HOURS = f"""
with off as (select (calendar_name, holiday_date) from ({holiday_dates_sql(1)}))
select country, series_type, hour_utc, load_mw, zone as time_zone, d as date_local,
    hour(clock) as hour_of_day_local, dayofweek(d) + 1 as day_of_week_local,
    isodow(d) > 5 as is_weekend, ((calendar, d) in (from off))::int as is_holiday,
    ((calendar, d) not in (from off) and (isodow(d) = 5 and (calendar, d - 1) in (from off)
        or isodow(d) = 1 and (calendar, d + 1) in (from off)))::int as is_bridge_day
from (
    select *, ifnull(calendar_name, '') as calendar, ifnull(name, 'Europe/Berlin') as zone,
        timezone(zone, hour_utc) as clock, clock::date as d
    from ({HOURLY_LOAD})
    left join country_zones on country_code = split_part(country, '-', 1)
    left join pg_timezone_names() on name = time_zone)"""

FEATURES = f"""
select country, hour_utc, date_local, hour_of_day_local, day_of_week_local, month_local,
    is_weekend::int as is_weekend, actual_mw, tso_forecast_mw, days.* exclude (date_local),
    lag_1d, lag_2d, lag_7d, lag_14d, lag_7d_mean
from (
    select *, {", ".join(f"lag(actual_mw, {24 * d}) over series as lag_{d}d" for d in LAG_DAYS)},
        case when count(actual_mw) over week = 168 then avg(actual_mw) over week end as lag_7d_mean
    from ({WIDE_HOURS})
    window series as (partition by country order by hour_utc),
        week as (partition by country order by hour_utc rows between 191 preceding and 24 preceding))
join ({SPECIAL_DAYS}) days using (date_local)
where lag_1d + lag_2d + lag_7d + lag_14d + lag_7d_mean is not null"""


def lookback_window(start_hours_ago: int, end_hours_ago: int) -> str:
    frame = f"range between {start_hours_ago * 3600} preceding and {end_hours_ago * 3600} preceding"
    return f"over (partition by country order by epoch(hour_utc) {frame})"


ELAPSED_TIME_LAGS = f"""
select country, hour_utc, actual_mw,
    {", ".join(f"sum(actual_mw) {lookback_window(24 * d, 24 * d)} as lag_{d}d" for d in LAG_DAYS)},
    count(actual_mw) {lookback_window(215, 48)} as window_hours,
    case when window_hours = 168 then avg(actual_mw) {lookback_window(215, 48)} end as lag_7d_mean
from ({WIDE_HOURS})"""

POINT_IN_TIME_LAGS = f"""
with hours as (
    select country, hour_utc, load_mw as actual_mw,
        timezone('Europe/Berlin', date_local - 1 + time '12:00') as cutoff_at
    from ({HOURLY_LOAD}) where series_type = 'actual'),
known as (
    select country, hour_utc, avg(value) filter (back = 24) as known_1d,
        avg(value) filter (back = 48) as known_2d, avg(value) filter (back = 168) as known_7d
    from (
        select distinct on (country, hour_utc, ts_utc) *
        from (
            select *, {add_hours("hour_utc", "-back")} as earlier
            from (select *, unnest([24, 48, 168]) as back from hours))
        join (select *, {truncate_to_hour("ts_utc")} as earlier from ({LOAD_VERSIONS})) using (country, earlier)
        where series_type = 'actual' and ingested_at <= cutoff_at order by {NEWEST_FIRST})
    group by all)
select * from hours
left join known using (country, hour_utc)
left join (select country, {add_hours("hour_utc", 48)} as hour_utc, actual_mw as final_2d from hours)
    using (country, hour_utc)"""

LAG_SHIFTS = f"""
with numbered as (
    select country, hour_utc, row_number() over (partition by country order by hour_utc) as n
    from ({WIDE_HOURS}))
select country, lag_days, count(*) as pairs, count(*) filter (shift > 0) as shifted,
    max(shift) as max_shift_hours, min(hour_utc) filter (shift > 0) as first_shifted_hour
from (
    select later.*, {hours_between("earlier.hour_utc", "later.hour_utc")}::bigint - 24 * lag_days as shift
    from (select *, unnest({list(LAG_DAYS)})::bigint as lag_days from numbered) later
    join numbered earlier on earlier.country = later.country and earlier.n = later.n - 24 * lag_days)
group by all"""

FOLDS = f"""
with hours as (select *, date_trunc('month', date_local)::date as month from ({FEATURES})),
months as (
    select country, month, row_number() over (partition by country order by month) - 1 as ordinal,
        count(*) as test_rows, min(hour_utc) as test_start, max(hour_utc) as test_end
    from hours group by country, month)
select m.country, m.month as month_start, ordinal as month_ordinal, count(actual_mw) as train_rows,
    test_rows, max(hour_utc) as train_end, test_start, test_end, ordinal >= 14 as is_warm
from months m
left join hours h on h.country = m.country and h.month < m.month and actual_mw is not null
where ordinal >= 12 group by all"""

POINT_IN_TIME_WEATHER = f"""
select * from (
    select country, hour_utc, issued_at,
        case when isfinite(irradiance_wm2) then irradiance_wm2 end as irradiance_wm2,
        case when isfinite(temperature_c) then temperature_c end as temperature_c,
        case when isfinite(wind_speed_ms) then wind_speed_ms end as wind_speed_ms
    from weather_forecasts
    where {to_berlin_time("issued_at")} <= {to_berlin_time("hour_utc")}::date - interval 12 hour)
qualify 1 = row_number() over (partition by country, hour_utc order by issued_at desc,
    irradiance_wm2 desc nulls last, temperature_c desc nulls last, wind_speed_ms desc nulls last)"""
