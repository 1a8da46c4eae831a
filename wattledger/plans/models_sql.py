"""DuckDB SQL for the model queries that have closed-form results."""

from wattledger.plans.reports_sql import SCORED_HOURS
from wattledger.plans.warehouse_sql import FORECAST_ACCURACY

BIAS_CORRECTION = f"""
with errors as (from ({FORECAST_ACCURACY}) where error_mw is not null),
days as (
    select country, date_local, count(*) as hours, avg(error_mw) as bias_mw from errors group by all),
levels as (
    select * exclude (so_far),
        list_reduce(so_far, lambda level, bias: 0.9 * level + 0.1 * bias, 0::double) as level_mw
    from (select *, list(bias_mw) over (partition by country order by date_local) as so_far from days)),
corrected as (
    select today.*, ifnull(known.level_mw, 0) as correction_mw
    from levels today asof left join levels known
        on known.country = today.country and known.date_local <= today.date_local - 2)
select corrected.*, avg(abs(error_mw)) as mae_before_mw,
    avg(abs(error_mw - correction_mw)) as mae_after_mw
from corrected join errors using (country, date_local) group by all"""

MONTHLY_BLEND = f"""
with hours as (
    select country, month_start, actual_mw as a, tso_forecast_mw as f, model_mw as m
    from ({SCORED_HOURS}) where a + f + m is not null),
weights as (
    select months.country, months.month_start, count(*) as train_hours,
        least(1, greatest(0, ifnull(sum((a - f) * (m - f)) / nullif(sum((m - f) ** 2), 0), 0.5))) as w
    from (select distinct country, month_start from hours) months
    join hours on hours.country = months.country and hours.month_start < months.month_start
    group by all)
select country, month_start, train_hours, count(*) as hours, w as model_weight,
    avg(abs(a - f)) as tso_mae_mw, avg(abs(a - m)) as model_mae_mw,
    avg(abs(a - w * m - (1 - w) * f)) as blend_mae_mw
from weights join hours using (country, month_start) group by all"""

ERROR_BANDS = f"""
with errors as (
    select *, date_trunc('month', date_local)::date as month_start from ({FORECAST_ACCURACY})
    where error_mw is not null),
bands as (
    select own.*, count(*) as train_hours,
        list_sort(list(error_mw))[ceil(count(*) / 20)::int] as low_mw,
        list_sort(list(error_mw))[ceil(count(*) * 19 / 20)::int] as high_mw
    from (select distinct country, month_start, hour_of_day_local from errors) own
    join errors past on past.country = own.country and past.month_start < own.month_start
        and past.hour_of_day_local = own.hour_of_day_local
    group by all having train_hours >= 40)
select bands.*, count(*) as hours, count(*) filter (error_mw between low_mw and high_mw) as covered_hours
from bands join errors using (country, month_start, hour_of_day_local) group by all"""
