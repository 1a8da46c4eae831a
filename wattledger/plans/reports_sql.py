"""DuckDB SQL for the forecast accuracy reports."""

from wattledger.plans.features_sql import FEATURES, SPECIAL_DAYS, WIDE_HOURS
from wattledger.plans.quality_sql import GENERATION_COMPONENTS
from wattledger.plans.warehouse_sql import FORECAST_ACCURACY, truncate_to_hour


def error_metrics_sql(forecast_expr: str, prefix: str = "") -> str:
    error_expr = f"(actual_mw - {forecast_expr})"
    return f"""avg(abs{error_expr}) as {prefix}mae_mw,
        100 * avg(abs{error_expr} / nullif(actual_mw, 0)) as {prefix}mape_pct,
        avg{error_expr} as {prefix}bias_mw"""


OPERATOR_SCORES = f"count(*) as hours, count(error_mw) as scored_hours, {error_metrics_sql('forecast_mw')}"
FLAGGED_ACCURACY = (
    f"select * from ({FORECAST_ACCURACY}) join ({SPECIAL_DAYS}) using (date_local)"
)

SCORECARD = f"select country, {OPERATOR_SCORES} from ({FORECAST_ACCURACY}) group by all"

SCORES_BY_HOUR = f"""
select country, hour_of_day_local, {OPERATOR_SCORES} from ({FORECAST_ACCURACY}) group by all"""

SCORES_BY_SEASON = f"""
select country, month_local, {OPERATOR_SCORES},
    count(distinct date_local) filter (is_special_day = 1) as special_days
from ({FLAGGED_ACCURACY}) group by all"""

SCORES_BY_DAY_TYPE = f"""
with types as (
    select country, day_type, count(*) as hours, avg(actual_mw) as mean_actual_mw,
        {error_metrics_sql("forecast_mw")}
    from (
        select *, unnest([if(is_weekend, 'weekend', 'weekday'),
            if(is_special_day = 1, 'special', 'ordinary')]) as day_type
        from ({FLAGGED_ACCURACY}) where error_mw is not null)
    group by all)
select own.* exclude (bias_mw), own.mae_mw / nullif(norm.mae_mw, 0) as mae_ratio,
    own.mean_actual_mw / nullif(norm.mean_actual_mw, 0) as load_ratio
from types own left join types norm on norm.country = own.country
    and norm.day_type = case own.day_type when 'weekend' then 'weekday' when 'special' then 'ordinary' end"""

WORST_DAYS = f"""
select country, row_number() over (partition by country order by mape_pct desc, date_local) as day_rank,
    * exclude (country, hours)
from (
    select country, date_local, {OPERATOR_SCORES}, is_special_day from ({FLAGGED_ACCURACY})
    group by all)
where mape_pct is not null qualify day_rank <= 10"""

SOLAR_CORRELATION = f"""
select country, hour_of_day_local, count(*) as hours, avg(solar) as mean_solar_mw,
    avg(abs_error_mw) as mae_mw,
    case when hours >= 3 and count(distinct solar) > 1 and count(distinct error_mw) > 1
        then corr(solar, error_mw) end as correlation
from ({FORECAST_ACCURACY}) join (
    select country, {truncate_to_hour("ts_utc")} as hour_utc, avg(solar_mw) as solar
    from ({GENERATION_COMPONENTS}) group by all) using (country, hour_utc)
where error_mw is not null and solar is not null group by 1, 2"""

ROLLING_SCORES = f"""
with hours as ({FORECAST_ACCURACY})
select days.country, days.date_local, count(distinct hours.date_local) as window_days,
    count(error_mw) as scored_hours, {error_metrics_sql("forecast_mw")}
from (select distinct country, date_local from hours) days join hours
    on hours.country = days.country and days.date_local - hours.date_local between 0 and 27
group by all"""

NAIVE_SCORES = f"""
select *, mae_mw / nullif(max(mae_mw) filter (forecaster = 'tso') over (partition by country), 0)
    as mae_ratio
from (
    select country, forecaster, count(*) as hours, {error_metrics_sql("forecast")}
    from (
        unpivot (
            select *, tso_forecast_mw as tso from ({FEATURES})
            where actual_mw + tso_forecast_mw is not null)
        on tso, lag_1d, lag_2d, lag_7d, lag_14d into name forecaster value forecast)
    group by all)"""

SCORED_HOURS = f"""
select country, hour_utc, date_local, hour_of_day_local,
    date_trunc('month', date_local)::date as month_start, is_special_day, actual_mw, tso_forecast_mw,
    model_mw, abs(actual_mw - tso_forecast_mw) as tso_ae, abs(actual_mw - model_mw) as model_ae
from (
    select distinct on (country, hour_utc) country, hour_utc,
        case when isfinite(predicted_mw) then predicted_mw end as model_mw
    from challenger_forecasts order by issued_at desc, model_mw desc nulls last)
join ({WIDE_HOURS}) using (country, hour_utc) join ({SPECIAL_DAYS}) using (date_local)"""

HOURS_WITH_MONTH_ORDINAL = f"""
select *, dense_rank() over (partition by country order by month_start) - 1 as month_ordinal
from ({SCORED_HOURS})"""

TSO_AND_MODEL_SCORES = f"count(*) as hours, {error_metrics_sql('tso_forecast_mw', 'tso_')}, {error_metrics_sql('model_mw', 'model_')}"

SEGMENT_SCORES = f"""
select * replace (round(mae_mw, 3) as mae_mw, round(mape_pct, 3) as mape_pct,
    round(bias_mw, 3) as bias_mw)
from (
    select country, segment, forecaster, count(*) as hours,
        {error_metrics_sql("if(forecaster = 'tso', tso_forecast_mw, model_mw)")}
    from (
        select *, unnest(['tso', 'model']) as forecaster
        from (
            select *, unnest(['full', 'warm', if(is_special_day = 1, 'warm_special', 'warm_ordinary')])
                as segment
            from ({HOURS_WITH_MONTH_ORDINAL})))
    where segment = 'full' or month_ordinal >= 2 group by all)"""

COMPARISON_BY_HOUR = f"""
select country, hour_of_day_local, count(*) as hours, avg(tso_ae) as tso_mae_mw,
    avg(model_ae) as model_mae_mw
from ({SCORED_HOURS}) group by all"""

COMPARISON_BY_DAY_TYPE = f"""
select country, day_type, hours, round(tso_mape_pct, 3) as tso_mape_pct,
    round(model_mape_pct, 3) as model_mape_pct, round_even(tso_bias_mw, 0)::bigint as tso_bias_mw,
    round_even(model_bias_mw, 0)::bigint as model_bias_mw
from (
    select country, if(is_special_day = 1, 'Special', 'Ordinary') as day_type, {TSO_AND_MODEL_SCORES}
    from ({SCORED_HOURS}) group by all)"""

COMPARISON_BY_MONTH = f"""
select country, month_start, month_ordinal, month_ordinal >= 2 as is_warm, {TSO_AND_MODEL_SCORES}
from ({HOURS_WITH_MONTH_ORDINAL}) group by all"""

HEADLINE = f"""
select country, hours, first_date, last_date, model_mae_mw, model_mape_pct, model_bias_mw, tso_bias_mw,
    model_mae_mw - tso_mae_mw as mae_delta_mw, model_mape_pct - tso_mape_pct as mape_delta_pp
from (
    select country, timezone('UTC', min(hour_utc))::date as first_date,
        timezone('UTC', max(hour_utc))::date as last_date, {TSO_AND_MODEL_SCORES}
    from ({SCORED_HOURS}) group by all)"""

WARM_HEADLINE = HEADLINE.replace(
    SCORED_HOURS, f"from ({HOURS_WITH_MONTH_ORDINAL}) where month_ordinal >= 2"
)

CHARTED_HOURS = f"""
select * from ({SCORED_HOURS})
where timezone('UTC', hour_utc)::date between date '2025-04-15' and date '2025-04-25'"""

CHART_CURVES = f"""
select country, hour_utc, actual_mw, tso_forecast_mw, model_mw from ({CHARTED_HOURS})
order by country, hour_utc"""

CHARTED_SPECIAL_DAYS = f"""
select country, array_to_string(list_sort(list(distinct date_local)), ', ') as special_dates,
    count(distinct date_local) as day_count, count(*) as hours
from ({CHARTED_HOURS}) where is_special_day = 1 group by country"""
