"""Calendars of holidays and other special days when consumption deviates from its weekly pattern."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.domain import DEFAULT_ZONE, SERIES_HOUR_KEY
from wattledger.functions.clock import local_date
from wattledger.functions.easter import easter_sunday
from wattledger.operators.hourly import add_local_calendar
from wattledger.session import (
    broadcast_if_small,
    checkpoint_to_shared_dir,
    get_supported_time_zones,
)

SPECIAL_DAY_FLAGS = (
    "is_holiday",
    "is_bridge_day",
    "is_easter_period",
    "is_christmas_period",
    "is_special_day",
)

MONDAY, FRIDAY = 0, 4

# The Easter period, as day offsets from Easter Sunday. Holy Saturday is treated as an ordinary Saturday.
EASTER_PERIOD_OFFSETS = (-2, 0, 1)


@dataclass(frozen=True)
class Holidays:
    """Holiday rules that apply to every row, so they can be evaluated without a join."""

    yearly: Sequence[tuple[int, int]] = ()
    days_from_easter: Sequence[int] = ()
    once: Sequence[str] = ()

    def include(self, date_col: str, easter_col: str) -> str:
        """Return a SQL predicate that checks whether ``date_col`` is one of these holidays."""
        conditions = [
            *(
                f"(month({date_col}) = {month} and day({date_col}) = {day})"
                for month, day in self.yearly
            ),
            *(
                f"datediff({date_col}, {easter_col}) = {offset}"
                for offset in self.days_from_easter
            ),
            *(f"{date_col} = date'{day}'" for day in self.once),
        ]
        return f"({' or '.join(conditions) or 'false'})"


# Germany's nationwide holidays since 1995: New Year, Labour Day, Unity Day and both Christmas days;
# Good Friday, Easter Monday, Ascension and Whit Monday; and the Reformation's 500th anniversary.
GERMAN_HOLIDAYS = Holidays(
    yearly=((1, 1), (5, 1), (10, 3), (12, 25), (12, 26)),
    days_from_easter=(-2, 1, 39, 50),
    once=("2017-10-31",),
)


def flag_special_days(df: DataFrame, holidays: Holidays = GERMAN_HOLIDAYS) -> DataFrame:
    """Add the five special-day flags (0 or 1), derived from ``date_local``.

    Special days are defined by unusual consumption rather than legal status. They include bridge days,
    Easter Sunday and Christmas Eve through New Year's Day, but not regular weekends.
    """
    midweek_offset = (
        f"case weekday(date_local) when {MONDAY} then 1 when {FRIDAY} then -1 end"
    )
    with_reference_dates = df.withColumns(
        {
            "easter": easter_sunday("year(date_local)"),
            "neighbour": F.expr(f"date_add(date_local, {midweek_offset})"),
        }
    )
    flagged = with_reference_dates.selectExpr(
        "*",
        f"int({holidays.include('date_local', 'easter')}) as is_holiday",
        f"if(is_holiday = 0 and {holidays.include('neighbour', 'easter')}, 1, 0) as is_bridge_day",
        f"int(datediff(date_local, easter) in {EASTER_PERIOD_OFFSETS}) as is_easter_period",
        "int(month(date_local) = 12 and day(date_local) >= 24 or dayofyear(date_local) = 1) as is_christmas_period",
        "is_holiday | is_bridge_day | is_easter_period | is_christmas_period as is_special_day",
    )
    return flagged.drop("easter", "neighbour")


def get_year_range(
    df: DataFrame, ts: str = "ts_utc", zone: str = DEFAULT_ZONE, padding_years: int = 0
) -> DataFrame:
    """Return one row whose ``years`` array spans the data's local years, plus ``padding_years`` at each end."""
    first_year, last_year = (
        F.year(local_date(agg_func(ts), zone)) for agg_func in (F.min, F.max)
    )
    return df.agg(
        F.sequence(first_year - padding_years, last_year + padding_years).alias("years")
    )


def build_special_day_calendar(
    years: DataFrame, holidays: Holidays = GERMAN_HOLIDAYS
) -> DataFrame:
    """Return one row per date in the given years, with special-day flags."""
    dates = years.selectExpr("explode(years) as year").selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) as date_local"
    )
    return flag_special_days(dates, holidays)


def build_holiday_calendar(rules: DataFrame, years: DataFrame) -> DataFrame:
    """Expand holiday rules into dates, skipping fixed dates that do not exist in a given year."""
    easter_relative_date = F.date_add(easter_sunday("year"), "easter_offset")
    fixed_date = F.expr(
        "date(try_make_timestamp_ntz(year, fixed_month, fixed_day, 0, 0, 0))"
    )
    return (
        rules.withColumn("years", years.scalar())
        .withColumn("year", F.explode("years"))
        .filter("year between nvl(first_year, year) and nvl(last_year, year)")
        .withColumn("holiday_date", F.coalesce(easter_relative_date, fixed_date))
        .filter("holiday_date is not null")
        .groupBy("calendar_name", "holiday_date")
        .agg(
            F.min_by("holiday_name", "rule_id").alias("holiday_name"),
            F.count_distinct("rule_id").alias("rule_count"),
        )
    )


def add_bridge_days(calendar: DataFrame) -> DataFrame:
    """Return each calendar's holidays and bridge days (non-holiday Fridays after or Mondays before a holiday)."""
    return (
        calendar.selectExpr("*", "explode(array(-1, 0, 1)) as shift")
        .withColumn("date_local", F.date_add("holiday_date", "shift"))
        .filter(f"shift = 0 or weekday(date_local) = if(shift = 1, {FRIDAY}, {MONDAY})")
        .groupBy("calendar_name", "date_local")
        .agg(
            F.expr("max(int(shift = 0)) as is_holiday"),
            F.expr("min(abs(shift)) as is_bridge_day"),
        )
    )


def flag_holidays(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``is_holiday`` and ``is_bridge_day`` by joining on ``calendar_name`` and ``date_local``."""
    holiday_lookup = broadcast_if_small(
        checkpoint_to_shared_dir(add_bridge_days(calendar))
    )
    flagged = df.join(holiday_lookup, ["calendar_name", "date_local"], "left")
    return flagged.fillna(0, ["is_holiday", "is_bridge_day"])


def localize(
    hourly: DataFrame,
    zones: DataFrame,
    calendar: DataFrame,
    default_zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Enrich hourly load with each country's local time columns and holiday flags.

    The join key is the country code, the text before any hyphen. Missing or unsupported time zones
    fall back to ``default_zone``.
    """
    is_supported_zone = (
        F.find_in_set(
            "time_zone", F.lit(",".join(get_supported_time_zones(zones.sparkSession)))
        )
        > 0
    )
    zone_lookup = broadcast_if_small(
        zones.withColumn("time_zone", F.when(is_supported_zone, F.col("time_zone")))
    )
    hourly_with_zone = (
        hourly.selectExpr(
            *SERIES_HOUR_KEY,
            "load_mw",
            "substring_index(country, '-', 1) as country_code",
        )
        .join(zone_lookup, "country_code", "left")
        .fillna({"time_zone": default_zone})
    )
    return flag_holidays(
        add_local_calendar(hourly_with_zone, zone=F.col("time_zone")), calendar
    ).select(
        *SERIES_HOUR_KEY,
        "load_mw",
        "time_zone",
        "date_local",
        "hour_of_day_local",
        "day_of_week_local",
        "is_weekend",
        "is_holiday",
        "is_bridge_day",
    )
