"""Easter date calculation, used to derive movable holidays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def easter_sunday(year: str) -> Column:
    """Return the date of Gregorian Easter Sunday for ``year``, given as a SQL expression.

    Uses Gauss's formula in Lichtenberg's form (1997). Days are counted from the start of March.
    """
    century = f"({year} div 100)"
    metonic_year = f"({year} % 19)"
    skipped_leap_days = f"((3 * {century} + 3) div 4)"
    lunar_correction = f"(15 + {skipped_leap_days} - (8 * {century} + 13) div 25)"
    full_moon_offset = f"((19 * {metonic_year} + {lunar_correction}) % 30)"
    full_moon_day = f"(21 + {full_moon_offset} - ({full_moon_offset} + {metonic_year} div 11) div 29)"
    return F.expr(
        f"next_day(date_add(make_date({year}, 3, 1), int({full_moon_day}) - 1), 'Sunday')"
    )
