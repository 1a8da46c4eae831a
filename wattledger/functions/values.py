"""Column expressions for measurements and keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.domain import FRESHNESS_ERROR_HOURS, FRESHNESS_WARN_HOURS
from wattledger.functions.clock import format_utc_timestamp


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null so they do not propagate through averages."""
    return F.expr(f"if(abs({column}) < double('infinity'), {column}, null)")


def surrogate_key(
    key_cols: Sequence[str], ts: str, with_minutes: bool = False
) -> Column:
    """Join the key columns and UTC time with ``|``. Any null input yields a null key for quality checks to catch."""
    parts = [part for key_col in key_cols for part in (key_col, F.lit("|"))]
    return F.concat(*parts, format_utc_timestamp(ts, with_minutes))


def freshness_status(
    age_hours: Column,
    warn_hours: float = FRESHNESS_WARN_HOURS,
    error_hours: float = FRESHNESS_ERROR_HOURS,
) -> Column:
    return (
        F.when(age_hours > error_hours, "error")
        .when(age_hours > warn_hours, "warn")
        .otherwise("pass")
    )
