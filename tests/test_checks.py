from tests.support import (
    utc_datetime,
    create_df,
    make_observation,
    collect_sorted_tuples,
)
from wattledger.operators.audits import check_freshness
from wattledger.schemas import FORECAST_ACCURACY, HOURLY_LOAD, STAGED_LOAD


def components(
    country: str, residual: float, solar: float | None = 10, **fields
) -> list[dict]:
    values = {
        "load": 100,
        "solar": solar,
        "wind_onshore": 20,
        "wind_offshore": 5,
        "residual_load": residual,
    }
    return [
        make_observation(country=country, series_id=s, value=v, **fields)
        for s, v in values.items()
    ]


def test_freshness_thresholds_are_exclusive(spark):
    now = utc_datetime("2025-01-10")
    rows = [
        make_observation(
            country=str(age), ingested_at=utc_datetime("2025-01-10", hours=-age)
        )
        for age in (26, 27, 48, 49)
    ]
    assert collect_sorted_tuples(
        check_freshness(create_df(spark, rows), now),
        "age_hours",
        "status",
        "table_status",
    ) == [
        (26, "pass", "pass"),
        (27, "warn", "pass"),
        (48, "warn", "pass"),
        (49, "error", "pass"),
    ]
