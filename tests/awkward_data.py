"""A small synthetic test dataset covering the edge cases that the table contracts allow."""

import datetime as dt
import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    create_arrow_table,
    utc_datetime,
    make_observation,
    make_response,
)
from wattledger.sources.datasets import INPUT_TABLES

COUNTRIES = ("de", "DE", "de ", "pt-1", "xx-2", "zz", "é|actual")
SOURCES = ("public_power", "public_power_forecast")
COMPONENTS = ("residual_load", "solar", "wind_onshore", "wind_offshore")
EDGE_CASE_VALUES = (
    None,
    None,
    0.0,
    -5.0,
    math.nan,
    math.inf,
    -math.inf,
    100.0,
    100.0005,
    100.002,
)

# Dates around both DST transitions, the year boundary, Easter, and the assumed current date.
EDGE_CASE_DATES = ("2024-10-26", "2024-12-31", "2025-03-29", "2025-04-17", "2025-05-09")


def write_dataset(output_dir: Path, **tables: list[dict]) -> Path:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    for name, columns in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), columns),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def _random_timestamp_text(ts: dt.datetime, rng: random.Random) -> str:
    tz = dt.timezone(dt.timedelta(minutes=rng.choice((60, 120, -210))))
    variants = (
        ts.astimezone(tz).isoformat(),
        ts.astimezone(tz).isoformat(timespec="minutes"),
        f"{ts:%Y-%m-%dT%H:%M:%S}.000Z",
        f"{ts:%Y-%m-%dT%H:%M}",
    )
    return rng.choice(variants)


def _random_timestamp(rng: random.Random) -> dt.datetime:
    return utc_datetime(
        rng.choice(EDGE_CASE_DATES),
        hours=rng.randrange(20, 29),
        minutes=15 * rng.randrange(4),
    )


def _generate_versioned_rows(rng: random.Random) -> list[dict]:
    """Generate many versions of a few readings, so that ingestion times, hashes and values often tie."""
    rows = []
    for _ in range(9000):
        ts = _random_timestamp(rng)
        ts_strings = (
            None,
            "soon",
            "2025-02-30T10:00Z",
            _random_timestamp_text(_random_timestamp(rng), rng),
        )
        row = make_observation(
            country=rng.choice(COUNTRIES),
            source=rng.choice(SOURCES),
            series_id=rng.choice(("load", "load", "load", "Load", *COMPONENTS)),
            ts_utc=ts,
            ts_local=rng.choice((*ts_strings, *[_random_timestamp_text(ts, rng)] * 4)),
            value=rng.choice(
                (*EDGE_CASE_VALUES, *(rng.randrange(400) / 2 for _ in range(8)))
            ),
            unit=rng.choice(("MW", "MW", "MW", "mw", None)),
            interval_minutes=rng.choice((15, 15, 15, 15, 60, 30, 0, -15, 90, None)),
            available_until=rng.choice(ts_strings),
            payload_sha256=rng.choice((None, "a", "b")),
            ingested_at=utc_datetime(
                f"{ts:%Y-%m-%d}", hours=rng.choice((-30, -4, 0, 22, 48, 120, 121))
            ),
        )
        rows += [row] * rng.choice((1, 1, 1, 2))
        if rng.random() < 0.1:
            rows += [
                row | {"series_id": name, "value": 20.0}
                for name in ("load", *COMPONENTS)
            ]
            rows.append(
                row
                | {"source": "total_power", "series_id": "load_incl_self_consumption"}
            )
    # The keys of these two readings collide, as do those of two timestamps within the same minute.
    rows += [
        make_observation(country="é", source="actual|actual"),
        make_observation(country="é|actual"),
    ]
    rows += [
        make_observation(country="zz", ts_utc=utc_datetime("2025-01-06", seconds=s))
        for s in (0, 30)
    ]
    return [
        *rows,
        make_observation(country="de", source="forecast"),
        make_observation(country="sound"),
    ]


def _generate_monthly_rows(rng: random.Random) -> list[dict]:
    """Generate one hourly series covering a few days in each of 16 months, with gaps and invalid readings."""
    rows = []
    first_hours = [utc_datetime("2024-01-01", hours=hour) for hour in range(24 * 16)]
    later_hours = [
        utc_datetime("2024-01-20", days=30 * month, hours=h)
        for month in range(1, 16)
        for h in range(72)
    ]
    for i, ts in enumerate(first_hours + later_hours):
        load = (
            1000
            + 200 * math.sin(ts.hour / 4)
            - 150 * (ts.weekday() > 4)
            + rng.gauss(0, 20)
        )
        for source, value in zip(
            SOURCES, (round(load), round(load + rng.gauss(15, 30)))
        ):
            value = {700: None, 1100: 0, 1300: value / 1000}.get(i, value)
            if i % 211 != 210:
                ingested_at = ts + dt.timedelta(hours=rng.choice((-20, 1, 30)))
                row = {
                    "source": source,
                    "ts_utc": ts,
                    "ingested_at": ingested_at,
                    "value": value,
                }
                rows.append(
                    make_observation(country="pt-9", interval_minutes=60, **row)
                )
    return rows


def _random_response_body(rng: random.Random) -> str | None:
    def random_value():
        return rng.choice((None, 0, "1.5", "-2e1", 100.0005, rng.randrange(400) / 2))

    records = [
        {
            "timestamp": _random_timestamp_text(_random_timestamp(rng), rng),
            "values": {"load": random_value(), "tide": random_value()},
        }
        for _ in range(rng.choice((0, 3, 30, 150)))
    ]
    records += records[:1] + [
        {"values": {"load": "ignored"}},
        {"timestamp": "2025-01-01T00:00"},
    ]
    body = {
        "schema_version": rng.choice(("2.0", "2.0", "2.1", 2.0, None)),
        "deprecated": rng.choice((False, False, True, "true")),
        "unit": rng.choice(("MW", None)),
        "interval_minutes": rng.choice((15, 60, None)),
        "series": [
            {"id": "load", "name": "first", "unit": "GW"},
            {
                "id": rng.choice(("load", "tide")),
                "name": "last",
                **rng.choice(({}, {"unit": None})),
            },
        ],
        "data": records,
    }
    # Deliberately corrupted bodies.
    invalid_overrides = (
        {"data": {"rows": []}},
        {"data": [*records, {"timestamp": "2025-02-30T00:00"}]},
        {
            "data": [
                *records,
                {"timestamp": "2025-02-03T00:00", "values": {"load": "1,5"}},
            ]
        },
        {"interval_minutes": "15"},
    )
    malformed_bodies = (
        None,
        "<html>",
        json.dumps(body)[:-9],
        *(json.dumps(body | override) for override in invalid_overrides),
    )
    return rng.choice(malformed_bodies) if rng.random() < 0.2 else json.dumps(body)


def write_edge_case_dataset(output_dir: Path) -> Path:
    rng = random.Random(7)
    monthly_rows = _generate_monthly_rows(rng)
    observations = _generate_versioned_rows(rng) + monthly_rows

    requests, payloads = [], []
    for request_id in range(40):
        start, end = sorted(
            utc_datetime(day).date() for day in rng.sample(EDGE_CASE_DATES, 2)
        )
        start, end = (end, start) if request_id % 9 == 0 else (start, end)
        country = rng.choice(COUNTRIES)
        request = {"request_id": request_id, "country": country}
        dates = {
            "start_date": start,
            "end_date": end,
            "requested_at": utc_datetime("2025-05-12", hours=request_id % 4),
        }
        requests.append({**request, **dates, "dry_run": request_id % 3 == 0})
        for source in rng.choice(
            (SOURCES, SOURCES, SOURCES, SOURCES[:1], (*SOURCES, "other"), ())
        ):
            fetched_at = utc_datetime(
                rng.choice(EDGE_CASE_DATES),
                days=request_id % 4,
                hours=30,
                microseconds=len(payloads) + 1,
            )
            response = make_response(
                len(payloads),
                _random_response_body(rng),
                source=source,
                fetched_at=fetched_at,
                **request,
            )
            payloads += [response] * rng.choice((1, 1, 1, 2))

    forecasts = [
        {
            "country": row["country"],
            "hour_utc": row["ts_utc"].replace(minute=0, second=0),
            "predicted_mw": rng.choice(
                (*EDGE_CASE_VALUES[:5], *[rng.randrange(900, 1100)] * 20)
            ),
            "issued_at": utc_datetime("2025-05-01", days=rng.randrange(2)),
        }
        for row in monthly_rows + observations[:2000]
    ]
    weather = [
        {
            "country": rng.choice(COUNTRIES),
            "hour_utc": (hour := _random_timestamp(rng).replace(minute=0)),
            "issued_at": utc_datetime(
                f"{hour:%Y-%m-%d}", hours=rng.choice((-38, -14, -13, -12, 10, 11, 12))
            ),
            **{
                name: rng.choice(EDGE_CASE_VALUES)
                for name in ("irradiance_wm2", "temperature_c", "wind_speed_ms")
            },
        }
        for _ in range(3000)
    ]
    second_source_rows = [
        row
        | {
            "source": source,
            "ts_utc": row["ts_utc"] + dt.timedelta(hours=1),
            "value": value,
        }
        for row in monthly_rows[::2] + observations[:3000]
        for source, base_load in (("meters", 1100), ("union", 2000))
        for value in rng.sample(
            (*EDGE_CASE_VALUES, *range(base_load, base_load + 90)), 2
        )
    ]
    zones = [
        {"country_code": "de", "time_zone": "Europe/Berlin", "calendar_name": "a"},
        {"country_code": "pt", "time_zone": "Asia/Kathmandu", "calendar_name": "b"},
        {"country_code": "xx", "time_zone": "+02:00", "calendar_name": "A"},
        {"country_code": "DE", "time_zone": "europe/lisbon"},
    ]
    rules = [
        {"calendar_name": "a", "fixed_month": 1, "fixed_day": 1},
        {
            "calendar_name": "a",
            "fixed_month": 1,
            "fixed_day": 1,
            "holiday_name": "second",
        },
        {"calendar_name": "a", "easter_offset": -3, "fixed_month": 7, "fixed_day": 7},
        {
            "calendar_name": "a",
            "fixed_month": 2,
            "fixed_day": 29,
            "holiday_name": "leap",
        },
        {"calendar_name": "b", "fixed_month": 13, "fixed_day": 1},
        {"calendar_name": "b", "fixed_month": 1},
        {"calendar_name": "b", "fixed_month": 1, "fixed_day": 2, "last_year": 2024},
        {"calendar_name": "b", "easter_offset": 300, "first_year": 2025},
    ]
    return write_dataset(
        output_dir,
        observations=observations,
        feed_payloads=payloads,
        ingest_requests=requests[1:],
        challenger_forecasts=forecasts,
        second_source_load=second_source_rows,
        weather_forecasts=weather,
        country_zones=zones,
        holiday_rules=[
            {"rule_id": rule_id, **rule} for rule_id, rule in enumerate(rules)
        ],
    )
