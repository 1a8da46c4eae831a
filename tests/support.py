"""Helpers for building test data and comparing results."""

import datetime as dt
import json
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession

from wattledger import schemas
from wattledger.operators.hourly import add_local_calendar
from wattledger.sources.datasets import INPUT_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc_datetime(text: str, **offset) -> dt.datetime:
    """Parse an ISO string as a UTC datetime, optionally shifted by ``timedelta`` keyword arguments."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC) + dt.timedelta(
        **offset
    )


def make_observation(**fields) -> dict:
    return {
        "country": "de",
        "source": "public_power",
        "series_id": "load",
        "ts_utc": utc_datetime("2025-01-06"),
        "ingested_at": utc_datetime("2025-01-07"),
        "value": 100.0,
        "unit": "MW",
        "interval_minutes": 15,
        **fields,
    }


def make_response(payload_id: int, body: dict | str | None, **fields) -> dict:
    return {
        "payload_id": payload_id,
        "request_id": 1,
        "country": "de",
        "source": "public_power",
        "url": "https://feed.example/load",
        "fetched_at": utc_datetime("2025-01-07", microseconds=payload_id),
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **fields,
    }


def create_arrow_table(rows: list[dict], columns: schemas.Columns) -> pa.Table:
    """Build an Arrow table from dicts, filling missing fields with null."""
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(rows, schema)


def create_df(
    spark: SparkSession, rows: list[dict], columns=schemas.OBSERVATIONS
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, columns))


def create_wide_hourly_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a pivoted hourly DataFrame from (country, hour, actual, forecast) tuples."""
    columns = {
        "country": "string",
        "hour_utc": "timestamp",
        "actual_mw": "double",
        "tso_forecast_mw": "double",
    }
    return add_local_calendar(
        create_df(spark, [dict(zip(columns, row)) for row in rows], columns)
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = _normalize_schema((df.select(*columns) if columns else df).toArrow())
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(folder) -> set[Path]:
    """Recursively list the Parquet files in a directory. Every write produces new file names."""
    return set(Path(folder).rglob("*.parquet"))


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner: type, method: str, when: Callable[..., bool] = lambda *_: True):
    """Inject a failure before any ``method`` call whose arguments satisfy ``when``, and assert the block raises it."""
    original = getattr(owner, method)

    def inject_failure(*args):
        if when(*args):
            raise SimulatedJobFailure("stopped by the test")
        return original(*args)

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


class Dataset:
    """A dataset directory whose tables are registered as views in an in-process DuckDB database."""

    def __init__(self, folder: str):
        self.folder = str(folder)
        self.database = duckdb.connect()
        for name in INPUT_TABLES:
            self.database.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    def sql(self, statement: str) -> pa.Table:
        return _normalize_schema(self.database.sql(statement).to_arrow_table())


def _normalize_schema(table: pa.Table) -> pa.Table:
    """Normalize schema details that vary between engines: time zone labels, nullability and list item names."""

    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype) and dtype.tz:
            return pa.timestamp("us", "UTC")
        return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def assert_tables_equal(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that schemas and rows match, ignoring row order and float rounding caused by summation order."""
    actual, expected = (
        _normalize_schema(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n--- expected\n{expected.schema}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(actual_col.type):
            is_close = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=tolerance,
            )
            matches = (
                is_close
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        first_mismatch = int(matches.argmin())
        rows = [
            table.slice(first_mismatch, 1).to_pylist() for table in (actual, expected)
        ]
        assert (
            matches.all()
        ), f"{name} differs in {(~matches).sum()} rows:\n{rows[0]}\n{rows[1]}"
