"""Landing zone I/O. Each response is stored as one JSON line, with its body as a string."""

import datetime as dt
import math
from collections.abc import Iterator, Sequence
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger import schemas
from wattledger.domain import ACTUALS_FEED, FORECAST_FEED
from wattledger.operators.payloads import (
    flatten_payloads,
    parse_payloads,
    filter_records_by_date,
)
from wattledger.sources.datasets import filter_by_countries, repartition_for_parsing
from wattledger.sources.tables import create_isolated_writer

# Spark's default format truncates to milliseconds, which could reorder near-simultaneous fetches.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# The JSON reader's default limit is 20 MB, which a year of 15-minute readings can exceed.
MAX_JSON_STRING_LENGTH = 2**31 - 1


def land_payloads(payloads: DataFrame, path: str) -> None:
    create_isolated_writer(payloads, "append").json(
        path, timestampFormat=JSON_TIMESTAMP_FORMAT
    )


def _read_payload_json(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    reader = spark.read.schema(schemas.to_ddl(schemas.FEED_PAYLOADS))
    return reader.options(
        mode="FAILFAST", timeZone="UTC", maxStringLen=MAX_JSON_STRING_LENGTH
    ).json(paths)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read all landed payloads. Fails fast on a malformed envelope, since its payload cannot be identified."""
    return repartition_for_parsing(_read_payload_json(spark, path))


def read_landed_in_batches(
    spark: SparkSession, path: str, max_batches: int
) -> Iterator[DataFrame]:
    """Yield landed payloads in batches, split by file so that each batch scans only its own data."""
    files = sorted(_read_payload_json(spark, path).inputFiles())
    for batch_files in batched(files, max(1, math.ceil(len(files) / max_batches))):
        yield repartition_for_parsing(
            _read_payload_json(spark, [unquote(file) for file in batch_files])
        )


def read_feed(
    spark: SparkSession,
    path: str,
    source: str,
    countries: Sequence[str] | None = None,
    start: dt.date = dt.date.min,
    end: dt.date = dt.date.max,
) -> DataFrame:
    """Read one feed's landed observations for local dates from ``start`` to ``end`` inclusive."""
    payloads = filter_by_countries(read_landed(spark, path), countries).filter(
        F.col("source") == source
    )
    date_bounds = (F.to_date(F.lit(date.isoformat())) for date in (start, end))
    return flatten_payloads(
        filter_records_by_date(parse_payloads(payloads), *date_bounds)
    )


def read_actuals(spark: SparkSession, path: str, **filters) -> DataFrame:
    """Read landed actual load and generation. Accepts the same filters as ``read_feed``."""
    return read_feed(spark, path, ACTUALS_FEED, **filters)


def read_load_forecast(spark: SparkSession, path: str, **filters) -> DataFrame:
    """Read the landed TSO day-ahead forecast. Accepts the same filters as ``read_feed``."""
    return read_feed(spark, path, FORECAST_FEED, **filters)


def write_sample(samples: DataFrame, path: str) -> None:
    """Write samples as JSON Lines partitioned by ``request_id``, overwriting only the affected partitions."""
    sorted_samples = samples.repartition("request_id").sortWithinPartitions(
        "request_id", "row_no"
    )
    (
        create_isolated_writer(
            sorted_samples.select("request_id", *schemas.OBSERVATIONS), "overwrite"
        )
        .options(partitionOverwriteMode="dynamic", timeZone="UTC")
        .partitionBy("request_id")
        .json(path, timestampFormat=JSON_TIMESTAMP_FORMAT, ignoreNullFields=False)
    )
