"""Readers for the input tables in a dataset directory, using explicit schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger import schemas
from wattledger.session import get_default_parallelism, apply_default_tuning

INPUT_TABLES = {
    "observations": schemas.OBSERVATIONS,
    "feed_payloads": schemas.FEED_PAYLOADS,
    "ingest_requests": schemas.INGEST_REQUESTS,
    "challenger_forecasts": schemas.CHALLENGER_FORECASTS,
    "second_source_load": schemas.SECOND_SOURCE_LOAD,
    "weather_forecasts": schemas.WEATHER_FORECASTS,
    "country_zones": schemas.COUNTRY_ZONES,
    "holiday_rules": schemas.HOLIDAY_RULES,
}


def get_input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet``, which may be a single file or a directory."""
    columns = INPUT_TABLES[table_name]
    return (
        apply_default_tuning(spark)
        .read.schema(schemas.to_ddl(columns))
        .parquet(get_input_path(data_dir, table_name))
    )


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "observations")


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(read_input(spark, data_dir, "feed_payloads"))


def repartition_for_parsing(payloads: DataFrame) -> DataFrame:
    """Repartition payloads across all cores, since parsing costs far more than reading.

    The shuffle is skipped if there is already at least one partition per core.
    """
    parallelism = get_default_parallelism(payloads.sparkSession)
    if payloads.rdd.getNumPartitions() >= parallelism:
        return payloads
    return payloads.repartition(parallelism)


def filter_by_countries(df: DataFrame, countries: Sequence[str] | None) -> DataFrame:
    """Filter to the given countries, or return all rows if None. The predicate is pushed down to the scan."""
    return df if countries is None else df.filter(F.col("country").isin(*countries))
