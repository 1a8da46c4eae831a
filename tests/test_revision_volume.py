"""Tests that revision processing scales linearly with the number of versions."""

import re
from pathlib import Path

from pyspark.sql import DataFrame

from wattledger.operators import sequences, settling
from wattledger.operators.versions import find_revisions, latest_by_day
from wattledger.session import checkpoint_to_shared_dir


def create_revised_readings_df(spark, num_days: int) -> DataFrame:
    """Create synthetic 15-minute readings fetched twice, with every other one revised in the second fetch."""
    versions_df = spark.range(0, 192 * num_days, numPartitions=1).selectExpr(
        "'de' as country",
        "'actual' as series_type",
        "timestamp_seconds(1735689600 + id div 192 * 86400 + id % 96 * 900) as ts_utc",
        "timestamp_seconds(1735776000 + id div 96 * 43200) as ingested_at",
        "sha2(string(id div 96), 256) as payload_sha256",
        "pmod(hash(id div 192, id % 96), 20000) / 2 + id div 96 % 2 * (id % 2) as load_mw",
    )
    return checkpoint_to_shared_dir(versions_df)


def get_exchange_nodes(df: DataFrame) -> list[str]:
    return re.findall("Exchange .*", df._jdf.queryExecution().executedPlan().toString())


def test_partition_count_scales_with_version_count(spark, monkeypatch):
    monkeypatch.setattr(sequences, "CROWDED_DAY_ROWS", 2000)
    monkeypatch.setattr(sequences, "SORTED_ROWS_PER_TASK", 2000, raising=False)
    for num_days in (200, 800):
        versions_df = create_revised_readings_df(spark, num_days)
        for result_df in (
            find_revisions(versions_df),
            latest_by_day(versions_df, order=["ingested_at"]),
        ):
            (exchange,) = get_exchange_nodes(result_df)
            assert (
                1600
                < 192 * num_days / int(re.search(r"(\d+)\), REPARTITION", exchange)[1])
                < 2400
            )
        assert find_revisions(versions_df).count() == 48 * num_days


def test_revision_profile_counts_readings_without_extra_shuffle(spark):
    profile_df = settling.profile_revisions(
        find_revisions(create_revised_readings_df(spark, 3))
    )
    assert len(get_exchange_nodes(profile_df)) == 2
    assert profile_df.selectExpr(
        "sum(revisions)", "sum(readings)", "max(mean_revision_mw)"
    ).first() == (144, 144, 1)


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Collect ``df`` and return the total size in bytes of the shuffle files it writes."""
    disk_block_manager = (
        df.sparkSession.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in disk_block_manager.localDirsString()
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    df.collect()
    return sum(file.stat().st_size for file in list_shuffle_files() - existing_files)


def test_settlement_percentiles_have_bounded_shuffle_bytes_per_version(spark):
    percentiles_df = settling.compute_settlement_percentiles(
        find_revisions(create_revised_readings_df(spark, 200))
    )
    assert 0 < measure_shuffle_bytes(percentiles_df) / (192 * 200) < 13.5
    assert percentiles_df.first().revisions == 48 * 200


def test_settlement_estimates_have_bounded_shuffle_bytes_per_version(spark):
    for num_days in (100, 1000):
        estimates_df = settling.estimate_monthly_settlement(
            find_revisions(create_revised_readings_df(spark, num_days))
        )
        assert 0 < measure_shuffle_bytes(estimates_df) / (192 * num_days) < 13.5
        assert sum(row.revisions for row in estimates_df.collect()) == 48 * num_days
