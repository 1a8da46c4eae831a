import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    utc_datetime,
    create_df,
    make_observation,
    make_response,
    collect_sorted_tuples,
)
from wattledger.cli import main
from wattledger.plans import layers
from wattledger.schemas import FEED_PAYLOADS, OBSERVATIONS
from wattledger.sources.landing import land_payloads


@pytest.fixture
def run(warehouse):
    return lambda command: main([*command.split(), "--warehouse", warehouse.root])


def test_ingest_build_and_freshness_exit_codes(spark, warehouse, run, tmp_path):
    body = {
        "interval_minutes": 60,
        "data": [{"timestamp": "2025-01-06T12:00Z", "values": {"load": 5}}],
    }
    responses = [
        make_response(1, body),
        make_response(2, body, source="public_power_forecast"),
    ]
    land_payloads(create_df(spark, responses, FEED_PAYLOADS), str(tmp_path / "landing"))
    ingest_command = (
        f"ingest --landing {tmp_path}/landing --start 2025-01-06 --end 2025-01-06"
    )

    assert run(f"{ingest_command} --country fr") == 1
    assert run(f"{ingest_command} --dry-run") == 0
    assert not warehouse.raw.exists()
    assert run("freshness") == 1
    assert [run(ingest_command), run(ingest_command), run("compact"), run("build")] == [
        0,
        0,
        0,
        0,
    ]
    assert (warehouse.raw.read().count(), warehouse.accuracy.read().count()) == (4, 1)
    assert [run("freshness --now 2025-01-08"), run("freshness --now 2025-01-10")] == [
        0,
        1,
    ]


def test_backfill_processes_files_incrementally_and_resumes(
    spark, warehouse, run, tmp_path
):
    body = {"data": [{"timestamp": "2025-01-06T12:00Z", "values": {"load": 5}}]}
    for payload_ids in ((1, 2), (2, 3)):
        responses_df = create_df(
            spark,
            [make_response(payload_id, body) for payload_id in payload_ids],
            FEED_PAYLOADS,
        )
        land_payloads(responses_df.coalesce(1), str(tmp_path / "landing"))
    assert run(f"backfill --landing {tmp_path}/landing --stop-after 1") == 0
    assert warehouse.ledger.read().count() == 2
    assert run(f"backfill --landing {tmp_path}/landing") == 0
    assert collect_sorted_tuples(warehouse.raw.read(), "payload_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_refresh_and_retrain_ingest_landed_payloads(spark, warehouse, run, tmp_path):
    for i, command in enumerate(("refresh", "retrain", "refresh")):
        body = {"data": [{"timestamp": "2025-01-06T12:00Z", "values": {"load": i}}]}
        land_payloads(
            create_df(spark, [make_response(i, body)], FEED_PAYLOADS),
            str(tmp_path / "landing"),
        )
        assert run(f"{command} --landing {tmp_path}/landing") == 0
        assert collect_sorted_tuples(warehouse.hourly.read(), "load_mw") == [(i,)]
    assert spark.read.parquet(warehouse.path("dashboard/headline")).isEmpty()


def test_backtest_dashboard_and_forecast_run_from_hourly_table(
    spark, sample, warehouse, run, caplog
):
    warehouse.hourly.replace(layers.hourly(spark, sample.folder))
    assert run("backtest --trees 5 --country nowhere --complete-hours") == 0
    assert spark.read.parquet(warehouse.path("backtest")).isEmpty()

    assert [
        run("backtest --trees 5 --allow-leakage"),
        run("dashboard"),
        run("forecast --trees 5"),
    ] == [0, 0, 0]
    backtest_df = spark.read.parquet(warehouse.path("backtest"))
    assert dict(backtest_df.dtypes)["date_local"] == "string"
    assert "no fair day-ahead forecast" in caplog.text
    headline_df = spark.read.parquet(warehouse.path("dashboard/headline"))
    assert (
        collect_sorted_tuples(headline_df, "country", "hours")
        == collect_sorted_tuples(backtest_df.groupBy("country").count())
        != []
    )
    assert {
        count
        for _, count in collect_sorted_tuples(
            warehouse.forecasts.read().groupBy("country").count()
        )
    } == {24}


def test_stream_processes_backlog_one_file_per_batch(warehouse, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    for country in ("de", "fr"):
        pq.write_table(
            create_arrow_table([make_observation(country=country)], OBSERVATIONS),
            tmp_path / "inbox" / country,
        )
    assert run(f"stream hourly --inbox {tmp_path}/inbox --max-files 1") == 0
    assert collect_sorted_tuples(warehouse.hourly.read(), "country") == [
        ("de",),
        ("fr",),
    ]
