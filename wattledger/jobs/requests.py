"""Request-based ingestion. Each request loads one country and local date range, all or nothing."""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger import schemas
from wattledger.domain import ACTUALS_FEED, DEFAULT_COUNTRY, FORECAST_FEED
from wattledger.jobs.ingest import LoadError, with_screening
from wattledger.operators.payloads import (
    enforce_raw_schema,
    flatten_payloads,
    deduplicate_payloads,
    parse_payloads,
    sample_rows,
    summarize_payloads,
    filter_records_by_date,
)
from wattledger.session import broadcast_if_small, checkpoint_to_shared_dir
from wattledger.sources.landing import write_sample
from wattledger.sources.warehouse import Warehouse

# A request needs responses from both feeds, no invalid responses, and at least one row.
STATUS_SQL = """case
    when is_answered is not true then 'failed'
    when actual_rows + forecast_rows = 0 then 'refused'
    when dry_run then 'dry_run'
    else 'loaded' end"""


class RequestPlan(NamedTuple):
    """The outcome of each request and its parsed responses, filtered to the requested date range."""

    outcomes: DataFrame
    responses: DataFrame

    def rows(self, status: str) -> DataFrame:
        """Return the raw rows for requests with the given ``status``."""
        request_ids_df = broadcast_if_small(
            self.outcomes.filter(F.col("status") == status).select("request_id")
        )
        responses_df = self.responses.join(request_ids_df, "request_id", "left_semi")
        return flatten_payloads(responses_df, carry=["payload_id", "request_id"])


def plan_requests(requests_df: DataFrame, payloads_df: DataFrame) -> RequestPlan:
    """Determine each request's outcome before anything is written."""
    ranges_df = requests_df.select("request_id", "start_date", "end_date")
    feed_payloads_df = payloads_df.filter(
        F.col("source").isin(ACTUALS_FEED, FORECAST_FEED)
    )
    parsed_df = parse_payloads(
        deduplicate_payloads(
            feed_payloads_df.join(broadcast_if_small(ranges_df), "request_id")
        )
    )
    responses_df = checkpoint_to_shared_dir(
        filter_records_by_date(parsed_df, F.col("start_date"), F.col("end_date"))
    )
    totals_df = (
        summarize_payloads(responses_df)
        .groupBy("request_id")
        .agg(
            F.expr("min(source) != max(source) and count(reason) = 0 as is_answered"),
            F.expr(
                f"sum(rows_stored) filter (where source = '{ACTUALS_FEED}') as actual_rows"
            ),
            F.expr(
                f"sum(rows_stored) filter (where source = '{FORECAST_FEED}') as forecast_rows"
            ),
        )
    )
    outcomes_df = (
        requests_df.join(totals_df, "request_id", "left")
        .fillna(0, ["actual_rows", "forecast_rows"])
        .selectExpr(
            "request_id",
            "country",
            f"{STATUS_SQL} as status",
            "actual_rows",
            "forecast_rows",
            "if(status = 'loaded', actual_rows + forecast_rows, 0) as rows_appended",
        )
    )
    return RequestPlan(checkpoint_to_shared_dir(outcomes_df), responses_df)


def preview_requests(plan: RequestPlan, warehouse: Warehouse) -> DataFrame:
    """Write and return sample rows for each dry run, without creating or modifying the raw table."""
    samples_df = checkpoint_to_shared_dir(
        sample_rows(plan.rows("dry_run"), ["request_id"])
    )
    write_sample(samples_df, warehouse.path("samples"))
    return samples_df


def run_requests(
    requests_df: DataFrame, payloads_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append rows for successful requests, write samples for dry runs, and return all outcomes."""
    plan = plan_requests(requests_df, payloads_df)
    statuses = {
        row.status for row in plan.outcomes.select("status").distinct().collect()
    }
    writers = {
        "loaded": lambda: warehouse.raw.append(enforce_raw_schema(plan.rows("loaded"))),
        "dry_run": lambda: preview_requests(plan, warehouse),
    }
    with_screening(
        plan.responses,
        warehouse,
        *(writers[status] for status in statuses & writers.keys()),
    )
    return plan.outcomes


def ingest_range(
    payloads_df: DataFrame,
    warehouse: Warehouse,
    start: dt.date,
    end: dt.date,
    country: str = DEFAULT_COUNTRY,
    dry_run: bool = False,
    request_id: int | None = None,
) -> DataFrame:
    """Load one country's landed readings for the local dates from ``start`` to ``end`` inclusive.

    Only one request's responses are used, so an earlier failure never blocks a retry. ``request_id``
    defaults to the country's latest request whose URLs cover the date range. Raises
    ``LoadError`` if the run fails or is refused.
    """
    country_payloads_df = payloads_df.filter(F.col("country") == country)
    if request_id is None:
        url_start, url_end = (
            F.expr(f"try_cast(try_parse_url(url, 'QUERY', '{bound}') as date)")
            for bound in ("start", "end")
        )
        candidates_df = country_payloads_df.filter(
            ~((url_start > start) | (url_end < end)).eqNullSafe(True)
        )
        (request_id,) = candidates_df.agg(
            F.max(F.struct("fetched_at", "request_id"))["request_id"]
        ).first()

    request = (request_id, country, start, end, dry_run, dt.datetime.now(dt.UTC))
    requests_df = warehouse.spark.createDataFrame(
        [request], schemas.to_ddl(schemas.INGEST_REQUESTS)
    )
    outcome_df = run_requests(requests_df, country_payloads_df, warehouse)
    status = outcome_df.first().status
    if status in ("failed", "refused"):
        raise LoadError(f"loading {country} from {start} to {end} ended as {status}")
    return outcome_df


def trace_retries(requests_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Report successful retries and days not yet reloaded for each failed or refused run, excluding dry runs.

    Avoids a self-join by using a window over the runs for each country and date, latest first. Each retry is
    counted once, on the first date it overlaps the failed run, which is always the start date of one of the two.
    """
    runs_df = requests_df.filter("not dry_run").join(
        outcomes_df.drop("country"), "request_id"
    )
    dates = F.expr(
        "if(start_date <= end_date, sequence(unix_date(start_date), unix_date(end_date)), null)"
    )
    latest_first = Window.partitionBy("country", "day").orderBy(F.desc("requested"))
    later_runs = latest_first.rangeBetween(Window.unboundedPreceding, -1)
    is_loaded = F.col("status") == "loaded"
    is_first_day = F.col("day") == F.unix_date("start_date")
    run_days_df = runs_df.withColumns(
        {"day": F.explode_outer(dates), "requested": F.unix_micros("requested_at")}
    ).withColumns(
        {
            "covering": F.count_if(is_loaded).over(later_runs),
            "starting": F.count_if(is_loaded & is_first_day).over(later_runs),
            "newest": F.max(
                F.when(is_loaded, F.struct("requested", "request_id", "rows_appended"))
            ).over(later_runs),
        }
    )
    return (
        run_days_df.filter(~is_loaded)
        .groupBy("request_id", "country", "status")
        .agg(
            F.sum(
                F.when(is_first_day, F.col("covering")).otherwise(F.col("starting"))
            ).alias("retries"),
            F.max("newest")["request_id"].alias("last_retry_id"),
            F.max("newest")["rows_appended"].alias("last_retry_rows"),
            F.count_if(F.isnotnull("day") & (F.col("covering") == 0)).alias(
                "open_days"
            ),
        )
        .withColumn("is_superseded", F.expr("retries > 0 and open_days = 0"))
    )
