"""Parse, validate, fingerprint and flatten landed API payloads into raw rows.

Each body is parsed once into a variant column, which all downstream steps reuse.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger import schemas
from wattledger.domain import EXPECTED_SCHEMA_VERSION, FEED_KEY
from wattledger.functions.clock import parse_iso_timestamp
from wattledger.functions.json_numbers import (
    PARSED_AS_DOUBLE_PATTERN,
    normalize_json_numbers,
)
from wattledger.operators.sequences import top_n_per_key
from wattledger.session import materialize_lookup_table

JSON_NUMBER_PATTERN = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
INFINITIES = ("Infinity", "-Infinity")
HEADER_TEXT_FIELDS = (
    "bidding_zone",
    "unit",
    "schema_version",
    "available_until",
    "generated_at",
)

SAMPLE_SIZE = 200
SAMPLE_ORDER = (
    "source",
    "ts_utc",
    "series_id",
    "country",
    "ingested_at",
    "value",
    "unit",
)


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate redelivered payloads, which are identical rows, and record the count in ``deliveries``.

    Duplicates are detected on ``payload_id`` alone, so normally only duplicated bodies are shuffled.
    """
    ids = payloads.selectExpr(
        "nvl(payload_id, raise_error('a response has no payload_id')) as payload_id"
    )
    duplicate_ids = materialize_lookup_table(
        ids.groupBy("payload_id").count().filter("count > 1")
    )
    first_value_aggs = (
        F.first(c).alias(c) for c in payloads.columns if c != "payload_id"
    )
    duplicate_groups = payloads.join(duplicate_ids, "payload_id", "left_semi").groupBy(
        "payload_id"
    )
    unique_payloads = payloads.join(
        duplicate_ids, "payload_id", "left_anti"
    ).withColumn("deliveries", F.lit(1))
    return unique_payloads.unionByName(
        duplicate_groups.agg(*first_value_aggs, F.count("*").alias("deliveries"))
    )


def parse_headers(payloads: DataFrame) -> DataFrame:
    """Add each payload's parsed ``document``, header fields and content hash, without extracting its records."""
    interval = _extract_field("interval_minutes", "variant")
    return _add_column_with_pushdown_barrier(
        payloads, "document", _parse_document()
    ).withColumns(
        {
            **{name: _extract_header_text(name) for name in HEADER_TEXT_FIELDS},
            "is_json_object": _is_json_object(),
            # Reverse the array so that lookups match the last declaration of a series.
            "series": F.reverse(_extract_field("series", "array<map<string, string>>")),
            "interval_minutes": F.when(
                F.schema_of_variant(interval) == "BIGINT", interval.cast("bigint")
            ),
            "is_deprecated": F.to_json(_extract_field("deprecated", "variant"))
            == "true",
            "payload_sha256": F.sha2(_canonicalize_body(), 256),
        }
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add each payload's header fields, ``records`` and, if it is invalid, a rejection ``reason``.

    Malformed bodies never raise an error. The body is retained only for rejected payloads.
    """
    parsed = _add_column_with_pushdown_barrier(
        parse_headers(payloads), "records", _parse_records()
    )
    parsed = _add_column_with_pushdown_barrier(parsed, "reason", _rejection_reason())
    return parsed.withColumn("body", F.expr("nvl2(reason, body, null)")).drop(
        "document"
    )


def _add_column_with_pushdown_barrier(
    df: DataFrame, name: str, expr: Column
) -> DataFrame:
    """Add an expensive column through a generator, so that predicate pushdown does not recompute it."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _parse_document() -> Column:
    """Parse the body as the JSON array ``[body, hash]``, so that trailing content can be detected.

    Spark stops parsing after the first JSON value. The body's hash acts as a sentinel: it is the second
    element only if nothing but whitespace follows that value.
    """
    return F.expr("try_parse_json(concat('[', body, ',', xxhash64(body), ']'))")


def _canonicalize_body() -> Column:
    """Serialize the variant with sorted keys and no whitespace, reparsing only if numbers need normalizing."""
    body = F.col("body")
    normalized_json = F.to_json(F.try_parse_json(normalize_json_numbers(body)))
    needs_normalization = F.isnotnull("document") & body.rlike(PARSED_AS_DOUBLE_PATTERN)
    return F.when(needs_normalization, normalized_json).otherwise(
        F.try_variant_get("document", "$[0]", "string")
    )


def _is_json_object() -> Column:
    is_single_value = F.try_variant_get("document", "$[1]", "bigint").eqNullSafe(
        F.xxhash64("body")
    )
    return is_single_value & F.col("body").rlike(r"\A\s*\{")


def _extract_field(name: str, data_type: str = "string") -> Column:
    """Extract a body field as ``data_type``. Any part that cannot be cast becomes null."""
    return F.try_variant_get("document", f"$[0].{name}", data_type)


def _extract_header_text(name: str) -> Column:
    """Extract a field as a string. Decimals come from the raw body, as a variant drops the trailing zero of 2.0."""
    is_decimal = F.schema_of_variant(_extract_field(name, "variant")).startswith(
        "DECIMAL"
    )
    return F.when(is_decimal, F.get_json_object("body", f"$.{name}")).otherwise(
        _extract_field(name)
    )


def _parse_records() -> Column:
    data = _extract_field(
        "data", "array<struct<timestamp: string, values: map<string, string>>>"
    )
    return F.transform(
        data, lambda r: r.withField("ts_utc", parse_iso_timestamp(r["timestamp"]))
    )


def _rejection_reason() -> Column:
    def is_invalid_object_array(column: str, field: str) -> Column:
        has_non_object = F.exists(column, F.isnull)
        return F.coalesce(has_non_object, _extract_field(field).isNotNull())

    # Non-object and missing ``values`` both parse as null, so check the variant type only if a null is found.
    has_malformed_values = F.expr("exists(records, r -> r.values is null)") & F.exists(
        _extract_field("data", "array<struct<values: variant>>"),
        lambda r: ~F.schema_of_variant(r["values"]).rlike(r"\A(OBJECT|VOID)"),
    )
    bad_body = (
        ~F.col("is_json_object")
        | is_invalid_object_array("records", "data")
        | is_invalid_object_array("series", "series")
        | has_malformed_values
        | (
            F.isnull("interval_minutes")
            & _extract_field("interval_minutes").isNotNull()
        )
    )
    bad_timestamp = F.expr(
        "exists(records, r -> r.timestamp is not null and r.ts_utc is null)"
    )
    # A number that overflows a double is read as "Infinity". Only its variant type distinguishes it from that string.
    has_infinity_string = _any_value_matches(
        F.col("records"), lambda text: text.isin(*INFINITIES)
    ) & _any_value_matches(
        _extract_field(
            "data", "array<struct<timestamp: string, values: map<string, variant>>>"
        ),
        lambda value: (F.schema_of_variant(value) == "STRING")
        & value.cast("string").isin(*INFINITIES),
    )
    has_non_numeric_value = _any_value_matches(
        F.col("records"),
        lambda text: ~text.rlike(JSON_NUMBER_PATTERN) & ~text.isin(*INFINITIES),
    )
    bad_value = has_non_numeric_value | has_infinity_string
    return (
        F.when(bad_body, "bad_body")
        .when(bad_timestamp, "bad_timestamp")
        .when(bad_value, "bad_value")
    )


def _any_value_matches(
    records: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Check whether any timestamped record has a value matching ``predicate``. The result is never null."""
    has_match = F.exists(
        records,
        lambda r: r["timestamp"].isNotNull()
        & F.exists(F.map_values(r["values"]), predicate),
    )
    return F.coalesce(has_match, F.lit(False))


def flatten_payloads(parsed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Flatten accepted payloads to one raw row per timestamp and series, passing through ``carry`` columns.

    A series takes its name and unit from its last declaration. If the declaration is missing or has no
    unit key, the payload-level unit is used; an explicit null unit stays null.
    """
    exploded = (
        parsed.filter("reason is null")
        .withColumn(
            "series_ids", F.expr("transform(series, declared -> declared['id'])")
        )
        .selectExpr("*", "inline(records) as (ts_local, entries, ts_utc)")
        .filter("ts_local is not null")
        .selectExpr("*", "explode(entries) as (series_id, value_text)")
        .withColumn(
            "declared",
            F.expr("get(series, int(array_position(series_ids, series_id)) - 1)"),
        )
    )
    column_exprs = {
        "series_name": "declared['name']",
        "value": "double(value_text)",
        "unit": "if(map_contains_key(declared, 'unit'), declared['unit'], unit)",
        "source_url": "url",
        "ingested_at": "fetched_at",
    }
    return exploded.selectExpr(
        *(f"{column_exprs.get(c, c)} as {c}" for c in schemas.OBSERVATIONS), *carry
    )


def filter_records_by_date(parsed: DataFrame, start: Column, end: Column) -> DataFrame:
    """Drop records whose local date, as written in the feed, is outside ``start`` to ``end`` (inclusive)."""

    def is_in_range(record: Column) -> Column:
        local_ts_text = record["timestamp"]
        return local_ts_text.isNull() | local_ts_text.substr(1, 10).try_cast(
            "date"
        ).between(start, end)

    return parsed.withColumn("records", F.filter("records", is_in_range))


def enforce_raw_schema(df: DataFrame) -> DataFrame:
    """Cast to the raw table schema. A null in a required column fails the job that reads it."""

    def build_cast_expr(name: str, data_type: str) -> str:
        expr = f"cast({name} as {data_type})"
        if name in schemas.REQUIRED_OBSERVATION_COLUMNS:
            expr = f"nvl({expr}, raise_error('required column {name} is null'))"
        return f"{expr} as {name}"

    lineage_expr = (
        "payload_id" if "payload_id" in df.columns else "bigint(null) as payload_id"
    )
    return df.selectExpr(
        *(build_cast_expr(*column) for column in schemas.OBSERVATIONS.items()),
        lineage_expr,
    )


def get_rejected_payloads(parsed: DataFrame) -> DataFrame:
    """Return one row per rejected payload, with its body and rejection reason."""
    rejected = parsed.filter("reason is not null").select(*schemas.QUARANTINE)
    return rejected.dropDuplicates(["payload_id"])


def find_records_without_timestamp(parsed: DataFrame) -> DataFrame:
    """Return distinct records dropped from accepted payloads for a missing timestamp, with lost row counts."""
    return (
        parsed.filter("reason is null")
        .selectExpr("*", "posexplode(records) as (place, record)")
        .filter("record.timestamp is null")
        .selectExpr(
            "*",
            "place + 1L as record_no",
            "nvl(array_size(map_keys(record.values)), 0L) as rows_lost",
            "nvl(map_contains_key(record.values, 'load'), false) as has_load",
        )
        .select(*schemas.DROPPED_RECORDS)
        .distinct()
    )


def check_payload_schema(
    parsed: DataFrame, expected_version: str = EXPECTED_SCHEMA_VERSION
) -> DataFrame:
    """Return warnings for payloads with an unexpected schema version or from a deprecated endpoint."""
    warnings = F.array(
        F.when(~F.col("schema_version").eqNullSafe(expected_version), "schema_version"),
        F.when(F.col("is_deprecated"), "deprecated"),
    )
    return (
        parsed.filter("is_json_object")
        .withColumn("warning", F.explode(F.array_compact(warnings)))
        .select(*schemas.SCHEMA_WARNINGS)
        .distinct()
    )


def fingerprint_payloads(parsed: DataFrame) -> DataFrame:
    """Return the content hash of each payload that is a JSON object."""
    return (
        parsed.filter("is_json_object")
        .select("payload_id", "payload_sha256")
        .distinct()
    )


def mark_duplicate_content(fingerprints: DataFrame) -> DataFrame:
    """Annotate each payload with the lowest ID and the count of all payloads sharing its content hash."""
    hash_stats = fingerprints.groupBy("payload_sha256").agg(
        F.min("payload_id").alias("first_payload_id"),
        F.count("*").alias("same_content"),
    )
    return fingerprints.join(hash_stats, "payload_sha256").select(
        "payload_id", "payload_sha256", "first_payload_id", "same_content"
    )


def summarize_payloads(parsed: DataFrame) -> DataFrame:
    """Add each payload's ingestion status, row count and time range without flattening it."""
    loadable_records = "filter(records, r -> reason is null and r.timestamp is not null and size(r.values) > 0)"
    return (
        parsed.withColumn("loadable", F.expr(loadable_records))
        .selectExpr(
            "*",
            "nvl(aggregate(loadable, 0L, (total, r) -> total + size(r.values)), 0) as rows_stored",
            "array_min(loadable.ts_utc) as first_ts",
            "array_max(loadable.ts_utc) as last_ts",
        )
        .withColumn(
            "status",
            F.expr("nvl2(reason, 'rejected', if(rows_stored = 0, 'empty', 'loaded'))"),
        )
        .drop("loadable")
    )


def sample_rows(
    df: DataFrame, keys: Sequence[str], sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a preview of the first ``sample_size`` raw rows per key, actuals first, numbered in ``row_no``."""
    return top_n_per_key(df, keys, SAMPLE_ORDER, sample_size, "row_no")


def profile_batch(batch: DataFrame) -> DataFrame:
    """Profile a batch of raw rows per feed: row, null and series counts, units and time range."""
    series_stats = batch.groupBy(*FEED_KEY, "series_id", "unit").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("value")).alias("null_values"),
        F.min("ts_utc").alias("first_ts"),
        F.max("ts_utc").alias("last_ts"),
    )
    return series_stats.groupBy(*FEED_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.expr("sum(if(series_id = 'load', row_count, 0)) as load_rows"),
        F.sum("null_values").alias("null_values"),
        F.count_distinct("series_id").alias("series_count"),
        F.sort_array(F.collect_set("unit")).alias("units"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def catalog_series(batch: DataFrame, observations: DataFrame) -> DataFrame:
    """List the series, names and units in a batch, flagging series and units not yet in the raw table."""
    catalog = batch.groupBy("source", "series_id", "series_name", "unit").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("country").alias("countries"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )
    # Wrap the unit in a struct so that nulls are collected and compared like any other value.
    known_series = (
        observations.select("source", "series_id", "unit")
        .distinct()
        .groupBy("source", "series_id")
        .agg(F.collect_list(F.struct("unit")).alias("known_units"))
    )
    return catalog.join(known_series, ["source", "series_id"], "left").selectExpr(
        *catalog.columns,
        "known_units is null as is_new_series",
        "not nvl(array_contains(known_units, struct(unit)), false) as is_new_unit",
    )
