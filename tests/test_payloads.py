"""Tests for payload parsing and flattening. All response bodies are synthetic."""

import json
import math

import pytest
from tests.support import (
    utc_datetime,
    create_df,
    make_observation,
    make_response,
    collect_sorted_tuples,
)
from wattledger.operators import payloads
from wattledger.schemas import FEED_PAYLOADS, OBSERVATIONS

NOON = "2025-01-06T12:00:00+01:00"


def make_body_with_record(**record) -> dict:
    return {"data": [{"timestamp": NOON, "values": {"load": 1}}, record]}


def make_body_with_value(value) -> dict:
    return make_body_with_record(timestamp=NOON, values={"load": value})


def parse_bodies(spark, bodies):
    rows = [make_response(payload_id, body) for payload_id, body in enumerate(bodies)]
    return payloads.parse_payloads(create_df(spark, rows, FEED_PAYLOADS))


# Synthetic bodies, most deliberately malformed, keyed by expected rejection reason (None if valid).
RESPONSE_BODY_CASES = {
    "bad_body": [
        None,
        "",
        "<html>Bad gateway</html>",
        "[]",
        "null",
        '"{}"',
        '{"data": [',
        "{} trailing",
        "{}{}",
        "{},{}",
        "{}]",
        "{'data': []}",
        '{"data": [],}',
        '{"unit": NaN}',
        {"data": {}},
        {"data": "[]"},
        {"data": [None]},
        {"data": [3]},
        {"series": {}},
        {"series": ["load"]},
        {"series": [None]},
        {"interval_minutes": "15"},
        {"interval_minutes": 7.5},
        {"interval_minutes": True},
        make_body_with_record(timestamp="never", values=[1]),
        make_body_with_record(values="none"),
    ],
    "bad_timestamp": [
        make_body_with_record(timestamp=""),
        make_body_with_record(timestamp=1736164800),
        make_body_with_record(timestamp={"at": NOON}),
        make_body_with_record(timestamp="2025-02-30T00:00", values={"load": "n/a"}),
    ],
    "bad_value": [
        make_body_with_value(value)
        for value in (
            "",
            " 1",
            "1\n",
            "+1",
            "01",
            ".5",
            "1,5",
            "NaN",
            "Infinity",
            True,
            [1],
            {},
        )
    ],
    None: [
        {},
        " \n{} ",
        {"data": None, "series": None, "interval_minutes": None},
        {"data": [], "series": [{}], "schema_version": "9", "brand_new": [1]},
        make_body_with_record(),
        make_body_with_record(timestamp=None, values={"load": "n/a"}),
        make_body_with_record(timestamp=NOON, values=None),
        json.dumps(make_body_with_value(123) | {"note": "Infinity"}).replace(
            "123", "1e999"
        ),
        *(
            make_body_with_value(value)
            for value in (None, "-1.5e3", "0", 1e-9, 1e30, 10**30)
        ),
    ],
}


def test_rejects_bodies_with_first_applicable_reason(spark):
    cases = [
        (body, reason)
        for reason, bodies in RESPONSE_BODY_CASES.items()
        for body in bodies
    ]
    results = collect_sorted_tuples(
        parse_bodies(spark, [body for body, _ in cases]), "payload_id", "reason"
    )
    assert [(cases[payload_id][0], reason) for payload_id, reason in results] == cases


def test_flatten_preserves_nulls_and_parses_quoted_numbers(spark):
    values = '{"a": null, "b": "1.5", "c": 0.1, "d": 1e999, "e.f": -3}'
    body = f'{{"data": [{{"timestamp": "{NOON}", "values": {values}}}, {{"values": {values}}}]}}'
    flattened_df = payloads.flatten_payloads(parse_bodies(spark, [body]))
    assert collect_sorted_tuples(flattened_df, "series_id", "value") == [
        ("a", None),
        ("b", 1.5),
        ("c", 0.1),
        ("d", math.inf),
        ("e.f", -3.0),
    ]
    assert set(collect_sorted_tuples(flattened_df, "ts_utc", "ts_local")) == {
        (utc_datetime("2025-01-06T11:00"), NOON)
    }


def test_series_metadata_uses_last_declaration_and_falls_back_to_response_unit(spark):
    series = [
        {"id": "share", "name": "Share", "unit": "%"},
        {"id": "plain", "name": "Plain"},
        {"id": "unitless", "unit": None},
        {"id": "twice", "name": "Old", "unit": "GW"},
        {"id": "twice", "name": "New"},
    ]
    values = dict.fromkeys(["share", "plain", "unitless", "twice", "undeclared"], 1)
    body = {
        "unit": "MW",
        "series": series,
        "data": [{"timestamp": NOON, "values": values}],
    }
    assert collect_sorted_tuples(
        payloads.flatten_payloads(parse_bodies(spark, [body])),
        "series_id",
        "series_name",
        "unit",
    ) == [
        ("plain", "Plain", "MW"),
        ("share", "Share", "%"),
        ("twice", "New", "MW"),
        ("undeclared", None, "MW"),
        ("unitless", None, None),
    ]


def test_digest_ignores_formatting_but_detects_content_changes(spark):
    equivalent_bodies = [
        '{"a":{"x":1.5,"y":"é"},"b":[1,2]}',
        ' { "b": [1, 2],\n "a": {"y": "\\u00e9", "x": 1.50} }',
    ]
    distinct_bodies = [
        '{"a":{"x":1.5,"y":"é"},"b":[2,1]}',
        '{"a":{"x":"1.5","y":"é"},"b":[1,2]}',
        '{"a":{"x":1.5,"y":"É"},"b":[1,2]}',
        '{"a":{"x":1.5,"y":"é"},"b":[1,2],"c":null}',
    ]
    groups_df = payloads.mark_duplicate_content(
        payloads.fingerprint_payloads(
            parse_bodies(spark, [*equivalent_bodies, *distinct_bodies, "[]"])
        )
    )
    assert collect_sorted_tuples(
        groups_df, "payload_id", "first_payload_id", "same_content"
    ) == [
        (0, 0, 2),
        (1, 0, 2),
        *((payload_id, payload_id, 1) for payload_id in range(2, 6)),
    ]


def test_digest_ignores_numeric_notation(spark):
    literal_groups = [
        ["0.00001", "1e-05", "100E-7"],
        ["50000.0", "5.0e4", "0.05e+6", f"50000.{'0' * 40}"],
        ["-12.5", "-1.25e1"],
        ["0.0", "0e9", "1e-999"],
        ["1e-60", f"0.{'0' * 59}1"],
        ["1e999"],
        ["-1e999"],
        ['"Infinity"'],
        ['"1e-05"', '"1\\u0065-05"'],
        ['"\\" 1e1"'],
        ['"\\" 10"'],
    ]
    bodies = [
        f'{{"v": [true, {literal}], "a": 1.50}}'
        for literals in literal_groups
        for literal in literals
    ]
    groups_df = payloads.mark_duplicate_content(
        payloads.fingerprint_payloads(parse_bodies(spark, bodies))
    )
    expected_first_ids = [
        sum(map(len, literal_groups[:index]))
        for index, literals in enumerate(literal_groups)
        for _ in literals
    ]
    assert collect_sorted_tuples(groups_df, "payload_id", "first_payload_id") == list(
        enumerate(expected_first_ids)
    )


def test_warns_on_unexpected_schema_versions_and_deprecated_endpoints(spark):
    bodies = [
        {"schema_version": "2.0", "deprecated": "true"},
        {"schema_version": 2.0},
        {"schema_version": "1.0", "data": 5},
        {"deprecated": True},
        "<html>",
    ]
    warnings_df = payloads.check_payload_schema(parse_bodies(spark, bodies))
    assert collect_sorted_tuples(
        warnings_df, "payload_id", "warning", "schema_version"
    ) == [
        (2, "schema_version", "1.0"),
        (3, "deprecated", None),
        (3, "schema_version", None),
    ]


def test_null_in_required_column_fails_load(spark, warehouse):
    raw_df = payloads.enforce_raw_schema(
        create_df(spark, [make_observation(), make_observation(source=None)])
    )
    with pytest.raises(Exception, match="required column source is null"):
        warehouse.raw.append(raw_df)
    assert warehouse.raw.read().isEmpty()
