"""Queries that collect, iterate or fit models must return an empty result on empty input instead of failing."""

import pytest

from wattledger.plans import quality


def test_all_quality_checks_pass_on_empty_input(spark, empty):
    assert [
        check.status for check in quality.quality_suite(spark, empty.folder).collect()
    ] == ["pass"] * 20
