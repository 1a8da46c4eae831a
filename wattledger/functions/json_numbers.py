"""Canonical formatting of JSON numbers, so that equal content produces the same hash."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a string literal, a number, or a run of other characters.
TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|-?\d[\d.eE+-]*+|[^"\d-]++'
NUMBER_PATTERN = r"\A(-?)(\d+)\.?(\d*)(?:[eE]([+-]?\d+))?\z"
# Spark parses numbers as exact decimals and formats them consistently, unless they have an exponent or too many digits.
PARSED_AS_DOUBLE_PATTERN = r"\d(?:[eE]|\d{19})"


def normalize_json_numbers(json: Column) -> Column:
    """Rewrite numbers as plain decimals without redundant zeros, clamping overflows to the finite double range."""
    return F.array_join(
        F.transform(
            F.regexp_extract_all(json, F.lit(TOKEN_PATTERN), 0), _to_plain_decimal
        ),
        "",
    )


def _to_plain_decimal(token: Column) -> Column:
    sign, integer, fraction, exponent = (
        F.regexp_extract(token, NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.concat(integer, fraction)
    point_pos = F.length(integer) + F.zeroifnull(exponent.try_cast("int"))
    padded = F.concat(
        F.repeat(F.lit("0"), 1 - point_pos),
        digits,
        F.repeat(F.lit("0"), point_pos - F.length(digits)),
    )
    decimal_str = F.overlay(padded, F.lit("."), F.greatest(point_pos, F.lit(1)) + 1, 0)
    magnitude = F.abs(token.try_cast("double"))
    return (
        F.when(~token.rlike(NUMBER_PATTERN), token)
        .when(magnitude == 0, "0")
        .when(magnitude == math.inf, F.concat(sign, F.lit(repr(sys.float_info.max))))
        .otherwise(
            F.concat(sign, F.regexp_replace(decimal_str, r"\A0+(?=\d)|\.?0*\z", ""))
        )
    )
