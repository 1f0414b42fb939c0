"""Check parsers, missing-value detection and exact ratios against values computed by hand or in Python.

The malformed strings are synthetic test data.
"""

import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from pledgelens.functions.geo import distance_km, rounded_point_key
from pledgelens.functions.numeric import percent, rounded_ratio
from pledgelens.functions.parsing import parse_date, parse_decimal, parse_double
from pledgelens.functions.sql import is_one_of, literal
from pledgelens.functions.text import is_missing
from pledgelens.operators.reshape import create_literal_df


def evaluate(spark, expression: str, values, sql_type: str = "STRING") -> list:
    """Evaluate the expression over column ``v`` in Spark tasks, avoiding constant folding by the optimizer."""
    df = create_literal_df(
        spark, {"n": "INT", "v": sql_type}, list(enumerate(values))
    ).repartition(2)
    return [
        row[1]
        for row in sorted(
            df.selectExpr("n", expression).collect(), key=lambda row: row[0]
        )
    ]


def assert_evaluates_to(spark, expression: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_parse_date(spark):
    valid = {
        "2026-3-5": date(2026, 3, 5),
        " 2024-02-29\t": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
    }
    invalid = [
        "2026-03",
        "2026-02-30",
        "20260305",
        "2026-03-05 00:00",
        "2026-03-05T",
        "26-03-05",
        "0000-01-01",
        "",
        None,
    ]
    assert_evaluates_to(spark, parse_date("v"), valid | dict.fromkeys(invalid))


def test_parse_decimal(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1.00",
        "+7.": "7",
        ".5": "0.5",
        "1.5e+3": "1500",
        "　 12\n": "12",
        "9999.994": "9999.99",
        "1e-99999999999": "0",
        "0e99999": "0",
        "1E000002": "100",
    }
    invalid = [
        "9999.995",
        "1e99999999999",
        "12,5",
        "7d",
        "NaN",
        "Infinity",
        "1 2",
        ".",
        "e5",
        "١٢",
        "\x011",
        "",
        None,
    ]
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_evaluates_to(spark, parse_decimal("v", 6, 2), cases)


def test_parse_double(spark):
    valid = {"9.12345678": 9.12345678, " -8.4E1": -84.0, "1e300": 1e300, "1e-999": 0.0}
    assert_evaluates_to(
        spark,
        parse_double("v"),
        valid | dict.fromkeys(["1e999", "-1e999", "1f", "0x1p3", "inf", None]),
    )


def test_is_missing(spark):
    missing = [None, "", " \t", " N/A ", "n/a", "NA", "null", "NULL", " -\r\n", "\x85"]
    present = ["N/a", "none", "--", "N/A N/A", "​", "\x1f", "0", "-1", "nul", "Á"]
    assert_evaluates_to(
        spark,
        is_missing("v"),
        dict.fromkeys(missing, True) | dict.fromkeys(present, False),
    )


def test_point_key_uses_decimal_rounding(spark):
    equivalent_latitudes = ["9.0000005", "9.000001", "9.0000014999", "+9000001e-6"]
    keys = evaluate(
        spark,
        rounded_point_key("v", "'-0.0000004'", 6),
        [*equivalent_latitudes, "9.0000015", "1e40", "north"],
    )
    assert set(keys[:4]) == {"9.000001, 0.000000"}
    assert len(set(keys)) == 4 and keys[-2] is not None and keys[-1] is None


def test_distance_km(spark):
    equator_to_pole_km, null_distance = evaluate(
        spark, distance_km("0D", "0D", "v", "0D"), [90.0, None], "DOUBLE"
    )
    assert (
        math.isclose(equator_to_pole_km, 12742 * math.pi / 4) and null_distance is None
    )


def test_percent_rounds_half_up(spark):
    percentages = evaluate(
        spark, percent("v", "4000"), [3963, 3795, 3977, 2421], "BIGINT"
    )
    assert percentages == [
        Decimal(text) for text in ("99.08", "94.88", "99.43", "60.53")
    ]


def test_rounded_ratio_avoids_double_rounding(spark):
    ratios = evaluate(
        spark,
        rounded_ratio("v", "10000000000000000", 24, 4),
        ["499999999999.99", "500000000000"],
        "DECIMAL(38, 2)",
    )
    assert ratios == [Decimal("0"), Decimal("0.0001")]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.integers(-(10**20), 10**20), min_size=1, max_size=40),
    st.integers(1, 10**18),
)
def test_rounded_ratio_matches_exact_arithmetic(spark, numerators, denominator):
    def compute_expected(numerator: int) -> Decimal:
        units = math.floor(
            abs(Fraction(numerator, denominator)) * 10**4 + Fraction(1, 2)
        )
        return (
            Decimal(units if numerator >= 0 else -units)
            .scaleb(-4)
            .quantize(Decimal("0.0001"), ROUND_HALF_UP)
        )

    assert evaluate(
        spark, rounded_ratio("v", str(denominator), 38, 4), numerators, "DECIMAL(38, 0)"
    ) == list(map(compute_expected, numerators))


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.sampled_from(["${spark.app.name}", "\\'", "\\u0041", "\\%"]),
        min_size=1,
        max_size=20,
    )
)
def test_string_literals_round_trip(spark, strings):
    assert evaluate(spark, "v", strings) == strings


def test_is_one_of_never_returns_null(spark):
    assert evaluate(spark, is_one_of("v", ["a"]), ["a", "b", None]) == [
        True,
        False,
        False,
    ]
    assert evaluate(spark, is_one_of("v", ["a", None]), ["a", "b", None]) == [
        True,
        False,
        True,
    ]
    assert evaluate(spark, is_one_of("v", []), ["a", None]) == [False, False]
    assert literal(None) == "NULL"
