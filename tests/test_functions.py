"""Tests for the SQL expression helpers against plain Python equivalents."""

import csv
import math
import random
from datetime import date

import numpy as np
import pytest

from quotelens.config import AnalysisWindow
from quotelens.functions.calendar import month_start, quarter_label
from quotelens.functions.frames import aggregate, create_literal_table
from quotelens.functions.numeric import (
    clip,
    double,
    excess,
    finite,
    positive,
    round_half_even,
)
from quotelens.functions.parsing import (
    parse_csv_fields,
    parse_date,
    parse_double,
    parse_long,
)
from quotelens.functions.statistics import error_metrics, linear_fit_metrics
from tests.builders import evaluate_expression


def test_round_half_even_matches_numpy(spark):
    values = [thousandths / 1000 for thousandths in range(-3000, 3000)]
    assert (
        evaluate_expression(spark, round_half_even("x", 2), values, "double")
        == np.round(values, 2).tolist()
    )


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (clip("x", 0, 1), [None, 0.0, 0.0, 0.5, 1.0]),
        (clip("x", 0.01), [None, 0.01, 0.01, 0.5, 3.0]),
        (excess("x", 0.25), [None, 0.0, 0.0, 0.25, 2.75]),
        (positive("x"), [None, None, None, 0.5, 3.0]),
    ],
)
def test_bounding_expressions_preserve_nulls(spark, expression, expected):
    assert (
        evaluate_expression(spark, expression, [None, -2.0, 0.0, 0.5, 3.0], "double")
        == expected
    )


@pytest.mark.parametrize("guard", [finite, positive])
def test_non_finite_values_become_null(spark, guard):
    assert (
        evaluate_expression(
            spark, guard("x"), [math.nan, math.inf, -math.inf], "double"
        )
        == [None] * 3
    )


def test_double_literals_are_exact(spark):
    values = (0.1, -1e-300, 1 / 3, 5.0, math.inf, -math.inf)
    assert spark.range(1).selectExpr(*map(double, values)).first() == values


def test_parse_double_accepts_only_finite_decimals(spark):
    valid = {
        " 1.5 ": 1.5,
        ".5": 0.5,
        "5.": 5.0,
        "-0": 0.0,
        "+1.2E3": 1200.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "12,5",
        "14d",
        "1f",
        "93%",
        "1e999",
        "1e",
        "0x1p3",
    ]
    cases = valid | dict.fromkeys([*invalid, "1\n", "\t1", "1 2", "١"])
    assert evaluate_expression(spark, parse_double("x"), cases, "string") == list(
        cases.values()
    )


def test_parse_long_accepts_only_64_bit_integers(spark):
    cases = {
        "07": 7,
        " +12.0 ": 12,
        "5.": 5,
        "1.2e3": 1200,
        "1200e-2": 12,
        ".5e1": 5,
        "-0.0": 0,
        "0e999999999999": 0,
        "0" * 60 + "3." + "0" * 60: 3,
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
    }
    invalid = [
        "9223372036854775808",
        "9.3e18",
        "1e999999999",
        "1e-999999999",
        "12.5",
        "1201e-2",
    ]
    cases |= dict.fromkeys([*invalid, "12." + "0" * 50 + "1", "14d", "", None])
    assert evaluate_expression(spark, parse_long("x"), cases, "string") == list(
        cases.values()
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-30",
        "15/03/2022",
        "2022-3-15",
        "2022-03",
        "2022-03-15T",
        "0000-01-01",
        "",
    ]
    cases = {" 2024-02-29 ": date(2024, 2, 29)} | dict.fromkeys([*invalid, None])
    assert evaluate_expression(spark, parse_date("x"), cases, "string") == list(
        cases.values()
    )


def test_parse_csv_fields_handles_standard_quoting(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a ,"\\é', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(300)
    ]
    records.append(['"' * 20_000, "x," * 20_000, ""])
    lines = [
        ",".join(
            '"' + field.replace('"', '""') + '"' if set(field) & set(',"a') else field
            for field in record
        )
        for record in records
    ]
    assert list(csv.reader(lines)) == records
    assert evaluate_expression(spark, parse_csv_fields("x"), lines, "string") == records


def test_parse_csv_fields_returns_null_for_malformed_quoting(spark):
    lines = ['a,"b', 'a,b"c', '"a"b,c', 'a, "b"', '"a" ,b', '"', 'a,"b""']
    assert evaluate_expression(spark, parse_csv_fields("x"), lines, "string") == [
        None
    ] * len(lines)


def test_quarter_is_null_for_invalid_month_or_year(spark):
    by_month = evaluate_expression(
        spark, quarter_label(month_start("2022", "x")), [0, 4, 13, None], "bigint"
    )
    by_year = evaluate_expression(
        spark, quarter_label(month_start("x", "12")), [999, 1000, 2**40], "bigint"
    )
    assert by_month == [None, "2022Q2", None, None]
    assert by_year == [None, "1000Q4", None]


def test_analysis_window_computes_end_and_validates_start():
    assert AnalysisWindow().end == date(2024, 12, 1)
    assert AnalysisWindow(date(2020, 11, 1), 3).end == date(2021, 1, 1)
    with pytest.raises(ValueError, match="first of a month"):
        AnalysisWindow(date(2020, 11, 2))


def test_linear_fit_metrics_are_null_when_undefined(spark):
    groups = {
        "line": [(1.0, 3.0), (2.0, 5.0), (4.0, 9.0), (None, 50.0), (9.0, None)],
        "single": [(1.0, 2.0)],
        "constant x": [(0.1, float(y)) for y in range(30)],
        "constant y": [(float(x), 0.1) for x in range(30)],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    points_df = create_literal_table(
        spark, rows, "name string, x double, y double"
    ).repartition(7)
    fits = {
        row[0]: row[1:]
        for row in aggregate(
            points_df, ["name"], **linear_fit_metrics("x", "y")
        ).collect()
    }
    assert fits["line"] == pytest.approx((3, 1.0, 2.0, 1.0))
    assert fits["single"] == (1, None, None, None)
    assert fits["constant x"] == (30, None, None, None)
    assert fits["constant y"] == pytest.approx((30, None, 0.0, 0.1))


def test_error_metrics(spark):
    predictions_df = create_literal_table(
        spark, [(100.0, 110.0), (200.0, 180.0)], "actual double, guess double"
    )
    metrics = (
        aggregate(predictions_df, [], **error_metrics("actual", "guess"))
        .first()
        .asDict()
    )
    assert metrics == pytest.approx(
        {"mae": 15, "rmse": 250**0.5, "r2": 0.9, "mape_pct": 10}
    )
