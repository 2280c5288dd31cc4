import math
from datetime import date

import pytest
from brute_force import NORMAL, student_t_p_value
from pyspark.sql import functions as F
from support import at, collect_column, table

from wickline.functions import json_values, numbers, text, times
from wickline.functions.distributions import normal_cdf, normal_quantile
from wickline.models.linear import student_p_value


def evaluate_expression(spark, data_type, inputs, expression):
    df = table(spark, f"id int, x {data_type}", enumerate(inputs))
    return collect_column(df.withColumn("result", expression), "result", "id")


def check(spark, data_type, expression, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, data_type, cases, expression)))
        == cases
    )


def test_parses_only_finite_decimal_strings(spark):
    invalid_cases = dict.fromkeys(
        ["NaN", "inf", "1e999", "1.5d", "0x1p3", "n/a", "", "1\n", None]
    )
    check(
        spark,
        "string",
        numbers.parse_double("x"),
        {"1.5": 1.5, "-2e-3": -0.002, ".5": 0.5, "+7.": 7.0, **invalid_cases},
    )
    check(
        spark,
        "string",
        numbers.parse_int("x"),
        {"12": 12, "-3": -3, "12.0": None, "2147483648": None},
    )


def test_valid_prices_are_finite_and_positive(spark):
    check(
        spark,
        "double",
        numbers.is_valid_price("x"),
        {1e-9: True, 0.0: False, -1.0: False, math.inf: False, math.nan: False},
    )


def test_has_min_distinct_is_exact_at_threshold(spark):
    df = spark.range(50_000).selectExpr(
        "double(id % 19) AS few", "double(id % 20) AS enough", "double(id) AS many"
    )
    assert tuple(
        df.agg(*(numbers.has_min_distinct(name, 20) for name in df.columns)).first()
    ) == (False, True, True)


def test_parses_only_supported_timestamp_formats(spark):
    midnight = at("2024-02-29")
    morning = at("2024-02-29 10:15")
    valid_cases = {
        "2024-02-29": midnight,
        "29-02-2024": midnight,
        "2024-02-29 10:15:00": morning,
        "2024-02-29T10:15:00": morning,
    }
    invalid_inputs = [
        "2023-02-29",
        "31-09-2024",
        "2024-2-9",
        "2024-02-29 24:00:00",
        "2024-02-29 10:15",
        " 2024-02-29",
        "0000-01-01",
        "",
    ]
    check(
        spark,
        "string",
        times.parse_time("x"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )
    check(
        spark,
        "string",
        times.parse_epoch("x"),
        {"1704067200": at("2024-01-01"), "1704067200000": None, "-5": None},
    )


def test_timestamp_from_parts_returns_null_for_invalid_dates(spark):
    timestamp_expr = times.timestamp_from_parts(
        F.lit(2023), F.lit(2), "x", F.lit("07:05:09")
    )
    check(
        spark, "int", timestamp_expr, {3: at("2023-02-03 07:05:09"), 29: None, 0: None}
    )


def test_bucket_start_is_inclusive_and_handles_pre_epoch_timestamps(spark):
    cases = {
        "2024-01-01 00:14:59.999999": "2024-01-01",
        "2024-01-01 00:15": "2024-01-01 00:15",
        "1969-12-31 23:59": "1969-12-31 23:45",
    }
    check(
        spark,
        "timestamp",
        times.bucket_start("x"),
        {at(ts): at(start) for ts, start in cases.items()},
    )


def test_lookback_start():
    assert times.lookback_start(date(2024, 9, 23), hours=384) == at("2024-09-07")
    assert times.lookback_start("2024-02-29", years=3) == at("2021-02-28")


def test_month_starts_returns_each_month_in_range_once(spark):
    (months,) = evaluate_expression(
        spark, "int", [0], times.month_starts(date(2024, 1, 31), date(2024, 3, 1))
    )
    assert months == [date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)]


def test_string_parsing_and_lookup_helpers(spark):
    check(
        spark, "string", text.symbol_without_suffix("x"), {"Ab_2USD_15.csv": "Ab_2USD"}
    )
    check(
        spark,
        "string",
        text.symbol_before_underscore("x"),
        {"Oak30_15_2023.csv": "Oak30"},
    )
    check(
        spark,
        "string",
        text.partition_values("x"),
        {"lake/symbol=A/year=2024/f=1.parquet": [("symbol", "A"), ("year", "2024")]},
    )
    check(
        spark,
        "string",
        text.clean_comma_list("x", "sdk"),
        {"a, sdk==1,\r\nSdk,,b": "a,Sdk,,b", "sdk": "", None: ""},
    )
    check(
        spark,
        "string",
        text.lookup("x", {"Calm": 0, "Wild": 2}),
        {"Wild": 2, "wild": None, None: None},
    )


def test_distinguishes_json_numbers_from_numeric_strings(spark):
    element = json_values.parse_strict("x", "array<variant>")[0]
    invalid_cases = dict.fromkeys(
        ["[true]", "[null]", "[NaN]", "[1e999]", "[[1]]", "[1", "[1] x"]
    )
    check(
        spark,
        "string",
        json_values.as_number(element),
        {"[1.5]": 1.5, "[2e3]": 2000.0, '["1.5"]': None, **invalid_cases},
    )
    check(
        spark,
        "string",
        json_values.coerce_number(element),
        {"[1.5]": 1.5, '["1.5"]': 1.5, '["NaN"]': None, **invalid_cases},
    )
    check(
        spark,
        "string",
        json_values.as_number(element, "bigint"),
        {"[9007199254740993]": 2**53 + 1, "[4.0]": 4, "[4.5]": None},
    )


def test_normal_quantile_and_cdf_match_reference_in_centre_and_tails(spark):
    probabilities = [1e-15, 1e-6, 0.07, 0.3, 0.5, 0.9, 0.99, 1 - 1e-12]
    assert evaluate_expression(
        spark, "double", probabilities, normal_quantile("x")
    ) == pytest.approx(list(map(NORMAL.inv_cdf, probabilities)), rel=1e-13)
    z_scores = [-1e200, -9.0, -4.0, -0.3, 0.0, 1.0, 6.0, 50.0]
    assert evaluate_expression(
        spark, "double", z_scores, normal_cdf("x")
    ) == pytest.approx(list(map(NORMAL.cdf, z_scores)), abs=1e-14)


@pytest.mark.parametrize("freedom", [1, 5, 96, 20_000])
@pytest.mark.parametrize("t", [0.0, 0.01, -1.0, 1.8, 4.5])
def test_student_p_value(t, freedom):
    assert student_p_value(t, freedom) == pytest.approx(
        student_t_p_value(t, freedom), rel=1e-5
    )
