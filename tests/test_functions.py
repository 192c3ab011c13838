from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stopledger.functions import csv_text, geo, log_lines, metrics, text, times
from stopledger.functions.codes import has_code_format, normalize_code
from tests import by_hand
from tests.support import create_df, setting

NUMBER_LIKE_STRINGS = st.text("0123456789+-.eE \xa0x_", max_size=22)


def evaluate(spark, expression, values, schema="x string"):
    """Evaluate a column expression and return a dict mapping each input value to its result."""
    values = list(values)
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return dict(
        zip(
            values,
            (
                row[0]
                for row in create_df(spark, rows, schema).select(expression).collect()
            ),
        )
    )


def test_normalize_code(spark):
    variants = [
        "742",
        "00742",
        " 742 ",
        "742.0",
        "742.9",
        "74.2e1",
        "+742",
        "\u3000742\t",
        "000742",
    ]
    invalid = [
        None,
        "",
        "nan",
        "None",
        "inf",
        "12d",
        "12f",
        "0x1p3",
        "1_000",
        "1e30",
        "1e400",
        ".",
        "７４２",
    ]
    cases = dict.fromkeys(variants, "00742")
    cases |= {
        "1e3": "01000",
        "123456": "123456",
        "-12": "-0012",
        "-123456": "-123456",
        "0": "00000",
        "-0.5": "00000",
    }
    cases |= dict.fromkeys(invalid)
    cases |= {
        "9223372036854775807": None,
        "-9223372036854775808": None,
        "9007199254740993": "9007199254740992",
    }
    assert evaluate(spark, normalize_code("x"), cases) == cases


def test_normalize_code_supports_numeric_input_and_custom_width(spark):
    numeric_cases = {742.0: "00742", 12345678.0: "12345678"}
    width_cases = {"7": "007", "00742": "742", "0007": "007"}
    assert (
        evaluate(spark, normalize_code("x"), numeric_cases, "x double") == numeric_cases
    )
    assert evaluate(spark, normalize_code("x", width=3), width_cases) == width_cases


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        NUMBER_LIKE_STRINGS | st.floats().map(repr) | st.integers().map(str),
        min_size=50,
    )
)
def test_normalize_code_matches_python_reference_and_is_idempotent(spark, codes):
    normalized_once_and_twice = F.array(
        normalize_code("x"), normalize_code(normalize_code("x"))
    )
    assert evaluate(spark, normalized_once_and_twice, codes) == {
        code: [by_hand.normal(code)] * 2 for code in codes
    }


def test_code_format_is_exactly_five_ascii_digits(spark):
    cases = {
        "00742": True,
        "742": False,
        "123456": False,
        "00742\n": False,
        "００７４２": False,
        "": False,
    }
    assert evaluate(spark, has_code_format("x"), cases) == cases


def test_strip_removes_only_unicode_whitespace(spark):
    padded = [
        f"{chr(code_point)}a b{chr(code_point)}" for code_point in range(1, 0x3100)
    ]
    assert evaluate(spark, text.strip("x"), padded) == {
        value: by_hand.strip(value) for value in padded
    }
    non_whitespace_cases = {by_hand.WHITESPACE + "\u200b\x1f": "\u200b\x1f"}
    assert (
        evaluate(spark, text.remove_whitespace("x"), non_whitespace_cases)
        == non_whitespace_cases
    )


def test_split_comma_list_deduplicates_preserving_order(spark):
    cases = {
        "97, 97, 97e, 97E,97e": ["97", "97e", "97E"],
        " ,\xa0,": [],
        "": [],
        None: None,
    }
    assert evaluate(spark, text.split_comma_list("x"), cases) == cases


def test_health_status_uses_unrounded_ratio(spark):
    cases = {
        (19, 20): "good",
        (949, 1000): "warning",
        (4, 5): "warning",
        (799, 1000): "danger",
        (0, 0): "danger",
    }
    assert (
        evaluate(spark, metrics.health_status("a", "b"), cases, "a bigint, b bigint")
        == cases
    )


def test_format_progress_rounds_half_up(spark):
    cases = {
        (20, 34): "20/34 (58.8%)",
        (1, 16): "1/16 (6.3%)",
        (0, 0): "0/0 (0.0%)",
        (23, 2000): "23/2000 (1.2%)",
    }
    assert (
        evaluate(spark, metrics.format_progress("a", "b"), cases, "a bigint, b bigint")
        == cases
    )


def test_format_signed_count(spark):
    cases = {1204: "+1,204", -3: "-3", 0: "+0", None: None}
    assert evaluate(spark, metrics.format_signed_count("x"), cases, "x bigint") == cases


def test_distance_between_coordinates(spark):
    distance = geo.distance_m(F.lit(0.0), F.lit(179.5), F.col("lat"), F.col("lon"))
    actual = evaluate(
        spark,
        distance,
        [(0.0, -179.5), (0.0, -0.5), (90.0, 0.0)],
        "lat double, lon double",
    )
    assert list(actual.values()) == pytest.approx(
        [111_194.9266, 20_015_086.796, 10_007_543.398]
    )


def test_time_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    seconds_since_midnight = times.seconds_between(F.lit(date(2024, 3, 10)), "x")
    conversions = F.struct(
        times.format_run_timestamp("x"),
        times.epoch_seconds("x"),
        seconds_since_midnight,
    )
    with setting(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = evaluate(spark, conversions, [dst_gap_time], "x timestamp_ntz")
    assert actual[dst_gap_time] == ("20240310_023000", 1_710_037_800, 9_000.0)


def test_parse_log_line_preserves_separators_in_message(spark):
    line = "2024-01-02 03:04:05,678 - job - INFO - Saved a - b\r"
    fields = log_lines.parse_log_line(F.col("x"))
    actual = evaluate(
        spark,
        F.struct(
            *(fields[name] for name in ("logged_at", "logger", "level", "message"))
        ),
        [line],
    )
    assert actual[line] == (
        datetime(2024, 1, 2, 3, 4, 5, 678_000),
        "job",
        "INFO",
        "Saved a - b",
    )


def test_csv_parsing_handles_very_long_fields_and_unescaped_quotes(spark):
    long_text = 'a,"\n' * 200_000
    content = (
        '5" pipe,b\\\r\n\r\n"'
        + long_text.replace('"', '""')
        + '",'
        + "y" * 500_000
        + "\n"
        + "," * 50_000
    )
    records = F.transform(csv_text.split_csv_records("x"), csv_text.csv_fields)
    values = F.transform(
        records, lambda fields: F.transform(fields, csv_text.csv_value)
    )
    expected = [['5" pipe', "b\\"], [long_text, "y" * 500_000], [None] * 50_001]
    assert evaluate(spark, values, [content])[content] == expected
