import random
from datetime import date, datetime

from pyspark.sql.functions import col, lit

from chatledger.functions import times
from chatledger.functions.numbers import decimal_number, round_thousandths
from chatledger.functions.text import fold
from chatledger.schemas import REAL, TEXT, build_schema
from tests.compare import rows_of
from tests.made_up import make_df


def apply_to_values(spark, column_fn, values, data_type=TEXT):
    df = make_df(spark, [(value,) for value in values], build_schema(value=data_type))
    return dict(rows_of(df.select("value", column_fn(col("value")))))


def test_instant_parses_only_well_formed_timestamps(spark):
    well_formed = {
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-01T00:00:00.5Z": datetime(2024, 3, 1, 0, 0, 0, 500_000),
        "2024-03-01T00:00:00.999999999Z": datetime(2024, 3, 1, 0, 0, 0, 999_999),
        "9999-12-31T23:59:59Z": datetime(9999, 12, 31, 23, 59, 59),
    }
    malformed = [
        None,
        "",
        "2024",
        "2023-02-29T00:00:00Z",
        "2024-03-01T24:00:00Z",
        "2024-03-01T00:00:60Z",
        "2024-03-01T00:00:00",
        "2024-03-01 00:00:00Z",
        "2024-03-01T00:00:00.Z",
        "2024-03-01T00:00:00.1234567890Z",
        "2024-03-01T00:00:00+00:00",
        "2024-03-01T00:00:00Z\n",
        " 2024-03-01T00:00:00Z",
        "0000-01-01T00:00:00Z",
    ]
    expected = well_formed | dict.fromkeys(malformed)
    assert apply_to_values(spark, times.instant, expected) == expected


def test_calendar_units_ignore_the_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    timestamp = times.instant(lit("2024-03-10T23:59:59.9Z"))
    units_df = spark.range(1).select(
        times.utc_day(timestamp),
        times.utc_week_start(timestamp),
        times.utc_hour_label(timestamp),
    )
    assert rows_of(units_df) == [(date(2024, 3, 10), date(2024, 3, 4), "2024-03-10T23")]


def test_event_time_is_floored_to_whole_seconds(spark):
    expected = {
        "2024-03-10T12:00:00.999Z": datetime(2024, 3, 10, 12),
        "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59),
    }
    assert apply_to_values(spark, times.event_time, expected) == expected


def test_rounding_matches_python_round_including_decimal_ties(spark):
    rng = random.Random(0)
    values = [step / 2_000 for step in range(-8_001, 8_002)]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-8, 18) for _ in range(5_000)]
    values += [1e300, -1e300, 5e-324]
    rounded = apply_to_values(spark, round_thousandths, values, REAL)
    assert rounded == {value: round(value, 3) for value in values}
    assert "-0.0" not in map(repr, rounded.values())


def test_decimal_number_rejects_java_specific_formats(spark):
    valid = {"0.5": 0.5, " -1E-2\r": -0.01, "+3": 3.0, ".5": 0.5, "2.": 2.0}
    invalid = [
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1.0f",
        "1d",
        "0x1p3",
        "1 2",
        "1e",
        ".",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_to_values(spark, decimal_number, expected) == expected


def test_fold_normalizes_only_case_and_ascii_whitespace(spark):
    expected = {" A\t\r\n b ": "a b", "ÉÉ": "éé", "\u00a0a\u00a0": "\u00a0a\u00a0"}
    assert apply_to_values(spark, fold, expected) == expected
