"""Tests for the column functions: exact arithmetic, UTC date handling and JSON parsing."""

from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, parse_json, struct

from stakescope.functions import amounts, dates, json_values
from stakescope.operators.staging import stage_prices
from stakescope.sources import schemas
from tests.rows import at, frame

LONG_STRATEGY = st.integers(-(2**63), 2**63 - 1)
FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def evaluate_expression(spark, expression, values, data_type):
    df = frame(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(col("x"))).collect()]


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(LONG_STRATEGY, LONG_STRATEGY), min_size=50))
def test_rounded_ratio_matches_exact_fraction_rounding(spark, pairs):
    ties = [(n, d) for n in range(-30, 31) for d in (200, -200, 0)]
    near_ties = [(5 * 10**15 + offset, 10**18) for offset in (-1, 1)]
    numerator, denominator = col("n"), col("d")
    rounded_df = frame(spark, pairs + ties + near_ties, "n bigint, d bigint").select(
        "*",
        amounts.rounded_ratio(numerator, denominator, 2),
        amounts.rounded_ratio(numerator, denominator, 2, half_even=True),
    )
    for n, d, half_up, half_even in rounded_df.collect():
        if d == 0:
            assert half_up is None and half_even is None
            continue
        cents = Fraction(100 * n, d)
        signed_half = Fraction(1 if cents > 0 else -1, 2)
        assert half_up == pytest.approx(int(cents + signed_half) / 100, rel=1e-15)
        assert half_even == pytest.approx(round(cents) / 100, rel=1e-15)


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(LONG_STRATEGY | st.none(), min_size=20))
def test_exact_sum_does_not_overflow_beyond_64_bits(spark, values):
    values = values + [2**63 - 1] * 3 + [-(2**63), -1]
    df = frame(spark, [(value,) for value in values], "x bigint")
    assert df.agg(amounts.exact_sum("x")).first()[0] == sum(filter(None, values))


def test_exact_sum_of_only_nulls_is_null(spark):
    assert evaluate_expression(spark, amounts.exact_sum, [None], "bigint") == [None]


def test_dates_and_times_are_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        "1969-12-31T23:59:59.999999",
        "2026-01-01T00:00:00.000000",
        "2026-03-08T02:30:00.000007",
        "2026-11-01T09:30:00.500000",
    ]

    def to_utc_formats(timestamp):
        day = dates.utc_date(timestamp).cast("string")
        return array(dates.utc_text(timestamp), day, dates.utc_month(timestamp))

    actual = evaluate_expression(
        spark, to_utc_formats, map(at, timestamps), "timestamp"
    )
    assert actual == [[text, text[:10], text[:7]] for text in timestamps]


def test_epoch_calendar(spark):
    start_dates = evaluate_expression(
        spark, dates.epoch_date, range(947, 952), "bigint"
    )
    assert [f"{day:%m-%d}" for day in start_dates] == [
        "03-26",
        "03-28",
        "03-31",
        "04-02",
        "04-05",
    ]
    assert dates.epoch_start(949) == at("2026-03-30T12:00")
    timestamps = [at("2026-03-30T11:59:59.9"), at("2026-03-30T12:00")]
    assert evaluate_expression(spark, dates.epoch_of, timestamps, "timestamp") == [
        948,
        949,
    ]
    assert dates.next_month(date(2025, 12, 31)) == date(2026, 1, 1)


def test_parse_object_accepts_only_a_single_complete_json_object(spark):
    # The malformed bodies are synthetic test data.
    valid = ["{}", ' {\n "a": "北" }\r\n']
    invalid = [
        None,
        "",
        "[]",
        "3",
        '"{}"',
        "{} x",
        "{}{}",
        "{},1",
        "{}]",
        "{},{}",
        "{'a': 1}",
    ]
    invalid += ['{"a": NaN}', '{"a": 01}', '{"a": 1,}', '{"a": [']
    actual = evaluate_expression(
        spark,
        lambda x: json_values.parse_object(x).isNotNull(),
        valid + invalid,
        "string",
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_json_extractors_return_null_on_type_mismatch(spark):
    extractors = [
        json_values.json_integer,
        json_values.json_number,
        json_values.json_text,
        json_values.json_boolean,
        json_values.json_list_text,
    ]
    expected = {
        "7": (7, 7, None, None, None),
        "7.0": (None, 7, None, None, None),
        "1e2": (None, 100, None, None, None),
        '"7"': (None, None, "7", None, None),
        "true": (None, None, None, True, None),
        '"[1]"': (None, None, "[1]", None, None),
        "[[1,2],\n [3]]": (None, None, None, None, "[[1, 2], [3]]"),
        "null": (None, None, None, None, None),
    }

    def extract_all(text):
        return struct(*[extract(parse_json(text)) for extract in extractors])

    assert evaluate_expression(spark, extract_all, expected, "string") == list(
        expected.values()
    )


@pytest.mark.parametrize("text", ["2026-02-30", "2026-3-1", "2026", "soon"])
def test_invalid_price_date_raises_with_ansi_mode_disabled(spark, configure, text):
    configure({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(Exception, match="Not a valid price date"):
        stage_prices(frame(spark, [(text, 1.0)], schemas.PRICES_SCHEMA)).collect()
