"""Tests for column expressions against hand-checked values, Python arithmetic and Python's CSV writer."""

from __future__ import annotations

import csv
import io
import math
from decimal import Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from tests.comparison import assert_same_rows, collect_rows
from tests.shop import from_epoch
from tillhouse.functions.money import sum_amounts
from tillhouse.functions.numbers import ceil_div, floor_div, parse_metric_value
from tillhouse.functions.scores import round_run_metrics
from tillhouse.functions.text import parse_strict_json, split_csv_line, csv_unquote
from tillhouse.functions.times import epoch_seconds, time_bucket_index
from tillhouse.schemas import AMOUNT_TYPE, DOUBLE, LONG, TEXT, TIME, schema_of
from tillhouse.sources.inputs import create_inline_table

LARGEST_AMOUNT = Decimal("9999999999.99")
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, values, data_type=TEXT):
    df = create_inline_table(
        spark, [(value,) for value in values], schema_of(x=data_type)
    )
    return [value for (value,) in collect_rows(df.select(column_fn(col("x"))))]


@few_examples
@example(
    [LARGEST_AMOUNT, LARGEST_AMOUNT, Decimal("-0.01"), Decimal("0.29"), Decimal("1.15")]
)
@given(st.lists(st.decimals(-LARGEST_AMOUNT, LARGEST_AMOUNT, places=2), max_size=200))
def test_amounts_are_summed_exactly(spark, amounts):
    assert evaluate(spark, sum_amounts, amounts, AMOUNT_TYPE) == [sum(amounts)]


def test_sum_amounts_handles_total_cents_beyond_long_range(spark):
    count = 10_000_000
    assert (
        spark.range(count).select(sum_amounts(lit(LARGEST_AMOUNT))).first()[0]
        == count * LARGEST_AMOUNT
    )


def test_integer_division_of_negative_and_large_numbers(spark):
    values = [-31, -30, -1, 0, 1, 30, 2**62 + 1]
    assert evaluate(spark, lambda x: floor_div(x, 30), values, LONG) == [
        value // 30 for value in values
    ]
    assert evaluate(spark, lambda x: ceil_div(x, 30), values, LONG) == [
        -(-value // 30) for value in values
    ]


def test_timestamps_convert_to_epoch_seconds_and_bucket_indexes(spark):
    assert evaluate(
        spark, epoch_seconds, [from_epoch(-0.5), from_epoch(90.25)], TIME
    ) == [-0.5, 90.25]
    assert evaluate(
        spark,
        lambda x: time_bucket_index(x, 60),
        [from_epoch(-0.5), from_epoch(59.9), from_epoch(60)],
        TIME,
    ) == [-1, 0, 1]


def test_parse_metric_value(spark):
    cases = {
        "12.5": 12.5,
        "1e-3": 0.001,
        "+Inf": math.inf,
        "-Inf": -math.inf,
        "NaN": math.nan,
    }
    cases |= dict.fromkeys(["", "Infinity", "nan", " 1", "1\n", "1d", "0x10"])
    assert_same_rows(
        zip(cases, evaluate(spark, parse_metric_value, cases)), cases.items()
    )


def test_run_metrics_round_half_to_even(spark):
    rounded_columns = round_run_metrics()
    run_df = create_inline_table(
        spark,
        [(12.25, 12.75, 0.0625, 1 / 3)],
        schema_of(**dict.fromkeys(rounded_columns, DOUBLE)),
    )
    assert collect_rows(run_df.withColumns(rounded_columns)) == [
        (12.2, 12.8, 0.062, 0.33333)
    ]


@few_examples
@given(
    st.lists(
        st.lists(st.text('a,"\\ é\U0001f600', max_size=6), min_size=1, max_size=5),
        min_size=20,
        max_size=50,
    )
)
def test_csv_lines_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert (
        evaluate(
            spark,
            lambda x: transform(split_csv_line(x), csv_unquote),
            buffer.getvalue().splitlines(),
        )
        == records
    )


def test_parse_strict_json_returns_null_for_malformed_input(spark):
    # Synthetic malformed inputs.
    malformed = ["[1, 2", "[1] [2]", "[1], [2]", "[1]]", "[1,]", "{}", "", None]
    parsed = evaluate(
        spark, lambda x: parse_strict_json(x, "array<int>"), [" [1, 2]\n", *malformed]
    )
    assert parsed == [[1, 2], *[None] * len(malformed)]
