import random

import numpy as np
from pyspark.sql.functions import col, lit

from modelmill.functions import numbers
from tests.support import INF, NAN, table, values


def _apply(spark, data_type, inputs, function):
    return values(
        table(spark, f"x {data_type}", [(x,) for x in inputs]), function(col("x"))
    )


def test_non_finite_values_become_null_or_zero(spark):
    inputs = [1.5, NAN, INF, -INF, None]
    assert _apply(spark, "double", inputs, numbers.finite) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert _apply(spark, "double", inputs, numbers.finite_or_zero) == [1.5, 0, 0, 0, 0]


def test_integers_are_parsed_strictly(spark):
    valid = {" 12 ": 12, "+7": 7, "-0": 0, "007": 7, "9223372036854775807": 2**63 - 1}
    invalid = [
        "",
        " ",
        "4.5",
        "4.",
        "1e3",
        "1 2",
        "\t1",
        "1\n",
        "١",
        "9223372036854775808",
        "--1",
    ]
    assert _apply(spark, "string", valid, numbers.parse_integer) == list(valid.values())
    assert set(_apply(spark, "string", invalid, numbers.parse_integer)) == {None}


def test_numbers_are_parsed_strictly(spark):
    valid = {" 1.5 ": 1.5, "-2e3": -2000, "+.5": 0.5, "5.": 5, "2.5E-1": 0.25}
    invalid = [
        "",
        ".",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
        "1,5",
        "1e",
        "\t1",
    ]
    assert _apply(spark, "string", valid, numbers.parse_number) == list(valid.values())
    assert set(_apply(spark, "string", invalid, numbers.parse_number)) == {None}


def test_booleans_are_parsed_strictly(spark):
    parsed = _apply(
        spark, "string", ["True", "False", "true", "1", " True"], numbers.parse_boolean
    )
    assert parsed == [True, False, None, None, None]


def test_plain_decimal_uses_shortest_round_trip_representation(spark):
    rng = random.Random(0)
    inputs = [
        0.0,
        -0.0,
        1.0,
        100.0,
        0.75,
        2e-3,
        1e-4,
        -1e-7,
        1e7,
        123456789.125,
        1e23,
        5e-324,
    ]
    inputs += [rng.random() * 10 ** rng.randint(-9, 9) for _ in range(2000)]
    expected = [np.format_float_positional(value, trim="0") for value in inputs]
    assert _apply(spark, "double", inputs, numbers.plain_decimal) == expected


def test_equal_width_bin_includes_upper_bound_and_flags_out_of_range_values(spark):
    def assign_bins(inputs, low, high):
        return _apply(
            spark,
            "double",
            inputs,
            lambda x: numbers.equal_width_bin(x, lit(low), lit(high), 10),
        )

    assert assign_bins([-1.0, 0.0, 0.99, 1.0, 10.0, 10.5, None], 0.0, 10.0) == [
        -1,
        0,
        0,
        1,
        9,
        10,
        None,
    ]
    assert assign_bins([2.0, 3.0, 4.0], 3.0, 3.0) == [-1, 0, 10]
