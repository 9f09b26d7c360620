from __future__ import annotations

import csv
import io
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyledger.functions.csv_cells import split_cells_sql
from skyledger.operators.frames import create_literal_df
from skyledger.operators.schema import MissingColumnsError, enforce_schema
from skyledger.session import session_settings
from tests.rows import INF, NAN

# Each example runs a Spark job, so use a few examples with many rows each.
FEW_LARGE_EXAMPLES = settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)

# Synthetic, deliberately malformed values that must cast to null.
MALFORMED_NUMBERS = [
    "",
    " ",
    "--",
    "nan",
    "NaN",
    "inf",
    "Infinity",
    "1,5",
    "1d",
    "0x1p3",
    "3?",
    ".",
    "e5",
    "\t3",
    "3\n",
    "٣",
]

CONVERSIONS = {
    "double": {
        "-2": -2.0,
        ".5": 0.5,
        "3.": 3.0,
        " 1.5E+02 ": 150.0,
        "+1e-2": 0.01,
        "1e999": None,
    },
    "int": {
        "3": 3,
        " 3.0": 3,
        "3.99": 3,
        "-0.9": 0,
        "3e0": 3,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "2." + "9" * 50: 2,
        "-0.0299999999999999999e2": -2,
        "0.000000000000000003e18": 3,
        "1.0000000000000000e-5": 0,
        "1.0000000000000000e999999999": None,
    },
    "boolean": {
        " True": True,
        "Y": True,
        "1": True,
        "FALSE": False,
        "no ": False,
        "0": False,
        "2": None,
    },
    "bigint": {
        "12.0": 12,
        "1.2e1": 12,
        "1200e-2": 12,
        "-0.0": 0,
        "0e99999999999999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "12.5": None,
        "12." + "0" * 50 + "1": None,
        "1e-999999999": None,
        "1e999999999": None,
    },
}


def cast_values(spark, values, source_type, target_type):
    df = create_literal_df(spark, [(value,) for value in values], f"cell {source_type}")
    return [row.cell for row in enforce_schema(df, {"cell": target_type}).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("target_type", CONVERSIONS)
def test_casts_strings_strictly(spark, target_type, ansi):
    expected = CONVERSIONS[target_type] | dict.fromkeys([*MALFORMED_NUMBERS, None])
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(zip(expected, cast_values(spark, expected, "string", target_type)))
            == expected
        )


def test_casts_numeric_source_types(spark):
    assert cast_values(spark, [1.5, NAN, INF, -INF], "double", "double") == [
        1.5,
        None,
        None,
        None,
    ]
    assert cast_values(spark, [1.2e10, 1.5, NAN], "double", "bigint") == [
        12_000_000_000,
        None,
        None,
    ]
    assert cast_values(spark, [6, None], "int", "string") == ["6", None]


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.from_regex(r"[+-]?[019]{1,20}(\.[001]{0,4})?(e-?1?[0-9])?", fullmatch=True),
        min_size=30,
    )
)
def test_bigint_cast_matches_exact_arithmetic(spark, texts):
    numbers = map(Fraction, texts)
    expected = [
        int(n) if n.denominator == 1 and -(2**63) <= n < 2**63 else None
        for n in numbers
    ]
    assert cast_values(spark, texts, "string", "bigint") == expected


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.lists(st.text('a ,"\\é🔭', max_size=5), min_size=1, max_size=5), min_size=20
    )
)
def test_csv_round_trip_preserves_cells(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    lines_df = create_literal_df(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    parsed_rows = [
        row[0] for row in lines_df.selectExpr(split_cells_sql("line")).collect()
    ]
    assert parsed_rows == rows


def test_parses_long_quoted_cell_without_truncation(spark):
    line_df = create_literal_df(
        spark, [('1,"' + 'a""b,' * 100_000 + '",2',)], "line string"
    )
    assert line_df.selectExpr(split_cells_sql("line")).first()[0] == [
        "1",
        'a"b,' * 100_000,
        "2",
    ]


def test_enforce_schema_keeps_extra_columns_and_applies_declared_case(spark):
    df = create_literal_df(spark, [("nan", "1.5")], "`odd.name` string, RA_Peak string")
    assert enforce_schema(df, {"ra_peak": "double"}).first().asDict() == {
        "odd.name": "nan",
        "ra_peak": 1.5,
    }


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="ra, dec"):
        enforce_schema(
            spark.range(1), {"id": "bigint", "ra": "double", "dec": "double"}
        )
