"""Strict casts for raw string values. Invalid input returns null instead of raising an error.

Spark's built-in casts are too lenient for catalogue values (they accept ``NaN``, ``1d`` and
hexadecimal floats) and too strict for identifiers (they reject ``12.0``).
"""

from __future__ import annotations

# Decimal or scientific notation, such as -2, .5, 3. and 1.5E+02.
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Accepted boolean strings, in lower case.
TRUE_STRINGS = ("t", "true", "y", "yes", "1")
FALSE_STRINGS = ("f", "false", "n", "no", "0")


def is_finite_sql(number: str) -> str:
    """Check that a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return f"(abs({number}) < double('Infinity'))"


def finite_or_null_sql(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite_sql(number)}, {number}, NULL)"


def is_number_sql(text: str) -> str:
    """Check that the entire untrimmed string is in decimal or scientific notation."""
    return rf"({text} RLIKE r'^{NUMBER_PATTERN}\z')"


def is_bigint_sql(text: str) -> str:
    """Check that the entire untrimmed string is optionally signed digits within BIGINT range."""
    return (
        rf"({text} RLIKE r'^[+-]?[0-9]++\z' AND try_cast({text} AS BIGINT) IS NOT NULL)"
    )


def text_to_double_sql(text: str) -> str:
    """Parse a string as a finite double, ignoring surrounding spaces."""
    number = finite_or_null_sql(f"try_cast({text} AS DOUBLE)")
    return f"IF({is_number_sql(f'trim({text})')}, {number}, NULL)"


def text_to_int_sql(text: str) -> str:
    """Parse a string as an INT, truncating any fractional part. Return null on overflow.

    A double is only accurate to 15 digits, so longer values are truncated as strings to avoid
    rounding up.
    """
    trimmed = f"trim({text})"
    digits, point_pos = _digits_sql(trimmed)
    n_int_digits = f"int(greatest(least({point_pos}, length({trimmed}) + 10), 0))"
    int_part = f"concat(IF(startswith({trimmed}, '-'), '-0', '0'), rpad({digits}, {n_int_digits}, '0'))"
    return f"""CASE
        WHEN NOT {is_number_sql(trimmed)} THEN NULL
        WHEN octet_length({text}) <= 15 THEN try_cast(try_cast({text} AS DOUBLE) AS INT)
        ELSE try_cast({int_part} AS INT)
    END"""


def text_to_bigint_sql(text: str) -> str:
    """Parse a string as an exact BIGINT. Return null if it is fractional or out of range.

    ``12.0`` and ``1.2e1`` both parse as 12. The result is never cast through a double, so
    identifiers above 2^53 keep full precision. The integer check inspects the digits directly, so
    even very small fractions are detected.
    """
    trimmed = f"trim({text})"
    digits, point_pos = _digits_sql(trimmed)
    n_significant = f"length(trim(TRAILING '0' FROM {digits}))"
    return f"""CASE
        WHEN {is_bigint_sql(trimmed)} THEN try_cast({trimmed} AS BIGINT)
        WHEN NOT {is_number_sql(trimmed)} THEN NULL
        WHEN {n_significant} = 0 THEN 0
        WHEN {n_significant} <= {point_pos} AND abs(try_cast({trimmed} AS DOUBLE)) < 1e19
            THEN try_cast(try_cast({trimmed} AS DECIMAL(38, 0)) AS BIGINT)
    END"""


def text_to_boolean_sql(text: str) -> str:
    """Parse a string as a boolean, ignoring case and surrounding spaces."""
    token = f"lower(trim({text}))"
    return f"CASE WHEN {token} IN {TRUE_STRINGS} THEN true WHEN {token} IN {FALSE_STRINGS} THEN false END"


def _digits_sql(number: str) -> tuple[str, str]:
    """Return the mantissa digits and the decimal point position after applying the exponent."""
    mantissa = f"regexp_extract({number}, '[0-9.]+', 0)"
    exponent = f"try_cast(coalesce(get(split({number}, '[eE]'), 1), '0') AS DOUBLE)"
    n_int_digits = f"length(substring_index({mantissa}, '.', 1))"
    return f"replace({mantissa}, '.', '')", f"({n_int_digits} + {exponent})"
