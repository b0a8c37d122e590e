"""Monetary arithmetic that avoids rounding errors at band edges, and cleanup of floating-point input.

Spark's decimal division keeps as few as six decimal places, and double division can land just below an integer.
Wherever a result is truncated or rounded, these functions use the exact quotient and remainder instead.
"""


def cast_money(amount: str) -> str:
    """Cast to the output type for derived dollar amounts."""
    return f"CAST({amount} AS DECIMAL(38, 2))"


def cast_ledger_money(amount: str) -> str:
    """Cast to the output type for ledger totals, which include fractional cents."""
    return f"CAST({amount} AS DECIMAL(38, 4))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two amounts, returning a double, or null if the denominator is zero.

    Both are first scaled by 10,000 to integers, which a double represents exactly, so equal ratios produce identical
    doubles and integer quotients are exact.
    """
    return f"try_divide(double(({numerator}) * 10000), double(({denominator}) * 10000))"


def ceil_divide(numerator: str, denominator: str) -> str:
    """Return the ceiling of the exact quotient. The denominator must be nonzero."""
    num, denom = f"({numerator})", f"({denominator})"
    return f"({num} div {denom} + IF({num} % {denom} <> 0 AND ({num} > 0) = ({denom} > 0), 1, 0))"


def divide_half_even(numerator: str, denominator: str) -> str:
    """Round the exact quotient to an integer using half-even (banker's) rounding. The denominator must be positive."""
    num, denom = f"({numerator})", f"({denominator})"
    quotient = f"({num} div {denom})"
    twice_remainder = f"abs({num} % {denom}) * 2"
    round_away_from_zero = f"{twice_remainder} > {denom} OR ({twice_remainder} = {denom} AND {quotient} % 2 <> 0)"
    return f"({quotient} + IF({round_away_from_zero}, IF({num} < 0, -1, 1), 0))"


def truncated_mean(first: str, second: str) -> str:
    """Return the mean of two integers, truncated toward zero. If one is null, return the other."""
    return f"int(coalesce((bigint({first}) + {second}) div 2, {first}, {second}))"


def nan_to_null(value: str) -> str:
    """Replace NaN with null. Spark orders NaN above every number, so it would otherwise be treated as a large value."""
    return f"nanvl({value}, NULL)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < double('Infinity'), {value}, NULL)"


def safe_sqrt(value: str) -> str:
    """Return the square root, with null instead of NaN for negative values."""
    return nan_to_null(f"sqrt({value})")
