import math
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product

from tallyworks.functions import numbers
from tallyworks.functions.expressions import is_in, literal, not_in
from tests.support import evaluate

AMOUNTS_SCHEMA = "a decimal(38, 4), b decimal(18, 2)"
NUMERATORS = [
    Decimal(text)
    for text in "0 0.0001 0.535 1.605 2.675 -1.605 -2.675 5.35 98765432109.8765".split()
]
OPERAND_PAIRS = list(
    product(NUMERATORS, [Decimal("1.07"), Decimal("0.01"), Decimal("33.33")])
)


def test_quotients_are_rounded_exactly(spark):
    signed_pairs = OPERAND_PAIRS + [(a, -b) for a, b in OPERAND_PAIRS]
    ceilings = evaluate(
        spark, numbers.ceil_divide("a", "b"), AMOUNTS_SCHEMA, signed_pairs
    )
    assert ceilings == [math.ceil(Fraction(a) / Fraction(b)) for a, b in signed_pairs]
    rounded = evaluate(
        spark, numbers.divide_half_even("a", "b"), AMOUNTS_SCHEMA, OPERAND_PAIRS
    )
    assert rounded == [round(Fraction(a) / Fraction(b)) for a, b in OPERAND_PAIRS]


def test_ratio_returns_nearest_double(spark):
    ratios = evaluate(
        spark,
        numbers.ratio("a", "b"),
        AMOUNTS_SCHEMA,
        [*OPERAND_PAIRS, (Decimal(1), Decimal(0))],
    )
    assert ratios == [float(Fraction(a) / Fraction(b)) for a, b in OPERAND_PAIRS] + [
        None
    ]


def test_truncated_mean(spark):
    pairs = [
        (701, 700),
        (None, 650),
        (650, None),
        (None, None),
        (-3, 0),
        (2**31 - 1, 2**31 - 1),
    ]
    means = evaluate(spark, numbers.truncated_mean("a", "b"), "a int, b int", pairs)
    assert means == [700, 650, 650, None, -1, 2**31 - 1]


def test_non_finite_values_become_null(spark):
    values = [1.5, math.inf, -math.inf, math.nan, None]
    assert evaluate(spark, numbers.finite_or_null("x"), "x double", values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, numbers.nan_to_null("x"), "x double", values) == [
        1.5,
        math.inf,
        -math.inf,
        None,
        None,
    ]


def test_literals_round_trip_through_sql(spark):
    texts = ["it's", "back\\slash\\", "${spark.app.name}", "a\nb %_", "'; --"]
    constants = [*texts, date(2020, 2, 29), -3, 0.1, Decimal("1.50")]
    assert (
        list(spark.range(1).selectExpr(*map(literal, constants)).first()) == constants
    )


def test_is_in_and_not_in_handle_empty_list(spark):
    expression = f"struct({is_in('x', [])}, {not_in('x', [])}, {not_in('x', [1])})"
    assert evaluate(spark, expression, "x int", [1, None]) == [
        (False, True, False),
        (False, False, False),
    ]
