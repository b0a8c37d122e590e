"""Helpers for building Spark SQL expressions and applying them to DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.relations import Relation, Rows

Constant = str | int | float | Decimal | date | None


def literal(value: Constant) -> str:
    """Render a Python constant as a SQL literal. Strings are escaped, so user-supplied values are safe to embed."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, int | Decimal):
        return str(value)
    raise TypeError(f"no SQL literal for {value!r}")


def days_before(as_of: date | None, days: int) -> str:
    """Subtract `days` from `as_of`, or from the current date at query time if `as_of` is None."""
    return f"date_sub({literal(as_of) if as_of else 'current_date()'}, {days})"


def array_of(values: Iterable[Constant]) -> str:
    """Build a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, options: Iterable[Constant]) -> str:
    """Build an IN predicate, which is false if `options` is empty."""
    in_list = ", ".join(map(literal, options))
    return f"({value} IN ({in_list}))" if in_list else "false"


def not_in(value: str, options: Iterable[Constant]) -> str:
    """Build a predicate checking that `value` is non-null and not in `options`."""
    return f"({value} IS NOT NULL AND NOT {is_in(value, options)})"


def flag(condition: str) -> str:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return f"IF({condition}, 1, 0)"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for `select` or `agg`, using each keyword as the alias."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(rows: Rows, /, **expressions: str) -> Rows:
    """Add or replace columns. An expression may reference a new column defined earlier in the same call."""
    if isinstance(rows, Relation):
        return rows.withColumns(expressions)
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def summarize(rows: Rows, by: Sequence[str], /, **aggregates: str) -> Rows:
    """Group on the `by` columns and aggregate, using each keyword as the alias."""
    if isinstance(rows, Relation):
        return rows.summarize(by, aggregates)
    return rows.groupBy(*by).agg(*aliased_columns(**aggregates))
