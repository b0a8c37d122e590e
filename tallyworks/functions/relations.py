"""A SQL query builder with a DataFrame-like API, so the same report code can also define a view.

The catalog stores views as SQL text, and Spark cannot convert a DataFrame back to SQL. `Relation` implements the
subset of DataFrame methods that the reports use, each wrapping the current query in another SELECT.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self, TypeVar

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Relation:
    """A SQL query over named tables. Methods mirror the DataFrame API but take SQL strings instead of Columns."""

    sparkSession: SparkSession
    query: str

    @cached_property
    def columns(self) -> list[str]:
        return self.sparkSession.sql(self.query).columns

    def selectExpr(self, *expressions: str) -> Self:
        return self._select(", ".join(expressions))

    def withColumns(self, expressions: dict[str, str]) -> Self:
        names = dict.fromkeys([*self.columns, *expressions])
        return self.selectExpr(
            *(
                f"{expressions[name]} AS {name}" if name in expressions else name
                for name in names
            )
        )

    def drop(self, *names: str) -> Self:
        return self._select(f"* EXCEPT ({', '.join(names)})")

    def where(self, condition: str) -> Self:
        return self._select("*", f"WHERE {condition}")

    def join(self, other: Self, on: str | Sequence[str], how: str = "inner") -> Self:
        join_keys = on if isinstance(on, str) else ", ".join(on)
        joined = self._select(
            "*",
            f"{how.replace('_', ' ').upper()} JOIN (\n{other.query}\n) USING ({join_keys})",
        )
        # The extra SELECT hides each side's own copy of the join keys.
        return joined._select("*")

    def union(self, other: Self) -> Self:
        return self._select("*", f"UNION ALL (\n{other.query}\n)")

    def orderBy(self, *names: str) -> Self:
        return self._select("*", f"ORDER BY {', '.join(names)}")

    def limit(self, count: int) -> Self:
        return self._select("*", f"LIMIT {count}")

    def hint(self, name: str) -> Self:
        return self._select(f"/*+ {name} */ *")

    def coalesce(self, num_partitions: int) -> Self:
        return self.hint(f"coalesce({num_partitions})")

    def summarize(self, by: Sequence[str], aggregates: dict[str, str]) -> Self:
        """Compute the named aggregates for each group, equivalent to `groupBy(...).agg(...)`."""
        columns = [
            *by,
            *(f"{aggregate} AS {name}" for name, aggregate in aggregates.items()),
        ]
        return self._select(
            ", ".join(columns), f"GROUP BY {', '.join(by)}" if by else ""
        )

    def _select(self, columns: str, clause: str = "") -> Self:
        return Relation(
            self.sparkSession,
            f"SELECT {columns} FROM (\n{self.query}\n) {clause}".rstrip(),
        )


# Functions annotated with `Rows` accept a DataFrame or a Relation and return the same type.
Rows = TypeVar("Rows", DataFrame, Relation)
