"""Referential integrity and join cardinality checks, computed without running the joins."""

from collections.abc import Callable, Iterable, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import literal, aliased_columns
from tallyworks.operators.reshape import union_by_name


class Lookup(NamedTuple):
    """A join from one `table.column` to another."""

    source: str
    target: str

    @property
    def key(self) -> str:
        """The target column name, which identifies the join key."""
        return self.target.partition(".")[2]


def audit_lookups(
    get_table: Callable[[str], DataFrame], lookups: Iterable[Lookup]
) -> DataFrame:
    """Count each lookup's source rows, null keys, unmatched rows, rows with multiple matches and inner join rows.

    Lookups on the same join key share one aggregation, which counts the rows per key value in every column involved.
    A key that is hot on both sides therefore costs one multiplication, and its row pairs are never materialized.
    """
    get_key = attrgetter("key")
    return union_by_name(
        _audit_join_key(get_table, list(group))
        for _, group in groupby(sorted(lookups, key=get_key), get_key)
    )


def _audit_join_key(
    get_table: Callable[[str], DataFrame], lookups: Sequence[Lookup]
) -> DataFrame:
    side_ids = {
        column_ref: side
        for side, column_ref in enumerate(
            sorted({column_ref for lookup in lookups for column_ref in lookup})
        )
    }

    def select_keys(column_ref: str) -> DataFrame:
        table_name, column = column_ref.split(".")
        return get_table(table_name).selectExpr(
            f"{column} AS key", f"{side_ids[column_ref]} AS side"
        )

    rows_per_side = aliased_columns(
        **{f"rows_{side}": f"count_if(side = {side})" for side in side_ids.values()}
    )
    key_counts = (
        union_by_name(map(select_keys, side_ids)).groupBy("key").agg(*rows_per_side)
    )

    def build_metrics_expr(lookup: Lookup) -> str:
        source_count = f"rows_{side_ids[lookup.source]}"
        match_count = f"IF(key IS NULL, NULL, rows_{side_ids[lookup.target]})"
        metric_exprs = {
            "source_rows": source_count,
            "null_keys": f"IF(key IS NULL, {source_count}, 0)",
            "unmatched": f"IF({match_count} = 0, {source_count}, 0)",
            "multiplied": f"IF({match_count} > 1, {source_count}, 0)",
            "joined_rows": f"{source_count} * {match_count}",
        }
        fields = [
            f"{literal(lookup.source)} AS source",
            f"{literal(lookup.target.partition('.')[0])} AS target",
            *(
                f"coalesce(sum({expr}), 0) AS {name}"
                for name, expr in metric_exprs.items()
            ),
        ]
        return f"struct({', '.join(fields)})"

    return key_counts.agg(
        *aliased_columns(
            findings=f"array({', '.join(map(build_metrics_expr, lookups))})"
        )
    ).selectExpr("inline(findings)")
