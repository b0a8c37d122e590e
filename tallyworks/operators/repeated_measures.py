"""A repeated-measures design in which every subject is measured under each combination of two factors."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import literal, aliased_columns


@dataclass(frozen=True)
class Factor:
    """A factor with ordered levels and planned contrasts that assign a code to each level."""

    name: str
    levels: tuple[str, ...]
    contrasts: Mapping[str, tuple[int, ...]]

    def __post_init__(self) -> None:
        num_levels = len(self.levels)
        if len(self.contrasts) != num_levels - 1 or any(
            len(codes) != num_levels for codes in self.contrasts.values()
        ):
            raise ValueError(
                f"factor {self.name} needs {num_levels - 1} contrasts of {num_levels} codes each"
            )


@dataclass(frozen=True)
class RepeatedMeasuresDesign:
    """A wide-format design with one row per subject and score `columns` ordered by outer level, then inner level."""

    subject: str
    outer: Factor
    inner: Factor
    columns: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.columns) != len(self.conditions):
            raise ValueError(
                f"{len(self.conditions)} conditions need as many columns, not {len(self.columns)}"
            )

    @property
    def conditions(self) -> list[tuple[str, str]]:
        """The outer and inner level of each column."""
        return list(product(self.outer.levels, self.inner.levels))

    @property
    def terms(self) -> dict[str, list[int]]:
        """Each column's code for the intercept, outer contrasts, inner contrasts and interactions, in that order."""
        outer = self.outer.contrasts
        inner = self.inner.contrasts
        outer_ones = [1] * len(self.outer.levels)
        inner_ones = [1] * len(self.inner.levels)
        codes_by_term = {
            "intercept": (outer_ones, inner_ones),
            **{name: (codes, inner_ones) for name, codes in outer.items()},
            **{name: (outer_ones, codes) for name, codes in inner.items()},
            **{
                f"{outer_name}:{inner_name}": (outer[outer_name], inner[inner_name])
                for outer_name, inner_name in product(outer, inner)
            },
        }
        return {
            name: [left * right for left, right in product(*codes)]
            for name, codes in codes_by_term.items()
        }


def to_long(wide_df: DataFrame, design: RepeatedMeasuresDesign) -> DataFrame:
    """Unpivot to one row per subject and condition, with factor labels and contrast codes. Null scores are kept."""
    contrasts = [*design.outer.contrasts, *design.inner.contrasts]
    terms = design.terms
    stack_args = []
    for i, (column, levels) in enumerate(zip(design.columns, design.conditions)):
        codes = (terms[name][i] for name in contrasts)
        stack_args += [
            literal(column),
            f"double({column})",
            *map(literal, (*levels, *codes)),
        ]
    aliases = ", ".join(
        ["groups", "score", design.outer.name, design.inner.name, *contrasts]
    )
    return wide_df.selectExpr(
        design.subject,
        f"stack({len(design.columns)}, {', '.join(stack_args)}) AS ({aliases})",
    )


def summarize_conditions(
    wide_df: DataFrame, design: RepeatedMeasuresDesign
) -> DataFrame:
    """Compute `n`, `mean` and the sum of squared deviations (`squares`) per condition, without unpivoting the input."""
    cell_exprs = (
        f"struct({literal(outer)} AS {design.outer.name}, {literal(inner)} AS {design.inner.name},"
        f" nullif(count({column}), 0) AS n, avg({column}) AS mean, var_pop({column}) * count({column}) AS squares)"
        for column, (outer, inner) in zip(design.columns, design.conditions)
    )
    return wide_df.agg(
        *aliased_columns(cells=f"array({', '.join(cell_exprs)})")
    ).selectExpr("inline(cells)")
