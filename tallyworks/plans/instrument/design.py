"""Study design: the items administered to each cohort and the item sets under test."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from tallyworks.operators.confirmatory import FactorModel
from tallyworks.sources.schemas import numbered_columns

ItemSets = Mapping[str, Sequence[str]]

UNTREATED, TREATED = 1, 2
STATUS_GROUPS = (UNTREATED, TREATED)

LOWEST_ANSWER, HIGHEST_ANSWER = 1, 5


@dataclass(frozen=True)
class Cohort:
    """One cohort's version of the instrument.

    `scales` are the established scales, which together cover every item. Exploratory factor analysis extracts
    `factor_count` factors, and `factors` is the resulting structure. `composites` are the item sets used for scoring.
    `non_negative` lists, per status group, the items whose residual variance is constrained to be non-negative.
    """

    scales: ItemSets
    factor_count: int
    factors: ItemSets
    composites: ItemSets
    non_negative: Mapping[int, tuple[str, ...]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        referenced_items = {
            item
            for item_sets in (self.factors, self.composites)
            for items in item_sets.values()
            for item in items
        }
        if unknown_items := referenced_items - set(self.items):
            raise ValueError(f"the cohort is not asked {sorted(unknown_items)}")

    @property
    def items(self) -> list[str]:
        return list(
            dict.fromkeys(item for items in self.scales.values() for item in items)
        )

    @property
    def models(self) -> dict[str, FactorModel]:
        """The two confirmatory models to compare."""
        structures = {"established": self.scales, "exploratory": self.factors}
        return {
            name: FactorModel(factors)
            for name, factors in structures.items()
            if factors
        }


Instrument = Mapping[int, Cohort]


def parse_item_sets(**item_sets: str) -> dict[str, tuple[str, ...]]:
    """Parse space-separated item names into named item sets."""
    return {name: tuple(items.split()) for name, items in item_sets.items()}


def get_all_items(instrument: Instrument) -> list[str]:
    """Return the distinct items across all cohorts."""
    return list(
        dict.fromkeys(item for cohort in instrument.values() for item in cohort.items)
    )


def cohort_case_expr(expressions: Mapping[int, str]) -> str:
    """Build a SQL CASE that selects the expression for each row's cohort, or null for an unmapped cohort."""
    when_clauses = " ".join(
        f"WHEN {cohort_id} THEN {expression}"
        for cohort_id, expression in expressions.items()
    )
    return f"CASE cohort {when_clauses} END"


# The study's item sets. A few composites differ from the same-named factor by one item, matching how they were scored.
INSTRUMENT: Instrument = {
    1: Cohort(
        scales={
            "p": numbered_columns("p", 7),
            "s": numbered_columns("s", 13),
            "n": numbered_columns("n", 10),
        },
        factor_count=8,
        factors=parse_item_sets(
            f1="s1 s2 s3 s5 s7 s10 s11 n4",
            f2="s4 s6 s9",
            f3="s2 s3 s7 n1 n3 n8 n9",
            f4="p1 p2 p3",
            f5="p6 p7 s13",
            f6="p4 p5",
            f7="s8 n7",
            f8="n5 n10",
        ),
        composites=parse_item_sets(
            f1="s1 s2 s3 s5 s7 s10 s11 n4",
            f2="s4 s6 s9",
            f3="s2 s3 s7 n1 n3 n9 n10",
            f4="p1 p2 p3",
            f5="p6 p7 s13",
            f6="p4 p5",
            f7="s8 n8",
            f8="n6 n10",
        ),
    ),
    2: Cohort(
        scales={
            "p": numbered_columns("p", 6),
            "s": numbered_columns("s", 14),
            "n": numbered_columns("n", 10),
        },
        factor_count=5,
        factors=parse_item_sets(
            f1="p4 p5 s4 s7 s8 s13 s14 n1 n2 n3 n5 n6 n7 n8 n9 n10",
            f2="p6 s1 s2 s3 s5 s7 s8 s10 s11 s12 s14 n4",
            f3="p1 p2 p3",
            f4="s4 s6 s9 s10 n2",
            f5="p5 p6 s14 n6",
        ),
        composites=parse_item_sets(
            f1="p4 p5 s4 s7 s8 s13 s14 n1 n2 n3 n5 n6 n7 n8 n9 n10",
            f2="p6 s1 s2 s3 s5 s7 s8 s10 s11 s12 s14 n4",
            f3="p1 p2 p3",
            f4="s4 s6 s9 s10 n2",
            f5="p5 p6 s14 n7",
        ),
        non_negative={TREATED: ("s6",)},
    ),
}
