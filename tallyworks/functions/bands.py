"""Binning of numeric columns into ordered bands, and the band definitions used by the reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf

from tallyworks.functions.expressions import Constant, literal


@dataclass(frozen=True)
class Bands:
    """Contiguous ranges in ascending order, each defined by a label and an upper edge.

    Upper edges are exclusive unless `upper_included` is set. Values below `floor` or beyond the last edge map to null.
    Null and NaN get the `missing` label and a null rank.
    """

    upper_edges: Mapping[str, float]
    floor: float = -inf
    upper_included: bool = False
    missing: str | None = None

    def __post_init__(self) -> None:
        edges = [self.floor, *self.upper_edges.values()]
        if len(edges) < 2 or any(low >= high for low, high in zip(edges, edges[1:])):
            raise ValueError(f"band edges must rise, but are {edges}")

    def label(self, value: str) -> str:
        """Return the label of the band containing `value`."""
        return self._choose(value, list(self.upper_edges), self.missing)

    def rank(self, value: str, descending: bool = False) -> str:
        """Return the band's 1-based rank, used as the sort key for dashboard labels."""
        return self._choose(
            value, sorted(range(1, len(self.upper_edges) + 1), reverse=descending), None
        )

    def _choose(
        self, value: str, results: Sequence[Constant], missing: Constant
    ) -> str:
        operator = "<=" if self.upper_included else "<"
        cases = [(f"{value} < {self.floor}", None)] if self.floor > -inf else []
        for edge, result in zip(self.upper_edges.values(), results):
            cases.append(
                (
                    (
                        f"{value} {operator} {edge}"
                        if edge < inf
                        else f"{value} <= {literal(inf)}"
                    ),
                    result,
                )
            )
        if missing is not None:
            cases.append((f"{value} IS NULL OR isnan({value})", missing))
        return (
            "CASE "
            + " ".join(
                f"WHEN {condition} THEN {literal(result)}"
                for condition, result in cases
            )
            + " END"
        )


# Calendar days past due.
DELINQUENCY = Bands(
    {
        "0-3": 4,
        "4-14": 15,
        "15-29": 30,
        "30-59": 60,
        "60-89": 90,
        "90-119": 120,
        "120-149": 150,
        "150-179": 180,
        "180+": inf,
    }
)

# Annual revenue in dollars, in fine and coarse bands.
REVENUE = Bands(
    {
        "0-119K": 120_000,
        "120-174K": 175_000,
        "175-199K": 200_000,
        "200-499K": 500_000,
        "500-999K": 1_000_000,
        "1-2M": 2_000_000,
        "2-5M": 5_000_000,
        "5-10M": 10_000_000,
        ">=10M": inf,
    },
    missing="No Rev Info",
)

REVENUE_COARSE = Bands(
    {"0-174K": 175_000, "175-199K": 200_000, "200K+": inf}, missing="No Rev Info"
)

# Years in business, with partial years rounded up.
YEARS_IN_BUSINESS = Bands(
    {
        **{str(years): years for years in range(10)},
        **{f"{low}-{low + 4}": low + 4 for low in range(10, 50, 5)},
        "50-99": 99,
        "100+": inf,
    },
    upper_included=True,
    missing="No Info",
)

# Credit bureau scores in 50-point bands.
CREDIT_SCORE = Bands(
    {f"{low}-{low + 49}": low + 50 for low in range(400, 900, 50)}, floor=400
)

# Legacy write-off reports used each label's lower bound as the band's upper edge. Kept for reconciliation.
CREDIT_SCORE_SHIFTED = Bands(
    {f"{low}-{low + 49}": low for low in range(400, 900, 50)}, upper_included=True
)

# Loan amount in $50,000 bands.
LOAN_AMOUNT = Bands(
    {f"${low}-{low + 49}K": (low + 50) * 1000 for low in range(0, 850, 50)}, floor=0
)

# Loan term in whole months.
TERM_MONTHS = Bands(
    {"1-3": 4, "4-6": 7, "7-9": 10, "10-12": 13, "13-15": 16, "16-18": 19, ">18": inf},
    floor=0,
)

# Loan or offer amount in dollars, as grouped in the sales reports.
DEAL_SIZE = Bands(
    {"0-99K": 100_000, "100-199K": 200_000, "200-349K": 350_000, "350K+": inf}
)


def range_label(
    value: str, ranges: Mapping[str, tuple[int, int]], default: str | None = None
) -> str:
    """Return the label of the inclusive range containing `value`, or `default`. Ranges need not be contiguous."""
    cases = (
        f"WHEN {value} BETWEEN {low} AND {high} THEN {literal(label)}"
        for label, (low, high) in ranges.items()
    )
    return f"CASE {' '.join(cases)} ELSE {literal(default)} END"
