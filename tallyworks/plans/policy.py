"""Loan servicing rules and default reporting dates."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from tallyworks.functions.dates import settlement_cutoff_date

# The extract date of the sample tables, and the twelve full months before it.
EXTRACT_DAY = date(2020, 8, 18)
AS_OF = settlement_cutoff_date(EXTRACT_DAY)
FIRST_MONTH = date(2019, 8, 1)
LAST_MONTH = date(2020, 7, 1)


@dataclass(frozen=True)
class Renegotiation:
    """A payment schedule override: `base` is due after `offset` periods, and `rate` is due per period.

    Periods are the loan's elapsed business days, or weekly dates starting at `weekly_from` if set. The override
    applies up to and including period `through`, after which the loan's next entry in the policy applies.
    """

    loan_id: int
    rate: int | Decimal
    base: int | Decimal = 0
    offset: int = 0
    through: int | None = None
    weekly_from: date | None = None


@dataclass(frozen=True)
class Policy:
    """Business rules for which loans and ledger rows are included and how they are treated."""

    # Loans excluded from all delinquency metrics.
    excluded_loans: tuple[int, ...] = (1, 34, 57, 312)

    # Adjustment codes. Refinance fees (4) and balance transfers (15) are already part of the amount owed. For a
    # converted loan (34), those two are included and the conversion entries are excluded instead.
    refinance_codes: tuple[int, ...] = (4, 15)
    conversion_code: int = 34
    conversion_entry_codes: tuple[int, ...] = (34, 91, 97)
    write_off_code: int = 81

    # A loan is active while both its daily payment and its balance exceed these thresholds.
    minimum_payment: int = 1
    minimum_balance: int = 1

    # Bank history before this date is unreliable for determining when payments began.
    earliest_start: date = date(2011, 1, 1)

    # Payment schedules renegotiated with three borrowers after origination.
    renegotiations: tuple[Renegotiation, ...] = (
        Renegotiation(27, base=50600, rate=4500, weekly_from=date(2020, 7, 15)),
        Renegotiation(56, rate=200, through=103),
        Renegotiation(56, base=20600, rate=500, offset=103),
        Renegotiation(99, base=11715, rate=700, offset=55),
    )

    # Whether a prepaid loan reports negative arrears instead of zero.
    show_prepayment: bool = False


STANDARD_POLICY = Policy()
