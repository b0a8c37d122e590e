"""Loss allowance: expected write-offs on active loans, based on historical transitions between delinquency bands.

A loan's state is a delinquency band, `WRITTEN_OFF` or `CLOSED`. Transitions between consecutive month ends define a
Markov chain in which the last two states, and any band with no observed outgoing transitions, are absorbing.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from tallyworks.functions.dates import latest_month_ends
from tallyworks.functions.expressions import with_columns, literal, summarize
from tallyworks.plans.delinquency.positions import LoanBook
from tallyworks.plans.delinquency.snapshot import (
    build_month_end_snapshots,
    build_snapshot,
)
from tallyworks.plans.write_offs.attribution import get_write_off_dates
from tallyworks.sources.folders import working_tables
from tallyworks.sources.tables import create_local_table, store

WRITTEN_OFF, CLOSED = "written_off", "closed"


def estimate_allowance(
    book: LoanBook, as_of: date, months: int, horizon: int, output: str
) -> DataFrame:
    """Estimate each active loan's expected loss within `horizon` months, using the last `months` month ends to `as_of`.

    Writes `transitions`, `loan_allowance` and `allowance_by_state` under `output`, and returns `loan_allowance`.
    """
    if months < 2 or horizon < 0:
        raise ValueError(
            "an allowance needs at least two month ends and a horizon that is not negative"
        )
    month_ends = latest_month_ends(as_of, months)
    with working_tables(book.loans.sparkSession) as materialize:
        write_offs = materialize(
            get_write_off_dates(book.loans, book.adjustments, book.policy)
        )
        history = with_states(build_month_end_snapshots(book, month_ends), write_offs)
        transitions = store(
            compute_transitions(history, month_ends[-1]), f"{output}/transitions"
        )
        current_states = with_states(build_snapshot(book, as_of), write_offs)
        losses = store(
            compute_expected_losses(
                current_states, compute_write_off_probabilities(transitions, horizon)
            ),
            f"{output}/loan_allowance",
        )
    store(aggregate_losses_by_state(losses), f"{output}/allowance_by_state")
    return losses


def with_states(snapshots: DataFrame, write_offs: DataFrame) -> DataFrame:
    """Return each loan's `state` per snapshot date and its `written_off_from` date, for computed or stored snapshots."""
    state = f"IF(written_off_from <= date, {literal(WRITTEN_OFF)}, coalesce(delinquency_band, 'unbanded'))"
    joined = snapshots.join(write_offs, "loan_id", "left")
    return joined.selectExpr(
        "loan_id", "date", "loan_balance", "written_off_from", f"{state} AS state"
    )


def compute_transitions(month_end_states: DataFrame, last_month_end: date) -> DataFrame:
    """Compute the count (`moves`) and `probability` of each monthly band-to-state transition, pooled over all months."""
    loan_window = "OVER (PARTITION BY loan_id ORDER BY date)"
    next_month_end = "last_day(date + 1)"
    next_state = f"""CASE
        WHEN written_off_from <= {next_month_end} THEN {literal(WRITTEN_OFF)}
        WHEN lead(date) {loan_window} = {next_month_end} THEN lead(state) {loan_window}
        ELSE {literal(CLOSED)}
    END"""
    transitions = month_end_states.selectExpr(
        "date", "state AS from_state", f"{next_state} AS to_state"
    )
    observed = transitions.where(
        f"date < {literal(last_month_end)} AND from_state <> {literal(WRITTEN_OFF)}"
    )
    counts = summarize(observed, ["from_state", "to_state"], moves="count(*)")
    return with_columns(
        counts, probability="moves / sum(moves) OVER (PARTITION BY from_state)"
    )


def compute_write_off_probabilities(transitions: DataFrame, horizon: int) -> DataFrame:
    """Compute `observed_moves` and the write-off probability within `horizon` steps for each state in `transitions`.

    The input has at most one row per pair of states regardless of portfolio size, so it is collected to the driver.
    """
    rows = transitions.collect()
    states = sorted(
        {
            WRITTEN_OFF,
            *(state for row in rows for state in (row.from_state, row.to_state)),
        }
    )
    counts = np.zeros((len(states), len(states)), np.int64)
    for row in rows:
        counts[states.index(row.from_state), states.index(row.to_state)] = row.moves
    row_totals = counts.sum(axis=1)
    transition_matrix = counts / np.maximum(row_totals, 1)[:, None] + np.diag(
        row_totals == 0
    )
    probabilities = np.linalg.matrix_power(transition_matrix, horizon)[
        :, states.index(WRITTEN_OFF)
    ]
    schema = "state string, observed_moves long, write_off_probability double"
    return create_local_table(
        transitions.sparkSession,
        zip(states, row_totals.tolist(), probabilities.tolist()),
        schema,
    )


def compute_expected_losses(
    current_states: DataFrame, probabilities: DataFrame
) -> DataFrame:
    """Compute each loan's expected loss as balance times its state's write-off probability. Recoveries are ignored."""
    joined = current_states.join(probabilities.hint("broadcast"), "state", "left")
    metric_columns = ["observed_moves", "write_off_probability"]
    expected_loss = "write_off_probability * double(loan_balance) AS expected_loss"
    return joined.fillna(0, metric_columns).selectExpr(
        "loan_id", "state", "loan_balance", *metric_columns, expected_loss
    )


def aggregate_losses_by_state(losses: DataFrame) -> DataFrame:
    """Aggregate loan count, balance and expected loss by state, with a grand total row under the state 'total'."""
    amounts = {
        name: f"coalesce(sum({name}), 0)" for name in ("loan_balance", "expected_loss")
    }
    totals = {"loan_count": "count(*)", **amounts}
    return summarize(losses, ["state"], **totals).union(
        summarize(losses, [], state="'total'", **totals)
    )
