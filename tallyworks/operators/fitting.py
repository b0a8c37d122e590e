"""Utilities for fitting one small model per row of summary statistics on the executors."""

import logging
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

_MAX_STEPS = 400
_MAX_STEP_HALVINGS = 10
_SETTLED, _NEARLY_SETTLED = 1e-10, 1e-6
_MAX_LOGGED_EXAMPLES = 100


def fit_per_row(
    summaries: DataFrame,
    keep_columns: Sequence[str],
    fit_fn: Callable[[dict], dict],
    result_ddl: str,
) -> DataFrame:
    """Apply `fit_fn` to each row and return `keep_columns` plus the fields in `result_ddl`. Omitted fields are null."""
    schema = StructType(
        [
            *(summaries.schema[name] for name in keep_columns),
            *StructType.fromDDL(result_ddl),
        ]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [row | fit_fn(row) for row in batch.to_pylist()], arrow_schema
            )

    return summaries.mapInArrow(fit_batches, schema)


def warm_up_python_worker(spark: SparkSession) -> None:
    """Preload a Python worker's libraries. Importing them takes longer than a fit and can overlap with input reads."""
    fit_per_row(spark.range(1, numPartitions=1), [], dict, "id long").collect()


def log_fit_warnings(
    fits: DataFrame, condition: str, columns: Sequence[str], message: str
) -> None:
    """Log the number of fits matching `condition`, with examples. Checkpoint `fits` first to avoid recomputing them."""
    affected = fits.where(condition).select(*columns)
    if examples := [fit.asDict() for fit in affected.take(_MAX_LOGGED_EXAMPLES)]:
        log.warning(
            "%s in %d of the fits, such as %s", message, affected.count(), examples
        )


class DevianceEvaluation(NamedTuple):
    """The deviance at a parameter vector, with its gradient and expected Hessian (`information`)."""

    parameters: np.ndarray
    deviance: float
    gradient: np.ndarray
    information: np.ndarray


def fisher_scoring(
    evaluate: Callable[[np.ndarray], DevianceEvaluation],
    start: np.ndarray,
    lower_bounds: np.ndarray,
) -> DevianceEvaluation | None:
    """Minimize a deviance subject to lower bounds. Return None if no isolated minimum is reached from `start`.

    `evaluate` must raise `LinAlgError` for parameters whose covariance matrix is not positive definite.
    """
    try:
        current = evaluate(start)
        for _ in range(_MAX_STEPS):
            step = _compute_scoring_step(current, lower_bounds)
            relative_step = np.max(np.abs(step) / (1 + np.abs(current.parameters)))
            if relative_step < _SETTLED or not (
                improved := _line_search(evaluate, current, step, lower_bounds)
            ):
                break
            current = improved
    except np.linalg.LinAlgError:
        return None
    return current if relative_step < _NEARLY_SETTLED else None


def _compute_scoring_step(
    current: DevianceEvaluation, lower_bounds: np.ndarray
) -> np.ndarray:
    """Compute the Newton step, fixing any parameter that is at its lower bound and would violate it."""
    at_bound = current.parameters <= lower_bounds
    free = ~(at_bound & (current.gradient > 0))
    while True:
        step = np.zeros(len(free))
        step[free] = np.linalg.solve(
            current.information[np.ix_(free, free)], -current.gradient[free]
        )
        violates_bound = at_bound & (step < 0)
        if not violates_bound.any():
            return step
        free &= ~violates_bound


def _line_search(
    evaluate: Callable[[np.ndarray], DevianceEvaluation],
    current: DevianceEvaluation,
    step: np.ndarray,
    lower_bounds: np.ndarray,
) -> DevianceEvaluation | None:
    """Cap the step at the nearest bound, then halve it until it neither increases the deviance nor overshoots."""
    max_step_sizes = np.divide(
        lower_bounds - current.parameters,
        step,
        out=np.full(len(step), np.inf),
        where=step < 0,
    )
    step_size = min(1.0, max_step_sizes.min())
    tolerance = 1e-12 * (1 + abs(current.deviance))
    for _ in range(_MAX_STEP_HALVINGS):
        try:
            candidate = evaluate(
                np.where(
                    max_step_sizes <= step_size,
                    lower_bounds,
                    current.parameters + step_size * step,
                )
            )
        except np.linalg.LinAlgError:
            candidate = None
        if candidate and candidate.deviance <= current.deviance + tolerance:
            if candidate.gradient @ step <= -0.5 * (current.gradient @ step):
                return candidate
        step_size /= 2
    return None


def log_determinant(matrices: np.ndarray) -> np.ndarray:
    """Return the log determinant of one or more matrices. Raise `LinAlgError` unless all are positive definite."""
    return 2 * np.log(
        np.diagonal(np.linalg.cholesky(matrices), axis1=-2, axis2=-1)
    ).sum(axis=-1)
