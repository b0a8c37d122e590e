"""Top-N rankings with deterministic tie-breaking."""

from collections.abc import Sequence

from tallyworks.functions.expressions import with_columns
from tallyworks.functions.relations import Rows


def get_top_n_per_group(
    df: Rows, by: Sequence[str], metric: str, tiebreaker: str, n: int
) -> Rows:
    """Return the `n` rows with the highest `metric` in each group, with their 1-based rank in `place`.

    Rows with a null metric are excluded. Ties are broken by ascending `tiebreaker`, nulls last, and never add rows.
    Spark keeps only each task's top rows before the shuffle, so a large group is not moved to a single partition.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {metric} DESC, {tiebreaker} ASC NULLS LAST)"
    return with_columns(df.where(f"{metric} IS NOT NULL"), place=rank_expr).where(
        f"place <= {n}"
    )
