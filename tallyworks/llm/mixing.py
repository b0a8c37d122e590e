"""Mix data sources according to target weights, with a cap on the number of epochs per source.

Sizes are word counts. Only DataFrame operations are used, and neither documents nor sources are collected to the
driver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.expressions import (
    array_of,
    with_columns,
    literal,
    aliased_columns,
)
from tallyworks.llm.corpus import WORDS_EXPR
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.running import sum_preceding, with_window_aggregates
from tallyworks.sources.folders import (
    limit_partitions,
    materialize,
    estimate_task_count,
    working_tables,
)

# Wrap the source in a struct to make the join key null-safe.
_SOURCE_KEY = "struct(source)"


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize doc_id, source, `size` and the seeded hash `draw` for each row of `docs` (doc_id, text, source).

    A null text has size 0, and a null source is treated like any other source. Texts are never truncated, duplicate
    rows are counted separately, other columns are ignored, and empty input produces empty output.
    """
    size_expr = f"bigint(size({WORDS_EXPR}))"
    return materialize(
        docs.select(
            *aliased_columns(
                doc_id="doc_id",
                source="source",
                size=size_expr,
                draw=_sampling_hash(seed),
            )
        )
    )


def cyclic_weights(doc_sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `weight_cycle` round-robin to sources sorted by code point, nulls last."""
    num_tasks = estimate_task_count(doc_sizes)
    sources = limit_partitions(num_tasks, doc_sizes.select("source").distinct())
    ranked = limit_partitions(
        num_tasks,
        with_window_aggregates(
            sources,
            [],
            [F.asc_nulls_last("source")],
            num_tasks,
            place=sum_preceding("1"),
        ),
    )
    return ranked.selectExpr(
        "source",
        f"{array_of(weight_cycle)}[int(place % {len(weight_cycle)})] AS weight",
    )


def plan_mix(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `source_size`, `target` and sampling parameters from the output of `measure_documents`.

    The budget is `budget_share` times the total size, allocated according to `weights` (source, weight). Sources
    without a weight get no allocation. Each target is capped at `max_epochs` times the source size, and if all sources
    reach their cap, the remaining budget is unused.

    Each document is sampled `whole_epochs` times, plus once more if its `draw` is at most `last_draw`. This cutoff
    comes from a cumulative sum, so each source ends up within half a document of its target. Rows with the same id and
    text are sampled together.
    """
    with working_tables(
        doc_sizes.sparkSession, estimate_task_count(doc_sizes)
    ) as materializer:
        doc_sizes = with_columns(doc_sizes, key=_SOURCE_KEY)
        weights = weights.groupBy(*aliased_columns(key=_SOURCE_KEY)).agg(
            *aliased_columns(weight="double(max(weight))")
        )
        sources = (
            doc_sizes.groupBy("key")
            .agg(*aliased_columns(source_size="sum(size)"))
            .join(weights, "key", "left")
        )
        sources = materializer(
            with_columns(
                sources,
                weight="greatest(weight, 0)",
                cap=f"source_size * {literal(float(max_epochs))}",
            )
        )
        targets = with_columns(
            sources,
            target=f"IF(weight > 0, least(cap, weight * {literal(_solve_target_per_weight(sources, budget_share))}), 0)",
            whole_epochs="coalesce(floor(try_divide(target, source_size)), 0)",
            remainder="target - whole_epochs * source_size",
        )
        sizes_by_hash = limit_partitions(
            materializer.tasks,
            doc_sizes.groupBy("key", "draw").agg(*aliased_columns(size="sum(size)")),
        )
        cumulative_sizes = lookup_join(
            with_window_aggregates(
                sizes_by_hash,
                ["key"],
                ["draw"],
                materializer.tasks,
                before=sum_preceding("size"),
            ),
            targets,
            "key",
        )
        cutoffs = (
            cumulative_sizes.where("before + size / 2 < remainder")
            .groupBy("key")
            .agg(*aliased_columns(last_draw="max(draw)"))
        )
        plan = targets.join(cutoffs, "key", "left")
        return materialize(
            plan.select(
                "key.source", "source_size", "target", "whole_epochs", "last_draw"
            ),
            materializer.tasks,
        )


def with_repeat_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's `source_size`, `target` and repeat count `repeats` to rows that have `source` and `draw`."""
    joined = lookup_join(
        with_columns(df, key=_SOURCE_KEY),
        with_columns(plan, key=_SOURCE_KEY).drop("source"),
        "key",
        "inner",
    )
    repeats_expr = "whole_epochs + IF(draw <= last_draw, 1, 0) AS repeats"
    return joined.selectExpr(*df.columns, "source_size", "target", repeats_expr)


def mix_documents(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Resample `docs` according to `plan`, preserving all columns. The plan must be built with the same `seed`."""
    docs_with_repeats = with_repeat_counts(
        docs.select(
            *aliased_columns(
                draw=_sampling_hash(seed), source="source", document="struct(*)"
            )
        ),
        plan,
    )
    return docs_with_repeats.selectExpr(
        "document", "explode(array_repeat(0, int(repeats)))"
    ).select("document.*")


def _sampling_hash(seed: int) -> str:
    return f"xxhash64({seed}L, doc_id, text)"


def _solve_target_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Solve for the target per unit of weight by repeatedly capping sources and redistributing the remaining budget."""
    target_per_weight = 0.0
    while True:
        is_capped = f"weight > 0 AND cap <= weight * {literal(target_per_weight)}"
        remaining_budget, uncapped_weight = sources.selectExpr(
            f"sum(source_size) * {literal(float(budget_share))} - sum(IF({is_capped}, cap, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= target_per_weight
        ):
            return target_per_weight
        target_per_weight = remaining_budget / uncapped_weight
