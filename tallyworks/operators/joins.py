"""Joins for skewed data, where a hot key or null may account for many of the rows. Use plain joins otherwise.

Each function builds a single lazy plan without triggering a Spark job, so the result can be used in a view.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyworks.functions.expressions import with_columns, aliased_columns, summarize
from tallyworks.functions.relations import Rows

# A key with more rows than this on one side of a `salted_join` is split into salt buckets of about this size.
STRIPE_SETTING = "spark.tallyworks.join.stripeRows"
_STRIPE_ROWS = 1_000

# Only the most frequent keys are salted, which covers every key with over 1/10,000 of the rows. Others join as usual.
MAX_SPLIT_KEYS = 10_000
_MAX_SALT_BUCKETS = 100_000

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_SKEWED_SIDES = {"left": ("left",), "right": ("right",), "both": ("left", "right")}


def salted_join(
    left: Rows,
    right: Rows,
    key: str,
    how: str = "left",
    crowded: str = "both",
    left_id: str | None = None,
    right_id: str | None = None,
) -> Rows:
    """Join on `key`, salting hot keys on either side to spread them across tasks. The rows match a plain join.

    Each row of a hot key is hashed to a salt bucket on its own side and replicated across the other side's buckets,
    so any left and right row match in exactly one bucket pair. Other keys have one bucket and are not replicated.
    This does not need adaptive query execution (AQE), which cannot split the right side of a left join anyway. Left
    rows with a null key are salted too, and the columns of `left` come first.

    `crowded` names the skewed side ('left', 'right' or 'both'), which is scanned an extra time to find hot keys.
    Salts are hashed from each side's ID column, or from the row contents and input partition ID if none is given.
    That fallback also spreads duplicate rows, but prevents predicate pushdown to that side's scan.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"the join type must be one of {_JOIN_TYPES}, not {how!r}")
    if how in ("left_semi", "left_anti") and crowded != "left":
        right = summarize(right, [key], _copies="count(*)")
        crowded = "left"
    sides = {"left": left, "right": right}
    skewed_sides = _SKEWED_SIDES[crowded]
    bucket_counts = _compute_salt_buckets(
        {side: sides[side] for side in skewed_sides}, key
    )

    def add_salt(side: str, other_side: str, id_column: str | None) -> Rows:
        row_hash = f"hash({id_column or ', '.join([*sides[side].columns, 'spark_partition_id()'])})"
        salt = (
            f"coalesce(pmod({row_hash}, _{side}_stripes), 0)"
            if side in skewed_sides
            else "0"
        )
        other_salts = (
            f"explode(sequence(0, coalesce(_{other_side}_stripes, 1) - 1))"
            if other_side in skewed_sides
            else "0"
        )
        salt_exprs = (
            f"IF({key} IS NULL, {row_hash}, {salt}) AS _{side}_stripe",
            f"{other_salts} AS _{other_side}_stripe",
        )
        is_replicated = (
            f"(_{other_side}_stripes > 1) IS TRUE"
            if other_side in skewed_sides
            else "false"
        )
        with_bucket_counts = sides[side].join(bucket_counts, key, "left")
        return with_bucket_counts.selectExpr(
            *sides[side].columns, *salt_exprs, f"{is_replicated} AS _{side}_copy"
        )

    join_keys = [key, "_left_stripe", "_right_stripe"]
    joined = add_salt("left", "right", left_id).join(
        add_salt("right", "left", right_id), join_keys, how
    )
    if how == "left":
        # Rows are only replicated if their key has matches, so a replica in an empty bucket is not an unmatched row.
        joined = joined.where("_right_copy IS NOT NULL OR NOT _left_copy")
    return joined.selectExpr(
        *dict.fromkeys(
            [*left.columns, *(right.columns if how in ("inner", "left") else ())]
        )
    )


def lookup_join(
    rows: Rows, lookup_table: Rows, key: str, how: str = "left", crowded: str = "left"
) -> Rows:
    """Join `rows` to `lookup_table` on `key` (inner, left, semi or anti). The columns of `rows` come first.

    AQE splits hot keys in `rows`, and also in `lookup_table` for an inner join, without counting keys first. When AQE
    is disabled, this falls back to `salted_join` on the skewed sides named by `crowded`.

    Rows with a null key never match but would all be shuffled to one task, so they are salted. The salt comes from the
    first non-key column of `rows`, which should have high cardinality, such as a row ID. The salt also gives both sides
    a shuffle dedicated to this join; Spark does not split a shuffle shared with an aggregation or another join.
    """
    salt_source = next((name for name in rows.columns if name != key), None)
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() != "true":
        return salted_join(rows, lookup_table, key, how, crowded, left_id=salt_source)
    salted = with_columns(
        rows, _salt=f"IF({key} IS NULL, hash({salt_source or key}), hash({key}))"
    )
    joined = salted.join(
        with_columns(lookup_table, _salt=f"hash({key})"), [key, "_salt"], how
    ).drop("_salt")
    return joined.selectExpr(*dict.fromkeys([*rows.columns, *joined.columns]))


def with_group_stats(
    rows: DataFrame, figures: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left join the group statistics in `figures` to `rows`, using null-safe matching on `by`.

    `figures` must have at most one row per group, or at most one row in total if `by` is empty.
    """
    if not by:
        stats_subquery = figures.select(*aliased_columns(figures="struct(*)")).scalar()
        return rows.withColumn("_figures", stats_subquery).select(
            *rows.columns, "_figures.*"
        )
    group_key = f"struct({', '.join(by)})"
    return lookup_join(
        with_columns(rows, _group=group_key),
        with_columns(figures, _group=group_key).drop(*by),
        "_group",
    ).drop("_group")


def _compute_salt_buckets(sides: dict[str, Rows], key: str) -> Rows:
    """Compute the number of salt buckets per side for each hot key. The result has bounded size, so it is broadcast."""
    first, *rest = (
        df.selectExpr(key, f"'{side}' AS _side") for side, df in sides.items()
    )
    keys = (first.union(*rest) if rest else first).where(f"{key} IS NOT NULL")
    rows_per_bucket = int(keys.sparkSession.conf.get(STRIPE_SETTING, str(_STRIPE_ROWS)))
    key_counts = summarize(
        keys, [key], **{f"_{side}": f"count_if(_side = '{side}')" for side in sides}
    )
    bucket_count_exprs = (
        f"int(least(1 + (_{side} - 1) div {rows_per_bucket}, {_MAX_SALT_BUCKETS}))"
        for side in sides
    )
    hot_keys = key_counts.where(
        " OR ".join(f"_{side} > {rows_per_bucket}" for side in sides)
    ).selectExpr(
        key,
        " ".join(f"- _{side}" for side in sides) + " AS _place",
        *(
            f"greatest({count}, 1) AS _{side}_stripes"
            for side, count in zip(sides, bucket_count_exprs)
        ),
    )
    return (
        hot_keys.orderBy("_place", key)
        .limit(MAX_SPLIT_KEYS)
        .drop("_place")
        .hint("broadcast")
    )
