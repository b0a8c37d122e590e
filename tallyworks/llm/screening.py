"""A Bloom-style bitmap filter on join keys that drops rows with no possible match before the shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.expressions import aliased_columns

# The size of the bitmaps that Spark's bitmap_construct_agg builds.
_PAGE_BITS = 1 << 15

_BITS_PER_KEY = 32


def approx_is_in(keys: DataFrame, value_expr: str, max_bytes: int = 32 << 20) -> Column:
    """Test if `value_expr` is in the single column of `keys`, with no false negatives and about 3% false positives.

    Both must have the same type; null is treated as an ordinary value. The bitmap is sent to every task and is capped
    at `max_bytes`. If that is too small for the keys, the only effect is more false positives reaching the exact join.
    """
    num_pages = max(
        1,
        min(
            math.ceil(keys.count() * _BITS_PER_KEY / _PAGE_BITS),
            8 * max_bytes // _PAGE_BITS,
        ),
    )

    def build_position_exprs(key_expr: str) -> dict[str, str]:
        return {
            "page": f"int(pmod(xxhash64({key_expr}), {num_pages}))",
            "bit": f"bigint(pmod(hash({key_expr}), {_PAGE_BITS}))",
        }

    empty_pages = keys.sparkSession.range(num_pages, numPartitions=1).selectExpr(
        "int(id) AS page", "bigint(NULL) AS bit"
    )
    positions = (
        keys.toDF("key")
        .select(*aliased_columns(**build_position_exprs("key")))
        .union(empty_pages)
    )
    page_bitmaps = positions.groupBy("page").agg(
        *aliased_columns(bits="bitmap_construct_agg(bit)")
    )
    bitmap = page_bitmaps.selectExpr(
        "sort_array(collect_list(struct(page, bits))).bits"
    ).scalar()

    page, bit = map(F.expr, build_position_exprs(value_expr).values())
    byte = F.substring(
        F.get(bitmap, page), F.shiftright(bit, 3).cast("int") + 1, F.lit(1)
    )
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
