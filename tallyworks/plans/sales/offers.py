"""Offer aggregation to one row per application."""

from tallyworks.functions.expressions import with_columns, summarize
from tallyworks.functions.relations import Rows
from tallyworks.functions.text import extract_product_name


def summarize_offers(offers: Rows) -> Rows:
    """Return the offer count, maximum amount and latest product per application. Supports batch and streaming."""
    return with_product(aggregate_offers(offers))


def aggregate_offers(offers: Rows) -> Rows:
    """Return the offer count, maximum amount and the latest offer's raw product tier per application.

    If several offers are marked as the latest, the lexicographically greatest tier is used, so the result does not
    depend on row order.
    """
    return summarize(
        offers.where("app_id IS NOT NULL"),
        ["app_id"],
        offer_count="count(*)",
        offer_amt="max(offer_amt)",
        product_tier="max(IF(rnk_lastoffer = 1, product_tier, NULL))",
    )


def with_product(df: Rows) -> Rows:
    """Add `standardized_product_tier`. String normalization is expensive, so apply it after joins that drop rows."""
    return with_columns(
        df, standardized_product_tier=extract_product_name("product_tier")
    )
