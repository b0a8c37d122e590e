SELECT * EXCLUDE (product_tier) FROM offer_summary
